"""Tag toxic words with a linear-chain conditional random field.

Only documents are labelled, so words are labelled first: a word or word
beginning that is far more common in toxic documents marks its words as toxic
there. The field learns weights for words and beginnings, for other such words
nearby, and for a tag given the one before. Its forward-backward marginals give
each word's probability of being toxic. A document is judged by how many toxic
words that makes, and by its length: a word that is an insult in one text and
harmless in another does not condemn a long text by itself.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# labelled documents of either class that the model is fitted on, at most (in expectation)
SAMPLE_DOCUMENTS = 1500
# chance that any neutral word or beginning at all is taken for a toxic one
FALSE_MARKS = 0.01
BEGINNINGS = (4, 5, 6)
CHAIN_WORDS = 32
# a marked word has company if another one stands within so many words
NEARBY = 32
COMPANY = ("company before", "company after")
# expected toxic words that every text is taken to have, so that none has a logarithm of zero
FEW = 0.01
STEPS = 80
EDGES = ".,;:!?\"'()[]{}<>*#$%&|-_"
WORD = re.compile(r"\S+")
RESULT = "struct<score:double,spans:array<struct<start:int,stop:int,probability:double>>>"


def word_features(word: str) -> list[str]:
    """The bare lower-case word and its beginnings."""
    bare = word.lower().strip(EDGES)
    return [bare, *(bare[:n] + "*" for n in BEGINNINGS if len(bare) >= n)] if bare else []


def has_company(places: np.ndarray) -> np.ndarray:
    """For marked words at ascending places: whether another stands nearby, before and after it."""
    near = np.diff(places) <= NEARBY
    return np.stack([np.append(False, near), np.append(near, False)], axis=1) if len(places) else np.zeros((0, 2), bool)


@dataclass
class TagModel:
    """Weights of the toxic tag by feature, its bias, and tag-to-tag weights.

    ``verdict`` holds a document's bias and its weights for the logarithms of
    its expected toxic words and of its length.
    """

    weights: dict[str, float]
    bias: float
    steps: list[list[float]]
    verdict: tuple[float, float, float] = (0.0, 1.0, 0.0)

    def word_score(self, word: str) -> float:
        """Sum of the word's weights; not a number if it has no known feature."""
        found = [self.weights[f] for f in word_features(word) if f in self.weights]
        return sum(found) if found else math.nan

    def toxic_words(self, scores: np.ndarray) -> tuple[list[int], list[float]]:
        """Places of the marked words and their probabilities, from the ``word_score`` of all words."""
        places = np.flatnonzero(~np.isnan(scores))
        if not len(places):
            return [], []
        known = scores[places] + has_company(places) @ np.array([self.weights.get(c, 0.0) for c in COMPANY])
        return places.tolist(), self.marginals(list(zip(places.tolist(), known.tolist())), len(scores))

    def document_score(self, chances: list[float], length: int) -> float:
        """Probability that a text of ``length`` words is toxic; 0 without a marked word."""
        if not chances:
            return 0.0
        bias, amount, size = self.verdict
        return 1 / (1 + math.exp(-max(-50.0, bias + amount * math.log(FEW + sum(chances)) + size * math.log(length))))

    def marginals(self, scores: list[tuple[int, float]], length: int) -> list[float]:
        """Toxic probability of the words at the given places; all others have no known feature.

        Runs of unknown words are crossed by a power of one matrix, so the
        work follows the known words and not the length of the text.
        """
        steps = np.exp(np.array(self.steps))
        blank = steps * np.array([1.0, math.exp(self.bias)])
        values, vectors = np.linalg.eig(blank)
        inverse, scale = np.linalg.inv(vectors), values.max()

        def cross(run: int) -> np.ndarray:
            return (vectors * (values / scale) ** run) @ inverse

        forward, at = [], -1
        state = np.array([1.0, 0.0])
        for place, score in scores:
            state = state @ cross(place - at - 1) @ steps * np.array([1.0, math.exp(min(score + self.bias, 50.0))])
            state /= state.sum()
            forward.append(state)
            at = place
        out, behind, after = [], np.ones(2), length
        for (place, score), state in zip(reversed(scores), reversed(forward)):
            behind = cross(after - place - 1) @ behind
            both = state * behind
            out.append(float(both[1] / both.sum()))
            behind = steps @ (np.array([1.0, math.exp(min(score + self.bias, 50.0))]) * behind)
            behind, after = behind / behind.sum(), place
        return out[::-1]


def _distinct_texts(rows: list[tuple[str, int]]) -> list[tuple[list[str], int]]:
    """Words and label of each text, without copies and near copies, whose words would count too often."""
    seen, out = set(), []
    for text, label in rows:
        words = text.split()
        shingles = {zlib.crc32(" ".join(words[i:i + 5]).encode()) for i in range(max(1, len(words) - 4))}
        lowest = sorted(shingles)[:4]
        if seen.isdisjoint(lowest):
            out.append((words, label))
        seen.update(lowest)
    return out


def fit_tag_model(rows: list[tuple[str, int]], toxic_share: float | None = None) -> TagModel:
    """Fit the field on (text, toxic) pairs; without toxic ones nothing is toxic.

    ``toxic_share`` is the share of toxic documents to expect where the model
    will be used; by default that of ``rows``.
    """
    texts = _distinct_texts([(t, y) for t, y in rows if t])
    features = lru_cache(50_000)(word_features)
    toxic, clean = Counter(), Counter()
    for words, label in texts:
        if label == 1:
            toxic.update({f for w in set(words) for f in features(w)})
    for words, label in texts:
        if label == 0:
            clean.update({f for w in set(words) for f in features(w)} & toxic.keys())
    # a neutral feature falls into toxic documents at their share of the sample; far more of them mark it
    share = min(0.99, (sum(label for _, label in texts) + 1) / (len(texts) + 2))
    bound = math.log(max(1, len(toxic)) / FALSE_MARKS)

    def surplus(n: int, other: int) -> float:
        rate = n / (n + other)
        evidence = n * math.log(rate / share) + (other * math.log((1 - rate) / (1 - share)) if other else 0.0)
        return evidence if rate > share else 0.0

    marked = sorted(f for f, n in toxic.items() if surplus(n, clean[f]) > bound)
    known = {f: i for i, f in enumerate(marked)}

    @lru_cache(50_000)
    def described(word: str) -> list[int]:
        """A word's known features."""
        return [known[f] for f in features(word) if f in known]

    # words without a known feature are all alike, so equal chains are counted and fitted once
    chains = Counter()
    for words, label in texts:
        found = [described(w) for w in words]
        places = np.flatnonzero([bool(f) for f in found])
        for place, company in zip(places.tolist(), has_company(places)):
            found[place] = [*found[place], *(len(known) + np.flatnonzero(company)).tolist()]
        for at in range(0, len(words), CHAIN_WORDS):
            chains[tuple(map(tuple, found[at:at + CHAIN_WORDS])), label] += 1
    model = _climb([([*chain], [int(label == 1 and bool(f)) for f in chain], n) for (chain, label), n in chains.items()],
                   [*known, *COMPANY])
    if marked:
        model.verdict = _fit_verdict(model, texts, toxic_share)
    return model


def _fit_verdict(model: TagModel, texts: list[tuple[list[str], int]], toxic_share: float | None) -> tuple[float, float, float]:
    """Logistic regression of the label on the logarithms of expected toxic words and of length, by Newton steps."""
    weight = lru_cache(50_000)(model.word_score)
    amounts = [sum(model.toxic_words(np.fromiter(map(weight, words), float, len(words)))[1]) for words, _ in texts]
    label = np.array([y for _, y in texts], float)
    share = label.mean()
    rows = np.ones(len(texts)) if toxic_share is None or share in (0, 1) else np.where(
        label == 1, toxic_share / share, (1 - toxic_share) / (1 - share))
    x = np.stack([np.ones(len(texts)), np.log(FEW + np.array(amounts)), np.log([max(1, len(w)) for w, _ in texts])], axis=1)
    middle = np.array([0.0, *x[:, 1:].mean(axis=0)])
    x, theta, penalty = x - middle, np.zeros(3), np.array([0.01, 0.1, 0.1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ theta, -50, 50)))
        slope = x.T @ (rows * (label - chance)) - penalty * theta
        bend = (x * (rows * chance * (1 - chance))[:, None]).T @ x + np.diag(penalty)
        theta += np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(theta[0] - middle @ theta), float(theta[1]), float(theta[2])


def _climb(chains: list[tuple[list[tuple[int, ...]], list[int], int]], names: list[str]) -> TagModel:
    """Maximise the penalised likelihood of the tags by Adam over all chains, each given with its number, at once."""
    n, width = len(chains), CHAIN_WORDS
    tags, real = np.zeros((n, width), np.int64), np.zeros((n, width), bool)
    where, which = [], []
    times = np.array([number for *_, number in chains], float)
    for c, (features, chain_tags, _) in enumerate(chains):
        tags[c, :len(chain_tags)], real[c, :len(chain_tags)] = chain_tags, True
        for t, fs in enumerate(features):
            where += [c * width + t] * len(fs)
            which += fs
    where, which = np.array(where, np.int64), np.array(which, np.int64)
    k = len(names)
    theta = np.zeros(k + 5)
    theta[k] = -4.0
    mean, square = np.zeros(k + 5), np.zeros(k + 5)
    for step in range(1, STEPS + 1):
        score = np.bincount(where, theta[which], n * width).reshape(n, width) + theta[k]
        emit = np.stack([np.ones_like(score), np.exp(np.clip(score, -50, 50))], axis=2)
        emit[~real] = 1.0
        moves = np.exp(theta[k + 1:].reshape(2, 2))
        ahead, behind = np.empty((n, width, 2)), np.ones((n, width, 2))
        state = np.tile([1.0, 0.0], (n, 1))
        for t in range(width):
            state = state @ moves * emit[:, t]
            state /= state.sum(axis=1, keepdims=True)
            ahead[:, t] = state
        for t in range(width - 2, -1, -1):
            state = (emit[:, t + 1] * behind[:, t + 1]) @ moves.T
            behind[:, t] = state / state.sum(axis=1, keepdims=True)
        both = ahead * behind
        toxic = both[..., 1] / both.sum(axis=2)
        error = np.where(real, tags - toxic, 0.0) * times[:, None]
        gradient = np.zeros(k + 5)
        gradient[:k] = np.bincount(which, error.ravel()[where], k) if len(which) else 0
        gradient[k] = error.sum()
        pairs = ahead[:, :-1, :, None] * moves * (emit * behind)[:, 1:, None, :]
        pairs *= times[:, None, None, None] / pairs.sum(axis=(2, 3), keepdims=True)
        linked = real[:, 1:]
        seen = np.zeros((2, 2))
        np.add.at(seen, (tags[:, :-1][linked], tags[:, 1:][linked]), np.broadcast_to(times[:, None], linked.shape)[linked])
        gradient[k + 1:] = (seen - pairs[linked].sum(axis=0)).ravel()
        gradient -= 0.5 * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        theta += 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return TagModel(dict(zip(names, theta[:k].tolist())), float(theta[k]), theta[k + 1:].reshape(2, 2).tolist())


def score_text(text: Column, model: TagModel) -> Column:
    """``score`` (0 to 1) and ``spans`` of the words that are likelier toxic than not, in code points.

    A null or empty text scores 0.
    """
    @F.arrow_udf(RESULT)
    def score(texts: pa.Array) -> pa.Array:
        weight = lru_cache(400_000)(model.word_score)
        out = []
        for text in texts.to_pylist():
            words = (text or "").split()
            places, chances = model.toxic_words(np.fromiter(map(weight, words), float, len(words)))
            toxic = {p: c for p, c in zip(places, chances) if c >= 0.5}
            spans = [{"start": m.start(), "stop": m.end(), "probability": toxic[i]}
                     for i, m in enumerate(WORD.finditer(text)) if i in toxic] if toxic else []
            out.append({"score": model.document_score(chances, len(words)), "spans": spans})
        return pa.array(out, pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct([
            ("start", pa.int32()), ("stop", pa.int32()), ("probability", pa.float64())])))]))

    return score(text)


def in_training_fold(key: Column) -> Column:
    """Whether a document's label may be learned from: a fifth, chosen by the key's checksum, is held out."""
    return F.crc32(F.encode(key.cast("string"), "UTF-8")) % 5 != 0


def train_on_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> TagModel:
    """Fit on about ``sample`` labelled documents of either class, outside the held-out fold.

    Labels of documents that do not exist, or that are null, are ignored.
    """
    usable = labels.where(F.col("toxic").isNotNull() & in_training_fold(F.col("doc_id"))).select("doc_id", "toxic")
    sizes = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("toxic") == 1, min(1.0, sample / max(1, sizes.get(1, 0)))).otherwise(
        min(1.0, sample / max(1, sizes.get(0, 0))))
    # the sample's size is bounded, so it can be broadcast
    chosen = docs.select("doc_id", "text").join(F.broadcast(usable.where(spread < share)), "doc_id")
    rows = chosen.orderBy("doc_id").select("text", "toxic").collect()
    return fit_tag_model([(r["text"], r["toxic"]) for r in rows], sizes.get(1, 0) / max(1, sum(sizes.values())))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_on_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.select("doc_id", (~in_training_fold(F.col("doc_id"))).alias("held_out"),
                         score_text(F.col("text"), model).alias("result"))
    return scored.select("doc_id", "held_out", "result.score", (F.col("result.score") >= 0.5).cast("int").alias(
        "predicted"), "result.spans")
