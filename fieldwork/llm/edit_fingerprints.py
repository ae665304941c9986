"""Fingerprints that keep edit distance: random walks over characters.

All texts are read by the same random walk: at each step the current character
is written down, and a coin that depends on the step and the character decides
whether to move on. After an insertion or deletion two walks soon fall into
step again, so a few edits change few of the written characters: the Hamming
distance of the walks follows the edit distance of the texts. A fingerprint
samples bits from the whole walk.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.components import connected_components
from fieldwork.runtime import new_output_dir

BITS = 1024
# texts as like as MIN_LIKENESS share a band with a chance of 99.8 %
BAND_BITS = 20
BANDS = 48
MIN_LIKENESS = 0.8
SEED = 7
COINS = 1 << 14  # steps after which the coins repeat
CHECK_STEPS = 64  # a walk ends at the first multiple of this many steps past the end of its text


@lru_cache(1)
def _shared_randomness():
    """Coins by (step, character), bits by (slot, character), and the slots that sample each step.

    Slot s samples the step with the lowest of its own random numbers among
    all steps of a walk, whatever its length. Only record lows matter: from
    one to the next the number of steps is geometric.
    """
    rng = np.random.default_rng(SEED)
    coins = rng.integers(0, 2, (COINS, 256), dtype=np.int64)
    bits = rng.integers(0, 2, (BITS, 256), dtype=np.uint8)
    step, low, slots, steps = np.zeros(BITS, np.int64), rng.random(BITS), [np.arange(BITS)], [np.zeros(BITS, np.int64)]
    alive = np.arange(BITS)
    while len(alive):
        step[alive] += np.minimum(rng.geometric(np.maximum(low[alive], 1e-12)), 1 << 40)
        low[alive] *= rng.random(len(alive))
        alive = alive[step[alive] < 1 << 36]
        slots.append(alive.copy())
        steps.append(step[alive])
    slots, steps = np.concatenate(slots), np.concatenate(steps)
    order = np.argsort(steps, kind="stable")
    slots, steps = slots[order], steps[order]
    starts = np.flatnonzero(np.r_[True, steps[1:] != steps[:-1]])
    return coins, bits, {int(steps[a]): slots[a:b] for a, b in zip(starts, [*starts[1:], len(steps)])}


def text_fingerprints(texts: list[str | None]) -> list[str]:
    """The fingerprints of whole texts in hexadecimal; a null text counts as empty.

    The walks of all texts advance together, so each step is one array
    operation. A text's result does not depend on the others.
    """
    coins, bits, sampled = _shared_randomness()
    folded = []
    for text in texts:
        points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
        folded.append((points ^ (points >> 8) * 31).astype(np.uint8))
        folded.append(np.zeros(CHECK_STEPS + 1, np.uint8))
    chars = np.concatenate(folded) if folded else np.zeros(0, np.uint8)
    spans = np.array([len(x) for x in folded], np.int64)
    ends = np.cumsum(spans)[::2]
    place, row = ends - spans[::2], np.arange(len(texts))
    out = np.zeros((len(texts), BITS), np.uint8)
    step = 0
    while len(row):
        for step in range(step, step + CHECK_STEPS):
            here = chars[place]
            if (slots := sampled.get(step)) is not None:
                out[row[:, None], slots] = bits[slots, here[:, None]]
            place += coins[step % COINS][here]
        step += 1
        walking = place < ends
        if not walking.all():
            row, place, ends = row[walking], place[walking], ends[walking]
    return [x.tobytes().hex() for x in np.packbits(out, axis=1)]


def edit_fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text as a hexadecimal string; null counts as empty."""
    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(texts), 2000):
            out += text_fingerprints(texts.slice(at, 2000).to_pylist())
        return pa.array(out, pa.string())

    return fingerprint(text)


def likeness(a: Column, b: Column) -> Column:
    """The share of walk steps on which two fingerprints agree, from 0 to 1; null if either is null.

    Different characters agree on half of their bits, so half of the bits
    differ between unrelated texts.
    """
    words = [F.bit_count(_word(a, i).bitwiseXOR(_word(b, i))) for i in range(BITS // 32)]
    return F.greatest(F.lit(0.0), 1 - 2 * sum(words[1:], words[0]) / BITS)


def _word(fingerprint: Column, i: int) -> Column:
    return F.conv(F.substring(fingerprint, 8 * i + 1, 8), 16, 10).cast("long")


def sampled_bands(fingerprint: Column) -> Column:
    """Per band, its number and its sampled bits of the fingerprint as one long."""
    @F.arrow_udf("array<bigint>")
    def bands(prints: pa.Array) -> pa.Array:
        chosen = np.random.default_rng(SEED + 1).integers(0, BITS, (BANDS, BAND_BITS))
        weights, number = 1 << np.arange(BAND_BITS, dtype=np.int64), np.arange(BANDS, dtype=np.int64) << BAND_BITS
        unpacked = (np.unpackbits(np.frombuffer(bytes.fromhex(p.as_py()), np.uint8)) for p in prints)
        return pa.array([number + bits[chosen] @ weights for bits in unpacked], pa.list_(pa.int64()))

    return bands(fingerprint)


def near_duplicate_groups(prints: DataFrame, key: str = "doc_id", fingerprint: str = "fingerprint",
                          min_likeness: float = MIN_LIKENESS) -> DataFrame:
    """``key`` and ``group_id``, the smallest key of the documents with like fingerprints.

    Distinct fingerprints meet in bands of sampled bits. Within a band each is
    compared with the first; those unlike it are compared with those like it,
    and among themselves in the next turn, until none is left. Only pairs that
    are both like the first are not made: they are linked by it. Texts linked
    by a chain of likeness share a group.
    """
    spark = prints.sparkSession
    folder = new_output_dir(spark, "edit-groups")
    rows = prints.select(F.col(key), F.col(fingerprint).alias("print"))
    firsts = rows.groupBy("print").agg(F.min(key).alias("first"))
    firsts.select("print", "first", F.xxhash64("print").alias("node")).write.parquet(f"{folder}/prints")
    firsts = spark.read.parquet(f"{folder}/prints")
    waiting = firsts.select("node", "print", F.explode(sampled_bands(F.col("print"))).alias("band"))
    links, turn = None, 0
    while True:
        leaders = waiting.groupBy("band").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1")
        pairs = waiting.join(leaders, "band").join(
            firsts.select(F.col("node").alias("leader"), F.col("print").alias("leader_print")), "leader")
        pairs.where("node != leader").select(
            "band", "node", "print", "leader",
            (likeness(F.col("print"), F.col("leader_print")) >= min_likeness).alias("like"),
        ).write.parquet(f"{folder}/{turn}")
        compared = spark.read.parquet(f"{folder}/{turn}")
        found = compared.where("like").select(F.col("node").alias("a"), F.col("leader").alias("b"))
        links = found if links is None else links.union(found)
        like = compared.where("like").select("band", F.col("node").alias("b"), F.col("print").alias("like_print"))
        compared.where("not like").join(like, "band").where(
            likeness(F.col("print"), F.col("like_print")) >= min_likeness).select(
            F.col("node").alias("a"), "b").write.parquet(f"{folder}/{turn}-across")
        links = links.union(spark.read.parquet(f"{folder}/{turn}-across"))
        waiting = compared.where("not like").select("node", "print", "band")
        turn += 1
        if waiting.isEmpty():
            break
    groups = connected_components(links.distinct())
    members = firsts.join(groups, "node", "left").select(
        "print", "first", F.coalesce("component", "node").alias("component"))
    ids = members.groupBy("component").agg(F.min("first").alias("group_id"))
    return rows.join(members.join(ids, "component").select("print", "group_id"), "print").select(key, "group_id")
