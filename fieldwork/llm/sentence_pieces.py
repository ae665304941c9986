"""Encoding and decoding with SentencePiece vocabularies of the merge type.

Neighbouring symbols of a text wait in an agenda, ordered by the score of the
piece that they would make. The best pair is merged first, and its new
neighbours join the agenda, until no pair makes a piece. The ids of every Arrow
batch are compared with those of the sentencepiece library.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.tokens import REMEMBERED_WORDS, Memory, vocabulary_file

# stands for a blank inside pieces
BLANK = "\u2581"
LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
# how a text may be cut, finest first: blanks with Latin letters or with others, blanks with a word, not at all
CUTS = (f"{BLANK}*(?:[{LATIN}]+|[^{LATIN}{BLANK}]+)|{BLANK}+", f"{BLANK}*[^{BLANK}]+|{BLANK}+", "(?s).+")
# never part of a piece, so it keeps apart what is encoded in one call
APART = "\n"
COMPARED_AT_ONCE = 200
# remembered per Python worker, about 200 bytes each
REMEMBERED_PARTS = 2 * REMEMBERED_WORDS


class PieceEncoder:
    """Encodes texts as the vocabulary file at ``path`` says, with an end id behind each."""

    def __init__(self, path: str):
        self.library = library = sentencepiece.SentencePieceProcessor(model_file=path)
        self.cost, self.id, self.byte = {}, {}, {}
        for i in range(library.vocab_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.byte[int(piece[3:-1], 16)] = i
            elif not (library.is_control(i) or library.is_unknown(i)):
                self.cost[piece], self.id[piece] = -library.get_score(i), i
        if any(APART in piece for piece in self.id):
            raise ValueError(f"vocabularies with line ends in pieces are not supported: {path}")
        # parts can be encoded on their own if no piece reaches over a cut
        self.cut = next(cut for cut in map(re.compile, CUTS) if all(cut.fullmatch(piece) for piece in self.id))
        self.parts, self.unchecked = Memory(self._new_part, REMEMBERED_PARTS), []
        # the library may put a blank in front of a text
        self.blank, self.apart = (array("i", self.merge(part)).tobytes() for part in (
            library.normalize(APART).removesuffix(APART), APART))

    def merge(self, text: str) -> list[int]:
        """Ids of a normalised text; of pairs with equal scores the first is merged first."""
        cost, size = self.cost.get, len(text)
        # where the symbol that begins at a place stops, and where the one that stops there begins
        stop, start = list(range(1, size + 1)), list(range(-1, size))
        agenda = [(pair, i, i + 1, i + 2) for i in range(size - 1) if (pair := cost(text[i:i + 2])) is not None]
        heapify(agenda)
        while agenda:
            _, left, middle, right = heappop(agenda)
            # one of the two may have been merged with another symbol meanwhile
            if stop[left] != middle or stop[middle] != right:
                continue
            stop[left], stop[middle], start[right] = right, 0, left
            if right < size and (pair := cost(text[left:stop[right]])) is not None:
                heappush(agenda, (pair, left, right, stop[right]))
            if left and (pair := cost(text[start[left]:right])) is not None:
                heappush(agenda, (pair, start[left], left, right))
        ids, at = [], 0
        while at < size:
            symbol, at = text[at:stop[at]], stop[at]
            known = self.id.get(symbol)
            if known is not None:
                ids.append(known)
            else:
                # a symbol outside the vocabulary becomes its bytes
                ids += [self.byte[b] for b in symbol.encode()] if self.byte else [self.library.unk_id()]
        return ids

    def _new_part(self, part: str) -> bytes:
        ids = array("i", self.merge(part)).tobytes()
        self.unchecked.append((part, ids))
        return ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text; parts that are new are compared with the library's encoding."""
        end = np.int32(self.library.eos_id())
        out = [np.append(np.frombuffer(b"".join(map(self.parts.__getitem__, self.cut.findall(
            self.library.normalize(text)))), np.int32), end) for text in texts]
        new, self.unchecked = self.unchecked, []
        for i in range(0, len(new), COMPARED_AT_ONCE):
            given, ids = zip(*new[i:i + COMPARED_AT_ONCE])
            mine = self.apart.join([self.blank, *ids])
            if self.library.encode(APART + APART.join(given), out_type="numpy").astype(np.int32).tobytes() != mine:
                raise ValueError("the agenda and the library encode a text differently")
        return out


@lru_cache(2)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encode_and_decode(text: Column, model: str) -> Column:
    """``ids``, a text's ids with the end id, and ``text``, what they stand for.

    ``model`` is the path of a vocabulary file that every executor can read. A
    null text counts as empty. Both come from one function, so that a task
    holds the vocabulary once. An id that differs from the library's is an error.
    """
    @F.arrow_udf("ids array<int>, text string")
    def convert(texts: pa.Array) -> pa.Array:
        encoder = _encoder(model)
        ids = encoder.encode([t.as_py() or "" for t in texts])
        decoded = pa.array([encoder.library.decode(i.tolist()) for i in ids], pa.string())
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))
        return pa.StructArray.from_arrays([lists, decoded], ["ids", "text"])

    # a deterministic function would be run again for every field that is taken
    return convert.asNondeterministic()(text)


def piece_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    done = docs.select("doc_id", encode_and_decode(F.col("text"), vocabulary_file("piece_bpe_32k.model")).alias("_done"))
    return done.select(
        "doc_id", F.size("_done.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("_done.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("_done.text", 256).alias("decoded_sha256"))
