"""Byte-pair encoding by dynamic programming over prefixes.

For every prefix of a string, exactly one token can end its encoding. Storing
that token per prefix gives the whole encoding by walking back from the end,
makes appending exact without starting again, and limits the work after an
edit to the bytes near it.
"""

from __future__ import annotations

import base64
import math
from array import array
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.tokens import REMEMBERED_WORDS, SPLIT_PATTERN, Memory, vocabulary_file


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}

# prefixes whose last token is kept per Python worker, about 120 bytes each
REMEMBERED_PREFIXES = 500_000
# longer strings are encoded front to back, without keeping their prefixes
SHORT = 100


class PrefixEncoder:
    """Encodes byte strings by the ranks of a byte-pair vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.parts = lru_cache(None)(self._parts)
        self.adjacent = lru_cache(1 << 18)(self._adjacent)
        self.last: dict[bytes, int] = {}

    def _parts(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; itself twice for a byte; None if merging never makes it."""
        data = self.tokens[token]
        if len(data) == 1:
            return token, token
        pieces = [data[i:i + 1] for i in range(len(data))]
        while len(pieces) > 2:
            rank, at = min((self.ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(pieces, pieces[1:])))
            if rank >= token:
                return None
            pieces[at:at + 2] = [pieces[at] + pieces[at + 1]]
        return self.ranks[pieces[0]], self.ranks[pieces[1]]

    def _adjacent(self, left: int, right: int) -> bool:
        """Whether the encoding of the two tokens' joined bytes is these two tokens.

        Merges happen in rank order. Going back in time, the later made of the
        two tokens at the border is taken apart; a merge over the border
        counts if it would have come before the merge just undone (of equal
        ranks the one further left comes first).
        """
        left_used = right_used = math.inf
        while True:
            merged = self.ranks.get(self.tokens[left] + self.tokens[right])
            if merged is not None and merged < left_used and merged <= right_used:
                return False
            left_whole, right_whole = len(self.tokens[left]) > 1, len(self.tokens[right]) > 1
            if left_whole and (left > right or not right_whole):
                left_used, left = left, self.parts(left)[1]
            elif right_whole:
                right_used, right = right, self.parts(right)[0]
            else:
                return True

    def extend(self, last: list[int], data: bytes) -> list[int]:
        """Append to ``last``, the last tokens of the first prefixes of ``data``, those of all longer prefixes."""
        ranks, adjacent = self.ranks, self.adjacent
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = ranks.get(data[start:end])
                if (token is not None and (not start or adjacent(last[start - 1], token))
                        and self.parts(token) is not None):
                    last.append(token)
                    break
        return last

    def replace(self, last: list[int], data: bytes, start: int, stop: int, new: bytes) -> tuple[list[int], bytes]:
        """The last tokens and the bytes after ``data[start:stop]`` became ``new``.

        Work stops once as many prefixes in a row as the longest token has
        bytes end as before: all that follows depends on these alone.
        """
        edited = data[:start] + new + data[stop:]
        out, same, shift = last[:start], 0, len(data) - len(edited)
        while len(out) < len(edited) and same < self.longest:
            self.extend(out, edited[:len(out) + 1])
            old = len(out) - 1 + shift
            same = same + 1 if len(out) > start + len(new) and out[-1] == last[old] else 0
        return out + last[len(out) + shift:], edited

    def ids(self, last: list[int]) -> list[int]:
        """The encoding, read back from the last prefix."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[out[-1]])
        return out[::-1]

    def last_token(self, data: bytes) -> int:
        """The token that ends the encoding of ``data``; looks only at prefixes that a candidate token leaves."""
        token = self.last.get(data)
        if token is None:
            token_of, size = self.ranks.get, len(data)
            for start in range(max(0, size - self.longest), size):
                token = token_of(data[start:])
                if token is not None and self.parts(token) is not None:
                    before = data[:start]
                    if not start or self.adjacent(self.last.get(before) or self.last_token(before), token):
                        break
            self.last[data] = token
        return token

    def encode(self, data: bytes) -> list[int]:
        """The ids of one match of the split pattern; a match that is a token is that token.

        Words share the last tokens of the prefixes that they have in common.
        """
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        if len(data) > SHORT:
            return self.ids(self.extend([], data))
        if len(self.last) > REMEMBERED_PREFIXES:
            self.last.clear()
        out, last, tokens = [], self.last, self.tokens
        while data:
            token = last.get(data) or self.last_token(data)
            out.append(token)
            data = data[:-len(tokens[token])]
        return out[::-1]


@lru_cache(2)
def _prefix_encoder(path: str) -> PrefixEncoder:
    return PrefixEncoder(read_ranks(path))


@lru_cache(2)
def text_encoder(path: str) -> Callable[[str | None], bytes]:
    """Encodes texts to little-endian unsigned 32-bit ids by a rank file; one per Python worker."""
    encoder, split = _prefix_encoder(path), regex.compile(SPLIT_PATTERN)
    matches = Memory(lambda match: array("I", encoder.encode(match.encode())).tobytes(), REMEMBERED_WORDS)
    return lambda text: b"".join(map(matches.__getitem__, split.findall(text or "")))


def encode_and_decode(text: Column, ranks: str) -> Column:
    """``ids``, a text's ids as little-endian unsigned 32-bit integers, and ``bytes``, what they stand for.

    ``ranks`` is the path of a rank file that every executor can read. A null
    text counts as empty. Both come from one function, so that a task holds
    the vocabulary and the remembered words once.
    """
    @F.arrow_udf("ids binary, bytes binary")
    def convert(texts: pa.Array) -> pa.Array:
        encoder, tokens = text_encoder(ranks), _prefix_encoder(ranks).tokens
        ids = [encoder(t.as_py()) for t in texts]
        decoded = [b"".join(map(tokens.__getitem__, memoryview(i).cast("I"))) for i in ids]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["ids", "bytes"])

    # a deterministic function would be run again for every field that is taken
    return convert.asNondeterministic()(text)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    done = docs.select("doc_id", encode_and_decode(F.col("text"), vocabulary_file("byte_bpe_multi_50k.tiktoken")).alias("_done"))
    return done.select(
        "doc_id", (F.octet_length("_done.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("_done.ids", 256).alias("ids_sha256"), F.sha2("_done.bytes", 256).alias("decoded_sha256"))
