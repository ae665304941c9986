"""Exact tokenization, with a bounded memory of words already seen where that is faster.

A tokenizer that splits text at white space before merging gives a word the
same ids wherever it stands, so repeated words need not be encoded again.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

# white space with the word after it; a split pattern never joins a word to white space behind it
UNIT = re.compile(r"[ \t\n]*[^ \t\n]+|[ \t\n]+")
# other white space, in Unicode or only in Python: a text with any is encoded whole
OTHER_SPACE = re.compile("[\x0b-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
# how byte-level vocabularies split a text before merging
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# words remembered per Python worker, about 200 bytes each
REMEMBERED_WORDS = 400_000
# longer ones are not remembered, so that the memory stays bounded
LONGEST_REMEMBERED = 200


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Memory(dict):
    """Remembers results of a function of one string; forgets all of them when it holds ``limit``."""

    def __init__(self, function: Callable, limit: int):
        self.function, self.limit = function, limit

    def __missing__(self, value):
        if len(value) > LONGEST_REMEMBERED:
            return self.function(value)
        if len(self) >= self.limit:
            self.clear()
        result = self[value] = self.function(value)
        return result


class RememberingEncoder:
    """Encode texts word by word to little-endian unsigned 32-bit ids.

    ``encode`` turns any string into a list of ids. Texts that contain one of
    ``whole`` (special strings, which may cut a word) are passed to it whole.
    """

    def __init__(self, encode: Callable[[str], list[int]], encode_whole: Callable[[str], list[int]],
                 whole: tuple[str, ...] = ()):
        self._words = Memory(lambda word: array("I", encode(word)).tobytes(), REMEMBERED_WORDS)
        self._whole_text = encode_whole
        self._whole = whole

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(s in text for s in self._whole) or OTHER_SPACE.search(text):
            return array("I", self._whole_text(text)).tobytes()
        return b"".join(map(self._words.__getitem__, UNIT.findall(text)))


def _byte_level_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary by bytes: printable Latin-1 characters stand for themselves, the others for U+0100 onwards."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    return {bytes(map(byte_of.__getitem__, token)): rank for token, rank in vocabulary.items()}


@lru_cache(2)
def byte_level_encoder(path: str) -> Callable[[str | None], bytes]:
    """``library_encoder`` for a byte-level ``tokenizers`` file, several times as fast on texts of many rare words.

    ``tiktoken`` merges by rank, which gives the same ids as long as merges are
    numbered in their order. Texts with a special string go to ``tokenizers``.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    splitter = stored["pre_tokenizer"] or {}
    if stored["normalizer"] or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"]:
        raise ValueError(f"not a plain byte-level vocabulary: {path}")
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    vocabulary = {token: i for token, i in stored["model"]["vocab"].items() if token not in special}
    encode = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=_byte_level_ranks(vocabulary),
                               special_tokens={}).encode_ordinary
    whole = library_encoder(path)

    def ids(text: str | None) -> bytes:
        if not text:
            return b""
        return whole(text) if any(s in text for s in special) else array("I", encode(text)).tobytes()

    return ids


@lru_cache(2)
def library_encoder(path: str) -> RememberingEncoder:
    """The encoder of a ``tokenizers`` JSON file, once per Python worker.

    Special strings inside a text become their special ids, the library's
    default; nothing is added, cut or padded.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize = tokenizer.model.tokenize

    def encode(word: str) -> list[int]:
        if tokenizer.normalizer is not None:
            word = tokenizer.normalizer.normalize_str(word)
        return [t.id for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str(word) for t in tokenize(p)]

    special = tuple(t.content for t in tokenizer.get_added_tokens_decoder().values())
    return RememberingEncoder(encode, lambda text: tokenizer.encode(text, add_special_tokens=False).ids, special)
