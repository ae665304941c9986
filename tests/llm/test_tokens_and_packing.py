"""Tokenization, packing and token counts against the libraries themselves."""

import base64
import os
from functools import lru_cache

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldwork.llm import byte_pairs, packing, token_counts
from fieldwork.llm.tokens import byte_level_encoder, library_encoder, vocabulary_file

ODD_TEXTS = [None, "", " ", "\n\n", "one", "don't  stop\tnow \n", "a  b c", "x<|endoftext|>y", "İstanbul é",
             "ab" * 3000, "word " * 5000, "\x1c\x85 z", "\U0001f600 ok"]
FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "kept") for i, t in enumerate([*ODD_TEXTS, "one"])] + [(None, "no key", "x"), (3, "\n\n", "again")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


@pytest.mark.parametrize("name, encoder", [("byte_bpe_50k.json", library_encoder), ("word_bpe_49k.json", library_encoder),
                                           ("byte_bpe_50k.json", byte_level_encoder)])
def test_encoders_give_the_library_ids(name, encoder):
    path = vocabulary_file(name)
    library = Tokenizer.from_file(path)
    for text in ODD_TEXTS:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder(path)(text), "<u4").tolist() == want, repr(text)


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=60))
def test_byte_level_ids_equal_the_library(text):
    path = vocabulary_file("byte_bpe_50k.json")
    want = byte_level_library().encode(text, add_special_tokens=False).ids
    assert np.frombuffer(byte_level_encoder(path)(text), "<u4").tolist() == want


@lru_cache
def byte_level_library():
    return Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoders():
    path = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return library, byte_pairs.text_encoder(path), byte_pairs.PrefixEncoder(ranks)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from("abeinst'ß é\n\t 0.! 中"), max_size=40))
def test_prefix_encoding_equals_the_library(encoders, text):
    library, encode, _ = encoders
    assert np.frombuffer(encode(text), "<u4").tolist() == library.encode_ordinary(text)


@settings(max_examples=200, deadline=None)
@given(data=st.binary(max_size=60), new=st.binary(max_size=8), cut=st.tuples(st.integers(0, 60), st.integers(0, 60)))
def test_edits_and_appends_equal_encoding_anew(encoders, data, new, cut):
    encoder = encoders[2]
    start, stop = sorted(min(c, len(data)) for c in cut)
    last, edited = encoder.replace(encoder.extend([], data), data, start, stop, new)
    assert last == encoder.extend([], edited)
    assert encoder.extend(encoder.extend([], data), data + new) == encoder.extend([], data + new)


def test_encoding_round_trip(spark, texts):
    ranks = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    out = texts.withColumn("done", byte_pairs.encode_and_decode(F.col("text"), ranks)).collect()
    assert all(bytes(r.done.bytes).decode() == (r.text or "") for r in out)
    assert all(bool(r.done.ids) == bool(r.text) for r in out)


def test_every_id_is_packed_once(spark, texts):
    path = vocabulary_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack_documents(texts.where("doc_id is not null").dropDuplicates(["doc_id"]), path, size=64,
                                  open_sequences=3).collect()
    for i, text in enumerate([*ODD_TEXTS, "one"]):
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == i)
        ids = np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert [s for s, _ in pieces] == [0, *np.cumsum([len(p) // 4 for _, p in pieces])[:-1]]
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64


def test_packing_takes_null_and_repeated_keys_and_empty_tables(texts):
    path = vocabulary_file("byte_bpe_50k.json")
    assert packing.pack_documents(texts, path).agg(F.sum(F.when(F.col("start") == 0, 1))).first()[0] == texts.count()
    assert packing.pack_documents(texts.limit(0), path).count() == 0


def test_packing_leaves_little_padding():
    lengths = np.random.default_rng(0).integers(1, 400, 5000)
    packer = packing.Packer(1024, 64)
    full = [s for n in lengths for s in packer.add(0, bytes(4 * int(n)))] + list(packer.finish())
    assert sum(lengths) / (1024 * len(full)) > 0.98


def test_token_counts_are_cached(spark, texts, scratch):
    path, cache = vocabulary_file("word_bpe_49k.json"), f"{scratch}/cache"
    library = Tokenizer.from_file(path)
    trim = token_counts.trim_white_space
    first = token_counts.count_tokens(texts, path, cache, normalise=trim).collect()
    assert len(first) == texts.count()
    assert all(r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids) for r in first)
    stored = spark.read.parquet(cache).count()
    more = texts.union(spark.createDataFrame([(99, "new text", "x")], texts.schema))
    assert token_counts.count_tokens(more, path, cache, normalise=trim).count() == texts.count() + 1
    assert spark.read.parquet(cache).count() == stored + 1  # only the new content was encoded
    assert token_counts.count_tokens(texts.limit(0), path, cache).count() == 0
