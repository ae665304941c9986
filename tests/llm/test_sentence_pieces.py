"""SentencePiece encoding against the library itself."""

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldwork.llm import sentence_pieces
from fieldwork.llm.tokens import vocabulary_file

ODD_TEXTS = [None, "", " ", "\n\n", "one", " a  b ", "▁x▁", "</s><0x0A>", "é ß中", "\x00\r\n", "ab" * 3000,
             "word " * 5000, "\U0001f600 ok", "one"]


@pytest.fixture(scope="module")
def model():
    return vocabulary_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_file=model)


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.text(max_size=40) | st.text(st.sampled_from("aehtns ▁,.\n0'é"), max_size=40), max_size=5))
def test_ids_equal_the_library(model, library, texts):
    mine = sentence_pieces._encoder(model).encode(texts)
    assert [ids.tolist() for ids in mine] == library.encode(texts, add_eos=True)


def test_a_wrong_merge_is_an_error(model):
    encoder = sentence_pieces.PieceEncoder(model)
    del encoder.cost["▁the"]
    with pytest.raises(ValueError, match="differently"):
        encoder.encode(["in the end"])


def test_encoding_and_decoding_of_odd_texts(spark, model, library):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    done = {r.doc_id: r.done for r in rows.select(
        "doc_id", sentence_pieces.encode_and_decode(F.col("text"), model).alias("done")).collect()}
    for i, text in enumerate(ODD_TEXTS):
        want = library.encode(text or "", add_eos=True)
        assert done[i].ids == want and done[i].text == library.decode(want)
    assert rows.limit(0).select(sentence_pieces.encode_and_decode(F.col("text"), model)).count() == 0
