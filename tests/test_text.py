"""Tokens, lemmas, term filters, counts and TF-IDF on small made-up documents."""

import math

import pytest

from fieldwork.functions.markup import strip_markup
from fieldwork.operators import text as T


def _lemmas(spark, words):
    rows = [(1, i, w, w) for i, w in enumerate(words)]
    return spark.createDataFrame(rows, "offset long, pos int, token string, lemma string")


def test_filter_terms_case_sensitive_stop_list(spark):
    lem = _lemmas(spark, ["the", "The", "of", "cat", "x1y", "café", "don't"])
    stop = spark.createDataFrame([("the",)], "word string")
    got = [r.term for r in T.filter_terms(lem, stop).orderBy("pos").collect()]
    assert got == ["the", "cat", "café"]
    got_ci = [r.term for r in T.filter_terms(lem, stop, ignore_case=True).orderBy("pos").collect()]
    assert got_ci == ["cat", "café"]


def test_tf_idf_hand_case(spark):
    docs = spark.createDataFrame([(1, "cat cat dog"), (2, "dog fish")], "offset long, text string")
    toks = T.whitespace_tokens(docs).withColumnRenamed("token", "term")
    w = {(r.offset, r.term): r for r in T.tf_idf(T.term_frequencies(toks), 2).collect()}
    assert w[(1, "cat")].weight == pytest.approx(0.462098, abs=1e-6)
    assert w[(2, "fish")].weight == pytest.approx(0.346574, abs=1e-6)
    assert w[(1, "dog")].weight == 0.0 and w[(2, "dog")].weight == 0.0
    assert w[(1, "cat")].doc_terms == 3 and w[(1, "cat")].df == 1


def test_whitespace_tokens_keep_order_and_unicode_space(spark):
    docs = spark.createDataFrame([(1, "  a b\n\tc. ")], "offset long, text string")
    got = [(r.pos, r.token) for r in T.whitespace_tokens(docs).orderBy("pos").collect()]
    assert got == [(0, "a"), (1, "b"), (2, "c.")]


def test_lemmatize_exact_forms(spark):
    toks = spark.createDataFrame([(1, 0, "Cats"), (1, 1, "cats"), (1, 2, "geese")],
                                 "offset long, pos int, token string")
    lex = spark.createDataFrame([("cats", "cat"), ("geese", "goose")], "form string, lemma string")
    got = [r.lemma for r in T.lemmatize(toks, lex).orderBy("pos").collect()]
    assert got == ["Cats", "cat", "goose"]


def test_strip_markup_and_sentences(spark):
    from pyspark.sql import functions as F

    text = "== Head ==\n'''Bold''' [[Target|label]] and {{tpl|{{inner}}}} x<ref>note</ref>. Next one!"
    df = spark.createDataFrame([(1, text)], "offset long, text string")
    plain = df.select(strip_markup(F.col("text")).alias("t")).first().t
    assert "label" in plain and "Target" not in plain and "{{" not in plain and "note" not in plain
    assert "'''" not in plain and "==" not in plain
    toks = T.sentence_tokens(spark.createDataFrame([(1, plain)], "offset long, text string"))
    rows = toks.orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(len(rows)))
    assert rows[-1].token == "one" and rows[-1].sentence == 1


def test_page_summaries(spark):
    tf = spark.createDataFrame([(1, "b", 2), (1, "a", 2), (1, "c", 1)], "offset long, term string, n long")
    docs = spark.createDataFrame([(1, 10), (2, 20)], "offset long, page_id long")
    tot = {r.offset: r for r in T.page_term_totals(tf, docs).collect()}
    assert tot[1].doc_terms == 5 and tot[1].distinct_terms == 3 and tot[1].top_term == "a"
    assert tot[2].doc_terms == 0 and tot[2].top_term is None
    maps = {r.offset: r.counts for r in T.term_count_map(tf, docs).collect()}
    assert maps[1] == {"a": 2, "b": 2, "c": 1} and maps[2] == {}
    top = T.top_terms(tf.withColumn("weight", tf.n * 1.0), 2).orderBy("rank").collect()
    assert [r.term for r in top] == ["a", "b"]
    assert not math.isnan(top[0].weight)


def test_a_term_on_every_page_is_divided_over_tasks(spark):
    """The join that finds document frequencies is one that Spark splits when a term is much more common than others."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        pages = spark.range(20000).withColumnRenamed("id", "offset")
        tf = pages.selectExpr("offset", "explode(array('common', concat('rare', offset % 500))) AS term", "1L AS n")
        weights = T.tf_idf(tf, 20000)
        rows = weights.collect()
        plan = weights._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    assert "SortMergeJoin(skew=true)" in plan
    assert len(rows) == 40000
    assert all(r.weight == (0 if r.term == "common" else pytest.approx(math.log(500) / 2)) for r in rows)
