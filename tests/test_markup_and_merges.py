"""Markup removal on made-up pages, far outliers in mixtures, and repeated merges of the page table."""

import os
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldwork.operators import mixture as M
from fieldwork.functions.markup import plain_text, plain_texts, strip_markup
from fieldwork.operators.text import extract_page_text
from fieldwork.plans import wiki


@pytest.mark.parametrize("markup, plain", [
    ('one <ref name="a/b" /> two <ref>note</ref> three', "one two three"),
    ("one {{a|{{b|{{c|{{d}}}}}}}} two", "one two"),
    ("one [[File:x.jpg|thumb|a [[link|label]] here]] two", "one two"),
    ("see [[page|the label]], [[page]]", "see the label, page"),
    ("'''bold''' 1 < 2 and 3 > 2", "bold 1 < 2 and 3 > 2"),
    ("open {{never closed", "open {{never closed"),
    ("open [[never|closed [[page|label]] {{x}}", "open [[never|closed label"),
    ("[[a|[[b|c]] d]] }} ]] {| x |} [https://a.b web] == h ==", "c d }} ]] web == h =="),
    ("== head ==\ntext", "head text"),
])
def test_markup(spark, markup, plain):
    out = spark.createDataFrame([(markup,)], "t string").select(strip_markup(F.col("t"))).first()[0]
    assert " ".join(out.split()) == plain


@pytest.mark.parametrize("part", ["see [[page|label]] {{a|{{b}}}} [[File:x|[[y]]]] ", "[[a|", "{{", "[http://a ", "<!-- ", "<ref ",
                                  "{|", "=", "]]", "[[x]]"])
def test_long_pages_take_time_in_proportion(part):
    """A million characters take well under a second; with the square of the length it would be minutes."""
    begin = time.perf_counter()
    plain_text(part * (1_000_000 // len(part)))
    assert time.perf_counter() - begin < 10


def test_redirects_stay_and_empty_pages_go(spark):
    pages = spark.createDataFrame([(1, 1, "a", "#REDIRECT [[b]]"), (2, 2, "b", "{{only|markup}}")],
                                  "offset long, page_id long, title string, text string")
    assert [r.offset for r in extract_page_text(pages).collect()] == [1]


def test_far_outliers_go_to_the_likelier_component(spark):
    rng = np.random.default_rng(0)
    near, far = rng.normal(0, 1, (300, 2)), rng.normal(20, 4, (100, 2))
    rows = [(x.tolist(),) for x in np.vstack([near, far])] + [([200.0, 200.0],), ([-100.0, -100.0],)]
    df = spark.createDataFrame(rows, "v array<double>")
    model = M.fit_gmm(df.limit(400))
    parts = [(w, r["mean"].toArray(), r["cov"].toArray()) for w, r in zip(model.weights, model.gaussiansDF.collect())]
    for r in M.assign_multivariate(model, df).collect():
        scores = [np.log(w) - np.linalg.slogdet(c)[1] / 2 - (np.array(r.v) - m) @ np.linalg.inv(c) @ (np.array(r.v) - m) / 2
                  for w, m, c in parts]
        assert r.component == int(np.argmax(scores))


def test_merging_pages_again_changes_nothing(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    first = sorted(map(str, wiki.wiki_latest_revisions(spark, d, scratch).collect()))
    assert sorted(map(str, wiki.wiki_latest_revisions(spark, d, scratch).collect())) == first


def test_a_batch_of_pages_is_never_whole_in_python_strings():
    # made-up pages of 10,000 characters
    pages = pa.array([None, *(f"{i} '''word''' " + "é text" * 1700 for i in range(1500))])
    tracemalloc.start()
    texts = plain_texts(pages)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8e6
    assert len(texts) == 1501 and texts[0].as_py() is None and texts[9].as_py().startswith("8 word é text")
