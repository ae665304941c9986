"""Seeded splits and samples; text and mixture sinks."""

import os

import pytest
from pyspark.sql import functions as F

from fieldwork.operators import mixture as M
from fieldwork.operators.sampling import bernoulli_sample, random_split
from fieldwork.sources.sinks import load_mixture, save_mixture, write_text_lines


def test_split_is_exhaustive_disjoint_and_partition_independent(spark):
    ids = spark.range(20000).withColumnRenamed("id", "line_id")
    a = random_split(ids, 42).collect()
    b = random_split(ids.repartition(13), 42).collect()
    assert len(a) == 20000
    assert dict((r.line_id, r.split) for r in a) == dict((r.line_id, r.split) for r in b)
    shares = {k: v / 20000 for k, v in
              random_split(ids, 42).groupBy("split").count().rdd.collectAsMap().items()}
    for name, w in (("train", 0.8), ("validation", 0.1), ("test", 0.1)):
        assert abs(shares[name] - w) <= 4 * (w * (1 - w) / 20000) ** 0.5
    c = dict((r.line_id, r.split) for r in random_split(ids, 7).collect())
    assert c != dict((r.line_id, r.split) for r in a)


def test_copies_land_together(spark):
    rows = spark.createDataFrame([(5, "x"), (5, "x"), (6, "x")], "line_id long, line string")
    got = random_split(rows, 1).collect()
    assert len({r.split for r in got if r.line_id == 5}) == 1


def test_bernoulli_rate_and_stability(spark):
    ids = spark.range(40000).withColumnRenamed("id", "line_id")
    n = bernoulli_sample(ids, 0.05, 3).count()
    assert abs(n - 2000) <= 4 * (0.05 * 0.95 * 40000) ** 0.5
    assert n == bernoulli_sample(ids.repartition(5), 0.05, 3).count()


def test_text_sink_refuses_existing_folder(spark, scratch):
    df = spark.createDataFrame([("(a,0)",), ("(b,1)",)], "t string")
    path = os.path.join(scratch, "out")
    write_text_lines(df, "t", path)
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["(a,0)", "(b,1)"]
    with pytest.raises(Exception):
        write_text_lines(df, "t", path)


def test_mixture_round_trip(spark, scratch):
    table = M.Mixture1D([0.4, 0.6], [121.0, 10.0], [1.0, 8.0 / 3.0]).table(spark)
    save_mixture(table, os.path.join(scratch, "m"))
    back = load_mixture(spark, os.path.join(scratch, "m")).orderBy("component").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in table.orderBy("component").collect()]
    assert M.Mixture1D.from_table(load_mixture(spark, os.path.join(scratch, "m"))).means == [121.0, 10.0]
    assert table.agg(F.sum("weight")).first()[0] == pytest.approx(1.0)
