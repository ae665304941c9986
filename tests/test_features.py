"""Feature preparation: labelled points, one-hot collapsing, moments and z-scores."""

import math

import pytest
from pyspark.sql import functions as F

from fieldwork.operators import features as FT
from fieldwork.runtime import cut_lineage


def test_labeled_points(spark):
    df = spark.createDataFrame([(1, [7.0, 8.0, 3.0])], "line_id long, values array<double>")
    r = FT.labeled_points(df).first()
    assert r.features == [7.0, 8.0] and r.label == 2.0


def test_first_hot(spark):
    df = spark.createDataFrame(
        [([0.0, 0.0, 1.0, 0.0],), ([0.0, 1.0, 1.0, 0.0],), ([0.0, 0.0, 0.0, 0.0],)], "v array<double>")
    got = [r[0] for r in df.select(FT.first_hot(F.col("v"), 0, 4)).collect()]
    assert got == [2.0, 1.0, -1.0]


def test_collapse_one_hot_width(spark):
    v = [float(i) for i in range(10)] + [0, 1, 0, 0] + [0] * 5 + [1] + [0] * 34 + [3]
    df = spark.createDataFrame([(1, [float(x) for x in v])], "line_id long, values array<double>")
    r = FT.collapse_one_hot(df).first()
    assert len(r.features) == 12 and r.features[10] == 1.0 and r.features[11] == 5.0
    assert r.label == 2.0


def test_split_by_flag_truncates(spark):
    df = spark.createDataFrame([(i, 1.0, float(f)) for i, f in enumerate([0, 0.9, -0.9, 1, 5])],
                               "line_id long, x double, flag double")
    groups = [r.group for r in FT.split_by_flag(df).orderBy("line_id").collect()]
    assert groups == [0, 0, 0, 1, 1]


def test_moments_and_zscores(spark):
    df = spark.createDataFrame([(1, [1.0, 5.0]), (2, [2.0, 5.0]), (3, [3.0, 5.0])],
                               "line_id long, features array<double>")
    m = {r.position: r for r in FT.feature_moments(df, 2).collect()}
    assert m[0].n == 3 and m[0].total == 6.0 and m[0].sum_sq == 14.0
    assert m[0].mean == pytest.approx(2.0) and m[0].dev == pytest.approx(0.816497, abs=1e-6)
    assert m[1].dev == 0.0
    z, _ = FT.standardize(df, 2)
    got = {r.line_id: r.z for r in z.collect()}
    assert got[1][0] == pytest.approx(-1.224745, abs=1e-6)
    assert got[2][0] == pytest.approx(0.0, abs=1e-12)
    assert got[3][0] == pytest.approx(1.224745, abs=1e-6)
    assert all(got[i][1] == 0.0 for i in got)


def test_standardized_columns_have_unit_deviation(spark):
    rows = [(i, [float(i % 7), float(i * i % 11), 3.0]) for i in range(200)]
    df = spark.createDataFrame(rows, "line_id long, features array<double>")
    z, _ = FT.standardize(df, 3)
    again = {r.position: r for r in FT.feature_moments(z, 3, "z").collect()}
    for p in (0, 1):
        assert abs(again[p].mean) < 1e-9 and again[p].dev == pytest.approx(1.0)
    assert again[2].dev == 0.0 and abs(again[2].mean) < 1e-12
    assert not math.isnan(again[2].mean)


def test_width_mismatch_raises(spark):
    df = spark.createDataFrame([(1, [1.0])], "line_id long, features array<double>")
    with pytest.raises(Exception):
        FT.standardize_with(df, [0.0, 0.0], [1.0, 1.0]).collect()


def test_tables_with_many_rows_are_divided_by_rows(spark):
    assert cut_lineage(spark.range(1000), rows_per_task=50).rdd.getNumPartitions() == 20
