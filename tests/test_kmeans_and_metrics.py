"""Nearest centroids, distances, k-means recovery and classification metrics."""

import pytest
from pyspark.sql import functions as F

from fieldwork.functions.numeric import euclidean_distance
from fieldwork.operators import classify as C


def test_unequal_lengths_raise(spark):
    df = spark.createDataFrame([([1.0, 2.0], [1.0])], "a array<double>, b array<double>")
    with pytest.raises(Exception):
        df.select(euclidean_distance(F.col("a"), F.col("b"))).collect()


def test_metrics_hand_case(spark):
    scored = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (2.0, 1.0)],
                                   "label double, prediction double")
    acc = C.accuracy(scored).first()
    assert acc.rows == 4 and acc.correct == 2 and acc.accuracy == 0.5
    pr = {r["class"]: r for r in C.class_precision_recall(scored, classes=3).collect()}
    assert [pr[c].precision for c in range(3)] == pytest.approx([1.0, 1 / 3, 0.0])
    assert [pr[c].recall for c in range(3)] == pytest.approx([0.5, 1.0, 0.0])
    cm = C.confusion_matrix(scored, classes=3).collect()
    assert len(cm) == 9 and sum(r.n for r in cm) == 4


def test_tree_learns_planted_rule(spark):
    rows = [(i, float(i % 3), [float(i % 3) * 10 + (i % 7) * 0.1, float(i % 5)]) for i in range(300)]
    df = spark.createDataFrame(rows, "line_id long, label double, features array<double>")
    ex = C.as_examples(df, 2, classes=3)
    model = C.train_tree(ex, "gini", 3, 32, 1)
    acc = C.accuracy(C.predict(model, ex)).first().accuracy
    assert acc == 1.0 and model.numClasses == 3


def test_categorical_metadata_is_used(spark):
    rows = [(i, float(i % 4 in (1, 3)), [float(i % 4), float(i % 2)]) for i in range(200)]
    df = spark.createDataFrame(rows, "line_id long, label double, features array<double>")
    ex = C.as_examples(df, 2, classes=2, categorical={0: 4})
    model = C.train_tree(ex, "gini", 2, 8, 1)
    assert C.accuracy(C.predict(model, ex)).first().accuracy == 1.0
    assert "categories" in model.toDebugString or "in {" in model.toDebugString


def test_scoring_wrong_width_raises(spark):
    df = spark.createDataFrame([(1, 0.0, [1.0, 2.0, 3.0])], "line_id long, label double, features array<double>")
    with pytest.raises(Exception):
        C.as_examples(df, 2).collect()


def test_rank_results(spark):
    res = spark.createDataFrame(
        [("gini", 10, 40, 0.9, 0.8), ("entropy", 10, 40, 0.95, 0.8), ("gini", 20, 40, 1.0, 0.7)],
        "impurity string, max_depth int, max_bins int, train_accuracy double, validation_accuracy double")
    r = C.rank_results(res).orderBy("rank").collect()
    assert [(x.impurity, x.max_depth) for x in r] == [("entropy", 10), ("gini", 10), ("gini", 20)]
    assert [x.winner for x in r] == [True, False, False]
