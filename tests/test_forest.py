"""Trees that are finished within tasks, against those of ``pyspark.ml``."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from fieldwork.operators import classify as C
from fieldwork.operators import forest


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(1200):
        x = [float(rng.normal()), float(rng.integers(0, 50)), float(rng.integers(0, 4)), float(rng.integers(0, 20))]
        label = (int(x[0] > 0) + int(x[1] > 20) + int(x[2]) + int(x[3] > 9) + int(rng.random() < 0.2)) % 5
        rows.append((i, x, float(label)))
    table = spark.createDataFrame(rows, "line_id long, features array<double>, label double")
    return C.as_examples(table, 4, classes=5, categorical={2: 4, 3: 20}).cache()


@pytest.mark.parametrize("rows_per_subtree", [250_000, 400])
def test_deep_tree_equals_that_of_the_estimator(examples, monkeypatch, rows_per_subtree):
    monkeypatch.setattr(forest, "ROWS_PER_SUBTREE", rows_per_subtree)
    deep = C.train_tree(examples, "gini", 14, 32)
    assert isinstance(deep, forest.TreeModel)
    known = DecisionTreeClassifier(featuresCol=C.VECTOR, labelCol="label", maxDepth=14, maxBins=32).fit(examples)
    want = {r.line_id: r.prediction for r in C.predict(known, examples).collect()}
    assert {r.line_id: r.prediction for r in C.predict(deep, examples).collect()} == want


def test_saved_forest_predicts_the_same(spark, examples, scratch):
    model = C.train_forest(examples, trees=5, max_depth=20, max_bins=32)
    model.write().save(f"{scratch}/forest")
    again = forest.TreeModel(spark, f"{scratch}/forest")
    before = sorted(C.predict(model, examples).collect())
    assert before == sorted(C.predict(again, examples.repartition(3)).collect())
    assert again.totalNumNodes == model.totalNumNodes > 5
    assert C.accuracy(C.predict(again, examples)).first().accuracy > 0.8


def test_small_batches_follow_a_tree_together(monkeypatch):
    monkeypatch.setattr(forest, "ROWS_PER_BLOCK", 100)
    batches = [pa.record_batch({"x": pa.array(range(i, i + n), pa.int64())}) for i, n in ((0, 30), (30, 0), (30, 60), (90, 40), (130, 5), (135, 0))]
    joined = list(forest._joined(iter(batches)))
    assert [len(b) for b in joined] == [130, 5]
    assert [x for b in joined for x in b["x"].to_pylist()] == list(range(135))
    assert not list(forest._joined(iter([pa.record_batch({"x": pa.array([], pa.int64())})])))
