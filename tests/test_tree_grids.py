"""Grids scored from the deepest trees, against a separate fit for every point."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwork.operators import classify as C
from fieldwork.plans import cover


def test_tops_of_deep_trees_score_like_separate_fits(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(1500):
        x = [float(v) for v in rng.integers(0, 40, 3)]
        noisy = int(rng.random() < 0.25)
        label = (int(x[0] > 20) + 2 * int(x[1] + x[2] > 45) + noisy) % 4
        rows.append((i, x, float(label), "train" if i % 4 else "validation"))
    table = spark.createDataFrame(rows, "line_id long, features array<double>, label double, split string")
    examples = C.as_examples(table, 3, classes=4, categorical={2: 40}).cache()
    points = C.grid(["gini", "entropy"], [0, 1, 3, 12], [40, 60])
    got = {(r.impurity, r.max_depth, r.max_bins, r.set): (r.rows, r.accuracy)
           for r in C.grid_scores(examples, ["train", "validation"], points).collect()}
    assert len(got) == 2 * len(points)
    for impurity, depth, bins in points:
        model = C.train_tree(examples.where("split = 'train'"), impurity, depth, bins)
        for name in ("train", "validation"):
            want = C.accuracy(C.predict(model, examples.where(F.col("split") == name))).first()
            assert got[impurity, depth, bins, name] == (want.rows, pytest.approx(want.accuracy))


def test_lines_without_a_category_are_quarantined_with_their_text(spark, data_root, scratch):
    examples = cover.split_examples(spark, os.path.join(data_root, "odd"), collapsed=True, out_dir=scratch)
    bad = spark.read.parquet(f"{scratch}/quarantine")
    lines = spark.read.parquet(os.path.join(data_root, "odd", "cover_lines.parquet")).select("line_id", "line").distinct()
    assert examples.count() + bad.count() == lines.count()
    assert bad.join(lines, ["line_id", "line"]).count() == bad.count()
    hot = [r.line.split(",") for r in bad.where("reason = 'one-hot block has no 1'").collect()]
    assert all("1" not in map(str.strip, f[10:14]) or "1" not in map(str.strip, f[14:54]) for f in hot)


def test_final_tree_is_judged_on_test_rows(spark, data_root, scratch):
    result = cover.cover_final_model_job(spark, os.path.join(data_root, "sf0.001"), scratch).first()
    confusion = spark.read.parquet(f"{scratch}/test_confusion")
    total, right = confusion.agg(F.sum("n"), F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")))).first()
    assert (result.test_rows, result.test_accuracy) == (total, pytest.approx(right / total))
    assert spark.read.parquet(f"{scratch}/test_precision_recall").count() == 7
