"""Held-out and recovery checks for the fitted models that have no SQL statement."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwork.operators import classify as C
from fieldwork.operators import mixture as M
from fieldwork.operators.sampling import random_split
from fieldwork.plans import cover


def test_forest_generalises_planted_rule(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(1500):
        cat = int(rng.integers(0, 4))
        x = float(rng.normal(0, 1))
        label = float((cat % 2) * 2 + (1 if x > 0 else 0))
        rows.append((i, label, [x, float(rng.normal()), float(cat)]))
    df = spark.createDataFrame(rows, "line_id long, label double, features array<double>")
    ex = random_split(C.as_examples(df, 3, classes=4, categorical={2: 4}), 5,
                      (("train", 0.8), ("validation", 0.2)))
    model = C.train_forest(ex.where(F.col("split") == "train"), trees=10, max_depth=6,
                           max_bins=32, seed=3)
    held = C.predict(model, ex.where(F.col("split") == "validation"))
    assert C.accuracy(held).first().accuracy > 0.95
    assert model.getNumTrees == 10


def test_full_covariance_mixture_with_collinear_fields(spark):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(600):
        tight = i % 2 == 0
        x = rng.normal(118, 1) if tight else rng.normal(12, 4)
        y = rng.normal(50, 2) if tight else rng.normal(17, 3)
        flag = 0.0 if tight else 5.0
        rows.append((i, [float(x), float(y), flag, flag, flag / 5]))
    df = spark.createDataFrame(rows, "line_id long, v array<double>")
    model = M.fit_gmm(df, seed=1)
    table = M.model_table(model).collect()
    assert sum(r.weight for r in table) == pytest.approx(1.0)
    means = sorted(r.mean[0] for r in table)
    assert means[0] == pytest.approx(12, abs=1.5) and means[1] == pytest.approx(118, abs=1.0)
    for r in table:
        cov = np.array(r.cov)
        assert np.allclose(cov, cov.T)
    groups = M.assign_multivariate(model, df).select("line_id", "component").collect()
    by_parity = {}
    for g in groups:
        by_parity.setdefault(g.line_id % 2, set()).add(g.component)
    assert all(len(s) == 1 for s in by_parity.values()) and by_parity[0] != by_parity[1]


def test_saved_forest_scores_unlabelled_lines(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    examples = cover.split_examples(spark, data_dir, collapsed=True)
    forest = C.train_forest(examples, trees=3, max_depth=5, max_bins=60)
    forest.write().save(f"{scratch}/forest")
    before = {r.line_id: r.prediction for r in C.predict(forest, examples).collect()}
    lines = spark.read.parquet(f"{data_dir}/cover_lines.parquet").select(
        "line_id", F.regexp_replace("line", ",[^,]*$", "").alias("line"))
    odd = spark.createDataFrame(
        [(-1, ",".join(["0"] * 54)), (-2, "1,2"), (-3, None), (-4, "")], "line_id long, line string")
    after = {r.line_id: r.prediction for r in cover.score_lines(
        lines.union(odd), f"{scratch}/forest", f"{scratch}/out").collect()}
    assert before and before.items() <= after.items() and min(after) >= 0
    rejected = {r.line_id for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()}
    assert {-1, -2, -3, -4} <= rejected and not rejected & after.keys()
    assert len(rejected | after.keys()) == lines.union(odd).select("line_id").distinct().count()

    narrow = spark.createDataFrame([(i, float(i % 2), [float(i)]) for i in range(20)],
                                   "line_id long, label double, features array<double>")
    C.train_forest(C.as_examples(narrow, 1), trees=1, max_depth=1).write().save(f"{scratch}/narrow")
    with pytest.raises(ValueError, match="1 features"):
        cover.score_lines(lines, f"{scratch}/narrow", f"{scratch}/none")


def test_final_tree_is_judged_on_rows_that_no_fit_has_used(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(cover, "CATEGORICAL_GRID", C.grid(["gini"], [1, 6], [40]))
    row = cover.cover_final_model_job(spark, f"{data_root}/sf0.001", scratch + "/job").first()
    parts = cover.split_examples(spark, f"{data_root}/sf0.001", collapsed=True).groupBy("split").count()
    rows = {r["split"]: r["count"] for r in parts.collect()}
    assert (row.fit_rows, row.test_rows) == (rows["train"] + rows["validation"], rows["test"])
    assert row.max_depth == 6 and row.test_accuracy > 0.5
    cells = spark.read.parquet(f"{scratch}/job/test_confusion").collect()
    assert sum(c.n for c in cells) == row.test_rows
    assert sum(c.n for c in cells if c.label == c.prediction) == round(row.test_accuracy * row.test_rows)
