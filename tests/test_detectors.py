"""The intrusion detector and feature importance, on made-up rows and against NumPy."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwork.operators import classify as C
from fieldwork.plans import connection


def test_threshold_is_the_smallest_that_few_normal_rows_exceed(spark, scratch):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(450, connection.WIDTH)) * np.arange(connection.WIDTH)
    normal = spark.createDataFrame([(v.tolist(),) for v in x], "features array<double>")
    connection.save_detector(normal, scratch, k=5)
    centers = np.array([r.center for r in spark.read.parquet(f"{scratch}/centroids").collect()])
    dev = x.std(axis=0)
    z = (x - x.mean(axis=0)) / np.where(dev > 0, dev, 1)
    distance = np.sort(np.linalg.norm(z[:, None] - centers[None], axis=2).min(axis=1))
    # 4 of 450 are at most 1 %
    assert spark.read.parquet(f"{scratch}/threshold").first().distance == pytest.approx(distance[-5])
    far = normal.withColumn("features", F.transform("features", lambda v: v + 1000.0))
    assert connection.raise_alarms(normal, scratch).where("alarm").count() == 4
    assert connection.raise_alarms(far, scratch).where("alarm").count() == 450
    with pytest.raises(ValueError):
        connection.save_detector(normal.limit(0), scratch)


def test_few_equal_normal_rows_raise_no_alarm(spark, scratch):
    rows = spark.createDataFrame([([1.0] * connection.WIDTH,)] * 3, "features array<double>")
    connection.save_detector(rows, scratch)
    assert connection.raise_alarms(rows, scratch).where("alarm").count() == 0


def test_intrusion_report_covers_all_unseen_rows(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    report = {r.label: r for r in connection.connection_intrusion_job(spark, folder, scratch).collect()}
    rows = connection.parse_connection_lines(spark, folder).count()
    assert 0.17 * rows < sum(r.connections for r in report.values()) < 0.23 * rows
    assert all(r.label == r.label.lower() and r.alarm_rate == r.alarms / r.connections for r in report.values())
    assert report["normal."].alarm_rate < 0.05 and spark.read.parquet(f"{scratch}/quarantine").count() > 0


def test_importance_lies_in_the_features_that_decide(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 10, (900, 4)).astype(float)
    x[:, 3] = 7
    rows = [(i, v.tolist(), float(v[1] > 4)) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows, "line_id long, features array<double>, label double")
    model = C.train_tree(C.as_examples(table, 4, classes=2))
    found = {r.feature: r for r in C.permutation_importance(model, table, 4).collect()}
    assert sorted(found) == [0, 1, 2, 3] and all(r.accuracy == 1 for r in found.values())
    assert found[0].importance == found[2].importance == found[3].importance == 0
    # about half of the rows get a value from the other side
    assert 0.4 < found[1].importance < 0.6
    assert C.permutation_importance(model, table.limit(0), 4).count() == 0
