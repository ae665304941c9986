"""Row numbers over ranges, within groups and over whole tables."""

import random

import pytest
from pyspark.sql import functions as F

from fieldwork.operators.ordering import number_rows


@pytest.mark.parametrize("grouped", [True, False])
def test_places_follow_the_order(spark, grouped):
    rng = random.Random(3)
    rows = [(rng.choice(["hot", "hot", "hot", "a", None]), rng.choice([None, *range(50)]), "old") for _ in range(500)]
    table = spark.createDataFrame(rows, "kind string, x int, place string").repartition(6)
    out = number_rows(table, [F.col("x")], F.col("kind") if grouped else None).collect()
    groups = {}
    for r in out:
        groups.setdefault(r.kind if grouped else 0, []).append((r.place, r.x, r.group_size))
    assert sum(map(len, groups.values())) == len(rows)
    for placed in groups.values():
        placed.sort(key=lambda p: p[0])
        assert [p[0] for p in placed] == list(range(len(placed)))
        assert {p[2] for p in placed} == {len(placed)}
        xs = [-1 if p[1] is None else p[1] for p in placed]
        assert xs == sorted(xs)
    assert number_rows(table.limit(0), [F.col("x")]).count() == 0
