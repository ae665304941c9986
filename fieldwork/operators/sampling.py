"""Seeded, partition-independent splits and Bernoulli samples keyed on a row id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.numeric import uniform_draw

TRAIN_VALIDATION_TEST = (("train", 0.8), ("validation", 0.1), ("test", 0.1))


def split_label(draw: Column, parts: Sequence[tuple[str, float]]) -> Column:
    """Name of the part whose cumulative weight interval holds ``draw``."""
    total = float(sum(w for _, w in parts))
    expr = None
    acc = 0.0
    for name, w in parts[:-1]:
        acc += w / total
        expr = F.when(draw < acc, name) if expr is None else expr.when(draw < acc, name)
    last = parts[-1][0]
    return F.lit(last) if expr is None else expr.otherwise(last)


def random_split(df: DataFrame, seed: int = 42,
                 parts: Sequence[tuple[str, float]] = TRAIN_VALIDATION_TEST,
                 key: str = "line_id", out: str = "split") -> DataFrame:
    """Label every row with one part, drawn from ``(seed, key)`` only.

    Disjoint and exhaustive; stable under repartitioning and reruns; exact
    copies of a row (same key) land in the same part. No shuffle.
    """
    return df.withColumn(out, split_label(uniform_draw(seed, F.col(key), "split"), parts))


def bernoulli_sample(df: DataFrame, fraction: float = 0.05, seed: int = 42,
                     key: str = "line_id") -> DataFrame:
    """Keep each key independently with probability ``fraction`` (no replacement)."""
    return df.where(uniform_draw(seed, F.col(key), "sample") < F.lit(float(fraction)))
