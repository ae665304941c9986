"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.runtime import new_output_dir


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node in its neighbourhood."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sided = both if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = sided.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    joined = sided.join(smallest, "a")
    if larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            smallest.select("a", F.col("root").alias("b")))
    return out.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for the nodes of ``links (a, b)``.

    Alternates two star operations until no link changes; every round at least
    halves long chains. Links are regrouped by aggregates and joins, so a node
    with very many links is split like any skewed join key. A node linked only
    to itself, or not at all, does not appear.
    """
    spark = links.sparkSession
    folder = new_output_dir(spark, "components")
    # links are read several times in a round, so they are made only once
    links.where("a != b").write.parquet(f"{folder}/links")
    current, before = spark.read.parquet(f"{folder}/links"), None
    for turn in itertools.count():
        _stars(_stars(current, True), False).write.parquet(f"{folder}/{turn}")
        current = spark.read.parquet(f"{folder}/{turn}")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
