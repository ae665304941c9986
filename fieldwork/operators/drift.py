"""Find the periods in which a series of readings drifts away from its usual level.

Two cumulative sums per series add up how far readings lie above, or below,
their mean; see :func:`drifts`. A series is cut into blocks of consecutive
readings. Each block is summed on its own, one small row per block carries the
sums on to the next, and so a series of any length is spread over many tasks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.operators.ordering import number_rows
from fieldwork.runtime import new_output_dir

# readings of a series that one task sums
BLOCK = 1_000_000
DIRECTIONS = {"up": 1, "down": -1}
CARRIED = "series string, block long, direction string, carried double, since long"


def _carry(blocks: pd.DataFrame) -> pd.DataFrame:
    """The sum with which each block of a series begins, and the place where it was last 0."""
    carried, since, out = 0.0, -1, []
    for row in blocks.sort_values("block").itertuples():
        out.append((row.series, row.block, row.direction, carried, since))
        if carried + row.lowest <= 0:
            since = row.lowest_place
        carried = max(carried + row.total, row.total - row.lowest)
    return pd.DataFrame(out, columns=["series", "block", "direction", "carried", "since"])


def drifts(readings: DataFrame, slack: float = 0.5, alarm: float = 5.0, block: int = BLOCK) -> DataFrame:
    """Drifts of each series of ``readings (series, at, id, value)``, ordered by ``at``, then ``id``.

    With z, a reading's distance from the mean of its series in population
    deviations, two sums start at 0: up = max(0, up + z - slack) and down =
    max(0, down - z - slack). A drift is a longest run of readings with one sum
    above 0 throughout and above ``alarm`` at least once. Returns ``series,
    direction, first_id, started_at, alarm_at, readings, peak``. A series that
    never varies has none; readings without a value or series are left out.
    """
    spark = readings.sparkSession
    folder = new_output_dir(spark, "drifts")
    known = readings.select("series", "at", "id", "value").where("series IS NOT NULL AND value IS NOT NULL")
    number_rows(known, [F.col("at"), F.col("id")], F.col("series")).write.parquet(f"{folder}/ordered")
    ordered = spark.read.parquet(f"{folder}/ordered")
    usual = ordered.groupBy("series").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("dev")).where("dev > 0")
    scored = ordered.join(usual, "series").withColumn("z", (F.col("value") - F.col("mean")) / F.col("dev")).withColumn(
        "block", F.floor(F.col("place") / block))
    so_far = Window.partitionBy("series", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    for name, sign in DIRECTIONS.items():
        scored = scored.withColumn(f"{name}_sum", F.sum(sign * F.col("z") - slack).over(so_far))
    for name in DIRECTIONS:
        # where the sum without its floor at 0 was last at its lowest, the one with the floor was last 0
        lowest = F.min(F.struct(F.col(f"{name}_sum").alias("sum"), (-F.col("place")).alias("place"))).over(so_far)
        scored = scored.withColumn(f"{name}_low", lowest)
    sides = F.array(*(F.struct(F.lit(name).alias("direction"), F.col(f"{name}_sum").alias("sum"),
                               F.col(f"{name}_low.sum").alias("lowest"), (-F.col(f"{name}_low.place")).alias("lowest_place"))
                      for name in DIRECTIONS))
    scored.select("series", "block", "place", "at", "id", F.inline(sides)).write.parquet(f"{folder}/summed")
    summed = spark.read.parquet(f"{folder}/summed")
    ends = summed.groupBy("series", "block", "direction").agg(
        F.max_by("sum", "place").alias("total"), F.min("lowest").alias("lowest"), F.max("lowest_place").alias("lowest_place"))
    carried = ends.groupBy("series", "direction").applyInPandas(_carry, CARRIED)
    level = F.greatest(F.col("carried") + F.col("sum"), F.col("sum") - F.col("lowest"))
    since = F.when(F.col("carried") + F.col("lowest") <= 0, F.col("lowest_place")).otherwise(F.col("since"))
    levels = summed.join(carried, ["series", "block", "direction"]).select(
        "series", "direction", "place", "at", "id", level.alias("level"), since.alias("since")).where("level > 0")
    return levels.groupBy("series", "direction", "since").agg(
        F.min_by("id", "place").alias("first_id"), F.min("at").alias("started_at"),
        F.min(F.when(F.col("level") > alarm, F.col("at"))).alias("alarm_at"), F.count(F.lit(1)).alias("readings"),
        F.max("level").alias("peak")).where(F.col("peak") > alarm).drop("since")
