"""Number the rows of a table in order, without ever bringing them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.runtime import new_output_dir


def number_rows(rows: DataFrame, order: list[Column], group: Column | None = None) -> DataFrame:
    """``rows`` with ``place``, a row's number within its group from 0, and ``group_size``.

    Rows are sorted into ranges of about equal size, which are numbered each on
    their own; only the number of rows per range and group is added up. A group
    that holds most of the rows is thus spread over many tasks. Without
    ``group`` the whole table is one. Null groups are one group, and nulls come
    first. Rows that are equal in ``order`` get any order among themselves, but
    are still divided over tasks. Columns named ``place`` or ``group_size`` are
    replaced.
    """
    folder = new_output_dir(rows.sparkSession, "numbered-rows")
    kept = [c for c in rows.columns if c not in ("place", "group_size")]
    keyed = rows.select(F.struct(*kept).alias("row"), F.struct(F.lit(0) if group is None else group).alias("group"),
                        F.struct(*order).alias("order"), F.monotonically_increasing_id().alias("id"))
    keyed.repartitionByRange("group", "order", "id").withColumn("range", F.spark_partition_id()).write.parquet(folder)
    ranged = rows.sparkSession.read.parquet(folder)
    # one row per range and group
    sizes = ranged.groupBy("group", "range").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("group", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"),
                          F.sum("n").over(Window.partitionBy("group")).alias("group_size"))
    within = Window.partitionBy("group", "range").orderBy("order", "id")
    numbered = ranged.withColumn("at", F.row_number().over(within) - 1).join(starts, ["group", "range"])
    return numbered.select("row.*", (F.col("start") + F.col("at")).alias("place"), "group_size")
