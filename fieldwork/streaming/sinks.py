"""Restart-safe streaming sinks built on ``foreachBatch``.

Every micro-batch is written to its own ``batch=<id>`` folder with overwrite.
A batch that is replayed after a crash (same id, same input, recorded in the
checkpoint) rewrites the same folder, so each row lands exactly once.

- append tables: the union of all batch folders is the table.
- upsert tables: each batch holds the new values of the keys it touched (the
  update output mode of a streaming aggregate); the table is the value from
  the latest batch per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def stream_table(spark: SparkSession, data_dir: str, name: str, schema=None,
                 files_per_batch: int | None = None) -> DataFrame:
    """One Parquet table of a data folder, read as a file stream.

    New files matching ``<name>.parquet`` or ``<name>*.parquet`` that appear
    later are picked up by the next trigger. ``files_per_batch`` limits a
    micro-batch; by default it takes all files that are there.
    """
    path = f"{data_dir.rstrip('/')}/{name}*.parquet"
    if schema is None:
        schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet").schema
    reader = spark.readStream.schema(schema).option("basePath", data_dir)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def first_arrivals(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """Rows of a micro-batch whose ``line_id`` no earlier one had, each once.

    The ids of every batch are kept in the folder ``seen`` by arrival day.
    Copies of a line share their arrival time, so only the days that the batch
    touches are read, and lines may come in any order. A replayed batch
    compares itself with earlier batches only.
    """
    spark = batch.sparkSession
    rows = batch.distinct().withColumn("day", F.to_date("received_at"))
    rows.select("line_id", "day").write.mode("overwrite").partitionBy("day").parquet(f"{seen}/batch={batch_id}")
    days = [r["day"] for r in rows.select("day").distinct().collect()]
    earlier = spark.read.schema("line_id bigint, batch bigint, day date").parquet(seen).where(
        (F.col("batch") < batch_id) & F.col("day").isin(days)).select("line_id", "day")
    return rows.join(earlier, ["line_id", "day"], "left_anti").select(batch.columns)


def arrivals_writer(seen: str, shape: Callable[[DataFrame], DataFrame], *writers):
    """A ``foreachBatch`` function that passes ``shape`` of the lines not seen before to ``writers``."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            multi_writer(*writers)(shape(first_arrivals(df, batch_id, seen)), batch_id)
        finally:
            df.unpersist()

    return write


def batch_writer(path: str, fmt: str = "parquet",
                 prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch=<id>``."""

    def write(df: DataFrame, batch_id: int) -> None:
        out = prepare(df) if prepare else df
        out.write.mode("overwrite").format(fmt).save(f"{path}/batch={batch_id}")

    return write


def multi_writer(*writers):
    """Run several ``foreachBatch`` functions on the same (cached) micro-batch."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            for w in writers:
                w(df, batch_id)
        finally:
            df.unpersist()

    return write


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start(df: DataFrame, writer, checkpoint: str, mode: str = "append",
          once: bool = True) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w
    return w.start()


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder, or None if there is none yet; an unreadable one is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_append(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by an append sink (empty when nothing was written yet)."""
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    raw = read_if_exists(spark, path)
    return spark.createDataFrame([], schema) if raw is None else raw.select(*cols)


def read_upserted(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The current value per key of an upsert sink: the row of the latest batch."""
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    values = [c for c in cols if c not in keys]
    raw = read_if_exists(spark, path)
    if raw is None:
        return spark.createDataFrame([], schema)
    latest = raw.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
