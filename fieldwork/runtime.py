"""Session-level helpers: where side outputs go, and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Side outputs (quarantine tables, persisted models, text sinks, streaming
    checkpoints) are written below it so every executor and a restarted job
    see the same files. The setting must come from the cluster configuration.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str, name: str = "") -> str:
    """A fresh, not yet existing folder for one run of ``job``."""
    run = uuid.uuid4().hex[:12]
    path = f"{shared_root(spark)}/fieldwork/{job}/{run}"
    return f"{path}/{name}" if name else path


def cut_lineage(df: DataFrame, name: str = "stage", rows_per_task: int | None = None, spread: bool = True) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Iterative fits (k-means sweeps, tree grids, EM) reread their input many
    times; reading it from written files keeps the plan short, lets later
    scans prune columns, and a lost executor's partitions are reread instead
    of recomputed from the raw input. (``DataFrame.checkpoint`` would run the
    plan twice, once for its action and once to write the files.) Column
    metadata such as ML attributes is kept in the Parquet schema. Nothing is
    pinned in memory: the ML estimators cache their own converted input for
    the length of a fit.

    ``rows_per_task`` bounds what one task of a fit holds: a table with more
    rows than that on each core is divided further, however small its files are.
    Without ``spread`` the rows stay together as they were written.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, "stages", name)
    df.write.parquet(path)
    out = spark.read.parquet(path)
    if not spread:
        return out
    # adaptive execution may have coalesced a small result into a few files;
    # spread it so an iterative fit over it still uses every core
    parts = spark.sparkContext.defaultParallelism
    if rows_per_task:
        parts = max(parts, -(-out.count() // rows_per_task))
    if out.rdd.getNumPartitions() < parts:
        out = out.repartition(parts)
    return out
