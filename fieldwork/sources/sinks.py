"""Writers: text-line folders, mixture tables, and their readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators.mixture import MIXTURE_SCHEMA


def record_with_component(line: Column, component: Column) -> Column:
    """``(record,component)`` text, the record exactly as stored."""
    return F.concat(F.lit("("), line, F.lit(","), component.cast("string"), F.lit(")"))


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one text line per row into a new folder; fails if it already exists."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def save_mixture(table: DataFrame, path: str) -> None:
    """Persist a mixture table as Parquet (fails if ``path`` exists)."""
    table.select("component", "weight", "mean", "cov").write.mode("errorifexists").parquet(path)


def load_mixture(spark: SparkSession, path: str) -> DataFrame:
    """Read a mixture table written by :func:`save_mixture`."""
    return spark.read.schema(MIXTURE_SCHEMA).parquet(path)
