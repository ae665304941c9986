"""Checks across the three line tables: field-count ranges and the malformed-line report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.sources.lines import (
    COVER_WIDTH,
    CONNECTION_WIDTH,
    TORQUE_WIDTHS,
    distinct_lines,
    field_count,
    malformed,
    parse_connection,
    parse_cover,
    parse_torque,
    read_table,
)

EXPECTED_WIDTHS = {
    "cover_lines": (COVER_WIDTH,),
    "connection_lines": (CONNECTION_WIDTH,),
    "torque_lines": TORQUE_WIDTHS,
}


def _widths(df: DataFrame, table: str) -> DataFrame:
    # copies share their line, so only its field count needs to be shuffled
    widths = df.select("line_id", field_count(F.col("line")).alias("width")).distinct()
    return widths.select(
        F.lit(table).alias("table_name"), "width",
        (~F.col("width").isin(*EXPECTED_WIDTHS[table])).alias("ragged"))


def feature_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest field count per table and the number of ragged lines."""
    parts = [_widths(read_table(spark, data_dir, t, key="line_id"), t) for t in EXPECTED_WIDTHS]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.groupBy("table_name").agg(
        F.min("width").cast("int").alias("min_width"),
        F.max("width").cast("int").alias("max_width"),
        F.count_if("ragged").alias("ragged_lines"))


def bad_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed line of the three tables with a short reason."""
    cover = parse_cover(distinct_lines(read_table(spark, data_dir, "cover_lines", key="line_id")))
    conn = parse_connection(distinct_lines(read_table(spark, data_dir, "connection_lines", key="line_id")))
    torque = parse_torque(distinct_lines(read_table(spark, data_dir, "torque_lines", key="line_id")))
    return (malformed(cover, "cover_lines")
            .unionByName(malformed(conn, "connection_lines"))
            .unionByName(malformed(torque, "torque_lines")))


# ------------------------------------------------------------ reference SQL
# DuckDB statement over the raw tables (registered as views under their names).

FIELD_COUNT_RANGES_SQL = """
WITH w AS (
  SELECT 'cover_lines' AS table_name, line_id, len(string_split(any_value(line), ',')) AS width
  FROM cover_lines GROUP BY line_id
  UNION ALL
  SELECT 'connection_lines', line_id, len(string_split(any_value(line), ',')) FROM connection_lines GROUP BY line_id
  UNION ALL
  SELECT 'torque_lines', line_id, len(string_split(any_value(line), ',')) FROM torque_lines GROUP BY line_id)
SELECT table_name, CAST(min(width) AS INTEGER) AS min_width, CAST(max(width) AS INTEGER) AS max_width,
       count_if(CASE table_name WHEN 'cover_lines' THEN width <> 55
                                WHEN 'connection_lines' THEN width <> 42
                                ELSE width NOT IN (5, 6) END) AS ragged_lines
FROM w GROUP BY table_name
"""
