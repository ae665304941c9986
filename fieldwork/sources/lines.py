"""Readers for the raw line tables: validate, parse, deduplicate, quarantine.

Each table stores one text line per row under a ``line_id``. Rows that share a
``line_id`` are copies of one another, so a whole-row ``distinct`` leaves one
row per ``line_id``; it runs as a buffer-free hash aggregate combined on the
map side.

A line is parsed only after one whole-line regex proves it well formed, so the
parse never throws; malformed lines get a ``reason`` and go to quarantine
instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.numeric import NUMBER, number_list_pattern
from fieldwork.runtime import cut_lineage

COVER_WIDTH = 55
CONNECTION_WIDTH = 42
TORQUE_WIDTHS = (5, 6)

# field positions of the connection layout
CONNECTION_SYMBOLIC = (1, 2, 3)
CONNECTION_LABEL = 41

# "yyyy/M/d H:mm": month, day and hour without zero padding
TORQUE_TIME = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{2})$"


def read_table(spark: SparkSession, data_dir: str, name: str, key: str | None = None) -> DataFrame:
    """One Parquet table of a data folder, e.g. ``read_table(spark, d, 'cover_lines')``.

    With ``key``, a scan that yields fewer splits than the cluster has cores
    (a small file, or one written as a single row group) is hash-partitioned
    on ``key`` and written once to the shared folder, so the parsing and
    fitting that follow use every core. The write is a barrier: without it
    the optimiser pushes the parse filters below the repartition, back into
    the single scan task. A large input read in many splits is left as it is
    and its filters run in the scan, before any shuffle.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if key is None:
        return df
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return cut_lineage(df.repartition(cores, key), f"{name}-spread")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A plain text file (local or distributed storage) as one ``value`` row per line."""
    return spark.read.text(path)


def read_numeric_csv(spark: SparkSession, path: str, width: int,
                     fail_fast: bool = True) -> DataFrame:
    """Headerless comma-separated numbers as one ``values`` array per line.

    Every line must hold exactly ``width`` decimal numbers (spaces around
    fields allowed). With ``fail_fast`` a bad line raises when the result is
    computed; otherwise bad lines are kept with a ``reason`` and null values.
    """
    line = F.col("value")
    ok = line.rlike(number_list_pattern(width))
    values = F.when(ok, _fields(line).cast("array<double>"))
    if fail_fast:
        values = F.when(ok, values).otherwise(
            F.raise_error(F.concat(F.lit("not a line of numbers: "), line)))
        return read_lines(spark, path).select(values.alias("values"))
    reason = F.when(~ok, F.format_string("expected %d decimal numbers", F.lit(width)))
    return read_lines(spark, path).select(
        line.alias("line"), values.alias("values"), reason.alias("reason"))


def distinct_lines(df: DataFrame) -> DataFrame:
    """Collapse rows repeated in full (copies share their ``line_id``).

    A whole-row ``distinct`` is a hash aggregate with no buffers, combined on
    the map side; keeping the first of each ``line_id`` instead needs a
    sort-based aggregate because its buffer is a string. When the input is
    already hash-partitioned on ``line_id`` the distinct reuses that
    partitioning and adds no shuffle.
    """
    return df.distinct()


def _fields(line: Column) -> Column:
    """Comma-separated pieces, empty pieces kept (a trailing comma adds one)."""
    return F.split(line, ",", -1)


def field_count(line: Column) -> Column:
    return F.size(_fields(line))


# --------------------------------------------------------------------- cover


def parse_cover(df: DataFrame, check_cover_type: bool = True) -> DataFrame:
    """Add ``values`` (55 doubles) and ``reason`` (null when well formed).

    With ``check_cover_type`` the last field must also be an integer 1-7.
    The regex, the split and the cast each run once per line, in their own
    projection; later checks only read the resulting columns.
    """
    line = F.col("line")
    staged = df.withColumn("_n", field_count(line)).withColumn(
        "_ok", line.rlike(number_list_pattern(COVER_WIDTH)))
    staged = staged.withColumn(
        "values", F.when(F.col("_ok"), _fields(line).cast("array<double>")))
    n, numeric, last = F.col("_n"), F.col("_ok"), F.element_at(F.col("values"), COVER_WIDTH)
    bad_type = ~((last == F.floor(last)) & last.between(1, 7))
    reason = (
        F.when(n != COVER_WIDTH, F.format_string("expected 55 fields, found %d", n))
        .when(~numeric, F.lit("field is not a decimal number"))
    )
    if check_cover_type:
        reason = reason.when(bad_type, F.lit("cover type is not an integer 1-7"))
    return staged.withColumn("reason", reason).drop("_n", "_ok")


def cover_vectors(df: DataFrame, check_cover_type: bool = True) -> DataFrame:
    """Well-formed distinct cover lines as ``(line_id, values)``."""
    parsed = parse_cover(distinct_lines(df), check_cover_type)
    return parsed.where(F.col("reason").isNull()).select("line_id", "values")


# ---------------------------------------------------------------- connection

CONNECTION_LINE = (
    f"^ *{NUMBER} *"
    + ",[^,]*" * len(CONNECTION_SYMBOLIC)
    + f"(?:, *{NUMBER} *){{37}}"
    + ",[^,]*$"
)


def parse_connection(df: DataFrame) -> DataFrame:
    """Add protocol, service, state, label, ``features`` (38 doubles) and ``reason``.

    As in :func:`parse_cover`, the regex and the split run once per line.
    """
    line = F.col("line")
    staged = df.withColumn("_n", field_count(line)).withColumn("_ok", line.rlike(CONNECTION_LINE))
    staged = staged.withColumn("_parts", F.when(F.col("_ok"), _fields(line)))
    n, ok, parts = F.col("_n"), F.col("_ok"), F.col("_parts")
    numbers = F.concat(F.slice(parts, 1, 1), F.slice(parts, 5, 37))
    reason = (
        F.when(n != CONNECTION_WIDTH, F.format_string("expected 42 fields, found %d", n))
        .when(~ok, F.lit("field 0 or 4-40 is not a decimal number"))
    )
    return (
        staged.withColumn("protocol", parts[1])
        .withColumn("service", parts[2])
        .withColumn("state", parts[3])
        .withColumn("label", parts[CONNECTION_LABEL])
        .withColumn("features", numbers.cast("array<double>"))
        .withColumn("reason", reason)
        .drop("_n", "_ok", "_parts")
    )


def connection_records(df: DataFrame) -> DataFrame:
    """Well-formed distinct connection lines with their parsed fields."""
    parsed = parse_connection(distinct_lines(df))
    return parsed.where(F.col("reason").isNull()).select(
        "line_id", "protocol", "service", "state", "label", "features"
    )


# -------------------------------------------------------------------- torque

TORQUE_FIVE = f"^ *{NUMBER} *(?:, *{NUMBER} *){{4}}(?:,.*)?$"


def reading_time(line: Column) -> Column:
    """The sixth field of a six-field torque line as a local timestamp, else null.

    Null also for an impossible date or time. This is the only part of the
    parse a streaming job needs before its watermark.
    """
    parts = _fields(line)
    ts_text = F.trim(F.when(F.size(parts) == 6, F.element_at(parts, 6)))

    def part(i: int) -> Column:
        return F.regexp_extract(ts_text, TORQUE_TIME, i).cast("int")

    return F.when(
        ts_text.rlike(TORQUE_TIME),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), F.lit(0)),
    )


def parse_torque(df: DataFrame) -> DataFrame:
    """Add x, y, flag, flag2, flag3, ``reading_ts`` and ``reason``.

    Five numeric fields, optionally a sixth reading time ``yyyy/M/d H:mm``
    parsed as a local timestamp without zone. An impossible date or time in
    the sixth field makes the line malformed.
    """
    line = F.col("line")
    parts = _fields(line)
    n = F.size(parts)
    five = line.rlike(TORQUE_FIVE)
    ts = reading_time(line)
    numbers = F.when(five & n.isin(*TORQUE_WIDTHS), F.slice(parts, 1, 5).cast("array<double>"))
    reason = (
        F.when(~n.isin(*TORQUE_WIDTHS), F.format_string("expected 5 or 6 fields, found %d", n))
        .when(~five, F.lit("one of the first five fields is not a decimal number"))
        .when((n == 6) & ts.isNull(), F.lit("sixth field is not a yyyy/M/d H:mm time"))
    )
    out = df
    for i, name in enumerate(["x", "y", "flag", "flag2", "flag3"]):
        out = out.withColumn(name, numbers[i])
    return out.withColumn("reading_ts", ts).withColumn("reason", reason)


TORQUE_COLUMNS = [
    "line_id", "station", "received_at", "x", "y", "flag", "flag2", "flag3", "reading_ts",
]


def torque_readings(df: DataFrame, columns: Sequence[str] = TORQUE_COLUMNS) -> DataFrame:
    """Typed ``columns`` of the well-formed torque lines, one row per line_id, which they must include.

    Copies are removed after the parse, so only these columns are shuffled.
    """
    parsed = parse_torque(df)
    return parsed.where(F.col("reason").isNull()).select(*columns).distinct()


# ---------------------------------------------------------------- quarantine


def malformed(parsed: DataFrame, table_name: str) -> DataFrame:
    """Rows of a parsed table that failed validation, in quarantine layout."""
    return parsed.where(F.col("reason").isNotNull()).select(
        F.lit(table_name).alias("table_name"), "line_id", "line", "reason"
    )
