"""Streaming versions of the torque, connection and wiki jobs.

Each ``start_*`` function takes a streaming DataFrame of raw rows (any source
with the table's columns), an output folder and a checkpoint folder, and
starts the query. Progress and operator state live in the checkpoint, so a
stopped query restarted on the same folders continues where it left off
without losing or double counting rows. The ``read_*`` functions return the
current result table.

Duplicate suppression: rows repeated in full share their ``line_id`` and
their arrival time. The torque jobs keep the ids they have seen by arrival day
next to the checkpoint and read only the days of each batch, so results do not
depend on the order of files. The connection table has no time column, so its
``line_id`` set is kept in state for the life of the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldwork.operators import features as FT
from fieldwork.operators import mixture as M
from fieldwork.operators import text as T
from fieldwork.sources.lines import parse_connection, parse_torque, reading_time
from fieldwork.sources.sinks import record_with_component
from fieldwork.sources.wiki import parse_pages
from fieldwork.streaming.sinks import arrivals_writer, batch_writer, read_append, read_upserted, start

STATION_COUNTS = "station string, group int, lines bigint"
HOURLY = ("station string, window_start timestamp_ntz, window_end timestamp_ntz, "
          "readings bigint, mean_x double, late bigint")
HOURLY_SUMS = "station string, window_start timestamp_ntz, readings bigint, sum_x double, late bigint"
LATE = ("line_id bigint, station string, reading_ts timestamp_ntz, "
        "received_at timestamp_ntz, lag_minutes bigint")
EPOCH = "1970-01-01 00:00:00"
ASSIGNED = "line_id bigint, component int, text string"
LABEL_COUNTS = "label string, rows bigint"
TERM_COUNTS = "offset bigint, term string, n bigint"


def _seen(checkpoint: str) -> str:
    """Where a torque job keeps the ids it has counted."""
    return f"{checkpoint.rstrip('/')}-seen"


def _hour(local: F.Column) -> F.Column:
    """The clock hour of a local timestamp, in no time zone."""
    return local - F.make_dt_interval(mins=F.minute(local), secs=F.second(local))


# ----------------------------------------------------------- torque streams


def start_station_counts(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Lines per (station, group) of each batch; group -1 marks malformed lines."""
    def counts(lines: DataFrame) -> DataFrame:
        parsed = parse_torque(lines)
        group = F.when(F.col("reason").isNotNull(), F.lit(-1)).otherwise(
            FT.flag_group(F.col("flag"))).cast("int")
        return parsed.groupBy("station", group.alias("group")).agg(F.count(F.lit(1)).alias("lines"))

    return start(stream, arrivals_writer(_seen(checkpoint), counts, batch_writer(out)), checkpoint)


def read_station_counts(spark, out: str) -> DataFrame:
    """Running totals: the sum over all batches."""
    return read_append(spark, out, STATION_COUNTS).groupBy("station", "group").agg(F.sum("lines").alias("lines"))


def _local(instant: F.Column) -> F.Column:
    """The local time that an instant of ``_readings_with_time`` stands for."""
    return F.lit(EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds(instant))


def _readings_with_time(stream: DataFrame, lateness: str) -> DataFrame:
    """Distinct well-formed readings that carry a reading time, with ``_event``.

    Only the reading time is taken from the line before the watermark and the
    deduplication; the full parse runs after that shuffle, on every partition.
    """
    # watermarks need an instant: the local time is read as if it were UTC, whatever the session's zone,
    # so that windows start at the full local hour
    since = F.timestamp_diff("SECOND", F.lit(EPOCH).cast("timestamp_ntz"), reading_time(F.col("line")))
    timed = stream.withColumn("_event", F.timestamp_seconds(since)).where(
        F.col("_event").isNotNull())
    # copies share their reading time, so keying on it is exact and lets the
    # watermark evict the key state
    deduped = timed.withWatermark("_event", lateness).dropDuplicates(["line_id", "_event"])
    return parse_torque(deduped).where(F.col("reason").isNull())


def start_hourly_windows(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Sums per station and clock hour of the reading time, for each batch, however late its lines."""
    def sums(lines: DataFrame) -> DataFrame:
        r = parse_torque(lines).where(F.col("reason").isNull() & F.col("reading_ts").isNotNull())
        late = F.col("received_at") > F.col("reading_ts") + F.expr("INTERVAL 1 HOUR")
        return r.groupBy("station", _hour(F.col("reading_ts")).alias("window_start")).agg(
            F.count(F.lit(1)).alias("readings"), F.sum("x").alias("sum_x"), F.count_if(late).alias("late"))

    return start(stream, arrivals_writer(_seen(checkpoint), sums, batch_writer(out)), checkpoint)


def read_hourly_windows(spark, out: str) -> DataFrame:
    """One row per station and hour, over all batches."""
    sums = read_append(spark, out, HOURLY_SUMS)
    return sums.groupBy("station", "window_start").agg(
        F.sum("readings").alias("readings"), (F.sum("sum_x") / F.sum("readings")).alias("mean_x"),
        F.sum("late").alias("late"))


def start_watermark_windows(stream: DataFrame, out: str, checkpoint: str,
                            close_after: str = "2 hours") -> StreamingQuery:
    """Hourly windows emitted once, when the watermark (newest reading minus
    ``close_after``) passes their end; lines for a closed window are dropped."""
    r = _readings_with_time(stream, close_after)
    agg = r.groupBy("station", F.window("_event", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("x").alias("mean_x"),
        F.count_if(F.col("received_at") > F.col("reading_ts") + F.expr("INTERVAL 1 HOUR"))
        .alias("late"))
    shaped = agg.select(
        "station",
        _local(F.col("w.start")).alias("window_start"),
        _local(F.col("w.end")).alias("window_end"),
        "readings", "mean_x", "late")
    return start(shaped, batch_writer(out), checkpoint, mode="append")


def read_watermark_windows(spark, out: str) -> DataFrame:
    return read_append(spark, out, HOURLY)


def start_late_lines(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append lines arriving more than an hour after their reading time."""
    def late(lines: DataFrame) -> DataFrame:
        parsed = parse_torque(lines).where(F.col("reason").isNull() & F.col("reading_ts").isNotNull())
        return parsed.where(F.col("received_at") > F.col("reading_ts") + F.expr("INTERVAL 1 HOUR")).select(
            "line_id", "station", "reading_ts", "received_at",
            F.timestamp_diff("MINUTE", F.col("reading_ts"), F.col("received_at")).alias("lag_minutes"))

    return start(stream, arrivals_writer(_seen(checkpoint), late, batch_writer(out)), checkpoint)


def read_late_lines(spark, out: str) -> DataFrame:
    return read_append(spark, out, LATE)


def start_component_assignment(stream: DataFrame, mixture: M.Mixture1D, out: str,
                               text_out: str, checkpoint: str) -> StreamingQuery:
    """Score arriving readings against a saved one-variable mixture.

    The mixture is loaded once by the caller and embedded as literals, so
    scoring is a narrow projection. Each batch writes its rows as a table and
    as '(line,component)' text, both exactly once per batch id.
    """
    def scored(lines: DataFrame) -> DataFrame:
        return M.assign(parse_torque(lines).where(F.col("reason").isNull()), mixture).select(
            "line_id", "component", record_with_component(F.col("line"), F.col("component")).alias("text"))

    return start(stream, arrivals_writer(
        _seen(checkpoint), scored, batch_writer(out),
        batch_writer(text_out, fmt="text", prepare=lambda d: d.select("text"))), checkpoint)


def read_component_assignment(spark, out: str) -> DataFrame:
    return read_append(spark, out, ASSIGNED)


# ------------------------------------------------------- connection stream


def start_label_counts(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Running label histogram of well-formed connection lines."""
    parsed = parse_connection(stream.dropDuplicates(["line_id"]))
    counts = parsed.where(F.col("reason").isNull()).groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"))
    return start(counts, batch_writer(out), checkpoint, mode="update")


def read_label_counts(spark, out: str) -> DataFrame:
    return read_upserted(spark, out, ["label"], LABEL_COUNTS)


# ------------------------------------------------------------- wiki stream


def start_term_frequencies(stream: DataFrame, lexicon: DataFrame, stopwords: DataFrame,
                           out: str, quarantine: str, checkpoint: str) -> StreamingQuery:
    """Term counts per page record as records arrive.

    A record is a whole document, so its counts are final within the batch
    that brings it: no streaming state is needed, only the source offsets in
    the checkpoint. Malformed records go to the quarantine folder.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_pages(batch).persist()
        try:
            parsed.where(F.col("reason").isNotNull()).select("offset", "xml", "reason") \
                .write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
            docs = T.non_blank(parsed.where(F.col("reason").isNull()))
            terms = T.filter_terms(T.lemmatize(T.whitespace_tokens(docs), lexicon), stopwords)
            T.term_frequencies(terms).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        finally:
            parsed.unpersist()

    return start(stream, per_batch, checkpoint)


def read_term_frequencies(spark, out: str) -> DataFrame:
    return read_append(spark, out, TERM_COUNTS)
