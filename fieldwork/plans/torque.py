"""Tightening-station jobs: parse readings, profile stations, fit mixtures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators import features as FT
from fieldwork.operators import mixture as M
from fieldwork.operators.drift import drifts
from fieldwork.operators.sampling import random_split
from fieldwork.runtime import cut_lineage, new_output_dir
from fieldwork.sources.lines import (
    TORQUE_COLUMNS,
    TORQUE_FIVE,
    TORQUE_TIME,
    distinct_lines,
    malformed,
    parse_torque,
    read_table,
    torque_readings,
)
from fieldwork.sources.sinks import (
    load_mixture,
    record_with_component,
    save_mixture as write_mixture,
    write_text_lines,
)

SEED = 42
HOLDOUT = (("fit", 0.8), ("holdout", 0.2))
FIVE = ["x", "y", "flag", "flag2", "flag3"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "torque_lines", key="line_id")


def _readings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``line_id`` and ``columns`` of every well-formed line."""
    return torque_readings(_lines(spark, data_dir), ["line_id", *columns])


def stand_in_component(x: str = "x") -> F.Column:
    """A fixed stand-in model: 0 for torque of at least 60, else 1."""
    return F.when(F.col(x) >= 60, 0).otherwise(1).cast("int")


# ------------------------------------------------------------------ parsing


def parse_torque_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed readings of well-formed lines; malformed ones go to quarantine."""
    out_dir = out_dir or new_output_dir(spark, "parse_torque_lines")
    parsed = parse_torque(distinct_lines(_lines(spark, data_dir)))
    malformed(parsed, "torque_lines").write.parquet(f"{out_dir}/quarantine")
    return parsed.where(F.col("reason").isNull()).select(*TORQUE_COLUMNS)


def select_torque_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.select_torque_features(_readings(spark, data_dir, "x", "flag"))


def split_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.split_by_flag(_readings(spark, data_dir, "x", "flag"))


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record, all its stored fields kept, with a prediction made for it.

    The prediction is computed on the same row, so records and predictions
    can never be paired by position.
    """
    r = _readings(spark, data_dir, "station", "received_at", "line", "x")
    return r.select("line_id", "station", "received_at", "line",
                    stand_in_component().alias("prediction"))


def write_assignments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """'(record,component)' lines for a stand-in component, written to a new folder."""
    out_dir = out_dir or new_output_dir(spark, "write_assignments")
    r = _readings(spark, data_dir, "line", "x")
    out = r.select("line_id", record_with_component(F.col("line"), stand_in_component()).alias("text"))
    write_text_lines(out, "text", f"{out_dir}/assignments")
    return out


def torque_dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (station, line): first arrival, its line_id and the number of copies.

    Rows are first collapsed per (station, line, arrival time) keeping the
    smallest line_id; within a (station, line) every arrival time is then
    unique, so ``min_by(line_id, received_at)`` picks the first arrival
    exactly. Both steps keep fixed-width buffers (hash aggregates) and combine
    rows before they are shuffled, so a line that repeats without limit is no
    hot key.
    """
    per_time = _lines(spark, data_dir).groupBy("station", "line", "received_at").agg(
        F.min("line_id").alias("line_id"), F.count(F.lit(1)).alias("n"))
    return per_time.groupBy("station", "line").agg(
        F.min_by("line_id", "received_at").alias("line_id"),
        F.min("received_at").alias("received_at"),
        F.sum("n").alias("copies"),
    ).select("station", "line", "line_id", "received_at", "copies")


def _parsed_with_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct line parsed, with ``copies``, the number of times that it was read."""
    raw = _lines(spark, data_dir)
    return parse_torque(raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")))


def torque_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read, distinct lines, well-formed lines and the two flag groups."""
    return _row_counts(_parsed_with_copies(spark, data_dir))


def _row_counts(parsed: DataFrame) -> DataFrame:
    ok = F.col("reason").isNull()
    g = FT.flag_group(F.col("flag"))
    return parsed.agg(
        F.sum("copies").cast("long").alias("rows_read"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(ok).alias("well_formed"),
        F.count_if(ok & (g == 0)).alias("group0"),
        F.count_if(ok & (g == 1)).alias("group1"),
    )


def station_reading_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: lines, broken lines, tightened share, means per group, time range."""
    parsed = parse_torque(distinct_lines(_lines(spark, data_dir)))
    ok = F.col("reason").isNull()
    g = FT.flag_group(F.col("flag"))
    return parsed.groupBy("station").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~ok).alias("bad_lines"),
        F.avg(F.when(ok, (g == 0).cast("double"))).alias("tight_share"),
        F.avg(F.when(ok & (g == 0), F.col("x"))).alias("mean_x0"),
        F.avg(F.when(ok & (g == 0), F.col("y"))).alias("mean_y0"),
        F.avg(F.when(ok & (g == 1), F.col("x"))).alias("mean_x1"),
        F.avg(F.when(ok & (g == 1), F.col("y"))).alias("mean_y1"),
        F.min(F.when(ok, F.col("reading_ts"))).alias("first_ts"),
        F.max(F.when(ok, F.col("reading_ts"))).alias("last_ts"),
    )


def torque_daily_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per station and reading day, re-sent copies counted once."""
    parsed = parse_torque(_lines(spark, data_dir).select("station", "line").distinct())
    good = parsed.where(F.col("reason").isNull() & F.col("reading_ts").isNotNull())
    g = FT.flag_group(F.col("flag"))
    return good.groupBy("station", F.to_date("reading_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(g == 0).alias("tight"),
        F.avg("x").alias("mean_x"),
    )


# ---------------------------------------------------------- seeded mixtures


def _grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.split_by_flag(_readings(spark, data_dir, "x", "flag"))


def group_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.group_moments(_grouped(spark, data_dir))


def _start(grouped: DataFrame) -> M.Mixture1D:
    return M.init_from_groups(grouped)


def gmm_init_from_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _start(_grouped(spark, data_dir)).table(spark)


def save_mixture(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the flag-group start mixture and return the table read back."""
    out_dir = out_dir or new_output_dir(spark, "save_mixture")
    write_mixture(gmm_init_from_labels(spark, data_dir), f"{out_dir}/mixture")
    return load_mixture(spark, f"{out_dir}/mixture")


def _seeded_fit(grouped: DataFrame, start: M.Mixture1D | None = None):
    start = start or _start(grouped)
    fitted = M.em_1d(M.histogram(grouped), start)
    return start, fitted


def _fitted_rows(spark: SparkSession, fitted: M.Mixture1D) -> DataFrame:
    rows = [(j, w, m, v, fitted.iterations, fitted.log_likelihood)
            for j, (w, m, v) in enumerate(zip(fitted.weights, fitted.means, fitted.variances))]
    return spark.createDataFrame(
        rows, "component int, weight double, mean double, variance double, "
              "iterations int, log_likelihood double")


def fit_gmm_seeded(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fitted = _seeded_fit(_grouped(spark, data_dir))
    return _fitted_rows(spark, fitted)


def assign_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most probable start-mixture component and log density of every reading."""
    grouped = _grouped(spark, data_dir)
    return M.assign(grouped, _start(grouped)).select("line_id", "component", "log_density")


def _side_by_side(spark: SparkSession, start: M.Mixture1D, fitted: M.Mixture1D) -> DataFrame:
    rows = []
    for name, mix in (("initial", start), ("fitted", fitted)):
        for j, (w, m, v) in enumerate(zip(mix.weights, mix.means, mix.variances)):
            rows.append((name, j, w, m, v))
    return spark.createDataFrame(
        rows, "model string, component int, weight double, mean double, variance double")


def gmm_components(spark: SparkSession, data_dir: str) -> DataFrame:
    start, fitted = _seeded_fit(_grouped(spark, data_dir))
    return _side_by_side(spark, start, fitted)


def station_seeded_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flag-seeded EM run separately per station (both groups present, variances > 0)."""
    r = _readings(spark, data_dir, "station", "x", "flag").select("station", "x", FT.flag_group(F.col("flag")).alias("group"))
    per = r.groupBy("station").agg(
        F.count(F.lit(1)).alias("rows"),
        *[agg for g in (0, 1) for agg in (
            F.count_if(F.col("group") == g).alias(f"n{g}"),
            F.avg(F.when(F.col("group") == g, F.col("x"))).alias(f"m{g}"),
            F.var_pop(F.when(F.col("group") == g, F.col("x"))).alias(f"v{g}"),
        )],
    )
    usable = per.where((F.col("n0") > 0) & (F.col("n1") > 0) & (F.col("v0") > 0) & (F.col("v1") > 0))
    start = cut_lineage(usable.select(
        "station", "rows",
        (F.col("n0") / F.col("rows")).alias("w0"), "m0", "v0",
        (F.col("n1") / F.col("rows")).alias("w1"), "m1", "v1",
    ))
    hist = M.histogram(r.join(start.select("station"), "station", "left_semi"), keys=["station"])
    fitted = M.em_1d_by_group(hist, start.drop("rows"), "station")
    return fitted.join(start.select("station", "rows"), "station").select(
        "station", "component", "weight", "mean", "variance", "rows")


def mixture_holdout_assignment(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Seeded EM on an 80 % split; held-out rows counted by component and flag group."""
    split = cut_lineage(random_split(_grouped(spark, data_dir), seed, HOLDOUT))
    fit_part = split.where(F.col("split") == "fit")
    _, fitted = _seeded_fit(fit_part)
    held = M.assign(split.where(F.col("split") == "holdout"), fitted)
    return held.groupBy("component", F.col("group").alias("flag_group")).agg(
        F.count(F.lit(1)).alias("rows"))


def torque_seeded_mixture_job(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Quarantine, count, seed from flag groups, run EM, write '(line,component)' text.

    Side outputs: quarantine, line counts, the initial and fitted mixtures and
    the text folder.
    """
    out_dir = out_dir or new_output_dir(spark, "torque_seeded_mixture_job")
    parsed = cut_lineage(_parsed_with_copies(spark, data_dir).select("line_id", "line", "x", "flag", "reason", "copies"))
    _row_counts(parsed).write.parquet(f"{out_dir}/counts")
    malformed(parsed, "torque_lines").write.parquet(f"{out_dir}/quarantine")
    good = parsed.where(F.col("reason").isNull()).select(
        "line_id", "line", "x", FT.flag_group(F.col("flag")).alias("group"))
    start, fitted = _seeded_fit(good)
    write_mixture(start.table(spark), f"{out_dir}/initial_mixture")
    write_mixture(fitted.table(spark), f"{out_dir}/fitted_mixture")
    out = M.assign(good, fitted).select("line_id", "line", "component")
    write_text_lines(out.select(record_with_component(F.col("line"), F.col("component")).alias("t")),
                     "t", f"{out_dir}/assignments")
    return out


def torque_flag_review_job(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Joints whose recorded flag contradicts their torque under the fitted mixture.

    ``probability`` is that of the component, which is numbered like the flag
    group it was seeded from. Malformed lines go to quarantine.
    """
    out_dir = out_dir or new_output_dir(spark, "torque_flag_review_job")
    parsed = parse_torque(distinct_lines(_lines(spark, data_dir)))
    malformed(parsed, "torque_lines").write.parquet(f"{out_dir}/quarantine")
    good = cut_lineage(parsed.where(F.col("reason").isNull()).select(
        "line_id", "station", "received_at", "x", "flag", FT.flag_group(F.col("flag")).alias("group")))
    _, fitted = _seeded_fit(good)
    best = F.greatest(*(M.log_component(F.col("x"), *parameters) for parameters in zip(
        fitted.weights, fitted.means, fitted.variances)))
    return M.assign(good, fitted).where("component != group").select(
        "line_id", "station", "received_at", "x", "flag", F.col("group").cast("int").alias("flag_group"), "component",
        F.exp(best - F.col("log_density")).alias("probability"))


def torque_drift_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Periods in which a station's tightening torque drifts away from its usual level, as worn tools make it do.

    Only readings of tightened joints count, that is of component 0 of the
    mixture seeded from the flag groups, whatever their flag says. A reading
    that was sent again counts once, if it has a time by which to know it; one
    without is placed by its arrival. Malformed lines go to quarantine.
    """
    out_dir = out_dir or new_output_dir(spark, "torque_drift_job")
    parsed = cut_lineage(parse_torque(distinct_lines(_lines(spark, data_dir))).select(
        "line_id", "station", "received_at", "line", "x", "flag", "reading_ts", "reason"))
    malformed(parsed, "torque_lines").write.parquet(f"{out_dir}/quarantine")
    good = parsed.where(F.col("reason").isNull()).withColumn("group", FT.flag_group(F.col("flag")))
    _, fitted = _seeded_fit(good)
    timed = M.assign(good, fitted).where("component = 0").select(
        "line_id", "station", "line", "x", F.coalesce("reading_ts", "received_at").alias("at"),
        F.when(F.col("reading_ts").isNull(), F.col("line_id")).alias("untimed"))
    once = timed.groupBy("station", "line", "x", "at", "untimed").agg(F.min("line_id").alias("id"))
    return drifts(once.select(F.col("station").alias("series"), "at", "id", F.col("x").alias("value"))).select(
        F.col("series").alias("station"), "direction", F.col("first_id").alias("first_line_id"), "started_at",
        "alarm_at", "readings", "peak")


# ------------------------------------------------------- multivariate mixture


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _readings(spark, data_dir, *FIVE).select("line_id", F.array(*FIVE).alias("v"))


def fit_gmm(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Two-component full-covariance mixture on the five fields, random start."""
    v = cut_lineage(_vectors(spark, data_dir))
    return M.model_table(M.fit_gmm(v, seed=seed))


def torque_mixture_job(spark: SparkSession, data_dir: str, seed: int = SEED,
                       out_dir: str | None = None) -> DataFrame:
    """Fit on an 80 % split, assign the held-out lines, write text and the mixture."""
    out_dir = out_dir or new_output_dir(spark, "torque_mixture_job")
    parsed = parse_torque(distinct_lines(_lines(spark, data_dir)))
    malformed(parsed, "torque_lines").write.parquet(f"{out_dir}/quarantine")
    good = parsed.where(F.col("reason").isNull()).select(
        "line_id", "line", F.array(*FIVE).alias("v"))
    split = cut_lineage(random_split(good, seed, HOLDOUT))
    model = M.fit_gmm(split.where(F.col("split") == "fit"), seed=seed)
    write_mixture(M.model_table(model), f"{out_dir}/mixture")
    held = M.assign_multivariate(model, split.where(F.col("split") == "holdout"))
    out = held.select("line_id", "line", F.col("component").cast("int").alias("component"))
    write_text_lines(out.select(record_with_component(F.col("line"), F.col("component")).alias("t")),
                     "t", f"{out_dir}/assignments")
    return out


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw table (registered as a view under its name)
# stating what the queries above return; tests compare the two.

_TORQUE_PARSED_SQL = f"""
WITH d AS (SELECT line_id, any_value(station) AS station, any_value(received_at) AS received_at,
                  any_value(line) AS line FROM torque_lines GROUP BY line_id),
     s AS (SELECT *, string_split(line, ',') AS p FROM d),
     t AS (SELECT *, len(p) AS n, CASE WHEN len(p) = 6 THEN trim(p[6]) END AS ts_text FROM s),
     u AS (SELECT *, CASE WHEN regexp_full_match(ts_text, '{TORQUE_TIME}')
                          THEN try_strptime(ts_text, '%Y/%m/%d %H:%M') END AS reading_ts FROM t)
SELECT line_id, station, received_at, line,
       CAST(trim(p[1]) AS DOUBLE) AS x, CAST(trim(p[2]) AS DOUBLE) AS y,
       CAST(trim(p[3]) AS DOUBLE) AS flag, CAST(trim(p[4]) AS DOUBLE) AS flag2,
       CAST(trim(p[5]) AS DOUBLE) AS flag3, reading_ts
FROM u
WHERE regexp_full_match(line, '{TORQUE_FIVE}') AND n IN (5, 6) AND (n = 5 OR reading_ts IS NOT NULL)
"""

PARSED_TORQUE_LINES_SQL = f"""
SELECT line_id, station, received_at, x, y, flag, flag2, flag3, reading_ts FROM ({_TORQUE_PARSED_SQL})
"""

_GROUPED_SQL = f"""
SELECT *, CAST(CASE WHEN trunc(flag) = 0 THEN 0 ELSE 1 END AS INTEGER) AS "group"
FROM ({_TORQUE_PARSED_SQL})
"""

FLAG_GROUPS_SQL = f'SELECT line_id, x, flag, "group" FROM ({_GROUPED_SQL})'

TORQUE_FEATURES_SQL = f"SELECT line_id, [x, flag] AS pair, [x] AS x FROM ({_TORQUE_PARSED_SQL})"

STAND_IN_PREDICTIONS_SQL = f"""
SELECT line_id, station, received_at, line,
       CAST(CASE WHEN x >= 60 THEN 0 ELSE 1 END AS INTEGER) AS prediction
FROM ({_TORQUE_PARSED_SQL})
"""

STAND_IN_ASSIGNMENT_TEXT_SQL = f"""
SELECT line_id, '(' || line || ',' || CASE WHEN x >= 60 THEN '0' ELSE '1' END || ')' AS text
FROM ({_TORQUE_PARSED_SQL})
"""

FIRST_ARRIVALS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY station, line ORDER BY received_at, line_id) AS k,
                  count(*) OVER (PARTITION BY station, line) AS copies
           FROM torque_lines)
SELECT station, line, line_id, received_at, copies FROM r WHERE k = 1
"""

TORQUE_ROW_COUNTS_SQL = f"""
WITH g AS ({_GROUPED_SQL})
SELECT (SELECT count(*) FROM torque_lines) AS rows_read,
       (SELECT count(DISTINCT line_id) FROM torque_lines) AS distinct_lines,
       (SELECT count(*) FROM g) AS well_formed,
       (SELECT count(*) FROM g WHERE "group" = 0) AS group0,
       (SELECT count(*) FROM g WHERE "group" = 1) AS group1
"""

GROUP_MOMENTS_SQL = f"""
WITH g AS ({_GROUPED_SQL})
SELECT "group", count(*) AS n, count(*) / (SELECT count(*) FROM g) AS share,
       avg(x) AS mean, var_pop(x) AS variance, stddev_pop(x) AS dev
FROM g GROUP BY "group"
"""

START_MIXTURE_SQL = f"""
SELECT CAST("group" AS INTEGER) AS component, share AS weight, [mean] AS mean, [[variance]] AS cov
FROM ({GROUP_MOMENTS_SQL})
"""

START_MIXTURE_ASSIGNMENT_SQL = f"""
WITH g AS ({_GROUPED_SQL}),
     m AS ({GROUP_MOMENTS_SQL}),
     p AS (SELECT max(CASE WHEN "group" = 0 THEN share END) AS w0,
                  max(CASE WHEN "group" = 0 THEN mean END) AS m0,
                  max(CASE WHEN "group" = 0 THEN greatest(variance, 1e-12) END) AS v0,
                  max(CASE WHEN "group" = 1 THEN share END) AS w1,
                  max(CASE WHEN "group" = 1 THEN mean END) AS m1,
                  max(CASE WHEN "group" = 1 THEN greatest(variance, 1e-12) END) AS v1 FROM m),
     t AS (SELECT line_id,
                  ln(w0) - 0.5 * (ln(2 * pi()) + ln(v0)) - (x - m0) * (x - m0) / (2 * v0) AS t0,
                  ln(w1) - 0.5 * (ln(2 * pi()) + ln(v1)) - (x - m1) * (x - m1) / (2 * v1) AS t1
           FROM g, p)
SELECT line_id, CAST(CASE WHEN t1 > t0 THEN 1 ELSE 0 END AS INTEGER) AS component,
       greatest(t0, t1) + ln(exp(t0 - greatest(t0, t1)) + exp(t1 - greatest(t0, t1))) AS log_density
FROM t
"""

STATION_READING_PROFILE_SQL = f"""
WITH d AS (SELECT line_id, any_value(station) AS station FROM torque_lines GROUP BY line_id),
     g AS ({_GROUPED_SQL})
SELECT d.station, count(*) AS lines, count(*) - count(g.line_id) AS bad_lines,
       avg(CASE WHEN g."group" = 0 THEN 1.0 WHEN g."group" = 1 THEN 0.0 END) AS tight_share,
       avg(CASE WHEN g."group" = 0 THEN g.x END) AS mean_x0,
       avg(CASE WHEN g."group" = 0 THEN g.y END) AS mean_y0,
       avg(CASE WHEN g."group" = 1 THEN g.x END) AS mean_x1,
       avg(CASE WHEN g."group" = 1 THEN g.y END) AS mean_y1,
       min(g.reading_ts) AS first_ts, max(g.reading_ts) AS last_ts
FROM d LEFT JOIN g USING (line_id) GROUP BY d.station
"""

DAILY_STATION_COUNTS_SQL = f"""
WITH g AS ({_GROUPED_SQL}),
     u AS (SELECT station, line, any_value(reading_ts) AS reading_ts, any_value(x) AS x,
                  any_value("group") AS grp
           FROM g WHERE reading_ts IS NOT NULL GROUP BY station, line)
SELECT station, CAST(reading_ts AS DATE) AS day, count(*) AS readings,
       count_if(grp = 0) AS tight, avg(x) AS mean_x
FROM u GROUP BY ALL
"""
