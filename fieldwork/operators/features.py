"""Feature preparation: labelled examples, one-hot collapsing, moments, z-scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.numeric import trunc_toward_zero

# cover layout: ten continuous fields, a 4-wide and a 40-wide one-hot block, the type
COVER_CONTINUOUS = 10
WILDERNESS = (10, 4)   # (first field, width)
SOIL = (14, 40)


def labeled_points(cover: DataFrame, values: str = "values") -> DataFrame:
    """``(line_id, label, features)``: all fields but the last; label = last - 1."""
    v = F.col(values)
    return cover.select(
        "line_id",
        (F.element_at(v, -1) - 1).alias("label"),
        F.slice(v, 1, F.size(v) - 1).alias("features"),
    )


def first_hot(v: Column, start: int, width: int) -> Column:
    """0-based position of the first 1.0 in ``v[start:start+width]``; -1 if none."""
    return (F.array_position(F.slice(v, start + 1, width), 1.0) - 1).cast("double")


def collapse_one_hot(cover: DataFrame, values: str = "values") -> DataFrame:
    """Replace the wilderness and soil one-hot blocks by their category codes.

    Gives 12 features: ten continuous, the wilderness code 0-3 and the soil
    code 0-39. A block with no 1 gives -1 (callers quarantine those rows
    before fitting); with several 1s the first wins.
    """
    v = F.col(values)
    feats = F.concat(
        F.slice(v, 1, COVER_CONTINUOUS),
        F.array(first_hot(v, *WILDERNESS), first_hot(v, *SOIL)),
    )
    return cover.select(
        "line_id", (F.element_at(v, -1) - 1).alias("label"), feats.alias("features")
    )


def numeric_features_with_label(connections: DataFrame) -> DataFrame:
    """Connection rows as ``(line_id, label, features)``; symbolic fields dropped."""
    return connections.select("line_id", "label", "features")


def select_torque_features(readings: DataFrame) -> DataFrame:
    """``pair`` = [torque, flag]; ``x`` = [torque] for the one-variable mixture."""
    return readings.select(
        "line_id",
        F.array("x", "flag").alias("pair"),
        F.array("x").alias("x"),
    )


def flag_group(flag: Column) -> Column:
    """0 when the flag truncates toward zero to 0 (0.9 and -0.9 included), else 1."""
    return F.when(trunc_toward_zero(flag) == 0, 0).otherwise(1).cast("int")


def split_by_flag(readings: DataFrame) -> DataFrame:
    """Give each torque reading its flag group."""
    return readings.select("line_id", "x", "flag", flag_group(F.col("flag")).alias("group"))


def feature_moments(df: DataFrame, width: int, col: str = "features") -> DataFrame:
    """Per position: n, total, sum of squares, mean and population deviation.

    Values are exploded with their position and aggregated per position.
    Each task folds its rows into ``width`` partial buffers, so only those
    partials are shuffled whatever the row count; the narrow aggregate stays
    in generated code (a ``5 * width``-wide one does not). The deviation uses
    Spark's merged central moments, which stay accurate when the mean is large.
    """
    v = F.col(col)
    checked = F.when(F.size(v) == width, v).otherwise(
        F.raise_error(F.lit("vector width differs from the expected width")))
    cells = df.select(F.posexplode(checked).alias("position", "x"))
    return cells.groupBy(F.col("position").cast("int").alias("position")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("total"),
        F.sum(F.col("x") * F.col("x")).alias("sum_sq"),
        F.avg("x").alias("mean"),
        F.stddev_pop("x").alias("dev"),
    )


def standardize_with(df: DataFrame, means: Sequence[float], devs: Sequence[float],
                     col: str = "features", out: str = "z") -> DataFrame:
    """z[i] = (v[i] - mean[i]) / dev[i], or only v[i] - mean[i] where dev[i] <= 0.

    The statistics are literals in one array expression, so the projection
    stays in generated code and needs no join.
    """
    v = F.col(col)
    z = []
    for i, (m, d) in enumerate(zip(means, devs)):
        centred = v[i] - F.lit(float(m))
        z.append(centred / F.lit(float(d)) if d and d > 0 else centred)
    check = F.when(F.size(v) == len(means), F.array(*z)).otherwise(
        F.raise_error(F.lit("vector width differs from the statistics"))
    )
    return df.withColumn(out, check)


def moments_table(df: DataFrame, width: int, col: str = "features"):
    """Collect the per-position means and deviations (``width`` pairs)."""
    rows = feature_moments(df, width, col).orderBy("position").collect()
    return [r["mean"] for r in rows], [r["dev"] for r in rows], rows


def standardize(df: DataFrame, width: int, col: str = "features", out: str = "z"):
    """Z-scores with the population mean and deviation over all rows of ``df``.

    Returns ``(standardised DataFrame, moments rows)``. Only the ``width``
    means and deviations travel to the driver.
    """
    means, devs, rows = moments_table(df, width, col)
    return standardize_with(df, means, devs, col, out), rows
