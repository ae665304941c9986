"""Gaussian mixtures: label-seeded starts, one-variable EM, assignment, tables.

The mixture table layout is ``(component int, weight double, mean
array<double>, cov array<array<double>>)``; one-variable mixtures use 1-element
means and 1x1 covariances.

Seeded EM runs on DataFrames. The data are first compressed to an exact
histogram ``(group keys, x, count)``; EM statistics are weighted sums, so this
changes no result while the rows each iteration touches shrink to the
distinct values. Each iteration is then one aggregate whose parameters are
literals (or, per group, a joined table), and responsibilities use
log-sum-exp so a point far from a narrow component does not underflow.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import GaussianMixture, GaussianMixtureModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.runtime import cut_lineage, new_output_dir

MIXTURE_SCHEMA = "component int, weight double, mean array<double>, cov array<array<double>>"
LOG_2PI = math.log(2.0 * math.pi)
VARIANCE_FLOOR = 1e-12
# steps of grouped EM between two written parameter tables
STEPS_PER_TABLE = 4


@dataclass
class Mixture1D:
    """A one-variable mixture held on the driver (it has a handful of numbers)."""

    weights: list[float]
    means: list[float]
    variances: list[float]
    iterations: int = 0
    log_likelihood: float | None = None

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (j, float(w), [float(m)], [[float(v)]])
            for j, (w, m, v) in enumerate(zip(self.weights, self.means, self.variances))
        ]
        return spark.createDataFrame(rows, MIXTURE_SCHEMA)

    @staticmethod
    def from_table(table: DataFrame) -> "Mixture1D":
        rows = table.orderBy("component").collect()
        return Mixture1D(
            [r["weight"] for r in rows], [r["mean"][0] for r in rows],
            [r["cov"][0][0] for r in rows],
        )


# -------------------------------------------------------------- group moments


def group_moments(df: DataFrame, group: str = "group", x: str = "x") -> DataFrame:
    """Per group: n, share of all rows, mean, population variance and deviation."""
    per = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean"), F.var_pop(x).alias("variance"))
    # one row per group: the window sees at most a handful of rows
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return per.select(
        group, "n", (F.col("n") / total).alias("share"), "mean", "variance",
        F.sqrt("variance").alias("dev"),
    )


def init_from_groups(df: DataFrame, groups: Sequence[int] = (0, 1), group: str = "group",
                     x: str = "x") -> Mixture1D:
    """Start mixture: component j = group j, weight = share, mean, population variance.

    Raises when a group is empty.
    """
    rows = {r[group]: r for r in group_moments(df, group, x).collect()}
    missing = [g for g in groups if g not in rows]
    if missing:
        raise ValueError(f"flag group(s) {missing} have no rows; cannot seed the mixture")
    return Mixture1D(
        [rows[g]["share"] for g in groups], [rows[g]["mean"] for g in groups],
        [rows[g]["variance"] for g in groups],
    )


# ------------------------------------------------------------- log densities


def log_component(x: Column, w, m, v) -> Column:
    """ln w + ln N(x; m, v) with column or literal parameters."""
    w, m, v = (p if isinstance(p, Column) else F.lit(float(p)) for p in (w, m, v))
    v = F.greatest(v, F.lit(VARIANCE_FLOOR))
    return F.ln(w) - 0.5 * (F.lit(LOG_2PI) + F.ln(v)) - (x - m) * (x - m) / (2.0 * v)


def log_sum_exp(terms: Sequence[Column]) -> Column:
    top = F.greatest(*terms) if len(terms) > 1 else terms[0]
    return top + F.ln(sum((F.exp(t - top) for t in terms), F.lit(0.0)))


def argmax_first(terms: Sequence[Column]) -> Column:
    """Index of the largest term, ties to the lowest index."""
    best = F.lit(0)
    best_val = terms[0]
    for j, t in enumerate(terms[1:], start=1):
        best = F.when(t > best_val, F.lit(j)).otherwise(best)
        best_val = F.greatest(best_val, t)
    return best.cast("int")


def assign(df: DataFrame, mixture: Mixture1D, x: str = "x") -> DataFrame:
    """Add ``component`` (most probable, ties to 0) and ``log_density``."""
    xc = F.col(x)
    terms = [log_component(xc, w, m, v)
             for w, m, v in zip(mixture.weights, mixture.means, mixture.variances)]
    return df.withColumn("component", argmax_first(terms)).withColumn(
        "log_density", log_sum_exp(terms))


# ----------------------------------------------------------------------- EM


def histogram(df: DataFrame, keys: Sequence[str] = (), x: str = "x") -> DataFrame:
    """Exact ``(keys..., x, c)`` counts, written to the checkpoint for reuse by EM."""
    return cut_lineage(df.groupBy(*keys, x).agg(F.count(F.lit(1)).alias("c")))


def _em_sums(hist: DataFrame, k: int, params, x: str = "x", keys: Sequence[str] = ()):
    """Aggregate expressions of one E-step. ``params(j)`` gives (w, m, v) columns/literals."""
    xc, c = F.col(x), F.col("c")
    terms = [log_component(xc, *params(j)) for j in range(k)]
    lse = log_sum_exp(terms)
    aggs = [F.sum(c * lse).alias("llh"), F.sum(c).alias("n")]
    for j in range(k):
        m = params(j)[1]
        m = m if isinstance(m, Column) else F.lit(float(m))
        r = c * F.exp(terms[j] - lse)
        d = xc - m
        aggs += [F.sum(r).alias(f"s0_{j}"), F.sum(r * d).alias(f"s1_{j}"),
                 F.sum(r * d * d).alias(f"s2_{j}")]
    return aggs


def _m_step(row, k: int, old_means: Sequence[float]):
    n = row["n"]
    w, m, v = [], [], []
    for j in range(k):
        s0, s1, s2 = row[f"s0_{j}"], row[f"s1_{j}"], row[f"s2_{j}"]
        shift = s1 / s0 if s0 > 0 else 0.0
        w.append(s0 / n)
        m.append(old_means[j] + shift)
        v.append(max(s2 / s0 - shift * shift, 0.0) if s0 > 0 else 0.0)
    return w, m, v


def em_1d(hist: DataFrame, start: Mixture1D, tol: float = 1e-4, max_iter: int = 100,
          x: str = "x") -> Mixture1D:
    """EM for a one-variable mixture from a fixed start; no randomness.

    Each step computes, with the current parameters, the total
    log-likelihood L and the responsibility-weighted sums, then updates
    weights, means and variances. Stops when L moves by at most ``tol`` or
    after ``max_iter`` steps; ``log_likelihood`` is the last step's L.
    """
    k = len(start.weights)
    cur = Mixture1D(list(start.weights), list(start.means), list(start.variances))
    llh, prev, it = None, None, 0
    while it < max_iter:
        params = (lambda j, c=cur: (c.weights[j], c.means[j], c.variances[j]))
        row = hist.agg(*_em_sums(hist, k, params, x)).first()
        w, m, v = _m_step(row, k, cur.means)
        prev, llh = llh, row["llh"]
        cur = Mixture1D(w, m, v)
        it += 1
        if prev is not None and abs(llh - prev) <= tol:
            break
    cur.iterations, cur.log_likelihood = it, llh
    return cur


def em_1d_by_group(hist: DataFrame, start: DataFrame, key: str, k: int = 2,
                   tol: float = 1e-4, max_iter: int = 100, x: str = "x") -> DataFrame:
    """One-variable EM run independently for every value of ``key``.

    ``start`` has one row per key with columns ``w{j}, m{j}, v{j}``. Parameters
    stay in a table like it, which is joined to the per-key histogram for every
    step; only the number of keys that still change reaches the driver. Several
    steps share a plan, then the table is written. A hot key costs no more than
    its distinct values, because the histogram already collapsed its rows.
    """
    spark = hist.sparkSession
    folder = new_output_dir(spark, "mixtures-by-group")
    parameters = [f"{p}{j}" for j in range(k) for p in ("w", "m", "v")]
    state = start.select(key, *parameters, F.lit(None).cast("double").alias("llh"), F.lit(0).alias("iterations"),
                         F.lit(False).alias("done"))
    finished, taken = [], 0
    while taken < max_iter:
        steps = min(STEPS_PER_TABLE, max_iter - taken)
        for _ in range(steps):
            state = _em_step(hist, state, key, k, tol, x)
        taken += steps
        state.write.parquet(f"{folder}/{taken}")
        written = spark.read.parquet(f"{folder}/{taken}")
        finished.append(written.where("done") if taken < max_iter else written)
        state = written.where("not done")
        if state.isEmpty():
            break
    fitted = finished[0]
    for more in finished[1:]:
        fitted = fitted.unionByName(more)
    components = F.array(*(F.struct(F.lit(j).alias("component"), F.col(f"w{j}").alias("weight"), F.col(f"m{j}").alias(
        "mean"), F.col(f"v{j}").alias("variance")) for j in range(k)))
    return fitted.select(key, F.inline(components), "iterations", F.col("llh").alias("log_likelihood")).select(
        key, "component", "weight", "mean", "variance", "iterations", "log_likelihood")


def _em_step(hist: DataFrame, state: DataFrame, key: str, k: int, tol: float, x: str) -> DataFrame:
    """Parameters after one more step; those of keys that are done stay."""
    old = state.select(key, F.struct(*(c for c in state.columns if c != key)).alias("old"))
    joined = hist.join(old, key)
    sums = joined.groupBy(key, "old").agg(*_em_sums(
        joined, k, lambda j: tuple(F.col(f"old.{p}{j}") for p in ("w", "m", "v")), x))
    new = []
    for j in range(k):
        total, shift = F.col(f"s0_{j}"), F.coalesce(F.try_divide(f"s1_{j}", f"s0_{j}"), F.lit(0.0))
        spread = F.coalesce(F.try_divide(f"s2_{j}", f"s0_{j}"), F.lit(0.0)) - shift * shift
        new += [(f"w{j}", total / F.col("n")), (f"m{j}", F.col(f"old.m{j}") + shift),
                (f"v{j}", F.greatest(spread, F.lit(0.0)))]
    new += [("llh", F.col("llh")), ("iterations", F.col("old.iterations") + 1),
            ("done", F.coalesce(F.abs(F.col("llh") - F.col("old.llh")) <= tol, F.lit(False)))]
    return sums.select(key, *(F.when(F.col("old.done"), F.col(f"old.{name}")).otherwise(value).alias(name)
                              for name, value in new))


# --------------------------------------------------- multivariate (pyspark.ml)


def fit_gmm(df: DataFrame, col: str = "v", k: int = 2, tol: float = 1e-4,
            max_iter: int = 100, seed: int = 42) -> GaussianMixtureModel:
    """Full-covariance EM from a random start (``pyspark.ml``).

    A singular covariance (collinear fields) is accepted: densities use a
    pseudo-inverse and pseudo-determinant.
    """
    est = GaussianMixture(k=k, tol=tol, maxIter=max_iter, seed=seed,
                          featuresCol="vec", predictionCol="component",
                          probabilityCol="probability")
    return est.fit(df.withColumn("vec", array_to_vector(F.col(col))))


def model_table(model: GaussianMixtureModel) -> DataFrame:
    """Mixture table of a fitted multivariate model."""
    g = model.gaussiansDF
    spark = g.sparkSession
    rows = []
    for j, (w, r) in enumerate(zip(model.weights, g.collect())):
        cov = r["cov"].toArray().tolist()
        rows.append((j, float(w), [float(x) for x in r["mean"]], cov))
    return spark.createDataFrame(rows, MIXTURE_SCHEMA)


def assign_multivariate(model: GaussianMixtureModel, df: DataFrame, col: str = "v") -> DataFrame:
    """Add ``component``, the one with the highest weighted log density; ties go to the lowest.

    Log densities are compared because densities far from every component are
    all zero in floating point. Directions without variance are left out, as
    in a pseudo-inverse.
    """
    def log_density(weight: float, mean: np.ndarray, covariance: np.ndarray) -> Column:
        values, vectors = np.linalg.eigh(covariance)
        real = values > np.finfo(float).eps * len(values) * values.max()
        distance = F.lit(0.0)
        for value, axis in zip(values[real], vectors.T[real]):
            along = sum((float(a) * (F.get(F.col(col), F.lit(i)) - float(m))
                         for i, (a, m) in enumerate(zip(axis, mean))), F.lit(0.0))
            distance += along * along / float(value)
        return F.lit(float(np.log(weight) - np.log(values[real]).sum() / 2)) - distance / 2

    scores = [log_density(w, r["mean"].toArray(), r["cov"].toArray())
              for w, r in zip(model.weights, model.gaussiansDF.collect())]
    return df.withColumn("_scores", F.array(*scores)).withColumn(
        "component", (F.array_position("_scores", F.array_max("_scores")) - 1).cast("int")).drop("_scores")


__all__ = [
    "MIXTURE_SCHEMA", "Mixture1D", "argmax_first", "assign", "assign_multivariate",
    "em_1d", "em_1d_by_group", "fit_gmm", "group_moments", "histogram", "init_from_groups",
    "log_component", "log_sum_exp", "model_table",
]
