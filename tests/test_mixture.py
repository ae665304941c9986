"""Label-seeded starts, one-variable EM against NumPy, assignment without underflow."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwork.operators import mixture as M
from fieldwork.plans import torque


def _grouped(spark, pairs):
    rows = [(i, float(x), g) for i, (x, g) in enumerate(pairs)]
    return spark.createDataFrame(rows, "line_id long, x double, group int")


def test_start_from_groups(spark):
    df = _grouped(spark, [(120, 0), (122, 0), (8, 1), (10, 1), (12, 1)])
    m = M.init_from_groups(df)
    assert m.weights == pytest.approx([0.4, 0.6])
    assert m.means == pytest.approx([121.0, 10.0])
    assert m.variances == pytest.approx([1.0, 2.666667], abs=1e-6)


def test_empty_group_raises(spark):
    with pytest.raises(ValueError):
        M.init_from_groups(_grouped(spark, [(1.0, 0), (2.0, 0)]))


def _numpy_em(x, w, m, v, tol=1e-4, max_iter=100):
    w, m, v = map(np.array, (w, m, v))
    prev, it, llh = None, 0, None
    while it < max_iter:
        logp = np.log(w) - 0.5 * (np.log(2 * np.pi) + np.log(v)) - (x[:, None] - m) ** 2 / (2 * v)
        top = logp.max(axis=1, keepdims=True)
        lse = top[:, 0] + np.log(np.exp(logp - top).sum(axis=1))
        r = np.exp(logp - lse[:, None])
        prev, llh = llh, lse.sum()
        s0 = r.sum(axis=0)
        m_new = (r * x[:, None]).sum(axis=0) / s0
        v = (r * (x[:, None] - m_new) ** 2).sum(axis=0) / s0
        w, m = s0 / len(x), m_new
        it += 1
        if prev is not None and abs(llh - prev) <= tol:
            break
    return w, m, v, it, llh


def test_em_matches_numpy_and_likelihood_rises(spark):
    rng = np.random.default_rng(3)
    xs = np.concatenate([rng.normal(118, 0.6, 300).round(), rng.normal(12, 4, 200).round()])
    groups = [0] * 300 + [1] * 200
    df = _grouped(spark, list(zip(xs.tolist(), groups)))
    start = M.init_from_groups(df)
    fitted = M.em_1d(M.histogram(df), start)
    w, m, v, it, llh = _numpy_em(xs, start.weights, start.means, start.variances)
    assert fitted.iterations == it
    assert fitted.weights == pytest.approx(list(w), rel=1e-6)
    assert fitted.means == pytest.approx(list(m), rel=1e-6)
    assert fitted.variances == pytest.approx(list(v), rel=1e-6)
    assert fitted.log_likelihood == pytest.approx(llh, rel=1e-9)
    assert sum(fitted.weights) == pytest.approx(1.0)
    prev = -math.inf
    for steps in range(1, 4):
        one = M.em_1d(M.histogram(df), start, tol=-1.0, max_iter=steps)
        assert one.log_likelihood >= prev - 1e-9
        prev = one.log_likelihood


def test_assignment_far_from_narrow_component(spark):
    mix = M.Mixture1D([0.5, 0.5], [121.0, 10.0], [0.05, 11.0])
    df = spark.createDataFrame([(1, 121.0), (2, 10.0), (3, 300.0), (4, -500.0)], "line_id long, x double")
    out = {r.line_id: r for r in M.assign(df, mix).collect()}
    assert out[1].component == 0 and out[2].component == 1
    assert out[4].component == 1 and math.isfinite(out[4].log_density)
    assert math.isfinite(out[3].log_density)


def test_assignment_tie_goes_to_zero(spark):
    mix = M.Mixture1D([0.5, 0.5], [0.0, 2.0], [1.0, 1.0])
    df = spark.createDataFrame([(1, 1.0)], "line_id long, x double")
    assert M.assign(df, mix).first().component == 0


def test_em_per_group_matches_single(spark):
    rng = np.random.default_rng(5)
    rows = []
    for st in ("A", "B"):
        xs = np.concatenate([rng.normal(100, 1, 80).round(), rng.normal(10, 3, 40).round()])
        rows += [(st, float(x), 0 if k < 80 else 1) for k, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "station string, x double, group int")

    agg = df.groupBy("station").agg(
        F.count(F.lit(1)).alias("rows"),
        *[a for g in (0, 1) for a in (
            (F.count_if(F.col("group") == g) / F.count(F.lit(1))).alias(f"w{g}"),
            F.avg(F.when(F.col("group") == g, F.col("x"))).alias(f"m{g}"),
            F.var_pop(F.when(F.col("group") == g, F.col("x"))).alias(f"v{g}"))])
    fitted = {(r.station, r.component): r for r in
              M.em_1d_by_group(M.histogram(df, ["station"]), agg.drop("rows"), "station").collect()}
    single = M.em_1d(M.histogram(df.where(F.col("station") == "A")),
                     M.init_from_groups(df.where(F.col("station") == "A")))
    assert fitted[("A", 0)].mean == pytest.approx(single.means[0], rel=1e-9)
    assert fitted[("A", 1)].variance == pytest.approx(single.variances[1], rel=1e-9)


def test_flag_review_lists_joints_on_the_other_side_of_the_mixture(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    mixture = {r.component: r for r in torque.gmm_components(spark, data_dir).where("model = 'fitted'").collect()}
    want = {}
    for r in torque.parse_torque_lines(spark, data_dir).collect():
        logs = [math.log(m.weight) - math.log(m.variance) / 2 - (r.x - m.mean) ** 2 / (2 * m.variance)
                for _, m in sorted(mixture.items())]
        component, group = int(logs[1] > logs[0]), int(int(r.flag) != 0)
        if component != group:
            want[r.line_id] = (group, component, 1 / (1 + math.exp(-abs(logs[0] - logs[1]))))
    found = torque.torque_flag_review_job(spark, data_dir, scratch + "/job").collect()
    assert want and {r.line_id: (r.flag_group, r.component, pytest.approx(r.probability)) for r in found} == want
    assert spark.read.parquet(f"{scratch}/job/quarantine").count() > 0
