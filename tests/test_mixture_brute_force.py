"""The seeded torque mixtures against a NumPy EM over the sf0.001 table."""

import datetime as dt
import math
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from fieldwork.functions.numeric import NUMBER
from fieldwork.plans import torque

FIELD = re.compile(rf"^ *{NUMBER} *$")
TIME = re.compile(r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{2})$")


def _well_formed(line):
    parts = line.split(",")
    if len(parts) not in (5, 6) or not all(FIELD.match(p) for p in parts[:5]):
        return None
    if len(parts) == 6:
        m = TIME.match(parts[5].strip(" "))
        if not m:
            return None
        try:
            dt.datetime(*[int(g) for g in m.groups()])
        except ValueError:
            return None
    return [float(p) for p in parts[:5]]


def _readings(d):
    out = {}
    for r in pq.read_table(os.path.join(d, "torque_lines.parquet")).to_pylist():
        v = _well_formed(r["line"])
        if v is not None:
            out[r["line_id"]] = (r["station"], v[0], 0 if math.trunc(v[2]) == 0 else 1)
    return out


def _em(x, groups, tol=1e-4, max_iter=100):
    w = np.array([np.mean(groups == g) for g in (0, 1)])
    m = np.array([x[groups == g].mean() for g in (0, 1)])
    v = np.array([x[groups == g].var() for g in (0, 1)])
    prev, llh, it = None, None, 0
    while it < max_iter:
        logp = np.log(w) - 0.5 * (np.log(2 * np.pi) + np.log(v)) - (x[:, None] - m) ** 2 / (2 * v)
        top = logp.max(axis=1, keepdims=True)
        lse = top[:, 0] + np.log(np.exp(logp - top).sum(axis=1))
        r = np.exp(logp - lse[:, None])
        prev, llh = llh, lse.sum()
        s0 = r.sum(axis=0)
        m = (r * x[:, None]).sum(axis=0) / s0
        v = (r * (x[:, None] - m) ** 2).sum(axis=0) / s0
        w = s0 / len(x)
        it += 1
        if prev is not None and abs(llh - prev) <= tol:
            break
    return w, m, v, it, llh


def test_seeded_fit_matches_numpy(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    rows = _readings(d)
    x = np.array([v[1] for v in rows.values()])
    g = np.array([v[2] for v in rows.values()])
    w, m, v, it, llh = _em(x, g)
    got = {r.component: r for r in torque.fit_gmm_seeded(spark, d).collect()}
    for j in (0, 1):
        assert got[j].weight == pytest.approx(w[j], rel=1e-6)
        assert got[j].mean == pytest.approx(m[j], rel=1e-6)
        assert got[j].variance == pytest.approx(v[j], rel=1e-6)
        assert got[j].iterations == it
        assert got[j].log_likelihood == pytest.approx(llh, rel=1e-9)


def test_station_mixtures_match_numpy(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    rows = _readings(d)
    got = {(r.station, r.component): r for r in torque.station_seeded_mixtures(spark, d).collect()}
    stations = {}
    for st, x, g in rows.values():
        stations.setdefault(st, []).append((x, g))
    expected = set()
    for st, pts in stations.items():
        x = np.array([p[0] for p in pts])
        g = np.array([p[1] for p in pts])
        if (g == 0).sum() == 0 or (g == 1).sum() == 0:
            continue
        if x[g == 0].var() == 0 or x[g == 1].var() == 0:
            continue
        expected.add(st)
        w, m, v, _, _ = _em(x, g)
        for j in (0, 1):
            assert got[(st, j)].mean == pytest.approx(m[j], rel=1e-6)
            assert got[(st, j)].variance == pytest.approx(v[j], rel=1e-6)
            assert got[(st, j)].rows == len(pts)
    assert {s for s, _ in got} == expected
