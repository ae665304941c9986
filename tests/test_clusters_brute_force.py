"""Standardisation and nearest per-label centroids against NumPy on the sf0.001 tables."""

import os
import re

import numpy as np
import pyarrow.parquet as pq

from fieldwork.functions.numeric import NUMBER
from fieldwork.plans import connection

FIELD = re.compile(rf"^ *{NUMBER} *$")


def _records(d):
    rows = {}
    for r in pq.read_table(os.path.join(d, "connection_lines.parquet")).to_pylist():
        parts = r["line"].split(",")
        if len(parts) != 42:
            continue
        nums = [parts[0]] + parts[4:41]
        if all(FIELD.match(p) for p in nums):
            rows[r["line_id"]] = (parts[41], [float(p) for p in nums])
    return rows


def test_standardise_and_assign_match_numpy(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    rows = _records(d)
    ids = sorted(rows)
    x = np.array([rows[i][1] for i in ids])
    mean, dev = x.mean(axis=0), x.std(axis=0)
    z = np.where(dev > 0, (x - mean) / np.where(dev > 0, dev, 1), x - mean)

    got_z = {r.line_id: r.z for r in connection.standardize(spark, d).collect()}
    assert set(got_z) == set(ids)
    assert np.allclose(np.array([got_z[i] for i in ids]), z, rtol=1e-9, atol=1e-9)

    labels = sorted({rows[i][0] for i in ids})
    cents = np.array([z[[rows[i][0] == lab for i in ids]].mean(axis=0) for lab in labels])
    dist = np.sqrt(((z[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2))
    want = dist.argmin(axis=1)
    got = {r.line_id: (r.cluster, r.distance) for r in connection.distance_to_centroid(spark, d).collect()}
    assert [got[i][0] for i in ids] == list(want)
    assert np.allclose([got[i][1] for i in ids], dist.min(axis=1), rtol=1e-9, atol=1e-9)
