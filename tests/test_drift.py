"""Drifts of series cut into blocks, against sums taken reading by reading."""

import os
import random
import statistics
from collections import defaultdict

import pytest

from fieldwork.operators.drift import drifts
from fieldwork.plans import torque


def drifts_one_by_one(readings):
    """(series, direction, first id, start, alarm, readings, peak) of rows (series, at, id, value), in plain Python."""
    series, out = defaultdict(list), []
    for name, at, key, value in readings:
        series[name].append((at, key, value))
    for name, rows in series.items():
        rows.sort()
        mean, dev = statistics.fmean(r[2] for r in rows), statistics.pstdev([r[2] for r in rows])
        for direction, sign in (("up", 1), ("down", -1)) if dev else ():
            level, run = 0.0, []
            for at, key, value in [*rows, (None, None, None)]:
                level = max(0.0, level + sign * (value - mean) / dev - 0.5) if at is not None else 0.0
                if level > 0:
                    run.append((at, key, level))
                    continue
                high = [r[0] for r in run if r[2] > 5]
                if high:
                    out.append((name, direction, run[0][1], run[0][0], high[0], len(run), pytest.approx(max(r[2] for r in run))))
                run = []
    return sorted(out, key=lambda r: r[:3])


@pytest.mark.parametrize("block", [7, 1000])
def test_drifts_cross_blocks(spark, block):
    draw = random.Random(2)
    rows = [("steady", i, i, 5.0) for i in range(20)] + [("single", 1, 1, 5.0)]
    for name in ("a", "b"):
        level = 0.0
        for i in range(800):
            level = level if draw.random() > 0.03 else draw.choice([-2.0, 0.0, 2.0])
            rows.append((name, i // 2, 1000 - i, level + draw.gauss(0, 1)))
    table = spark.createDataFrame([*rows, (None, 1, 1, 2.0), ("a", 1, 5000, None)], "series string, at long, id long, value double")
    got = sorted(map(tuple, drifts(table, block=block).collect()))
    assert got == drifts_one_by_one(rows) and len(got) > 10
    assert drifts(table.limit(0)).count() == 0


def test_station_drifts_equal_sums_over_all_readings(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    got = sorted((tuple(r) for r in torque.torque_drift_job(spark, folder, scratch).collect()), key=lambda r: r[:3])
    parsed = torque.parse_torque_lines(spark, folder).join(
        spark.read.parquet(f"{folder}/torque_lines.parquet").select("line_id", "line").distinct(), "line_id")
    tight = {r.line_id for r in torque.torque_seeded_mixture_job(spark, folder).where("component = 0").collect()}
    readings, seen = [], set()
    for r in sorted(parsed.collect(), key=lambda r: r.line_id):
        if r.line_id in tight and not (r.reading_ts and (r.station, r.line) in seen):
            seen.add((r.station, r.line))
            readings.append((r.station, r.reading_ts or r.received_at, r.line_id, r.x))
    assert got == drifts_one_by_one(readings) and got
    assert spark.read.parquet(f"{scratch}/quarantine").count() > 0
