"""Line validation and parsing, including malformed and padded lines (all made up)."""

import datetime as dt

from pyspark.sql import functions as F

from fieldwork.sources.lines import parse_connection, parse_cover, parse_torque


def _cover_line(values):
    return ",".join(str(v) for v in values)


def test_cover_rules(spark):
    good = [2800] + [1] * 9 + [1, 0, 0, 0] + [0] * 39 + [1] + [2]
    padded = " " + _cover_line(good).replace(",", " , ") + " "
    rows = [
        (1, _cover_line(good)),
        (2, padded),
        (3, _cover_line(good) + ","),          # trailing comma: 56 fields
        (4, _cover_line(good[:-1] + [8])),      # cover type out of range
        (5, _cover_line(good).replace("2800", "NA")),
        (6, ""),
        (7, _cover_line(good[:-1] + [2.5])),    # not an integer type
    ]
    df = spark.createDataFrame(rows, "line_id long, line string")
    out = {r.line_id: r for r in parse_cover(df).collect()}
    assert out[1].reason is None and out[1]["values"][0] == 2800.0 and len(out[1]["values"]) == 55
    assert out[2].reason is None and out[2]["values"] == out[1]["values"]
    for bad in (3, 4, 5, 6, 7):
        assert out[bad].reason is not None, bad
    relaxed = {r.line_id: r.reason for r in parse_cover(df, check_cover_type=False).collect()}
    assert relaxed[4] is None and relaxed[7] is None and relaxed[3] is not None


def test_connection_rules(spark):
    nums = ["0.5"] * 37
    good = ",".join(["3", "tcp", "http", "SF"] + nums + ["normal."])
    rows = [
        (1, good),
        (2, good.replace("normal.", "NORMAL.")),
        (3, good + ",x"),                        # 43 fields
        (4, good.replace("3,tcp", "?,tcp")),    # unknown value
        (5, good[: len(good) // 2]),            # cut in half
    ]
    df = spark.createDataFrame(rows, "line_id long, line string")
    out = {r.line_id: r for r in parse_connection(df).collect()}
    assert out[1].reason is None and out[1].label == "normal." and len(out[1].features) == 38
    assert out[1].features[0] == 3.0 and out[1].service == "http"
    assert out[2].reason is None and out[2].label == "NORMAL."
    for bad in (3, 4, 5):
        assert out[bad].reason is not None


def test_torque_rules(spark):
    rows = [
        (1, "119,53.87,0,0,0,2026/1/5 0:04"),
        (2, " 22 , 21.22 , 5 , 5 , 1 "),         # padded, no time field
        (3, "14,,5,5,1,2026/1/5 5:03"),         # empty field
        (4, "19,nan,5,5,1,2026/1/29 14:15"),
        (5, "torque,angle,flag,flag2,flag3,time"),
        (6, "118;52.77;0;0;0"),
        (7, "1,2,0,0,0,2026/2/30 1:00"),          # impossible date
        (8, "1,2,0,0,0,"),                       # trailing comma
        (9, "1,2,0.9,0,0,2026/12/31 23:59"),
    ]
    df = spark.createDataFrame(
        [(i, "S", dt.datetime(2026, 1, 5), line) for i, line in rows],
        "line_id long, station string, received_at timestamp_ntz, line string")
    out = {r.line_id: r for r in parse_torque(df).collect()}
    assert out[1].reason is None and out[1].reading_ts == dt.datetime(2026, 1, 5, 0, 4)
    assert out[2].reason is None and out[2].reading_ts is None and out[2].x == 22.0
    assert out[9].reason is None and out[9].flag == 0.9
    for bad in (3, 4, 5, 6, 7, 8):
        assert out[bad].reason is not None, bad


def test_duplicates_collapse(spark):
    rows = [(1, "a"), (1, "a"), (2, "a")]
    df = spark.createDataFrame(rows, "line_id long, line string")
    from fieldwork.sources.lines import distinct_lines

    assert sorted(r.line_id for r in distinct_lines(df).collect()) == [1, 2]
    assert distinct_lines(df).where(F.col("line") == "a").count() == 2
