"""Streams stop and resume on their checkpoint without losing or double counting."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fieldwork.operators import features as FT
from fieldwork.sources.lines import distinct_lines, parse_torque
from fieldwork.streaming import jobs as J
from fieldwork.streaming.sinks import run_available, stream_table


def _write_parts(data_root, scratch, name, parts, order):
    table = pq.read_table(os.path.join(data_root, "sf0.001", f"{name}.parquet")).sort_by(order)
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        paths.append((os.path.join(scratch, f"{name}-{i:03d}.parquet"), chunk))
    return table, paths


def test_station_counts_resume(spark, data_root, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    table, parts = _write_parts(data_root, src, "torque_lines", 3, "received_at")
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    schema = spark.createDataFrame(table.slice(0, 1).to_pandas()).schema
    for path, chunk in parts[:2]:
        pq.write_table(chunk, path)
    run_available(J.start_station_counts(stream_table(spark, src, "torque_lines", schema), out, cp))
    first = {(r.station, r.group): r.lines for r in J.read_station_counts(spark, out).collect()}
    pq.write_table(parts[2][1], parts[2][0])
    run_available(J.start_station_counts(stream_table(spark, src, "torque_lines", schema), out, cp))
    # a restart with no new files changes nothing
    run_available(J.start_station_counts(stream_table(spark, src, "torque_lines", schema), out, cp))
    got = {(r.station, r.group): r.lines for r in J.read_station_counts(spark, out).collect()}

    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "torque_lines.parquet"))
    parsed = parse_torque(distinct_lines(raw))
    grp = F.when(F.col("reason").isNotNull(), -1).otherwise(FT.flag_group(F.col("flag")))
    want = {(r.station, r.g): r.n for r in
            parsed.groupBy("station", grp.alias("g")).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == want
    assert sum(first.values()) < sum(got.values())


def test_wiki_term_counts_equal_batch(spark, data_root, scratch):
    from fieldwork.plans import wiki

    src = os.path.join(scratch, "src")
    os.makedirs(src)
    table, parts = _write_parts(data_root, src, "wiki_records", 2, "offset")
    for path, chunk in parts:
        pq.write_table(chunk, path)
    d = os.path.join(data_root, "sf0.001")
    lex = spark.read.parquet(os.path.join(d, "lemma_lexicon.parquet"))
    stop = spark.read.parquet(os.path.join(d, "stopwords.parquet"))
    out = os.path.join(scratch, "out")
    q = J.start_term_frequencies(stream_table(spark, src, "wiki_records"), lex, stop, out,
                                 os.path.join(scratch, "quarantine"), os.path.join(scratch, "cp"))
    run_available(q)
    got = sorted(tuple(r) for r in J.read_term_frequencies(spark, out).collect())
    want = sorted(tuple(r) for r in wiki.term_frequencies(spark, d).collect())
    assert got == want


def test_watermark_windows_drop_lines_for_closed_windows(spark, scratch):
    import datetime as dt

    import pyarrow as pa

    src = os.path.join(scratch, "src")
    os.makedirs(src)

    # made-up readings for one station; reading time is the sixth field
    def rows(times, first_id):
        out = []
        for i, (h, m) in enumerate(times):
            t = dt.datetime(2026, 1, 5, h, m)
            out.append({"line_id": first_id + i, "station": "S",
                        "received_at": t + dt.timedelta(minutes=5),
                        "line": f"100,50.0,0,0,0,2026/1/5 {h}:{m:02d}"})
        return pa.Table.from_pylist(out, schema=pa.schema([
            ("line_id", pa.int64()), ("station", pa.string()),
            ("received_at", pa.timestamp("us")), ("line", pa.string())]))

    batches = [[(10, 0), (10, 30), (11, 10), (13, 30)], [(14, 0)], [(10, 45), (12, 20)]]
    for i, times in enumerate(batches):
        path = os.path.join(src, f"torque_lines-{i:03d}.parquet")
        pq.write_table(rows(times, 100 * i), path)
        os.utime(path, (1_000_000 * (i + 1), 1_000_000 * (i + 1)))
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    run_available(J.start_watermark_windows(
        stream_table(spark, src, "torque_lines", files_per_batch=1), out, cp))
    got = {r.window_start.hour: r.readings for r in J.read_watermark_windows(spark, out).collect()}
    # one file per micro-batch; late rows are filtered with the previous
    # batch's watermark, so 10:45 (third batch, watermark 11:30) is dropped,
    # windows up to 12:00 (14:00 - 2 h) are closed, [12, 13) stays open
    assert got == {10: 2, 11: 1}


def test_results_do_not_depend_on_the_order_of_files(spark, data_root, scratch):
    """Files delivered newest first, one per batch, give what the whole table gives."""
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    table, parts = _write_parts(data_root, src, "torque_lines", 4, "received_at")
    for i, (path, chunk) in enumerate(reversed(parts)):
        pq.write_table(chunk, path)
        os.utime(path, (1_000_000 * (i + 1),) * 2)
    zone = spark.conf.get("spark.sql.session.timeZone")
    raw = distinct_lines(spark.read.parquet(os.path.join(data_root, "sf0.001", "torque_lines.parquet")))
    timed = parse_torque(raw).where("reason is null and reading_ts is not null")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        stream = stream_table(spark, src, "torque_lines", files_per_batch=1)
        out = os.path.join(scratch, "hourly")
        run_available(J.start_hourly_windows(stream, out, f"{out}-checkpoint"))
        hours = J.read_hourly_windows(spark, out).collect()
        late = os.path.join(scratch, "late")
        run_available(J.start_late_lines(stream, late, f"{late}-checkpoint"))
        assert J.read_late_lines(spark, late).count() == timed.where(
            "received_at > reading_ts + interval 1 hour").count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    want = {}
    for r in timed.select("station", "reading_ts").collect():
        key = r.station, r.reading_ts.replace(minute=0)
        want[key] = want.get(key, 0) + 1
    assert {(r.station, r.window_start): r.readings for r in hours} == want
