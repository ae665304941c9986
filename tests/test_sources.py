"""Readers and page records: numeric text files, XML pages, newest-revision upsert.

The page records below are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from fieldwork.sources.lines import read_numeric_csv
from fieldwork.sources.wiki import latest_revisions, merge_latest, parse_pages, read_xml_records


def _page(pid, rev, ts, text, title="Tëst &amp; title"):
    body = f'<text xml:space="preserve">{text}</text>' if text is not None else "<text />"
    return (f"<page>\n  <title>{title}</title>\n  <ns>0</ns>\n  <id>{pid}</id>\n  <revision>\n"
            f"    <id>{rev}</id>\n    <timestamp>{ts}</timestamp>\n    {body}\n  </revision>\n</page>")


def test_numeric_csv(spark, scratch):
    path = os.path.join(scratch, "nums.txt")
    with open(path, "w") as f:
        f.write("1,2.5,3\n 4 , 5 ,6\n")
    rows = [r["values"] for r in read_numeric_csv(spark, path, 3).collect()]
    assert rows == [[1.0, 2.5, 3.0], [4.0, 5.0, 6.0]]
    with open(path, "a") as f:
        f.write("7,x,9\n")
    with pytest.raises(Exception):
        read_numeric_csv(spark, path, 3).collect()
    lenient = read_numeric_csv(spark, path, 3, fail_fast=False)
    assert lenient.where(F.col("reason").isNotNull()).count() == 1


def test_parse_pages(spark):
    good = _page(1, 10, "2026-01-14T17:06:01Z", "  a &lt;ref&gt; b &amp; c\n ")
    empty = _page(2, 11, "2026-01-15T00:00:00Z", None)
    bad_amp = _page(3, 12, "2026-01-16T00:00:00Z", "x & y")
    cut = _page(4, 13, "2026-01-17T00:00:00Z", "long text")[:90]
    df = spark.createDataFrame([(0, good), (100, empty), (200, bad_amp), (300, cut)],
                               "offset long, xml string")
    out = {r.offset: r for r in parse_pages(df).collect()}
    assert out[0].reason is None and out[0].text == "  a <ref> b & c\n "
    assert out[0].title == "Tëst & title" and out[0].page_id == 1 and out[0].revision_id == 10
    assert out[0].revision_ts is not None
    assert out[100].reason is None and out[100].text == ""
    assert out[200].reason is not None and out[300].reason is not None


def test_latest_revision_is_order_independent(spark):
    rows = [
        (0, _page(1, 10, "2026-01-01T00:00:00Z", "old")),
        (50, _page(1, 20, "2026-02-01T00:00:00Z", "new")),
        (90, _page(1, 20, "2026-02-01T00:00:00Z", "new")),   # byte-identical repeat
        (120, _page(2, 5, "2026-01-01T00:00:00Z", "only")),
    ]
    df = parse_pages(spark.createDataFrame(rows, "offset long, xml string")).drop("xml", "reason")
    got = {r.page_id: (r.offset, r.revision_id, r.text) for r in latest_revisions(df).collect()}
    assert got == {1: (50, 20, "new"), 2: (120, 5, "only")}
    first, second = df.where(F.col("offset") >= 90), df.where(F.col("offset") < 90)
    merged = merge_latest(latest_revisions(first), second)
    again = merge_latest(merged, df)
    for table in (merged, again):
        assert {r.page_id: (r.offset, r.revision_id) for r in table.collect()} == {
            1: (50, 20), 2: (120, 5)}


@pytest.mark.parametrize("split_bytes", [64, 1 << 20])
def test_dump_records_do_not_depend_on_where_files_are_divided(spark, scratch, split_bytes):
    whole = [f"<page>\n  <id>{i}</id>\r\n <text>a & b &lt;{'é' * i}</text>\n</page>" for i in range(30)]
    cut = "<page><id>99</id><text>never ended"
    with open(f"{scratch}/a.xml", "w", newline="") as file:
        file.write("<dump>\n" + "\n".join([*whole[:7], cut, *whole[7:20], cut]))
    with open(f"{scratch}/b.xml", "w", newline="") as file:
        file.write("\n".join([*whole[20:], whole[3]]) + "\n</dump>\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        found = [r.xml for r in read_xml_records(spark, scratch).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(found) == sorted([*whole, whole[3]])
