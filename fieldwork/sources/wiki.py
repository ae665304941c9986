"""Encyclopedia page records: parse ``<page>`` XML into typed rows, quarantine bad XML."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE_SCHEMA = (
    "title string, ns long, id long, "
    "revision struct<id: long, timestamp: string, "
    "text: struct<_VALUE: string, `_xml:space`: string>>, "
    "_corrupt_record string"
)

PAGE_COLUMNS = ["offset", "page_id", "title", "revision_id", "revision_ts", "text"]


def read_xml_records(spark: SparkSession, path: str, row_tag: str = "page") -> DataFrame:
    """The ``<page>...</page>`` records of XML dump files exactly as written, one row each.

    The text reader cuts the files at every start tag, so a huge dump is read
    in parallel splits; what follows a record's end tag is left out. A record
    cut off before its end tag has no row. A file must not begin inside a
    record. ``offset`` is a unique, increasing row id (not a byte offset). The
    records can be parsed like stored ones by :func:`parse_pages`.
    """
    start, end = f"<{row_tag}>", f"</{row_tag}>"
    pieces = spark.read.text(path, lineSep=start).where(F.col("value").contains(end))
    return pieces.select(
        F.monotonically_increasing_id().alias("offset"),
        F.concat(F.lit(start), F.substring_index("value", end, 1), F.lit(end)).alias("xml"))


def _text_kept(parsed: F.Column, xml: F.Column) -> F.Column:
    """The parsed ``text`` element, white space kept.

    The XML reader drops an element whose content is only white space; the
    raw content is used then (white space needs no entity decoding). An empty
    or self-closing element gives an empty string.
    """
    raw = F.regexp_extract(xml, r"(?s)<text(?:\s[^>]*)?>(.*?)</text>", 1)
    blank = F.coalesce(parsed, F.lit("")) == ""
    return F.when(blank & raw.rlike(r"^\s+$"), raw).otherwise(F.coalesce(parsed, F.lit("")))


def parse_pages(records: DataFrame) -> DataFrame:
    """Parse each ``xml`` record; adds the page columns and ``reason`` (null when well formed).

    Entities are decoded by the XML parser and white space inside ``text`` is
    kept; an empty or self-closing ``text`` gives an empty string. A record
    that is not well-formed XML (an unescaped ``&``, a cut-off end) or has no
    page id is flagged instead of failing the job.
    """
    p = F.from_xml(
        "xml", PAGE_SCHEMA,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
         "ignoreSurroundingSpaces": "false"},
    )
    parsed = records.withColumn("_p", p)
    bad = F.col("_p._corrupt_record").isNotNull() | F.col("_p").isNull()
    reason = F.when(bad, F.lit("not well-formed XML")).when(
        F.col("_p.id").isNull(), F.lit("page has no id")).when(
        F.col("_p.revision.id").isNull(), F.lit("page has no revision id"))
    ts = F.try_to_timestamp(F.col("_p.revision.timestamp"), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    return parsed.select(
        *records.columns,
        F.col("_p.id").alias("page_id"),
        F.col("_p.title").alias("title"),
        F.col("_p.revision.id").alias("revision_id"),
        ts.alias("revision_ts"),
        _text_kept(F.col("_p.revision.text._VALUE"), F.col("xml")).alias("text"),
        reason.alias("reason"),
    )


def read_wiki_pages(records: DataFrame) -> DataFrame:
    """Typed rows of the well-formed records, one per offset."""
    return parse_pages(records).where(F.col("reason").isNull()).select(*PAGE_COLUMNS)


def malformed_pages(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("offset", "xml", "reason")


def latest_revisions(pages: DataFrame) -> DataFrame:
    """One row per page_id: the highest revision, first occurrence of it.

    A byte-identical repeat has the same revision id, so it changes nothing;
    the order of the input does not matter. The winner is chosen by a
    max over a struct inside one grouped aggregate (combined on the map side).
    """
    best = F.max(F.struct(
        F.col("revision_id"), (-F.col("offset")).alias("neg_offset"),
        F.col("title"), F.col("revision_ts"), F.col("text"),
    ))
    win = pages.groupBy("page_id").agg(best.alias("b"))
    out = win.select(
        "page_id", F.col("b.revision_id").alias("revision_id"),
        (-F.col("b.neg_offset")).alias("offset"), F.col("b.title").alias("title"),
        F.col("b.revision_ts").alias("revision_ts"), F.col("b.text").alias("text"),
    )
    return out.select("page_id", "offset", "title", "revision_id", "revision_ts", "text")


def merge_latest(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into a page table: per page_id the newest revision wins.

    Merging the same input again, or in any order, gives the same table.
    """
    if current is None:
        return latest_revisions(updates)
    return latest_revisions(current.unionByName(updates.select(*current.columns)))
