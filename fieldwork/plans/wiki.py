"""Encyclopedia text jobs: page records to lemmas, term frequencies and TF-IDF.

Two tokenisations are offered. The per-step queries (``lemmatize`` through
``page_term_totals``) split the stored markup on Unicode white space, which
is easy to state and check. The whole jobs (``wiki_term_frequency_job``,
``wiki_tfidf_job``) first strip the markup, split sentences and extract word
tokens, which is what a reader of the text would count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators import text as T
from fieldwork.operators.concepts import leading_columns, strongest_concepts
from fieldwork.runtime import new_output_dir
from fieldwork.sources.lines import read_table
from fieldwork.streaming.sinks import read_if_exists
from fieldwork.sources.wiki import (
    merge_latest,
    malformed_pages,
    parse_pages,
    read_wiki_pages as typed_pages,
)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wiki_records", key="offset")


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lemma_lexicon")


def _stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stopwords")


def read_wiki_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed page rows; records that are not well-formed XML are quarantined."""
    out_dir = out_dir or new_output_dir(spark, "read_wiki_pages")
    parsed = parse_pages(_records(spark, data_dir))
    malformed_pages(parsed).write.parquet(f"{out_dir}/quarantine")
    return typed_pages(_records(spark, data_dir))


def load_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop list, one row per distinct line exactly as written."""
    return _stopwords(spark, data_dir).select("word").distinct()


def wiki_latest_revisions(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Merge all well-formed records into the page table of ``out_dir``; newest revision per page wins.

    Every merge writes a new version of the table beside the last, which stays
    readable meanwhile; the highest version is current.
    """
    out_dir = out_dir or new_output_dir(spark, "wiki_latest_revisions")
    parsed = parse_pages(_records(spark, data_dir))
    stored = read_if_exists(spark, f"{out_dir}/pages")
    version = -1 if stored is None else stored.agg(F.max("version")).first()[0]
    current = None if stored is None else stored.where(F.col("version") == version).drop("version")
    malformed_pages(parsed).write.parquet(f"{out_dir}/quarantine/version={version + 1}")
    pages = parsed.where(F.col("reason").isNull()).select(
        "offset", "page_id", "title", "revision_id", "revision_ts", "text")
    merge_latest(current, pages).write.parquet(f"{out_dir}/pages/version={version + 1}")
    return spark.read.parquet(f"{out_dir}/pages/version={version + 1}")


# ------------------------------------------------------- white-space pipeline


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed records whose text is not blank, one per offset."""
    return T.non_blank(typed_pages(_records(spark, data_dir)))


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens = T.whitespace_tokens(documents(spark, data_dir))
    return T.lemmatize(tokens, _lexicon(spark, data_dir)).select("offset", "pos", "token", "lemma")


def filter_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.filter_terms(lemmatize(spark, data_dir), _stopwords(spark, data_dir))


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.term_frequencies(filter_terms(spark, data_dir))


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    n_docs = documents(spark, data_dir).count()
    return T.tf_idf(term_frequencies(spark, data_dir), n_docs)


def document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.document_frequencies(term_frequencies(spark, data_dir)).orderBy(
        F.desc("df"), F.asc("term"))


def top_terms_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.top_terms(tf_idf(spark, data_dir), 10)


def term_count_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.term_count_map(term_frequencies(spark, data_dir), documents(spark, data_dir))


def page_term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.page_term_totals(term_frequencies(spark, data_dir), documents(spark, data_dir))


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.approx_distinct_terms(filter_terms(spark, data_dir))


# ----------------------------------------------------------- plain-text jobs


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and markup-free text per record; redirects and empty pages dropped."""
    return T.extract_page_text(typed_pages(_records(spark, data_dir)))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence and word tokens of every page's plain text, in document order."""
    return T.sentence_tokens(extract_page_text(spark, data_dir))


def _plain_pages(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Plain text of all well-formed records, written once; the others go to ``out_dir``'s quarantine."""
    parsed = parse_pages(_records(spark, data_dir))
    malformed_pages(parsed).write.parquet(f"{out_dir}/quarantine")
    T.extract_page_text(parsed.where(F.col("reason").isNull())).write.parquet(f"{out_dir}/plain_text")
    return spark.read.parquet(f"{out_dir}/plain_text")


def _term_counts(spark: SparkSession, data_dir: str, pages: DataFrame) -> DataFrame:
    lemmas = T.lemmatize(T.sentence_tokens(pages), _lexicon(spark, data_dir))
    return T.term_frequencies(T.filter_terms(lemmas, _stopwords(spark, data_dir)))


def wiki_term_frequency_job(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Records -> plain text -> sentences and tokens -> lemmas -> filtered terms -> counts.

    Malformed records are quarantined. Returns ``(offset, page_id, title, term, n)``.
    """
    pages = _plain_pages(spark, data_dir, out_dir or new_output_dir(spark, "wiki_term_frequency_job"))
    return _term_counts(spark, data_dir, pages).join(pages.select("offset", "page_id", "title"), "offset").select(
        "offset", "page_id", "title", "term", "n")


def wiki_tfidf_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole text job: TF-IDF weight per page record and term, written as a table."""
    out_dir = out_dir or new_output_dir(spark, "wiki_tfidf_job")
    pages = _plain_pages(spark, data_dir, out_dir)
    T.tf_idf(_term_counts(spark, data_dir, pages), pages.count()).write.parquet(f"{out_dir}/tf_idf")
    return spark.read.parquet(f"{out_dir}/tf_idf")


def wiki_concepts_job(spark: SparkSession, data_dir: str, concepts: int = 20, terms: int = 10,
                      out_dir: str | None = None) -> DataFrame:
    """Latent semantic analysis: the strongest concepts of the dump, each with its leading terms.

    Concepts are the right singular vectors of the TF-IDF matrix of all pages
    that are not redirects, numbered from 0, strongest first. Malformed records
    are quarantined.
    """
    pages = _plain_pages(spark, data_dir, out_dir or new_output_dir(spark, "wiki_concepts_job"))
    pages = pages.where(~F.lower(F.substring("text", 1, 9)).startswith("#redirect"))
    weights = T.tf_idf(_term_counts(spark, data_dir, pages), pages.count())
    found = strongest_concepts(weights.select(
        F.col("offset").alias("row"), F.col("term").alias("column"), F.col("weight").alias("value")), concepts)
    return leading_columns(*found, terms).withColumnRenamed("column", "term")


# ------------------------------------------------------------ reference SQL
# DuckDB statement over the raw table (registered as a view under its name).

DISTINCT_STOPWORDS_SQL = "SELECT DISTINCT word FROM stopwords"
