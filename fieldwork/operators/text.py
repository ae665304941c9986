"""Text operators: markup stripping, tokens, lemmas, term filters, counts, TF-IDF.

Documents are rows keyed by ``offset`` (one page record each). Tokens are
exploded per document, lemmas come from a broadcast lexicon join, stop words
from a broadcast anti join; counting is a grouped aggregate combined on the
map side. Nothing collects a corpus-wide group: document frequencies are a
grouped count joined back on the term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.functions.markup import strip_markup
from fieldwork.runtime import cut_lineage

WHITE_SPACE = r"\p{IsWhite_Space}"
ONLY_LETTERS = r"^\p{L}+$"
# a word: letters, marks and digits, joined by inner hyphens or apostrophes
WORD = r"[\p{L}\p{M}\p{N}]+(?:['’\-][\p{L}\p{M}\p{N}]+)*"
SENTENCE_END = r"(?<=[.!?])" + WHITE_SPACE + "+"


# ----------------------------------------------------------------- documents


def non_blank(pages: DataFrame, text: str = "text") -> DataFrame:
    """Documents whose text is neither empty nor white space only."""
    return pages.where(~F.col(text).rlike(f"^{WHITE_SPACE}*$"))


def extract_page_text(pages: DataFrame) -> DataFrame:
    """``(offset, page_id, title, text)`` with markup removed; pages left empty are dropped."""
    return non_blank(pages.select(
        "offset", "page_id", "title", strip_markup(F.col("text")).alias("text")))


# -------------------------------------------------------------------- tokens


def whitespace_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(offset, pos, token)``: text split on Unicode white space, punctuation kept."""
    toks = F.regexp_extract_all(F.col(text), F.lit(r"[^\p{IsWhite_Space}]+"), 0)
    return docs.select("offset", F.posexplode(toks).alias("pos", "token")).select(
        "offset", F.col("pos").cast("int").alias("pos"), "token")


def sentence_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(offset, pos, sentence, token)``: sentences split at ., ! or ? followed by
    white space, then word tokens; ``pos`` runs over the whole document in order."""
    sentences = F.split(F.col(text), SENTENCE_END)
    nested = F.transform(
        sentences,
        lambda s, i: F.transform(F.regexp_extract_all(s, F.lit(WORD), 0),
                                 lambda w: F.struct(i.alias("sentence"), w.alias("token"))),
    )
    flat = F.flatten(nested)
    return docs.select("offset", F.posexplode(flat).alias("pos", "t")).select(
        "offset", F.col("pos").cast("int").alias("pos"),
        F.col("t.sentence").cast("int").alias("sentence"), F.col("t.token").alias("token"))


# -------------------------------------------------------------------- lemmas


def lemmatize(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``lemma``: the lexicon's base form for the exact token, else the token.

    The lexicon is a fixed reference table, small enough for Spark to broadcast
    it by its size, so the token stream is not shuffled for this lookup.
    """
    lex = lexicon.select(F.col("form").alias("token"), "lemma")
    return tokens.join(lex, "token", "left").select(
        *tokens.columns, F.coalesce(F.col("lemma"), F.col("token")).alias("lemma"))


def filter_terms(lemmas: DataFrame, stopwords: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Keep lemmas longer than 2 characters, all letters and not stop words; lower-case.

    The stop list is checked before lower-casing and exactly as written, so
    ``The`` passes a list holding ``the``; ``ignore_case`` compares lower-cased
    forms instead.
    """
    stop = stopwords.select(F.col("word").alias("_stop")).distinct()
    lem = F.col("lemma")
    kept = lemmas.where((F.length(lem) > 2) & lem.rlike(ONLY_LETTERS))
    if ignore_case:
        kept = kept.withColumn("_key", F.lower(lem))
        stop = stop.select(F.lower("_stop").alias("_stop")).distinct()
    else:
        kept = kept.withColumn("_key", lem)
    out = kept.join(stop, kept["_key"] == stop["_stop"], "left_anti")
    return out.select("offset", "pos", F.lower(lem).alias("term"))


# -------------------------------------------------------------------- counts


def term_frequencies(terms: DataFrame) -> DataFrame:
    """``(offset, term, n)`` for every term occurring in a document."""
    return terms.groupBy("offset", "term").agg(F.count(F.lit(1)).alias("n"))


def document_frequencies(tf: DataFrame) -> DataFrame:
    """Per term: documents holding it and its total count."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("n").alias("total"))


def tf_idf(tf: DataFrame, total_docs: int | Column) -> DataFrame:
    """weight = (n / terms in the document) x ln(documents / document frequency).

    Unsmoothed: a term in every document weighs 0. ``total_docs`` counts every
    document, including one left with no terms. Document length is a
    window over one document's terms; document frequency is a grouped count
    written before it is joined on the term: an aggregate right below the join
    would keep Spark from dividing the rows of a term that most pages have.
    The vocabulary grows with the corpus, so the join has no broadcast hint.
    """
    n_docs = total_docs if isinstance(total_docs, Column) else F.lit(int(total_docs))
    # both join sides derive from the counts: write them once instead of
    # tokenising the corpus twice
    tf = cut_lineage(tf)
    per_doc = tf.withColumn("doc_terms", F.sum("n").over(Window.partitionBy("offset")))
    dfs = cut_lineage(tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    joined = per_doc.join(dfs, "term")
    weight = (F.col("n") / F.col("doc_terms")) * F.ln(n_docs.cast("double") / F.col("df"))
    return joined.select("offset", "term", "n", F.col("doc_terms").cast("long").alias("doc_terms"),
                         "df", weight.alias("weight"))


def top_terms(weights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-weighted terms of each document, ties by term."""
    w = Window.partitionBy("offset").orderBy(F.desc("weight"), F.asc("term"))
    ranked = weights.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("offset", "rank", "term", "weight")


def term_count_map(tf: DataFrame, docs: DataFrame) -> DataFrame:
    """``(offset, page_id, counts)``: one term -> count map per document (empty if none)."""
    maps = tf.groupBy("offset").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "n"))).alias("counts"))
    empty = F.create_map().cast("map<string,bigint>")
    return docs.select("offset", "page_id").join(maps, "offset", "left").select(
        "offset", "page_id", F.coalesce(F.col("counts"), empty).alias("counts"))


def page_term_totals(tf: DataFrame, docs: DataFrame) -> DataFrame:
    """Per document: kept terms, distinct terms, and the most frequent term
    (ties to the smallest term; null when there are none)."""
    per = tf.groupBy("offset").agg(
        F.sum("n").alias("doc_terms"), F.count(F.lit(1)).alias("distinct_terms"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("term"))).alias("top"))
    return docs.select("offset").join(per, "offset", "left").select(
        "offset",
        F.coalesce(F.col("doc_terms"), F.lit(0)).cast("long").alias("doc_terms"),
        F.coalesce(F.col("distinct_terms"), F.lit(0)).cast("long").alias("distinct_terms"),
        F.col("top.term").alias("top_term"),
    )


def approx_distinct_terms(terms: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct terms and distinct (document, term) pairs."""
    pair = F.xxhash64(F.col("offset"), F.col("term"))
    return terms.agg(
        F.approx_count_distinct("term", rsd).alias("distinct_terms"),
        F.approx_count_distinct(pair, rsd).alias("distinct_pairs"),
    )
