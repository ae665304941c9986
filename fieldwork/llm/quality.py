"""Quality rules with thresholds that follow each language and source.

Instead of fixed cutoffs, quantile sketches of every measure are merged per
language and source, and a document fails a measure only if it lies far
outside the middle half of its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.runtime import new_output_dir

MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEATED_PERCENT = 30
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
# how many times the height of the middle half a value may lie beyond it
FENCE = 3.0
# measures of a document, each with the least distance from the median that can fail it
MEASURES = {
    "symbol_share": ("n_symbols / greatest(word_chars, 1)", 0.05),
    "echoed_share": ("n_echoed_words / greatest(n_words, 1)", 0.1),
    "word_length": ("word_chars / greatest(n_words, 1)", 2.0),
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_echoed_words", "n_dup_lines", "n_repeat_words")


def _repeated_window_words(table: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: how many of ``_words`` lie in a window that occurs twice or more.

    Windows are compared by hash. Only texts with a repeated one are sorted:
    equal hashes become neighbours, their places are put in order again, and
    each place adds the words up to the next, at most one window.
    """
    last = F.size("_words") - WINDOW_WORDS
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    hashed = table.withColumn("_hashes", F.transform(
        starts, lambda i: F.xxhash64(F.slice("_words", i + 1, WINDOW_WORDS))))
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    ordered = hashed.withColumn("_ordered", F.when(repeats, F.sort_array(F.transform(
        "_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_hashes")

    def twice(x: Column, i: Column) -> Column:
        before, after = F.get("_ordered", i - 1)["h"], F.get("_ordered", i + 1)["h"]
        return x["h"].eqNullSafe(before) | x["h"].eqNullSafe(after)

    placed = ordered.withColumn("_places", F.sort_array(F.transform(
        F.filter("_ordered", twice), lambda x: x["i"]))).drop("_ordered")
    gaps = F.transform("_places", lambda p, i: F.least(
        F.lit(WINDOW_WORDS), F.coalesce(F.get("_places", i + 1) - p, F.lit(WINDOW_WORDS))))
    total = F.aggregate(gaps, F.lit(0).cast("long"), lambda a, x: a + x)
    return placed.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("_places")


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts of each whole text in place of the text; a null text has no words.

    Columns that are named like one of the counts are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumn("_words", F.filter(F.split(whole, SPACES), lambda w: w != ""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = split.withColumn("_lines", lines).withColumn(
        "n_symbols", (F.length(whole) - F.length(F.regexp_replace(whole, SYMBOLS, ""))).cast("long"))
    counted = split.select(
        *(F.col(c) for c in docs.columns if c != text and c not in COUNTS), "_words", "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size(F.filter("_words", lambda w, i: w == F.get("_words", i - 1))).cast("long").alias("n_echoed_words"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"))
    return _repeated_window_words(counted).drop("_words")


def group_fences(measured: DataFrame, by: list[str]) -> DataFrame:
    """Per group, the lowest and highest value of each measure that passes, from documents that pass the base rule.

    Those that fail it count as null: a filter would be pushed down to the
    text and compute its measures a second time, within the condition.
    """
    sketches = measured.groupBy(*by).agg(*(
        F.kll_sketch_agg_double(F.when(~F.col("base_failed"), F.expr(value))).alias(name) for name, (value, _) in MEASURES.items()),
        F.count_if(~F.col("base_failed")).alias("passed"))
    fences = []
    for name, (_, least) in MEASURES.items():
        low, middle, high = (F.when(
            F.col("passed") > 0, F.kll_sketch_get_quantile_double(name, F.lit(q))) for q in (0.25, 0.5, 0.75))
        reach = FENCE * (high - low)
        fences += [F.least(low - reach, middle - least).alias(f"{name}_low"),
                   F.greatest(high + reach, middle + least).alias(f"{name}_high")]
    return sketches.select(*by, *fences)


def judge_documents(measured: DataFrame, by: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the result of ``text_measures``.

    A document fails the base rule if it is short or repeats itself. The rest
    are kept if every measure lies within the fences of the document's group,
    which are taken from documents that pass the base rule. Null languages or
    sources form groups of their own.
    """
    base = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = measured.withColumn("base_failed", base)
    fences = group_fences(judged, list(by)).withColumnsRenamed({c: f"_{c}" for c in by})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]
    within = F.lit(True)
    for name, (value, _) in MEASURES.items():
        within &= F.expr(value).between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    joined = judged.join(fences, same, "left")
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False))).select(
        *measured.columns, "base_failed", "kept")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    # written once: the thresholds and the verdicts both read the measures
    folder = new_output_dir(spark, "quality")
    text_measures(docs.select("doc_id", "lang", "source", "text")).write.parquet(folder)
    return judge_documents(spark.read.parquet(folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
