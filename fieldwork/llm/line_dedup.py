"""Delete runs of words that an earlier document, or the same one, already has.

Winnowing (Schleimer, Wilkerson and Aiken, 2003): of the hashes of all words in
a sliding window, the smallest is selected. Which words are selected depends on
the text around them alone, so copies of a long run share at least one, and the
hash of the words around it is their fingerprint. Places with equal
fingerprints match, and matches are extended both ways by as many words as a run
can reach. Most places then still look the same, and all but the first of them
are repeated as a whole. Where they differ, the stretches of words that hold the
fingerprint are compared one by one. Lines are cut where a run begins or ends
inside them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.llm.expressions import bound
from fieldwork.runtime import new_output_dir

# words in a run that is deleted
RUN_WORDS = 50
SPACE = " \t\n\x0b\f\r"
# decimal digits of every number from 2^60 to 2^61
DIGITS = 19
# low bits of a window's smallest value that tell the word's number
NUMBER_BITS = 31


def _word_hashes(text: Column) -> Column:
    return F.transform(F.split(F.btrim(text, F.lit(SPACE)), r"\s+"), lambda w: F.xxhash64(w))


def _joined(hashes: Column) -> Column:
    """All hashes as one binary value, ``DIGITS`` bytes each: parts of it are taken and hashed much faster than array slices."""
    low = F.lit((1 << 60) - 1)
    return F.array_join(F.transform(hashes, lambda h: (h.bitwiseAND(low) + F.lit(1 << 60)).cast("string")), "").cast("binary")


def _hash_of(joined: Column, start: Column, size: Column | int) -> Column:
    """Hash of ``size`` words from number ``start``."""
    return F.xxhash64(F.substring(joined, start * DIGITS + 1, F.lit(size) * DIGITS if isinstance(size, int) else size * DIGITS))


def _around(run_words: int) -> int:
    """Words on either side of a selected one that its fingerprint covers; leaves a window of a power of two."""
    return (run_words - (1 << (2 * run_words // 3).bit_length() - 1)) // 2


def window_minima(hashes: Column, window: int, use: Callable[[Column], Column]) -> Column:
    """``use`` of the numbers of all words that have the smallest hash of some ``window`` words; the first of equal ones.

    Minima over windows of 2, 4, 8 ... words are each made from two of the
    last, so a text takes a few steps a word however wide the window is.
    """
    mask = (1 << NUMBER_BITS) - 1

    def widen(minima: Column, width: int) -> Column:
        if width == window:
            # windows that share a smallest value follow one another
            new = F.filter(minima, lambda m, i: (i == 0) | (m != F.get(minima, i - 1)))
            return use(F.transform(new, lambda m: m.bitwiseAND(F.lit(mask)).cast("int")))
        further = min(width, window - width)
        return bound(F.transform(minima, lambda m, i: F.least(m, F.get(minima, i + further))),
                     lambda wider: widen(wider, width + further))

    numbered = F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(~mask)).bitwiseOR(i.cast("long")))
    return bound(numbered, lambda minima: widen(minima, 1))


def fingerprints(text: Column, run_words: int = RUN_WORDS) -> Column:
    """Selected words of a text: number ``at``, ``print`` of the words around, ``surroundings`` and where these ``stop``.

    The surroundings are all words that a run holding the fingerprint can reach.
    """
    around = _around(run_words)

    def made(joined: Column, size: Column, minima: Column) -> Column:
        def one(p: Column) -> Column:
            start = F.greatest(p + around + 1 - run_words, F.lit(0))
            stop = F.least(p - around + run_words, size)
            return F.struct(p.alias("at"), stop.alias("stop"), _hash_of(joined, p - around, 2 * around + 1).alias("print"),
                            F.xxhash64(p - start, _hash_of(joined, start, stop - start)).alias("surroundings"))

        return F.transform(F.filter(minima, lambda p: (p >= around) & (p + around < size)), one)

    return bound(_word_hashes(text), lambda hashes: F.when(F.size(hashes) >= run_words, bound(
        _joined(hashes), lambda joined: window_minima(
            hashes, run_words - 2 * around, lambda minima: made(joined, F.size(hashes), minima)))))


def stretches_around(text: Column, places: Column, run_words: int = RUN_WORDS) -> Column:
    """``start`` and ``stretch``, the hash, of all ``run_words`` words in a row that hold the fingerprint of a place."""
    around = _around(run_words)

    def stretches(joined: Column) -> Column:
        starts = F.array_distinct(F.flatten(F.transform(places, lambda p: F.sequence(
            F.greatest(p + around + 1 - run_words, F.lit(0)),
            F.least(p - around, F.floor(F.octet_length(joined) / DIGITS).cast("int") - run_words)))))
        return F.transform(starts, lambda i: F.struct(i.alias("start"), _hash_of(joined, i, run_words).alias("stretch")))

    return bound(_joined(_word_hashes(text)), stretches)


def repeated_runs(docs: DataFrame, key: str, text: str, run_words: int = RUN_WORDS) -> DataFrame:
    """``doc`` and ``runs``: in order, the first word and the one after the last of runs that stand earlier elsewhere.

    Rows whose key is null or not unique have none, and are not compared with.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "repeated-runs")

    def written(table: DataFrame, name: str) -> DataFrame:
        """Tables that are read twice, or joined to one that has a very common value: Spark can divide stored ones."""
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).where("doc is not null")
    unclear = rows.groupBy("doc").agg(F.count("*").alias("n")).where("n > 1")
    selected = written(rows.select("doc", F.inline(fingerprints(F.col("text"), run_words))).join(
        unclear, "doc", "left_anti"), "selected")
    place = F.struct("doc", "at")
    shared = written(selected.groupBy("print").agg(F.min(place).alias("first"), F.max(place).alias("last")).where(
        "first != last").select("print"), "shared")
    matches = written(selected.join(shared, "print", "left_semi"), "matches")

    # of places with equal surroundings, all but the first are repeated as far as these reach
    alike = written(matches.groupBy("print", "surroundings").agg(F.min(place).alias("first"), F.count("*").alias("n")), "alike")
    start = F.greatest(F.col("at") + _around(run_words) + 1 - run_words, F.lit(0)).alias("start")
    whole = matches.join(alike.where("n > 1"), ["print", "surroundings"]).where(place != F.col("first")).select(
        "doc", start, "stop")

    # the first places of different surroundings may still have a part in common
    varied = written(alike.groupBy("print").agg(F.count("*").alias("n")).where("n > 1").select("print"), "varied")
    places = alike.join(varied, "print", "left_semi").groupBy("first.doc").agg(F.collect_set("first.at").alias("places"))
    stretches = written(rows.join(places, "doc").select("doc", F.inline(stretches_around(
        F.col("text"), F.col("places"), run_words))), "stretches")
    firsts = written(stretches.groupBy("stretch").agg(F.min(F.struct("doc", "start")).alias("first"), F.count(
        "*").alias("n")).where("n > 1").drop("n"), "firsts")
    parts = stretches.join(firsts, "stretch").where(F.struct("doc", "start") != F.col("first")).select(
        "doc", "start", (F.col("start") + run_words).alias("stop"))

    # what overlaps or touches becomes one run
    before = Window.partitionBy("doc").orderBy("start", "stop")
    reached = F.max("stop").over(before.rowsBetween(Window.unboundedPreceding, -1))
    marked = whole.union(parts).withColumn("fresh", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    runs = marked.withColumn("run", F.sum("fresh").over(before)).groupBy("doc", "run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"))
    return runs.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("runs"))


def _without_runs(text: Column, runs: Column) -> Column:
    """``text`` without the runs, and ``n_lines``, the number of lines that are gone as a whole.

    Lines that keep a word stay apart, and the white space of kept words stays.
    """
    def joined(words: Column, start: Column, stop: Column) -> Column:
        return F.array_join(F.slice(words, start + 1, F.greatest(stop - start, F.lit(0))), "")

    def gap(words: Column, run: Column) -> Column:
        """What stays between the words before and after a run, and the lines that go."""
        before = F.regexp_extract(F.get(words, run["start"]), r"^\s*", 0)
        behind = F.coalesce(F.get(words, run["stop"]), F.lit(""))
        after = F.regexp_extract(behind, r"^\s*", 0)
        within = F.length(F.regexp_replace(joined(words, run["start"], run["stop"]), r"^\s+|[^\n]+", ""))
        opens = (run["start"] == 0) | before.contains("\n")
        closes = (behind == after) | after.contains("\n")
        # of two line ends, the one that belongs to the run goes
        outer = F.concat_ws("\n", F.when(before.contains("\n"), F.regexp_replace(before, r"\n[^\n]*\z", "")),
                            F.when(after.contains("\n"), F.regexp_replace(after, r"^[^\n]*\n", "")))
        left = F.when(opens & closes, outer).when(opens, before).when(closes, after).when(
            within > 0, F.lit("\n")).otherwise(after)
        return F.struct(left.alias("text"), F.greatest(
            within - 1 + opens.cast("int") + closes.cast("int"), F.lit(0)).alias("n_lines"))

    def cut(words: Column) -> Column:
        first = joined(words, F.lit(0), F.get(runs, F.lit(0))["start"])
        return bound(F.transform(runs, lambda run: gap(words, run)), lambda gaps: F.struct(
            F.concat(first, F.array_join(F.transform(runs, lambda run, i: F.concat(
                F.get(gaps, i)["text"], F.regexp_replace(joined(words, run["stop"], F.coalesce(
                    F.get(runs, i + 1)["start"], F.size(words))), r"^\s+", ""))), "")).alias("text"),
            F.aggregate(gaps, F.lit(0), lambda n, g: n + g["n_lines"]).alias("n_lines")))

    # each word with the white space before it; what follows the last word is a piece of its own
    return bound(F.split(text, r"(?<=\S)(?=\s)"), cut)


def drop_repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text",
                       run_words: int = RUN_WORDS) -> DataFrame:
    """``docs`` without later copies of runs of ``run_words`` or more words, wherever in a line they begin or end.

    All columns and rows stay; ``n_lines_removed``, the number of lines deleted
    as a whole, is added, and replaces a column of that name. The copy in the
    smallest key stays, and within a document the first. A text that is all
    copies becomes empty; a null text stays null. Keys should be unique: rows
    with equal or null keys keep their text.
    """
    runs = repeated_runs(docs, key, text, run_words).select(F.col("doc").alias("_doc"), F.col("runs").alias("_runs"))
    rows = docs.drop("n_lines_removed").join(runs, F.col(key) == F.col("_doc"), "left").drop("_doc")
    cut = rows.withColumn("_cut", F.when(F.col("_runs").isNotNull(), _without_runs(F.col(text), F.col("_runs"))))
    return cut.withColumn("n_lines_removed", F.coalesce("_cut.n_lines", F.lit(0))).withColumn(
        text, F.when(F.col("_cut").isNull(), F.col(text)).otherwise(F.col("_cut.text"))).drop("_runs", "_cut")


def documents_without_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with later copies of runs of 50 or more words deleted."""
    return drop_repeated_runs(spark.read.parquet(f"{data_dir}/documents.parquet"))
