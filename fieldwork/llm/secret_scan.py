"""Find credentials in text by known forms and by the entropy of their characters."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.expressions import bound

# kind, pattern, the group that must be long enough, and its least length
KNOWN_FORMS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
# runs of hexadecimal digits are many and short: the same matches, without those that are dropped
SEARCHED_AS = {"hex": r"[0-9a-f]{24,}"}

# kind, alphabet, a candidate's pattern, and the bits per character that some window must reach
WINDOW = 20
CHARACTER_CLASSES = (
    ("entropy_hex", "0123456789abcdefABCDEF", r"(?<![A-Za-z0-9+/_-])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{20,}(?![A-Za-z0-9+/_-])", 3.0),
    ("entropy_base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-",
     r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[^A-Z\s]*[A-Z])(?=[^a-z\s]*[a-z])[A-Za-z0-9+/_-]{20,}", 3.7),
    # keys of one letter case, also behind a prefix; hexadecimal ones are above. 99 of 100 random keys reach the bounds
    ("entropy_lower", "abcdefghijklmnopqrstuvwxyz0123456789",
     r"(?<![A-Za-z0-9])(?=[a-f0-9]*[g-z])(?=[a-z]*[0-9])[a-z0-9]{20,}(?![A-Za-z0-9])", 3.3),
    ("entropy_upper", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
     r"(?<![A-Za-z0-9])(?=[A-F0-9]*[G-Z])(?=[A-Z]*[0-9])[A-Z0-9]{20,}(?![A-Za-z0-9])", 3.2),
)
# candidates that only look random: placeholders, paths and dates
ALLOWED = r"(?i)example|sample|dummy|placeholder|your|xxxx|(/[a-z_-]+){3}|(19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]"
MASK = "[SECRET]"


def _spans(text: Column, kind: str, pattern: str, keep) -> Column:
    """(start, stop, kind) in code points of the pattern's matches that ``keep`` accepts."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # what lies between matches gives their places
    pieces = F.split(text, pattern, -1)
    lengths = F.zip_with(pieces, found, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.length(match).alias("length"), match.alias("match")))
    empty = F.array().cast("array<struct<start:int,stop:int,kind:string>>")

    def place(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        stop = start + F.coalesce(x["length"], F.lit(0))
        span = F.struct(start.alias("start"), stop.alias("stop"), F.lit(kind).alias("kind"))
        return F.struct(stop.alias("at"), F.when(
            x["match"].isNotNull() & keep(x["match"]), F.concat(state["spans"], F.array(span))
        ).otherwise(state["spans"]).alias("spans"))

    placed = F.aggregate(lengths, F.struct(F.lit(0).alias("at"), empty.alias("spans")), place, lambda s: s["spans"])
    return F.when(text.rlike(pattern), placed).otherwise(empty)


def windowed_entropy(string: Column, alphabet: str, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters of ``string``.

    The counts of characters and the sum of c log2 c are carried along: a step
    changes them for the character that enters and the one that leaves.
    """
    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))

    def count(counts: Column, at: Column) -> Column:
        return F.coalesce(F.get(counts, at), F.lit(0))

    # looked up once: otherwise every character would make the list anew
    steps = bound(F.transform(F.split(string, ""), lambda c: F.position(c, F.lit(alphabet)) - 1), lambda codes: F.transform(
        codes, lambda c, i: F.struct(c.alias("enters"), F.when(i >= window, F.get(codes, i - window)).otherwise(
            F.lit(-1)).alias("leaves"), i.alias("i"))))
    none = F.array_repeat(F.lit(0), len(alphabet))

    def slide(state: Column, x: Column) -> Column:
        left = F.transform(state["counts"], lambda n, i: n - (i == x["leaves"]).cast("int"))
        counts = F.transform(left, lambda n, i: n + (i == x["enters"]).cast("int"))
        out, into = count(state["counts"], x["leaves"]), count(counts, x["enters"])
        total = state["total"] + F.when(x["leaves"] >= 0, weight(out - 1) - weight(out)).otherwise(F.lit(0.0))
        total = total + weight(into) - weight(into - 1)
        entropy = F.when(x["i"] >= window - 1, math.log2(window) - total / window).otherwise(F.lit(0.0))
        return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(state["best"], entropy).alias("best"))

    start = F.struct(none.alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(steps, start, slide, lambda s: s["best"])


def find_secrets(docs: DataFrame, text: str = "text", allowed: str = ALLOWED) -> DataFrame:
    """Add ``secrets``: (start, stop, kind) of every secret, in code points, by start and kind.

    Known forms are matched from left to right without overlap within a kind.
    High-entropy strings are added unless they match ``allowed`` or overlap a
    known form. A null or empty text has none. An existing column of that name
    is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    known = []
    for kind, pattern, group, least in KNOWN_FORMS:
        searched = SEARCHED_AS.get(kind, pattern)
        known.append(_spans(whole, kind, searched, lambda m, p=searched, g=group, n=least: F.length(
            F.regexp_extract(m, p, g)) >= n))
    random = [_spans(whole, kind, pattern, lambda m, a=alphabet, n=least: ~m.rlike(allowed) & (
        windowed_entropy(m, a) >= n)) for kind, alphabet, pattern, least in CHARACTER_CLASSES]
    found = docs.withColumn("_known", F.concat(*known)).withColumn("_random", F.concat(*random))
    added = F.filter("_random", lambda r: ~F.exists("_known", lambda k: (
        k["start"] < r["stop"]) & (r["start"] < k["stop"])))
    order = F.array(*(F.lit(k) for k, *_ in KNOWN_FORMS + CHARACTER_CLASSES))
    ranked = F.sort_array(F.transform(F.concat("_known", added), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["stop"].alias("stop"),
        s["kind"].alias("kind"))))
    return found.withColumn("secrets", F.transform(ranked, lambda s: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind")))).drop("_known", "_random")


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = MASK) -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; overlapping ones by one mask."""
    found = find_secrets(docs, text)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state: Column, s: Column) -> Column:
        before = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], s["stop"]).alias("at"), F.when(s["start"] >= state["at"], F.concat(
            state["out"], before, F.lit(mask))).otherwise(state["out"]).alias("out"))

    masked = F.aggregate("secrets", start, cut, lambda s: F.concat(
        s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return found.withColumn(text, F.when(F.size("secrets") > 0, masked).otherwise(F.col(text))).drop("secrets")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs).select("doc_id", "secrets")
    kinds = [k for k, *_ in KNOWN_FORMS]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, kinds),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
