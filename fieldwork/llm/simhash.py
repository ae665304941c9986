"""SimHash near-duplicates by meeting in the middle.

Two fingerprints at most d bits apart have a value between them that both
reach by flipping about half the bits. Every fingerprint emits the values
around it; fingerprints that meet at a value are linked and their distance is
verified. For an odd d one side has to flip one bit more: as the parity of two
fingerprints d bits apart differs, only those of even parity do so, and only
within one half of the word, where two of any three bits lie.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.llm.components import connected_components
from fieldwork.runtime import new_output_dir

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
LANE = 255  # values that a byte-wide counter can add up


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Bits set in more than half of the shingles' hashes; 0 for a text without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    count = max(1, len(found) - words + 1)
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", count)
    # byte j of lane b counts bit 8 * j + b
    lanes = (hashes >> np.arange(8, dtype="<u8")[:, None]) & np.uint64(0x0101010101010101)
    sums = np.add.reduceat(lanes, np.arange(0, count, LANE), axis=1)
    ones = np.ascontiguousarray(sums).view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    return sum(1 << int(8 * j + b) for b, j in zip(*np.nonzero(2 * ones > count)))


def simhash(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit SimHash of a text's word shingles, as a signed long."""
    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([text_fingerprint(t.as_py(), words) for t in texts], np.uint64).view(np.int64))

    return fingerprint(text)


def _flips(most: int, bits: range, least: int = 0) -> list[int]:
    """Masks with ``least`` to ``most`` of ``bits`` set, as signed longs."""
    masks = (sum(1 << b for b in chosen) for n in range(least, most + 1) for chosen in combinations(bits, n))
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _longs(values: list[int]) -> Column:
    return F.array(*(F.lit(v).cast("long") for v in values))


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` between distinct values of ``fingerprint`` that join all pairs within ``max_distance`` bits.

    All fingerprints that meet at a value are linked to one of them within
    half the distance of it, so links grow with the members of a group and not
    with its pairs, and no chain of close fingerprints is broken.
    Values are shuffled by the half of the word that the wide flips leave
    alone: a fingerprint is sent once for all of them, and they are made
    after the shuffle.
    """
    half, odd = max_distance // 2, max_distance % 2 == 1
    low, high = range(BITS // 2), range(BITS // 2, BITS)
    value, links = F.col("fingerprint"), None
    for still, moving in ((high, low), (low, high)) if odd else ((high, low),):
        place = F.col("moved").bitwiseAND(F.lit(_flips(len(still), still, len(still))[0]).cast("long"))
        sent = prints.select(value, F.explode(_longs(_flips(half, still))).alias("flips"))
        sent = sent.select(value, value.bitwiseXOR(F.col("flips")).alias("moved"), F.bit_count("flips").alias("used"))
        wide = F.lit(odd) & (F.bit_count(value) % 2 == 0) & (F.col("used") == 0)
        made = F.when(wide, _longs(_flips(half + 1, moving)))
        for used in range(half + 1):
            made = made.when(F.col("used") == used, _longs(_flips(half - used, moving)))
        values = sent.withColumn("place", place).repartition("place").select(
            value, "place", "moved", "used", F.explode(made).alias("flips")).select(
            value, "place", F.col("moved").bitwiseXOR(F.col("flips")).alias("value"),
            (F.col("used") + F.bit_count("flips") > half).alias("far"))
        met = Window.partitionBy("value", "place").orderBy("far", "fingerprint").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        led = values.select(value.alias("a"), F.first("fingerprint").over(met).alias("b"),
                            F.first("far").over(met).alias("far"))
        led = led.where("a != b and not far").select("a", "b")
        links = led if links is None else links.union(led)
    return links.distinct().where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id``, the smallest key in the document's group.

    Documents are grouped if a chain of fingerprints leads from one to the
    other, each at most ``max_distance`` bits from the next. Texts that are
    null or have no word have fingerprint 0. Rows with equal keys are kept; a
    null key takes part, but a group has one as its id only if it has no other.
    """
    spark = docs.sparkSession
    path = new_output_dir(spark, "simhash")
    docs.select(F.col(key), simhash(F.col(text), words).alias("fingerprint")).write.parquet(path)
    prints = spark.read.parquet(path)
    firsts = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    groups = connected_components(fingerprint_links(firsts.select("fingerprint"), max_distance))
    members = firsts.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    ids = members.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(members.join(ids, "component").select("fingerprint", "component_id"), "fingerprint").select(
        key, "fingerprint", "component_id")


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of every document in hexadecimal and the group of documents within three bits."""
    groups = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
