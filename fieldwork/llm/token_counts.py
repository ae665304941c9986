"""Count tokens once per distinct content, with a cache kept between runs.

The cache is a Parquet folder of (tokenizer version, content digest, tokens).
A run joins the digests of its documents to it, encodes one document of each
content that is missing, appends those counts, and joins again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.tokens import library_encoder, vocabulary_file
from fieldwork.runtime import new_output_dir

CONTEXT_TOKENS = 2048
CACHE_SCHEMA = "version string, digest binary, n_tokens bigint"


def trim_white_space(text: Column) -> Column:
    """Text without blanks, tabs and line ends around it: the same count if a tokenizer drops white space."""
    return F.btrim(text, F.lit(" \t\n"))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, key: str = "doc_id", text: str = "text",
                 normalise: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """All columns of ``docs`` and ``n_tokens``, which replaces a column of that name.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file that the driver and
    every executor can read; the digest of its bytes is its version.
    ``normalise`` may only join texts that have equal counts. ``cache`` is a
    folder that all executors share; it need not exist. Two runs may append
    the same content at once: readers take one of the equal rows. A null text
    counts as empty. ``key`` only finds a content's text again, so null and
    repeated keys are counted like others.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(cache)

    def stored() -> DataFrame:
        known = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("version") == version)
        return known.groupBy(F.col("digest").alias("_digest")).agg(F.max("n_tokens").alias("n_tokens"))

    @F.arrow_udf("bigint")
    def tokens(texts: pa.Array) -> pa.Array:
        encode = library_encoder(tokenizer)
        return pa.array([len(encode(t.as_py())) // 4 for t in texts], pa.int64())

    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.drop("n_tokens").withColumn("_digest", F.unhex(F.sha2(normalise(content), 256)))
    # only keys and digests are grouped; a content's text is then fetched from one of its rows
    missing = rows.groupBy("_digest").agg(F.min(key).alias("_key")).join(stored(), "_digest", "left_anti")
    texts = rows.select(F.col("_digest").alias("_of"), F.col(key).alias("_of_key"), content.alias("_text"))
    counted = missing.join(texts, (F.col("_digest") == F.col("_of")) & F.col("_key").eqNullSafe(F.col("_of_key")))
    counted.select(F.lit(version).alias("version"), F.col("_digest").alias("digest"),
                   tokens("_text").alias("n_tokens")).write.mode("append").parquet(cache)
    return rows.join(stored(), "_digest").drop("_digest")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counts = count_tokens(sized, vocabulary_file("word_bpe_49k.json"), new_output_dir(spark, "token-counts"),
                          normalise=trim_white_space)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
