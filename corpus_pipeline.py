"""Turn raw documents into packed training sequences, one stage after the other."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.llm.line_dedup import drop_repeated_runs
from fieldwork.llm.packing import pack_documents
from fieldwork.llm.secret_scan import mask_secrets
from fieldwork.llm.simhash import near_duplicate_groups
from fieldwork.llm.tokens import vocabulary_file
from fieldwork.llm.toxicity import score_text, train_on_labels
from fieldwork.runtime import new_output_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, with ``n_chars`` brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model fitted on the labelled ones."""
    model = train_on_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.withColumn("_toxic", score_text(F.col("text"), model)["score"] >= 0.5)
    return scored.where("not _toxic").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without runs of lines that an earlier one has."""
    return _with_length(drop_repeated_runs(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Of equal ids the smallest hash of the text decides, then that of the whole
    row. Documents without an id come after all others.
    """
    rows = docs.withColumn("_row", F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash")))
    firsts = near_duplicate_groups(rows, "_row").where("_row = component_id").select("_row")
    copies = Window.partitionBy("_row").orderBy(F.xxhash64(*docs.columns))
    return rows.join(firsts, "_row", "left_semi").withColumn("_copy", F.row_number().over(copies)).where(
        "_copy = 1").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    return _with_length(mask_secrets(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens as pieces of training sequences."""
    return pack_documents(docs, vocabulary_file("byte_bpe_50k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written and read again."""
    folder = new_output_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
