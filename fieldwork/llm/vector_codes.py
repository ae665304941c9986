"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Nearest entries are found by Orchard's search. Every entry has a list of all
others, nearest first. A search walks along the list of the best entry so far;
a better one continues with its own list, entries seen before are passed over,
and the walk ends where the list is further away than twice the present
distance, because nothing behind can be nearer. All numbers are integers, so
codes do not depend on how the table is partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.runtime import new_output_dir

PARTS = 8
ENTRIES = 16
ROUNDS = 6
# components are multiplied by this and rounded down
SCALE = 4096
# larger ones could overflow a sum of squares
LARGEST = 1 << 26


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the nearest entry, of equally near ones the first, and the squared distance.

    All points search at once; each step looks at the next entry of every
    list that is still being walked.
    """
    apart = ((entries[:, None] - entries[None]) ** 2).sum(2)
    lists = np.argsort(apart, axis=1, kind="stable")
    best = np.zeros(len(points), np.int64)
    distance = ((points - entries[0]) ** 2).sum(1)
    visited = np.zeros((len(points), len(entries)), bool)
    visited[:, 0] = True
    step = np.zeros(len(points), np.int64)
    walking = np.arange(len(points))
    while True:
        walking = walking[step[walking] < len(entries)]
        at, now = best[walking], distance[walking]
        candidate = lists[at, step[walking]]
        # distances are squared, so twice as far is four times as much
        near = apart[at, candidate] <= 4 * now
        walking, candidate, now = walking[near], candidate[near], now[near]
        if not len(walking):
            return best, distance
        step[walking] += 1
        new = ~visited[walking, candidate]
        rows, candidate, now = walking[new], candidate[new], now[new]
        visited[rows, candidate] = True
        found = ((points[rows] - entries[candidate]) ** 2).sum(1)
        better = (found < now) | ((found == now) & (candidate < best[rows]))
        rows = rows[better]
        best[rows], distance[rows], step[rows] = candidate[better], found[better], 0


def _whole_numbers(vectors: pa.Array) -> np.ndarray:
    """One row of integers per vector; all must have the same length, divisible into the parts."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width, rest = divmod(len(flat), max(len(vectors), 1))
    if rest or width % PARTS or set(np.diff(vectors.offsets)) - {width}:
        raise ValueError(f"vectors must have one length, a multiple of {PARTS}")
    whole = np.floor(flat * SCALE)
    if len(whole) and np.abs(whole).max() > LARGEST:
        raise ValueError(f"vector components must be below {LARGEST // SCALE}")
    return whole.astype(np.int64).reshape(len(vectors), width)


def _search(numbers: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes (row, part) and squared distances summed over the parts."""
    parts = np.split(numbers, PARTS, axis=1)
    found = [nearest_entries(part, entries) for part, entries in zip(parts, codebooks)]
    return np.stack([code for code, _ in found], 1), sum(distance for _, distance in found)


def _improved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry moved to the mean of its parts, rounded down; unused entries stay."""
    _, entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((PARTS, entries, width + 1), np.int64)
        for batch in batches:
            numbers = _whole_numbers(batch.column(0))
            codes, _ = _search(numbers, codebooks)
            for part, values in enumerate(np.split(numbers, PARTS, axis=1)):
                np.add.at(total[part], codes[:, part], np.hstack([values, np.ones((len(values), 1), np.int64)]))
        yield pa.record_batch({"at": np.arange(total.size), "x": total.ravel()})

    # as many rows as the codebooks have numbers
    rows = vectors.select("vector").mapInArrow(sums, "at long, x long").groupBy("at").agg(F.sum("x").alias("x")).collect()
    total = np.zeros(PARTS * entries * (width + 1), np.int64)
    for r in rows:
        total[r["at"]] = r["x"]
    total = total.reshape(PARTS, entries, width + 1)
    count = total[:, :, -1:]
    return np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), codebooks)


def fit_codebooks(vectors: DataFrame, key: str) -> np.ndarray:
    """Codebooks (part, entry, component) of the column ``vector``, from the vectors with the smallest keys.

    Of equal keys the smaller vector comes first. A table with fewer vectors
    than entries gives as many entries as it has vectors.
    """
    first = vectors.orderBy(key, "vector").limit(ENTRIES).select("vector").toArrow().column(0).combine_chunks()
    numbers = _whole_numbers(first)
    codebooks = np.stack(np.split(numbers, PARTS, axis=1))
    for _ in range(ROUNDS if len(numbers) else 0):
        codebooks = _improved(vectors, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` with ``code``, two hexadecimal digits per part, and ``error``, the squared distance to what it stands for.

    Both replace columns of those names.
    """
    @F.arrow_udf("code string, error long")
    def encode(column: pa.Array) -> pa.Array:
        codes, error = _search(_whole_numbers(column), codebooks)
        digits = codes.astype(np.uint8).tobytes().hex()
        return pa.StructArray.from_arrays(
            [pa.array([digits[i:i + 2 * PARTS] for i in range(0, len(digits), 2 * PARTS)], pa.string()),
             pa.array(error, pa.int64())], ["code", "error"])

    coded = vectors.drop("code", "error").withColumn("_coded", encode.asNondeterministic()("vector"))
    return coded.select(*(c for c in coded.columns if c != "_coded"), "_coded.code", "_coded.error")


def usable(column: str) -> F.Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.col(column).isNotNull() & F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x) < float("inf")))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all usable embeddings, with their errors, also summed over each label."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = table.where(F.coalesce(usable("embedding"), F.lit(False))).select(
        "vec_id", "label", F.col("embedding").alias("vector"))
    codebooks = fit_codebooks(vectors, "vec_id")
    folder = new_output_dir(spark, "vector-codes")
    encode_vectors(vectors, codebooks).drop("vector").write.parquet(folder)
    coded = spark.read.parquet(folder)
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
