"""The strongest singular vectors of a sparse matrix that is a table of its entries.

Block Lanczos iteration (Golub and Underwood, 1977): a block of vectors over the
matrix's columns is multiplied by the matrix and its transpose, and what is new
in the product becomes the next block. All blocks together soon span the
strongest singular vectors. The vectors are as long as the matrix is wide, so
they stay in a table with one row per column; only products of blocks with each
other, a few hundred numbers squared, come to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.runtime import new_output_dir

BLOCK = 32
# below these shares of the largest one, a direction or a squared singular value is rounding error
NO_DIRECTION = 1e-14
NO_VALUE = 1e-12


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _arrays(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(ends, matrix.ravel())


def _products(state: DataFrame, taken: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Products of the new block, less ``basis @ taken``, with the basis and with itself."""
    size = len(taken)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + block, block))
        for batch in batches:
            basis, new = _matrix(batch.column(0), size), _matrix(batch.column(1), block)
            new = new - basis @ taken
            total += np.hstack([basis, new]).T @ new
        yield pa.record_batch({"at": np.arange(total.size), "x": total.ravel()})

    cells = state.select("basis", "new").mapInArrow(products, "at long, x double").groupBy("at").agg(F.sum("x").alias("x"))
    total = np.zeros((size + block) * block)
    for cell in cells.collect():
        total[cell["at"]] = cell["x"]
    total = total.reshape(size + block, block)
    return total[:size], total[size:]


def _extended(state: DataFrame, taken: np.ndarray, turn: np.ndarray) -> DataFrame:
    """The basis with ``(new - basis @ taken) @ turn`` behind it, and that block alone."""
    size, block = taken.shape

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            basis, new = _matrix(batch.column(1), size), _matrix(batch.column(2), block)
            added = (new - basis @ taken) @ turn
            yield pa.record_batch([batch.column(0), _arrays(np.hstack([basis, added])), _arrays(added)],
                                  ["column", "basis", "block"])

    kind = state.schema["column"].dataType.simpleString()
    return state.select("column", "basis", "new").mapInArrow(
        extend, f"column {kind}, basis array<double>, block array<double>")


def _multiplied(entries: DataFrame, vectors: DataFrame, size: int) -> DataFrame:
    """``column`` and ``new``: the vectors times the matrix and its transpose."""
    def added(joined: DataFrame, key: str, name: str) -> DataFrame:
        sums = joined.groupBy(key).agg(*(F.sum(F.col("value") * F.get(name, F.lit(i))).alias(f"s{i}") for i in range(size)))
        return sums.select(key, F.array(*(f"s{i}" for i in range(size))).alias("new"))

    rows = added(entries.join(vectors.select("column", "block"), "column"), "row", "block")
    return added(entries.join(rows, "row"), "column", "new")


def strongest_concepts(entries: DataFrame, count: int, tolerance: float = 1e-9,
                       seed: int = 42) -> tuple[list[float], DataFrame]:
    """The ``count`` largest singular values, and the table ``column, vector`` of their right singular vectors.

    ``entries`` has row, column and value; a pair that is not there is 0, and
    none may be there twice. There are fewer values if fewer are above 0. The
    iteration ends when every vector v with singular value s is right to
    ``|A'Av - s²v| <= tolerance * s²``, or when nothing new is left to add.
    Neither the order of the entries nor their partitioning changes the result,
    up to rounding and the sign of a vector.
    """
    spark = entries.sparkSession
    folder = new_output_dir(spark, "concepts")
    entries.select("row", "column", "value").write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    size = max(BLOCK, count + count // 4)
    start = F.transform(F.sequence(F.lit(1), F.lit(size)), lambda i: F.xxhash64(F.lit(seed), i, "column") / 2.0**63)
    entries.select("column").distinct().select("column", F.array().cast("array<double>").alias("basis"), start.alias(
        "new")).write.parquet(f"{folder}/0")

    # the matrix times its transpose, seen from the basis
    seen = np.zeros((0, 0))
    block, turn = size, 0
    while True:
        state = spark.read.parquet(f"{folder}/{turn}")
        # what the basis already has is taken out twice, because the first time leaves rounding errors
        taken, _ = _products(state, np.zeros((len(seen), block)), block)
        more, own = _products(state, taken, block)
        if turn:
            seen[:, -block:] = taken + more
            seen[-block:] = seen[:, -block:].T
        lengths, directions = np.linalg.eigh(own - more.T @ more)
        fresh = lengths > max(NO_DIRECTION * lengths.max(initial=0), NO_DIRECTION**2 * np.abs(seen).max(initial=0) ** 2)
        lengths, directions = np.sqrt(lengths[fresh]), directions[:, fresh]
        if turn:
            squares, inside = np.linalg.eigh(seen)
            strongest = np.argsort(-squares)[:count]
            strongest = strongest[squares[strongest] > NO_VALUE * squares.max()]
            # what the basis lacks for each vector
            lacking = np.linalg.norm((lengths[:, None] * directions.T) @ inside[-block:, strongest], axis=0)
            if not fresh.any() or (len(strongest) == count and (lacking <= tolerance * squares[strongest]).all()):
                break
        elif not fresh.any():
            return [], state.select("column", F.col("basis").alias("vector"))
        extended = _extended(state, taken + more, directions / lengths)
        block = int(fresh.sum())
        extended.select("column", "basis").join(_multiplied(entries, extended, block), "column").write.parquet(
            f"{folder}/{turn + 1}")
        seen = np.pad(seen, (0, block))
        turn += 1

    chosen = inside[:, strongest]

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), _arrays(_matrix(batch.column(1), len(chosen)) @ chosen)],
                                  ["column", "vector"])

    kind = state.schema["column"].dataType.simpleString()
    vectors = state.select("column", "basis").mapInArrow(combine, f"column {kind}, vector array<double>")
    return np.sqrt(squares[strongest]).tolist(), vectors


def leading_columns(values: list[float], vectors: DataFrame, top: int = 10) -> DataFrame:
    """concept, singular_value, rank, column and weight: the ``top`` largest absolute entries of each vector."""
    cells = vectors.select("column", F.posexplode("vector").alias("concept", "x"))
    order = Window.partitionBy("concept").orderBy(F.desc("weight"), "column")
    ranked = cells.select("concept", "column", F.abs("x").alias("weight")).withColumn("rank", F.row_number().over(order))
    numbers = F.array(*map(F.lit, values)).cast("array<double>")
    return ranked.where(F.col("rank") <= top).select(
        "concept", F.get(numbers, F.col("concept")).alias("singular_value"), "rank", "column", "weight")
