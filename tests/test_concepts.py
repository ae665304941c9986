"""Singular vectors of small sparse matrices against NumPy."""

import numpy as np
import pytest

from fieldwork.operators.concepts import leading_columns, strongest_concepts


@pytest.mark.parametrize("rows, columns, count", [(300, 120, 20), (6, 40, 20), (1, 1, 3), (90, 90, 5)])
def test_concepts_equal_numpy(spark, rows, columns, count):
    rng = np.random.default_rng(rows)
    matrix = rng.random((rows, columns)) * (rng.random((rows, columns)) < 0.3) * rng.exponential(1, columns)
    matrix[:, 0] = 1.0
    entries = [(i, f"t{j}", float(matrix[i, j])) for i in range(rows) for j in range(columns) if matrix[i, j] or not i]
    values, vectors = strongest_concepts(spark.createDataFrame(entries, "row long, column string, value double"), count)
    _, want, right = np.linalg.svd(matrix, full_matrices=False)
    assert len(values) == min(count, np.linalg.matrix_rank(matrix))
    assert np.allclose(values, want[:len(values)], rtol=1e-9)
    got = np.zeros((len(values), columns))
    for r in vectors.collect():
        got[:, int(r.column[1:])] = r.vector
    assert np.allclose(np.abs(np.sum(got * right[:len(values)], axis=1)), 1, atol=1e-8)
    leaders = leading_columns(values, vectors, 3).collect()
    assert len(leaders) == len(values) * min(3, columns)
    for r in leaders:
        assert r.weight == pytest.approx(np.sort(np.abs(right[r.concept]))[-r["rank"]], abs=1e-6)


def test_no_entries(spark):
    empty = spark.createDataFrame([], "row long, column string, value double")
    zero = spark.createDataFrame([(1, "a", 0.0)], empty.schema)
    for entries in (empty, zero):
        values, vectors = strongest_concepts(entries, 5)
        assert values == [] and leading_columns(values, vectors).count() == 0
