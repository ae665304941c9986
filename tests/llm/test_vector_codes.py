"""Vector codes against the same steps in plain Python."""

import hashlib
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldwork.llm import vector_codes


def nearest(point, entries):
    return min((sum((a - b) ** 2 for a, b in zip(point, e)), i) for i, e in enumerate(entries))


@settings(max_examples=300, deadline=None)
@given(points=st.lists(st.tuples(*[st.integers(-9, 9)] * 3), min_size=1, max_size=12),
       entries=st.lists(st.tuples(*[st.integers(-9, 9)] * 3), min_size=1, max_size=20))
def test_search_finds_the_first_nearest_entry(points, entries):
    best, distance = vector_codes.nearest_entries(np.array(points), np.array(entries))
    assert list(zip(distance.tolist(), best.tolist())) == [nearest(p, entries) for p in points]


def plain_codes(rows):
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // 8
    cut = lambda v: [v[p * width:(p + 1) * width] for p in range(8)]
    books = [list(part) for part in zip(*(cut(v) for _, v, _ in sorted(kept)[:16]))]
    for _ in range(6):
        for p, book in enumerate(books):
            near = [nearest(cut(v)[p], book)[1] for _, v, _ in kept]
            for e in range(len(book)):
                mine = [cut(v)[p] for (_, v, _), n in zip(kept, near) if n == e]
                if mine:
                    book[e] = [sum(xs) // len(mine) for xs in zip(*mine)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    found = {i: [nearest(part, book) for part, book in zip(cut(v), books)] for i, v, _ in kept}
    error = {i: sum(d for d, _ in f) for i, f in found.items()}
    return {(i, "".join(f"{n:02x}" for _, n in found[i]), error[i], sum(
        error[j] for j, _, other in kept if other == label), digest) for i, _, label in kept}


@pytest.mark.parametrize("n", [5, 200])
def test_codes_equal_plain_python(spark, tmp_path, n):
    rng = random.Random(n)
    rows = [(i, [float(np.float32(rng.gauss(i % 3, 0.5))) for _ in range(16)], rng.choice([None, 1, 2])) for i in range(n)]
    rows += [(n + i, list(rows[0][1]), 1) for i in range(9)]
    odd = [(-1, None, 1), (-2, [None] * 16, 1), (-3, [math.nan] * 16, 1), (-4, [math.inf] * 16, None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    table.repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert {tuple(r) for r in vector_codes.vector_codes(spark, str(tmp_path)).collect()} == plain_codes(rows)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    assert vector_codes.vector_codes(spark, str(tmp_path)).count() == 0


def test_vectors_of_different_lengths_are_an_error(spark):
    vectors = spark.createDataFrame([(1, [1.0] * 8), (2, [1.0] * 16)], "id long, vector array<double>").coalesce(1)
    with pytest.raises(Exception, match="one length"):
        vector_codes.fit_codebooks(vectors, "id")
