"""Matches between two tables and searches for given vectors, against brute force on made-up vectors."""

import random

import numpy as np
import pytest

from sparkfold.operators import lsh, search
from sparkfold.plans import vectors as V

SCHEMA = "vec_id long, size int, indices array<int>, values array<double>"


def _vectors(rng, count, first=0):
    """Sparse vectors with copies, near copies, empty ones and zeros."""
    rows = []
    for i in range(first, first + count):
        if rows and rng.random() < 0.4:
            indices, values = map(list, rng.choice(rows)[2:])
            if indices and rng.random() < 0.5:
                values[rng.randrange(len(values))] = rng.choice([0.0, 2.5])
        else:
            indices = sorted(rng.sample(range(60), rng.randint(0, 12)))
            values = [rng.choice([1.0, -2.0, 0.5, 0.0]) for _ in indices]
        rows.append((i, 60, indices, values))
    return rows


def _set(row):
    return frozenset(i for i, v in zip(row[2], row[3]) if v)


def _jaccard(a, b):
    return 1 - len(a & b) / len(a | b) if a or b else 1.0


def _cosine(a, b):
    x, y = np.zeros(60), np.zeros(60)
    x[a[2]], y[b[2]] = a[3], b[3]
    n = np.linalg.norm(x) * np.linalg.norm(y)
    return 1 - x @ y / n if n else 1.0


@pytest.mark.parametrize("block", [lsh.BLOCK_ITEMS, 3])
def test_two_tables(spark, monkeypatch, block):
    monkeypatch.setattr(lsh.blocks_of, "__defaults__", (block,))
    rng = random.Random(8)
    # Both tables hold many copies of one vector, and some of the same ids.
    same = [(0, 60, [1, 2, 3], [1.0, 1.0, 1.0])]
    a = _vectors(rng, 80) + [(1000 + i, *same[0][1:]) for i in range(12)]
    b = [(i + 40, *r[1:]) for i, r in enumerate(rng.sample(a, 50) + _vectors(rng, 30))] + [(2000 + i, *same[0][1:]) for i in range(9)]
    left, right = spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA)
    true = {(x[0], y[0]): _jaccard(_set(x), _set(y)) for x in a for y in b if _set(x) and _jaccard(_set(x), _set(y)) < 0.5}
    rows = V.jaccard_match(left, right).collect()
    found = {(r.vec_id_a, r.vec_id_b): r.distance for r in rows}
    assert len(found) == len(rows) and all(true[p] == pytest.approx(d) for p, d in found.items())
    assert {p for p, d in true.items() if d == 0} <= set(found) and len(found) >= 0.9 * len(true)
    near = {(x[0], y[0]) for x in a for y in b if _cosine(x, y) < 0.1}
    rows = V.cosine_match(left, right).collect()
    found = {(r.vec_id_a, r.vec_id_b) for r in rows}
    assert len(found) == len(rows) and found <= near and len(found) >= 0.9 * len(near)


@pytest.mark.parametrize("block", [search.BLOCK_QUERIES, 7])
def test_searches(spark, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_QUERIES", block)
    monkeypatch.setattr(search, "COMPARED", 500)
    rng = random.Random(5)
    items, asked = _vectors(rng, 150), _vectors(rng, 30, first=500)
    table, queries = spark.createDataFrame(items, SCHEMA).repartition(3), spark.createDataFrame(asked, SCHEMA)

    def expected(distance):
        ranked = {q[0]: sorted((round(distance(q, i), 9), i[0]) for i in items) for q in asked}
        return sorted((q, n + 1, i, d) for q, rows in ranked.items() for n, (d, i) in enumerate(r for r in rows[:5] if r[0] < 1))

    got = search.nearest_to_queries(table, queries, "vec_id", 5).collect()
    assert sorted(map(tuple, got)) == [(q, n, i, pytest.approx(d, abs=1e-9)) for q, n, i, d in expected(_cosine)]
    got = V.jaccard_search(table, queries, 5).collect()
    assert sorted(map(tuple, got)) == [(q, n, i, pytest.approx(d, abs=1e-9)) for q, n, i, d in expected(lambda a, b: _jaccard(_set(a), _set(b)))]
    assert V.jaccard_search(table, queries.limit(0)).count() == 0
    assert search.nearest_to_queries(table.limit(0), queries, "vec_id", 5).count() == 0


def test_default_queries(spark, small_dir):
    rows = V.vector_cosine_search(spark, small_dir).collect()
    assert all(r.distance == 0 for r in rows if r["rank"] == 1)
    first = min(r.query_id for r in rows)
    one = spark.read.parquet(f"{small_dir}/feature_vectors.parquet").where(f"vec_id = {first}")
    assert sorted(map(tuple, V.vector_cosine_search(spark, small_dir, one).collect())) == sorted(tuple(r) for r in rows if r.query_id == first)


def test_candidates_with_other_signs_are_not_measured(spark):
    """Vectors that share one band but few other signs are dropped before their contents are joined."""
    signs = {1: [1] * 64, 2: [1] * 63 + [-1], 3: [1] * 16 + [-1] * 48}
    items = spark.createDataFrame([(i, i, s) for i, s in signs.items()], "id long, content long, signs array<int>")
    rule = lsh.SimilarityRule(["content"], "signs", 64, 16, lambda a, b: (a["content"] + b["content"]).cast("double"),
                              lambda d: d > 0, most_differing=20)
    assert [tuple(r) for r in lsh.similarity_join(items, None, "id", rule).collect()] == [(1, 2, 3.0)]
