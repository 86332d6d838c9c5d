"""Vector links against a brute-force comparison on made-up rows."""

import math

import numpy as np
import pytest

from sparkfold.llm import vectors
from sparkfold.llm.vectors import similar_vectors


def _rows():
    rng = np.random.default_rng(6)
    base = rng.normal(size=(60, 12))
    rows = []
    for i in range(900):
        vector = base[rng.integers(60)] + rng.normal(size=12) * rng.choice([0.02, 0.2, 0.6])
        rows.append((i * 7 + 3, [float(np.float32(x)) for x in vector], int(rng.integers(3))))
    rows += [(10_000 + k, rows[5][1], rows[5][2]) for k in range(40)] + [(20_000, [3 * x for x in rows[5][1]], rows[5][2])]
    nan, inf = math.nan, math.inf
    odd = [None, [], [0.0] * 12, [nan] * 12, [inf] + [1.0] * 11, [None] + [1.0] * 11, [1.0, -0.0], [1.0, 0.0], [1e300] * 12, [1e-300] * 12]
    rows += [(30_000 + k, v, 1) for k, v in enumerate(odd)] + [(40_000, rows[5][1], None), (2, rows[5][1], rows[5][2])]
    return rows


def _expected(rows):
    def unit(v):
        if not v or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v) / max(map(abs, v))
        return v / np.linalg.norm(v)

    units = [None if label is None else unit(v) for _, v, label in rows]
    links, root = [0] * len(rows), list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(units):
        for j in range(i):
            b = units[j]
            if a is not None and b is not None and rows[i][2] == rows[j][2] and len(a) == len(b) and a @ b >= 0.98:
                links[i] += 1
                links[j] += 1
                root[find(i)] = find(j)
    least = {}
    for i, (k, _, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), k), k)
    return {k: (links[i], least[find(i)], least[find(i)] == k) for i, (k, _, _) in enumerate(rows)}


@pytest.mark.parametrize("block", [4096, 50])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "LIST_BLOCK", block)
    rows = _rows()
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id bigint, embedding array<double>, label int, size int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(table, list_rows=100).collect()}
    assert got == _expected(rows)


def test_tables_without_usable_vectors(spark):
    schema = "vec_id bigint, embedding array<float>, label int"
    assert similar_vectors(spark.createDataFrame([], schema)).count() == 0
    assert similar_vectors(spark.createDataFrame([(1, None, 1), (2, [0.0], 1)], schema)).count() == 2
