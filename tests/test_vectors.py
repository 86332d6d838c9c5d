"""LSH jobs against brute force on the small tables, plus unit rules for hashing."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfold.functions.vectors import (cosine_distance, jaccard_similarity, sign_agreement,
                                         sparse_dot, sparse_norm)
from sparkfold.operators import lsh
from sparkfold.plans import vectors as V
from tests.oracle import assert_matches


def _load(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/feature_vectors.parquet").collect()
    return {r["vec_id"]: (list(r["indices"] or []), list(r["values"] or [])) for r in rows}


def _set(vec):
    return frozenset(i for i, v in zip(*vec) if v != 0.0)


def _cos(a, b):
    da, db = dict(zip(*a)), dict(zip(*b))
    dot = sum(v * db.get(i, 0.0) for i, v in da.items())
    na, nb = math.sqrt(sum(v * v for v in da.values())), math.sqrt(sum(v * v for v in db.values()))
    if na == 0 or nb == 0:
        return 1.0
    return min(2.0, max(0.0, 1.0 - dot / (na * nb)))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_jaccard_join_against_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    vecs = {k: _set(v) for k, v in _load(spark, data_dir).items()}
    vecs = {k: s for k, s in vecs.items() if s}
    truth = {}
    for a, b in itertools.combinations(sorted(vecs), 2):
        d = 1.0 - len(vecs[a] & vecs[b]) / len(vecs[a] | vecs[b])
        if d < 0.5:
            truth[(a, b)] = d
    rows = V.vector_jaccard_join(spark, data_dir).collect()
    got = {(r["vec_id_a"], r["vec_id_b"]): r["distance"] for r in rows}
    assert len(got) == len(rows)
    for pair, d in got.items():
        assert pair in truth and d == pytest.approx(truth[pair], abs=1e-12)
    assert all(p in got for p, d in truth.items() if d == 0.0)
    close = [p for p, d in truth.items() if d <= 0.2]
    assert sum(p in got for p in close) >= 0.95 * len(close)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_cosine_join_against_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    vecs = _load(spark, data_dir)
    truth = {}
    for a, b in itertools.combinations(sorted(vecs), 2):
        d = _cos(vecs[a], vecs[b])
        if d < 0.1:
            truth[(a, b)] = d
    rows = V.vector_cosine_join(spark, data_dir).collect()
    got = {(r["vec_id_a"], r["vec_id_b"]): r["distance"] for r in rows}
    assert len(got) == len(rows)
    for pair, d in got.items():
        assert pair in truth and d == pytest.approx(truth[pair], abs=1e-9)
    assert all(p in got for p, d in truth.items() if d <= 1e-12)
    close = [p for p, d in truth.items() if d <= 0.02]
    assert sum(p in got for p in close) >= 0.9 * len(close)


@pytest.mark.parametrize("job,measure", [(V.vector_jaccard_neighbors, "jaccard"),
                                         (V.vector_cosine_neighbors, "cosine")])
def test_neighbours(spark, small_dir, job, measure):
    vecs = _load(spark, small_dir)
    if measure == "jaccard":
        sets = {k: _set(v) for k, v in vecs.items() if _set(v)}
        query = min(sets)
        dist = {k: 1.0 - len(sets[query] & s) / len(sets[query] | s) for k, s in sets.items()}
    else:
        nonzero = {k for k, v in vecs.items() if any(x != 0 for x in v[1])}
        query = min(nonzero)
        dist = {k: _cos(vecs[query], v) for k, v in vecs.items()}
    rows = job(spark, small_dir).collect()
    assert len(rows) == min(10, len(dist))
    ranked = sorted(rows, key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(rows) + 1))
    for r in ranked:
        assert r["distance"] == pytest.approx(dist[r["vec_id"]], abs=1e-9)
    keys = [(r["distance"], r["vec_id"]) for r in ranked]
    assert keys == sorted(keys)
    zeros = sorted(k for k, d in dist.items() if d == 0.0)[:10]
    assert [r["vec_id"] for r in ranked[:len(zeros)]] == zeros


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_minhash_matches_duckdb(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches(V.vector_minhash_signatures(spark, data_dir), data_dir,
                   V.VECTOR_MINHASH_SIGNATURES_SQL)
    assert_matches(V.vector_minhash_bands(spark, data_dir), data_dir, V.VECTOR_MINHASH_BANDS_SQL)


def test_minhash_rules(spark):
    with pytest.raises(ValueError):
        lsh.minhash_coefficients(None)
    with pytest.raises(ValueError):
        lsh.check_coefficients([(0, 1)])
    with pytest.raises(ValueError):
        lsh.check_coefficients([(1, lsh.MINHASH_PRIME - 1)])
    coefficients = lsh.minhash_coefficients(7, seed=3)
    assert coefficients == lsh.minhash_coefficients(7, seed=3)
    df = spark.createDataFrame([(1, [0, 5, 9]), (2, [0, 5, 9]), (3, [0, 5, 9, 11])],
                               "id long, s array<int>")
    sig = {r["id"]: r["g"] for r in
           df.select("id", lsh.minhash_signature(F.col("s"), coefficients).alias("g")).collect()}
    assert sig[1] == sig[2]
    assert all(x <= y for x, y in zip(sig[3], sig[1]))
    a, b = coefficients[0]
    assert sig[1][0] == min(((1 + j) * a + b) % lsh.MINHASH_PRIME for j in [0, 5, 9])
    banded = df.select(lsh.bands(lsh.minhash_signature(F.col("s"), coefficients), 7, 3)
                       .alias("b")).first()["b"]
    assert [len(x) for x in banded] == [3, 3, 1]
    with pytest.raises(ValueError):
        lsh.band_count(7, 0)


def test_signatures_do_not_depend_on_partitioning(spark, small_dir):
    one = V.vector_hyperplane_signatures(spark, small_dir).collect()
    df = spark.read.parquet(f"{small_dir}/feature_vectors.parquet").repartition(7)
    many = df.select("vec_id", lsh.hyperplane_signs("indices", "values", 16, 0).alias("signs"))
    assert sorted(map(tuple, one)) == sorted(map(tuple, many.collect()))


def test_hyperplane_rules(spark):
    df = spark.createDataFrame(
        [(1, [], []), (2, [3, 70000], [0.0, 0.0]), (3, [1, 4, 9], [0.5, -2.0, 1.5]),
         (4, [1, 4, 9], [1.0, -4.0, 3.0])],
        "id long, indices array<int>, values array<double>")
    signs = {r["id"]: r["s"] for r in
             df.select("id", lsh.hyperplane_signs("indices", "values", 70, 5).alias("s")).collect()}
    assert signs[1] == [1] * 70 and signs[2] == [1] * 70
    assert signs[3] == signs[4]          # scaling by a positive number keeps the signs
    pairs = spark.createDataFrame([(1, 1), (3, 4), (1, 3)], "a long, b long")
    s = df.select("id", lsh.hyperplane_signs("indices", "values", 70, 5).alias("s"))
    joined = pairs.join(s.select(F.col("id").alias("a"), F.col("s").alias("sa")), "a") \
        .join(s.select(F.col("id").alias("b"), F.col("s").alias("sb")), "b")
    agreement = {(r["a"], r["b"]): r["g"] for r in
                 joined.select("a", "b", sign_agreement(F.col("sa"), F.col("sb")).alias("g")).collect()}
    assert agreement[(1, 1)] == 1.0 and agreement[(3, 4)] == 1.0


def test_vector_expressions(spark):
    df = spark.createDataFrame(
        [([0, 2, 5], [1.0, 2.0, 3.0], [2, 3, 5], [4.0, 1.0, -1.0]), ([], [], [1], [2.0])],
        "ia array<int>, va array<double>, ib array<int>, vb array<double>")
    out = df.select(sparse_dot(F.col("ia"), F.col("va"), F.col("ib"), F.col("vb")).alias("d"),
                    sparse_norm(F.col("va")).alias("na"), sparse_norm(F.col("vb")).alias("nb"))
    rows = out.collect()
    assert rows[0]["d"] == pytest.approx(8.0 - 3.0)
    assert rows[1]["d"] == 0.0 and rows[1]["na"] == 0.0
    dist = out.select(cosine_distance(F.col("d"), F.col("na"), F.col("nb")).alias("x")).collect()
    assert dist[1]["x"] == 1.0
    sets = spark.createDataFrame([([0, 1, 2], [1, 2, 3])], "a array<int>, b array<int>")
    assert sets.select(jaccard_similarity(F.col("a"), F.col("b"))).first()[0] == 0.5
    vals = np.array([1.0, 2.0, 3.0])
    assert rows[0]["na"] == pytest.approx(float(np.linalg.norm(vals)))


def test_threshold_is_strict(spark, tmp_path):
    rows = [(1, 262144, [0, 1, 2], [1.0, 1.0, 1.0]), (2, 262144, [1, 2, 3], [1.0, 1.0, 1.0]),
            (3, 262144, [], []), (4, 262144, [0, 1, 2], [2.0, 2.0, 2.0])]
    spark.createDataFrame(rows, "vec_id long, size int, indices array<int>, values array<double>") \
        .write.parquet(str(tmp_path / "feature_vectors.parquet"))
    pairs = {(r["vec_id_a"], r["vec_id_b"]): r["distance"] for r in
             V.vector_jaccard_join(spark, str(tmp_path)).collect()}
    assert (1, 2) not in pairs                 # distance 0.5 equals the threshold
    assert pairs[(1, 4)] == 0.0                # same set, different values
    cosine = {(r["vec_id_a"], r["vec_id_b"]): r["distance"] for r in
              V.vector_cosine_join(spark, str(tmp_path)).collect()}
    assert cosine == {(1, 4): pytest.approx(0.0, abs=1e-12)}


def test_scaling_keeps_signs(spark):
    rng = np.random.default_rng(3)
    base = [[0.1, 0.2, 0.3], [0.1, 0.1, -0.2], [0.7, 0.1, 0.6], *np.round(rng.normal(size=(60, 3)), 1).tolist()]
    rows = [(i, k, [1, 4, 9], [float(x) * f for x in v]) for i, v in enumerate(base) if any(v)
            for k, f in enumerate((1.0, 3.0, 0.1, 7e-5))]
    df = spark.createDataFrame(rows, "id int, k int, indices array<int>, values array<double>")
    signed = df.select("id", lsh.hyperplane_signs("indices", "values", 192, 0).alias("s"))
    assert signed.distinct().count() == signed.select("id").distinct().count()


def test_given_planes(spark):
    planes = np.array([[1, 1, -1, 1], [-1, 1, 1, 1], [-1, -1, -1, -1]])
    df = spark.createDataFrame([(1, [0, 3], [2.0, -1.0]), (2, [], []), (3, [1, 2], [0.1, 0.1])],
                               "id int, indices array<int>, values array<double>")
    signs = {r.id: r.s for r in df.select("id", lsh.given_plane_signs("indices", "values", planes).alias("s")).collect()}
    assert signs == {1: [1, -1, -1], 2: [1, 1, 1], 3: [1, 1, -1]}
    with pytest.raises(ValueError):
        lsh.given_plane_signs("indices", "values", np.zeros((2, 4)))


def test_a_crowd_of_similar_sets_keeps_all_its_pairs(spark, tmp_path):
    rows = [(i, 262144, [*range(20), 100 + i], [1.0] * 21) for i in range(300)]
    rows += [(1000 + i, 262144, [7], [1.0]) for i in range(40)]  # copies of one set
    spark.createDataFrame(rows, "vec_id long, size int, indices array<int>, values array<double>") \
        .write.parquet(str(tmp_path / "feature_vectors.parquet"))
    pairs = [(r.vec_id_a, r.vec_id_b) for r in V.vector_jaccard_join(spark, str(tmp_path)).collect()]
    assert len(pairs) == len(set(pairs))
    assert sum(a < 1000 for a, _ in pairs) >= 0.95 * 300 * 299 / 2
    assert sum(a >= 1000 for a, _ in pairs) == 40 * 39 / 2


def test_neighbours_without_a_query(spark, tmp_path):
    spark.createDataFrame([(1, 9, [], []), (2, 9, [3], [0.0])],
                          "vec_id long, size int, indices array<int>, values array<double>") \
        .write.parquet(str(tmp_path / "feature_vectors.parquet"))
    assert V.vector_jaccard_neighbors(spark, str(tmp_path)).count() == 0
    assert V.vector_cosine_neighbors(spark, str(tmp_path)).count() == 0


def test_signature_udf_runs_where_workers_cannot_import_the_package(tmp_path):
    import os
    import subprocess
    import sys
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = (
        "import sys\n"
        f"sys.path.insert(0, {root!r})\n"
        "from pyspark.sql import SparkSession\n"
        "from sparkfold.operators import lsh\n"
        "spark = SparkSession.builder.master('local[2]')"
        ".config('spark.ui.enabled', 'false').getOrCreate()\n"
        "df = spark.createDataFrame([([1, 5], [1.0, -2.0])], 'i array<int>, v array<double>')\n"
        "print(df.select(lsh.hyperplane_signs('i', 'v', 8, 0)).first()[0])\n")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=str(tmp_path), env=env,
                          capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.strip().startswith("[")
