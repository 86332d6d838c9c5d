"""Tokens, term weights and the TF-IDF matrix agree with DuckDB; unit rules hold."""

from __future__ import annotations

import math

import numpy as np

import pytest
from pyspark.sql import functions as F

from sparkfold.functions.text import word_tokens
from sparkfold.operators import tfidf as T
from sparkfold.plans import reviews as R
from tests.oracle import assert_matches

CASES = [
    (R.review_tokens, R.REVIEW_TOKENS_SQL),
    (R.review_term_frequency, R.REVIEW_TERM_FREQUENCY_SQL),
    (R.review_document_frequency, R.REVIEW_DOCUMENT_FREQUENCY_SQL),
    (R.review_vocabulary, R.REVIEW_VOCABULARY_SQL),
    (R.review_vocabulary_by_month, R.REVIEW_VOCABULARY_BY_MONTH_SQL),
    (R.review_tfidf_scores, R.REVIEW_TFIDF_SCORES_SQL),
    (R.review_tfidf_matrix, R.REVIEW_TFIDF_MATRIX_SQL),
    (R.review_rating_moments_by_hotel, R.REVIEW_RATING_MOMENTS_BY_HOTEL_SQL),
    (R.hotel_keywords, R.HOTEL_KEYWORDS_SQL),
    (R.review_search, R.REVIEW_SEARCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), data_dir, sql)


def test_token_rules(spark):
    texts = [("A - b",), ("café",), ("!!!",), ("",), ("  \t ",), (None,), ("x\x0by\r\nz",),
             ("Hello, World's  end",)]
    df = spark.createDataFrame(texts, "t string")
    got = [r[0] for r in df.select(word_tokens("t")).collect()]
    assert got == [["a", "", "b"], ["caf"], [""], [""], [""], None, ["x", "y", "z"],
                   ["hello", "worlds", "end"]]


def test_vocabulary_ties_and_size(spark):
    terms = [(f"w{i:03d}", 5) for i in range(120)]
    df = spark.createDataFrame(terms, "term string, df long")
    vocab = T.vocabulary(df, 10).collect()
    assert [r["term"] for r in vocab] == [f"w{i:03d}" for i in range(99)]
    assert [r["rank"] for r in vocab] == list(range(1, 100))


def test_idf_negative_when_everywhere(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a c")], "doc long, text string")
    tf = T.term_frequency(docs, "doc", "text")
    vocab = {r["term"]: r["idf"] for r in T.vocabulary(T.document_frequency(tf), 2).collect()}
    assert vocab["a"] == pytest.approx(math.log(2 / 2.001))
    assert vocab["a"] < 0


def test_tf_sums_to_one(spark, tiny_dir):
    sums = R.review_term_frequency(spark, tiny_dir).groupBy("review_id").agg(F.sum("tf").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0


def test_matrix_columns_and_absent_documents(spark):
    docs = spark.createDataFrame([(1, "doc_id x"), (2, "x y"), (3, "zzz")],
                                 "doc long, text string")
    tf = T.term_frequency(docs, "doc", "text")
    terms = T.collect_vocabulary(T.vocabulary(T.document_frequency(tf), 3, size=2))
    wide = T.tfidf_wide(docs, terms, "doc", "text")
    assert wide.columns == ["doc", "t_x", "t_doc_id"]
    assert sorted(r["doc"] for r in wide.collect()) == [1, 2]


def _review_sets(spark, data_dir):
    return {r["review_id"]: frozenset(r["words"]) for r in
            R.review_word_sets(spark, data_dir).collect()}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_near_duplicates_against_brute_force(spark, request, which):
    import itertools
    data_dir = request.getfixturevalue(which)
    sets = _review_sets(spark, data_dir)
    truth = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            truth[(a, b)] = j
    rows = R.review_near_duplicates(spark, data_dir).collect()
    got = {(r["review_id_a"], r["review_id_b"]): r["jaccard"] for r in rows}
    assert len(got) == len(rows)
    for pair, j in got.items():
        assert pair in truth and j == pytest.approx(truth[pair], abs=1e-12)
    assert all(p in got for p, j in truth.items() if j == 1.0)
    assert sum(p in got for p in truth) >= 0.95 * len(truth)


def test_same_text_always_pairs(spark, small_dir):
    docs = R.review_documents(spark, small_dir).where("review is not null").collect()
    by_text = {}
    for r in docs:
        by_text.setdefault(r["review"], []).append(r["review_id"])
    copies = [sorted(ids) for ids in by_text.values() if len(ids) > 1]
    got = {(r["review_id_a"], r["review_id_b"]) for r in
           R.review_near_duplicates(spark, small_dir).collect()}
    sets = _review_sets(spark, small_dir)
    for ids in copies:
        if ids[0] in sets:
            assert (ids[0], ids[1]) in got


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_tfidf_similarity_against_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    wide, terms = R.review_tfidf_wide(spark, data_dir)
    rows = wide.collect()
    ids = np.array([r[0] for r in rows])
    m = np.array([list(r)[1:] for r in rows], dtype=float)
    norms = np.linalg.norm(m, axis=1)
    keep = norms > 0
    ids, m, norms = ids[keep], m[keep], norms[keep]
    dist = 1.0 - (m @ m.T) / np.outer(norms, norms)
    truth = {}
    for i, j in zip(*np.triu_indices(len(ids), 1)):
        if dist[i, j] < 0.05:
            a, b = sorted((int(ids[i]), int(ids[j])))
            truth[(a, b)] = max(0.0, float(dist[i, j]))
    got = {(r["review_id_a"], r["review_id_b"]): r["distance"] for r in
           R.review_similar_by_tfidf(spark, data_dir).collect()}
    for pair, d in got.items():
        assert pair in truth and d == pytest.approx(truth[pair], abs=1e-9)
    assert all(p in got for p, d in truth.items() if d <= 1e-12)
    assert sum(p in got for p in truth) >= 0.9 * len(truth)


def test_rating_regression_against_numpy(spark, small_dir, odd_dir):
    ratings = {r.review_id: r.rating for r in spark.read.parquet(f"{small_dir}/hotel_reviews.parquet").collect()}
    rows = {}
    for r in R.review_tfidf_matrix(spark, small_dir).collect():
        rows.setdefault(r.review_id, np.zeros(99))[r.term_rank - 1] = r.tfidf
    ids = sorted(i for i in rows if ratings[i] is not None)
    x = np.array([[*rows[i], 1.0] for i in ids])
    y = np.array([float(ratings[i]) for i in ids])
    head = len(ids) * 4 // 5 + 1
    errors = (y - x @ np.linalg.lstsq(x[:head], y[:head], rcond=None)[0]) ** 2
    got = {r.split: (r.rows, r.mse) for r in R.review_rating_regression(spark, small_dir).collect()}
    assert got["fit"] == (head, pytest.approx(errors[:head].mean(), rel=1e-6))
    assert got["validation"] == (len(ids) - head, pytest.approx(errors[head:].mean(), rel=1e-5))
    assert {r.split for r in R.review_rating_regression(spark, odd_dir).collect()} == {"fit", "validation"}


def test_search_of_given_phrases(spark, tmp_path):
    # Made-up reviews; one without text, one that repeats another.
    texts = ["A quiet room", "a noisy bar", None, "", "Room! room - room", "a quiet room", "the pool"]
    rows = [(i, 1, None, t, None, None) for i, t in enumerate(texts)] + [(0, 1, None, texts[0], None, None)]
    spark.createDataFrame(rows, "review_id long, hotel_id long, rating int, review string, posted_at timestamp_ntz, ingested_at timestamp_ntz") \
        .write.parquet(str(tmp_path / "hotel_reviews.parquet"))
    tokens = [t.lower().replace("!", "").replace("-", "").split(" ") if t is not None else [] for t in texts]
    idf = {w: math.log(len(texts) / (sum(w in t for t in tokens) + 0.001)) for t in tokens for w in t}

    def profile(words):
        return {w: words.count(w) * idf[w] for w in words if w in idf}

    def cosine(a, b):
        lengths = math.hypot(*a.values()) * math.hypot(*b.values())
        return round(sum(v * b.get(w, 0.0) for w, v in a.items()) / lengths, 6) if lengths else 0.0

    phrases = ["ROOM quiet, quiet", "unknown", "bar", "bar", "the bar"]
    expected = []
    for phrase in set(phrases):
        scores = [(-cosine(profile(phrase.lower().replace(",", "").split(" ")), profile(t)), i) for i, t in enumerate(tokens)]
        expected += [(phrase, n + 1, i, pytest.approx(-s)) for n, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:2])]
    got = R.review_search(spark, str(tmp_path), phrases, k=2).collect()
    assert sorted(map(tuple, got)) == sorted(expected, key=lambda r: r[:2])


def test_regression_orders_reviews_in_small_ranges(spark, tiny_dir, monkeypatch):
    whole = {r.split: (r.rows, r.mse) for r in R.review_rating_regression(spark, tiny_dir, size=5).collect()}
    monkeypatch.setattr(R, "RANGE_REVIEWS", 20)
    ranges = {r.split: (r.rows, r.mse) for r in R.review_rating_regression(spark, tiny_dir, size=5).collect()}
    assert ranges == {split: (rows, pytest.approx(mse)) for split, (rows, mse) in whole.items()}


def test_wide_matrix_comes_in_the_parts_asked_for(spark):
    docs = spark.createDataFrame([(i, "good pool" if i % 2 else "pool") for i in range(40)], "doc long, text string").repartition(4)
    wide = T.tfidf_wide(docs, [(1, "pool", 0.5), (2, "good", 2.0)], "doc", "text", parts=1)
    assert wide.rdd.getNumPartitions() == 1
    assert {tuple(r)[1:] for r in wide.collect()} == {(0.5, 0.0), (0.25, 1.0)}
