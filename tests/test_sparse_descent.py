"""Ratings estimated from words equal those of single descent updates on a dense matrix."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from sparkfold.models import sparse_descent
from sparkfold.plans.reviews import review_rating_estimates

# Made-up reviews: repeated rows, equal texts, no rating, no text, blank text and words met once.
REVIEWS = [(1, "good clean room", 5), (2, "bad dirty room", 1), (3, "good  clean, room", None), (4, None, 4), (5, "", 3),
           (6, "clean bath good view good", 5), (6, "clean bath good view good", 5), (7, "dirty bath bad smell", 2),
           (8, None, None), (9, "a - b", 3), (10, "unheard words", None)]


def _written(spark, folder, rows) -> str:
    spark.createDataFrame(rows, "review_id bigint, review string, rating int").write.parquet(os.path.join(folder, "hotel_reviews.parquet"))
    return str(folder)


def _expected(texts: dict[int, list[str] | None], ratings: dict[int, int | None], updates: int) -> dict[int, float]:
    terms = sorted({t for words in texts.values() for t in words or []})
    x = np.zeros((len(texts), len(terms) + 1))
    for row, words in zip(x, texts.values()):
        for t in set(words or []):
            df = sum(t in (other or []) for other in texts.values())
            row[terms.index(t)] = words.count(t) / len(words) * math.log(len(texts) / (df + 0.001))
        row /= np.linalg.norm(row) or 1
    x[:, -1] = 1
    rated = [k for k, key in enumerate(texts) if ratings[key] is not None]
    y, weights = np.array([ratings[key] for key in texts if ratings[key] is not None], float), np.zeros(len(terms) + 1)
    for _ in range(updates):
        weights -= 0.8 * x[rated].T @ (x[rated] @ weights - y) / len(y)
    return dict(zip(texts, x @ weights))


@pytest.mark.parametrize("driver_features,updates", [(1000, 199), (1000, 3), (0, 3)])
def test_equals_single_updates(spark, tmp_path, monkeypatch, driver_features, updates):
    monkeypatch.setattr(sparse_descent, "DRIVER_FEATURES", driver_features)
    words = {1: "good clean room", 2: "bad dirty room", 3: "good clean room", 6: "clean bath good view good",
             7: "dirty bath bad smell", 10: "unheard words"}
    texts = {key: words[key].split() if key in words else None for key, _, _ in REVIEWS} | {5: [""], 9: ["a", "", "b"]}
    ratings = {key: rating for key, _, rating in REVIEWS}
    got = review_rating_estimates(spark, _written(spark, tmp_path, REVIEWS), updates=updates).collect()
    assert {r.review_id: r.rating for r in got} == ratings and len(got) == len(ratings)
    found = {r.review_id: r.prediction for r in got}
    assert found == pytest.approx(_expected(texts, ratings, updates), rel=1e-9)
    assert found[1] == found[3] and found[4] == found[8]


def test_without_ratings_or_rows(spark, tmp_path):
    unrated = _written(spark, tmp_path / "unrated", [(1, "good", None), (2, None, None)])
    assert [r.prediction for r in review_rating_estimates(spark, unrated).collect()] == [None, None]
    assert review_rating_estimates(spark, _written(spark, tmp_path / "empty", [])).count() == 0
    silent = _written(spark, tmp_path / "silent", [(1, None, 4), (2, None, None)])
    assert [r.prediction for r in review_rating_estimates(spark, silent).collect()] == pytest.approx([4, 4])
