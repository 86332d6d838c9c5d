"""Tag pairs and price quartiles against plain Python over the small tables."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from sparkfold.plans import artists, listings


def test_tag_pairs(spark, small_dir):
    want = Counter()
    for row in artists.artists(spark, small_dir).select("tags_lastfm").collect():
        want.update(combinations(sorted({t for t in (row[0] or "").lower().split("; ") if t}), 2))
    got = {(r.tag_a, r.tag_b): r.artists for r in artists.tag_cooccurrence_counts(spark, small_dir).collect()}
    assert got == want


def test_price_quartiles(spark, small_dir):
    prices = defaultdict(list)
    for row in listings.listing_prices(spark, small_dir, "neighbourhood_group").collect():
        prices[row.neighbourhood_group] += [] if row.value is None else [row.value]
    rows = listings.listing_price_quantiles_by_group(spark, small_dir).collect()
    assert {r.neighbourhood_group for r in rows} == set(prices)
    for r in rows:
        values = prices[r.neighbourhood_group]
        assert r.n == len(values)
        want = np.quantile(values, [0.25, 0.5, 0.75]).tolist() if values else [None] * 3
        assert [r.q1, r.median, r.q3] == (pytest.approx(want) if values else want)
