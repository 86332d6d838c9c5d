"""The most similar tag sets against brute force."""

import random
import re

import pytest
from sparkfold.plans.artists import artist_similar_by_tags


def _nearest(sets, k):
    """{key: [(similarity, other)]} for {key: (members, weight)}, by comparing all pairs."""
    result = {}
    for key, (mine, _) in sets.items():
        scored = [(-len(mine & other) / len(mine | other), weight is None, -(weight or 0), name)
                  for name, (other, weight) in sets.items() if name != key and mine & other]
        result[key] = [(-s, name) for s, _, _, name in sorted(scored)[:k]]
    return result


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_artists(spark, request, which):
    data_dir = request.getfixturevalue(which)
    table = {r.mbid: r for r in spark.read.parquet(f"{data_dir}/artists.parquet").collect()}
    sets = {m: (frozenset(t for t in (r.tags_lastfm or "").lower().split("; ") if t), r.scrobbles_lastfm) for m, r in table.items()}
    rows = artist_similar_by_tags(spark, data_dir).collect()
    assert len({(r.mbid, r.similar_mbid) for r in rows}) == len(rows) and max(r["rank"] for r in rows) == 10
    for r in rows:
        a, b = sets[r.mbid][0], sets[r.similar_mbid][0]
        assert r.jaccard == pytest.approx(len(a & b) / len(a | b)) and r.jaccard > 0 and r.mbid != r.similar_mbid
        assert r.similar_artist == table[r.similar_mbid].artist_lastfm
    true = sum(s for near in _nearest({m: s for m, s in sets.items() if s[0]}, 10).values() for s, _ in near)
    assert sum(r.jaccard for r in rows) >= 0.99 * true


def test_subsets_are_joined_as_numbers(spark, tiny_dir):
    """Keys and names repeated for every subset of a set would outgrow the table many times."""
    steps = artist_similar_by_tags(spark, tiny_dir)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")).split("\n\n")
    dealt = [s for s in steps if "hashpartitioning(code#" in s]
    assert dealt, steps
    for step in dealt:
        columns = re.findall(r"(\w+)#\d+", step.split("Input")[1].splitlines()[0])
        assert set(columns) <= {"code", "_id", "shared"}, step
