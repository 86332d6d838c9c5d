"""Bottom-k sketches against exact sets, and the edited texts against plain Python; made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sparkfold.llm import fingerprints as fp


def _text(rng, n):
    return " ".join(f"w{rng.randint(0, 5000)}" for _ in range(n))


def _shingles(text):
    words = text.lower().split()
    return {tuple(words[max(0, i - 4):i + 1]) for i in range(len(words))}


def test_estimates(spark):
    rng = random.Random(3)
    pairs = []
    for _ in range(40):
        a = _text(rng, 600)
        pairs.append((a, a[:len(a) // 2] + " " + _text(rng, 300)))
    pairs += [("", ""), ("a", ""), ("A b", "a  B\n"), ("one two", "one three")]
    table = spark.createDataFrame(pairs, "a string, b string").select("a", "b", fp.sketch("a").alias("x"), fp.sketch("b").alias("y"))
    rows = table.select("a", "b", fp.resemblance("x", "y").alias("j"), fp.containment("x", "y").alias("c"),
                        fp.distinct_shingles("x").alias("n")).collect()
    error = {"j": 0, "c": 0, "n": 0}
    for r in rows[:40]:
        a, b = _shingles(r.a), _shingles(r.b)
        error["j"] += (r.j - len(a & b) / len(a | b)) / 40
        error["c"] += (r.c - len(a & b) / len(a)) / 40
        error["n"] += (r.n / len(a) - 1) / 40
    assert all(abs(e) < 0.06 for e in error.values()), error
    assert [r.j for r in rows[40:]] == [1, 0, 1, pytest.approx(1 / 3)]


def test_parts_merge_to_the_whole(spark):
    rng = random.Random(4)
    table = spark.createDataFrame([(_text(rng, 200), _text(rng, 90))], "a string, b string")
    whole = F.slice(F.array_sort(F.array_union(fp.sketch("a", k=10000), fp.sketch("b", k=10000))), 1, fp.SKETCH_SIZE)
    row = table.select(fp.merge_sketches(fp.sketch("a"), fp.sketch("b")).alias("m"), whole.alias("w")).first()
    assert row.m == row.w and len(row.m) == fp.SKETCH_SIZE


@pytest.mark.parametrize("ranges", [1, 7])
def test_edited_texts(spark, ranges):
    rng = random.Random(5)
    texts = [None, "", "é中\U0001f600x", "a", *[_text(rng, rng.randint(1, 80)) for _ in range(60)]]
    ids = rng.sample(range(-50, 10_000), len(texts))
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        docs = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, texts)], "doc_id int, text string, sketch int")
        got = {r.doc_id: r for r in fp.edited_fingerprints(docs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    ordered = sorted(zip(ids, [t or "" for t in texts]))
    assert len(got) == len(ids)
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].n_chars == len(text) and 0 <= got[i].near_next <= 1
        assert (got[i].fingerprint == got[i].edited_fingerprint) or edited != text


def test_small_and_odd_tables(spark):
    schema = "doc_id bigint, text string"
    assert fp.edited_fingerprints(spark.createDataFrame([], schema)).count() == 0
    assert fp.edited_fingerprints(spark.createDataFrame([(1, "abcd")], schema)).first().edited_sha256 \
        == hashlib.sha256(b"abab").hexdigest()
    repeated = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "c"), (2, None)], schema)
    assert fp.edited_fingerprints(repeated).count() == 5
