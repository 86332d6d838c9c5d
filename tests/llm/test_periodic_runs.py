"""Periodic runs against a brute-force search, on texts made up for the test."""

import hashlib
import random

import numpy as np

from sparkfold.llm.periodic_runs import CommonPrefixes, MODULUS, find_runs, periodic_runs, run_digests


def _smallest_period(words):
    return next(q for q in range(1, len(words) + 1) if all(a == b for a, b in zip(words, words[q:])))


def _runs(words):
    """Every stretch that no neighbour extends, tried with every period."""
    found = set()
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(12, 2 * q) and _smallest_period(words[start:end]) == q:
                found.add((start, end - start, q))
            start = end - q + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _texts(rng, count, most=140):
    for _ in range(count):
        words = [rng.choice("abcdefgh"[:rng.randint(1, 8)]) for _ in range(rng.randint(0, most))]
        if words and rng.random() < 0.6:
            a, p = rng.randrange(len(words)), rng.randint(1, 40)
            words = words[:a] + [words[a + i % min(p, len(words) - a)] for i in range(rng.randint(0, most))]
        yield words


def test_common_prefixes():
    rng = random.Random(3)
    text = [rng.randint(1, 2) for _ in range(300)] + [1, 2, 2] * 100
    words = np.zeros(MODULUS + len(text) + 3 * MODULUS, np.int64)
    words[MODULUS:MODULUS + len(text)] = text
    i, j = np.array([(a, b) for a in range(len(text)) for b in range(0, len(text), 7) if a != b]).T
    expected = []
    for a, b in zip(i, j):
        k = 0
        while max(a, b) + k < len(text) and text[a + k] == text[b + k]:
            k += 1
        expected.append(k)
    assert CommonPrefixes(words)(i + MODULUS, j + MODULUS).tolist() == expected


def test_runs_of_many_texts():
    texts = [*_texts(random.Random(1), 400), [], ["a"], ["a"] * 11, ["a"] * 12, ["a", "b"] * 700, list("abcdefg") * 2]
    found = find_runs([np.array([ord(w) for w in t], np.int64) for t in texts])
    for text, runs in zip(texts, found):
        assert list(zip(*(c.tolist() for c in runs))) == _runs(text), text


def test_column_and_digests(spark):
    rng = random.Random(2)
    texts = [" ".join(t) for t in _texts(rng, 60)] + [None, "", " \t\n", "\x0b a    b " * 9, "x\u0085 y " * 20000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    for row in rows.select("doc_id", periodic_runs("text").alias("found")).collect():
        words = (texts[row.doc_id] or "").encode().split()
        if len(words) < 1000:
            runs = _runs(words)
            assert [tuple(r) for r in row.found.runs] == runs
            dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
            assert row.found.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
    digests = {r.doc_id: r for r in run_digests(rows).collect()}
    last = digests[len(texts) - 1]
    assert (last.n_runs, last.start, last.length, last.period, last.exponent_milli) == (1, 0, 40000, 2, 20_000_000)
    assert last.runs_sha256 == hashlib.sha256(b"0,40000,2\n").hexdigest()
    assert last.collapsed_sha256 == hashlib.sha256("x\u0085 y".encode()).hexdigest()
    empty = digests[texts.index(None)]
    assert (empty.n_runs, empty.start, empty.length, empty.period, empty.exponent_milli) == (0, None, None, None, None)
    assert empty.runs_sha256 == empty.collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_equally_long_runs_and_empty_table(spark):
    text = " ".join(["a"] * 12 + ["x", "y"] + ["b"] * 12)
    rows = spark.createDataFrame([(1, text), (1, text)], "doc_id bigint, text string")
    assert [(r.n_runs, r.start, r.length, r.period) for r in run_digests(rows).collect()] == [(2, 0, 12, 1)] * 2
    assert run_digests(rows.limit(0)).count() == 0
