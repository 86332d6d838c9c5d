"""Language-model scores: exact word frequencies, a proper byte model, held-out gain; made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfold.llm import context_mixing, text_scores
from sparkfold.llm.context_mixing import RATE, STRIDE, ContextMixer, FollowerCounts, context_hashes, flat_texts, shard_table, word_bits
from sparkfold.llm.texts import sample_texts


def _rows(n=300):
    rng = random.Random(9)
    words = ["The", "river", "stones", "éa", "under", "low", "bright", "water,", "x\x1cy"]
    texts = [" ".join(rng.choice(words) if rng.random() < 0.9 else f"w{rng.randint(0, 999)}" for _ in range(rng.randint(1, 200)))
             for _ in range(n)]
    return list(enumerate([None, "", " \n", "a\x0bB\x85c", *texts]))


@pytest.mark.parametrize("frequent", [100_000, 3])
def test_word_frequencies(spark, monkeypatch, frequent):
    monkeypatch.setattr(text_scores, "FREQUENT_TOKENS", frequent)
    rows = _rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id int, text string, n string").repartition(3)
    got = {r.doc_id: r for r in text_scores.score_texts(docs, F.col("doc_id") % 3 == 0).collect()}
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None] for i, t in rows}
    counts = Counter(t for i, ts in tokens.items() if i % 3 for t in ts)
    total = sum(counts.values())
    for i, ts in tokens.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ts), sum(t in counts for t in ts), total)
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in ts))
    long = [r for r in got.values() if r.held_out and r.n_tokens > 30]
    assert len(long) > 50 and np.mean([r.bits_per_byte for r in long]) < 2.5


def _mixer(texts):
    counts = FollowerCounts()
    counts.add(texts)
    tables = {shard: shard_table(keys, found) for shard, keys, found in counts.shards()}
    mixer = ContextMixer.of_sizes({k: (np.count_nonzero(s), len(s), len(c)) for k, (s, c) in tables.items()})
    for shard, table in tables.items():
        mixer.put(shard, *table)
    return mixer


def test_every_context_has_its_own_statistics():
    rng = np.random.default_rng(3)
    text, other = (rng.integers(33, 127, 1_500_000).astype(np.uint8).tobytes() for _ in range(2))
    mixer = _mixer([text])
    data, _ = flat_texts([text])
    at = np.arange(8, len(data))
    odds = mixer.inputs(data, at)
    # Nearly all contexts of five bytes were met once: what followed then is certain, at the same log-odds.
    assert np.mean((odds[:, 8:16] == round(math.log(11) * 8)).all(axis=1)) > 0.999
    # Those of another text were never met.
    assert np.mean(mixer.inputs(flat_texts([other])[0], at)[:, 8:16].any(axis=1)) < 0.002
    different = sum(len(np.unique(h)) for h in context_hashes(data, word_bits(data), at))
    assert np.count_nonzero(mixer.slots) == different > 3 << 19


def test_a_search_reads_several_slots_at_once():
    text = np.random.default_rng(5).integers(33, 127, 400_000).astype(np.uint8).tobytes()
    mixer, reads = _mixer([text]), []

    class Slots(np.ndarray):
        def take(self, *args, **more):
            reads.append(1)
            return np.asarray(self).take(*args, **more)

    data, _ = flat_texts([text])
    at = np.arange(8, len(data))
    expected, mixer.slots = mixer.inputs(data, at), mixer.slots.view(Slots)
    assert (mixer.inputs(data, at) == expected).all()
    assert len(reads) < 5 * 3 * len(at) / context_mixing.BLOCK


def test_words_are_counted_in_parts(spark, monkeypatch):
    monkeypatch.setattr(text_scores, "COUNTED_BYTES", 500)
    texts = [t or "" for _, t in _rows(60)] + ["  Low\tlow ", "É\x1f"]
    counts = text_scores.token_counts(spark.createDataFrame([(t,) for t in texts], "text string").repartition(2))
    expected = Counter(t.decode() for text in texts for t in [*text.encode().lower().split(), b""])
    assert {r.token: r.n for r in counts.collect()} == expected


def test_bytes_have_a_proper_distribution():
    mixer = _mixer([b"the river and the water"] * 20)
    one = mixer.log2_probabilities([b"the r" + bytes([b]) for b in range(255)] + [b"the r"])
    assert np.isfinite(one).all() and (2 ** one).sum() <= 1
    texts = [b"the river", b"", b"the water and the river" * 60]
    alone = np.concatenate([mixer.log2_probabilities([t]) for t in texts])
    assert mixer.log2_probabilities(texts) == pytest.approx(alone)


def test_weights_are_refined_through_the_whole_text():
    text = b"the river and the water under a low bright stone, " * 60
    mixer = _mixer([text[:400], b"the stones"])
    data, _ = flat_texts([text])
    against = mixer.mixed(mixer.inputs(data, np.arange(8, len(data)))).astype(float).reshape(-1, 2, 8)
    own, expected = np.array([1.0, 0.0]), 0.0
    for start in range(0, len(against), STRIDE):
        x = -against[start:start + STRIDE].transpose(1, 0, 2).reshape(2, -1)
        p = 1 / (1 + np.exp(-np.clip(own @ x, -16, 16)))
        expected += np.log2(p).sum()
        own += RATE * x @ (1 - p)
    assert mixer.log2_probabilities([b"", text, b"low"])[1] == pytest.approx(expected, rel=1e-4)


def test_counts_of_many_tasks_add_up(spark, monkeypatch):
    monkeypatch.setattr(text_scores, "MERGED_TASKS", 2)
    monkeypatch.setattr(text_scores, "COUNTED_FOLLOWERS", 1000)
    texts = [t or "" for _, t in _rows(60)]
    expected = _mixer([t.encode() for t in texts])
    got = ContextMixer.unpacked(text_scores.packed_shards(text_scores.context_tables(text_scores.follower_counts(
        spark.createDataFrame([(t, i % 3 == 0) for i, t in enumerate(texts)], "text string, drawn boolean").repartition(5)))))
    data, _ = flat_texts([t.encode() for t in texts])
    at = np.arange(8, len(data))
    assert len(got.cells) == len(expected.cells) and (got.inputs(data, at) == expected.inputs(data, at)).all()


def test_kept_predictions_equal_new_ones(monkeypatch):
    rng = random.Random(2)
    texts = [t.encode() for _, t in _rows(60) if t]
    mixer = _mixer(texts[:40])
    new = mixer.log2_probabilities(texts)
    mixer.kept = None
    monkeypatch.setattr(context_mixing, "KEPT_BITS", 4)  # most predictions push out another
    monkeypatch.setattr(context_mixing, "MIXED_BYTES", 300)
    order = rng.sample(range(len(texts)), len(texts))
    assert mixer.log2_probabilities([texts[i] for i in order]) == pytest.approx(new[order])


def test_texts_that_fit_the_weights_are_learned_too(spark):
    texts = [t or "" for _, t in _rows(60)] * 3
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    tables, weights = text_scores.fit_tables(rows)
    got, expected = ContextMixer.unpacked(text_scores.packed_shards(tables), weights), _mixer([t.encode() for t in texts])
    data, _ = flat_texts([t.encode() for t in texts])
    at = np.arange(8, len(data))
    assert (got.inputs(data, at) == expected.inputs(data, at)).all()
    assert (got.weights != expected.weights).any()


def _fitted(mixer, texts):
    """The weights by Newton's method over all bits, one gate after the other."""
    data, _ = flat_texts(texts)
    at = np.concatenate([np.arange(s, s + len(t) + 1) for s, t in zip(flat_texts(texts)[1], texts)])
    odds, weights = mixer.inputs(data, at), np.empty((2, 24))
    for gate in range(2):
        for bit in range(8):
            x = odds[:, bit::8]
            x, w = x[(x[:, -1] != 0) == gate] / 8.0, np.full(3, 1 / 3)
            for _ in range(12):
                p = 1 / (1 + np.exp(-np.clip(x @ w, -20, 20)))
                w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (1 - p) - 0.1 * (w - 1 / 3))
            weights[gate, bit::8] = w
    return weights


def test_weights_follow_newtons_method():
    texts = [t.encode() for _, t in _rows(200) if t]
    mixer = _mixer(texts[:100])
    expected = _fitted(mixer, texts[100:])
    for _ in range(12):
        mixer.fit_to(mixer.fitting_sums(texts[100:150]) + mixer.fitting_sums(texts[150:]))
    assert mixer.weights == pytest.approx(expected, abs=1e-3)


def test_weights_are_fitted_on_all_texts(spark):
    # Made-up texts: most are words, and a few, longer than the others together, are digits.
    rng = random.Random(4)
    texts = [t for _, t in _rows(100) if t] + ["".join(rng.choice("0123456789 ") for _ in range(60_000)) for _ in range(4)]
    weights = [text_scores.fit_tables(spark.createDataFrame([(t,) for t in part], "text string").repartition(2))[1] for part in (texts, texts[:-4])]
    assert np.abs(weights[0] - weights[1]).max() > 0.05


def test_fitting_copies_no_tables_to_the_executors(spark):
    rows = spark.createDataFrame([(t,) for _, t in _rows(200) if t], "text string").repartition(2)
    files = sorted(spark.sparkContext.listFiles)
    weights = text_scores.fit_tables(rows)[1]
    assert sorted(spark.sparkContext.listFiles) == files
    # They are still those of either half with the tables of the other.
    halves = [[r.text.encode() for r in rows.where((F.xxhash64("text") % 2 == 0) == drawn).collect()] for drawn in (False, True)]
    mixers = [_mixer(half) for half in halves]
    for _ in range(8):
        sums = mixers[1].fitting_sums(halves[0]) + mixers[0].fitting_sums(halves[1])
        for mixer in mixers:
            mixer.fit_to(sums)
    assert weights == pytest.approx(mixers[0].weights, abs=0.01)


def test_tables_without_training_texts(spark):
    schema = "doc_id bigint, text string"
    assert text_scores.score_texts(spark.createDataFrame([], schema), F.lit(False)).count() == 0
    row = text_scores.score_texts(spark.createDataFrame([(1, "a b")], schema), F.lit(True)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)


def test_samples_hold_each_text_once(spark):
    texts = spark.createDataFrame([(f"text {i}",) for i in range(2000)] + [("copy",)] * 3000, "text string").repartition(4)
    sample, last = sample_texts(texts, 100, F.lit(True))
    assert len(set(sample)) == len(sample) and 60 < len(sample) < 140
    assert texts.where(F.xxhash64("text") <= last).distinct().count() == len(sample)
    assert len(sample_texts(texts, 10_000, F.col("text") != "copy")[0]) == 2000
    assert sample_texts(texts.limit(0), 10, F.lit(True))[0] == []
