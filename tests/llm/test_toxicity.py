"""Toxicity: held-out accuracy on made-up texts, and the label model's parts."""

import random

import numpy as np

from sparkfold.llm.toxicity import fit_toxicity, label_posteriors, toxicity_score

CLEAN = "the and river house walking greenish tablet window follow eleven marble sounds little".split()
RUDE = ["stupid", "morons", "garbagehead", "garbagemouth", "garbagebin"]  # made-up insults for the test


def _rows(seed, n):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [rng.choice(CLEAN) + rng.choice(["", "s", "ly"]) for _ in range(rng.randint(5, 60))]
        if toxic := int(rng.random() < 0.2):
            words.insert(rng.randint(0, len(words)), rng.choice(RUDE))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_accuracy_with_wrong_labels(spark):
    train, test = _rows(1, 800), _rows(2, 300)
    labels = [(i, 1 - y if i % 25 == 0 else y) for i, _, y in train] + [(None, 1), (3, None), (5000, 1), (4, train[4][2])]
    model = fit_toxicity(spark.createDataFrame(train, "doc_id int, text string, label int"),
                         spark.createDataFrame(labels, "doc_id int, label int"))
    rows = spark.createDataFrame(test + [(900, None, 0), (901, "", 0)], "doc_id int, text string, truth int")
    scored = rows.select("truth", toxicity_score("text", model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(r.score >= 0.5) == bool(r.truth) for r in scored]) > 0.98


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id int, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id int, label int"))
    assert docs.select(toxicity_score("text", model).alias("s")).first().s < 0.5


def test_repeated_voters_count_once():
    rng = np.random.default_rng(0)
    truth = rng.random(3000) < 0.3
    noisy = lambda hit, false: np.where(truth, rng.random(3000) < hit, rng.random(3000) < false)
    labels, good, bad = noisy(0.9, 0.1), [noisy(0.9, 0.05), noisy(0.85, 0.05)], noisy(0.6, 0.4)
    once = label_posteriors(np.column_stack([*good, bad]), labels)
    often = label_posteriors(np.column_stack([*good, *[bad] * 12]), labels)
    assert np.abs(once - often).mean() < 0.01
    assert ((often > 0.5) == truth).mean() >= (labels == truth).mean()
