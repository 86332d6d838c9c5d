"""Personal data: rules against plain patterns, the tagger's gradients and held-out accuracy.

All names, numbers and addresses are made up for the test.
"""

import random
import re

import numpy as np

from sparkfold.llm.private_data import (KINDS, SpanFinder, fit_private_tagger, mask_private, passes_luhn, private_spans,
                                        respelled, rule_spans)
from sparkfold.llm.tagger import CLASSES, Tagger

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _plain(text):
    spans = []
    for k, kind in enumerate(KINDS):
        for m in re.finditer(PATTERNS[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and max(map(int, m[0].split("."))) > 255 or kind == "phone" and not 8 <= len(digits) <= 15 \
                    or kind == "card" and not (16 <= len(digits) <= 19 and passes_luhn(digits)):
                continue
            spans.append((k, m.start(), m.end()))
    return spans


def test_rules_equal_the_patterns():
    rng = random.Random(1)
    for _ in range(4000):
        text = "".join(rng.choice(["a", "b.", "@", ".", "-", "+", "1", "25", "300", " ", "(", "é", "4111111111111111", "0"])
                       for _ in range(rng.randint(0, 40)))
        assert rule_spans(text) == _plain(text), text


def test_gradients():
    rng = np.random.default_rng(0)
    model = Tagger.fresh(3, 4)
    x, tags = rng.integers(0, CLASSES, (7, 5)), rng.integers(0, 4, (7, 5))
    _, slopes = model.loss(x, tags)
    for weight, slope in zip(model.weights(), slopes):
        at = tuple(rng.integers(0, n) for n in weight.shape)
        weight[at] += 1e-5
        up = model.loss(x, tags)[0]
        weight[at] -= 2e-5
        down = model.loss(x, tags)[0]
        weight[at] += 1e-5
        assert abs((up - down) / 2e-5 - slope[at]) < 1e-6


def _card(rng):
    body = "".join(str(rng.randint(0, 9)) for _ in range(15))
    return next(body + str(d) for d in range(10) if passes_luhn(body + str(d)))


def _texts(seed, n, other=False):
    rng, np_rng, rows = random.Random(seed), np.random.default_rng(seed), []
    word = lambda: "".join(rng.choice("abcdeinorst") for _ in range(rng.randint(1, 9)))
    for _ in range(n):
        kind = rng.randrange(4)
        value = [f"{word()}.{rng.randint(1, 99)}@{word()}.example.com", ".".join(str(rng.randint(0, 255)) for _ in range(4)),
                 _card(rng), f"+1 ({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}"][kind]
        value = respelled(kind, value, np_rng) if other else value
        left = " ".join(word() for _ in range(rng.randint(0, 60)))
        rows.append((f"{left} {value} " + " ".join(word() for _ in range(30)) + f" {rng.randint(1, 99)} end.", kind, value))
    return rows


def test_tagger_adds_other_notations(spark):
    train = spark.createDataFrame([(t,) for t, _, _ in _texts(1, 400)] + [(None,), ("",)], "text string")
    tagger = fit_private_tagger(train)
    held_out = _texts(2, 200, other=True)
    rows = spark.createDataFrame([(i, t, "x") for i, (t, _, _) in enumerate(held_out)], "i int, text string, kind string")
    got = {r.i: {(s.kind, r.text[s.start:s.end]) for s in r.spans}
           for r in rows.select("i", "text", private_spans("text", tagger).alias("spans")).collect()}
    hits = [(KINDS[kind], value) in got[i] for i, (_, kind, value) in enumerate(held_out)]
    assert np.mean(hits) > 0.8
    assert sum(len(g) for g in got.values()) < 1.1 * len(held_out)


class _EdgeBlind(Tagger):
    """Knows an address only in windows that hold its at sign, and is undecided in others."""

    def scores(self, x):
        scores = np.zeros((*x.shape, len(KINDS) + 1), np.float32)
        scores[:, :, 0] = x == 1
        scores[:, :, 1] = np.where((x == 4).any(axis=0) & (x != 1), 1, 0)
        return scores


def test_spans_across_windows_stay_whole():
    tagger = _EdgeBlind(*Tagger.fresh(2, len(KINDS) + 1).weights())
    tagger.moves = np.eye(len(KINDS) + 1) * 2
    address = "someone.with.a.rather.long.name @ example.com"
    for left in range(100):
        text = "!" * left + address + "!" * 90
        assert SpanFinder(tagger).find([text, "", "1"])[0] == [(0, left, left + len(address), False)], left


def test_masking_and_odd_texts(spark):
    texts = [None, "", "no data", "a.b@c.example.com, +1 (222) 555-1234!", "9" * 5000, "a" * 100_000 + "@", "@" * 3000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = [r.m for r in rows.select("i", mask_private("text", None).alias("m")).orderBy("i").collect()]
    assert got == [None, "", "no data", "<email>, <phone>!", *texts[4:]]
    assert fit_private_tagger(rows.where("i < 3")) is None
