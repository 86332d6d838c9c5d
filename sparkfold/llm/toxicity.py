"""Toxicity scores from weak supervision.

1. Voters: words and word beginnings whose documents are labelled toxic far more
   often than others (a lexicon induced from the training rows), and a few
   patterns of shouting and masked words.
2. A generative label model estimates how often each voter fires on toxic and on
   clean texts, with the human label as one more fallible voter.  Voters that
   fire together beyond what the classes explain share their weight.
3. A logistic regression on the votes learns the model's posterior labels and
   scores every text.

Only the text enters a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sparkfold.llm.texts import text_slices, whole_text
from sparkfold.session import materialize

# Lengths of the word beginnings that may vote, beside whole words.
BEGINNINGS = (4, 5, 6)
# Signs of shouting, drawn-out letters and masked words.
PATTERNS = (r"!{3,}", r"\b[A-Z]{5,}\b", r"([A-Za-z])\1{3,}", r"\b\w+[*#@$]{2,}")
# Distinct words kept per task before the store starts afresh.
KNOWN_WORDS = 500_000
_WORD = re.compile(r"[^\W\d_]+")


def word_terms(word: str) -> list[str]:
    """The word itself (marked by ``$``) and its beginnings."""
    return [word + "$", *[word[:k] for k in BEGINNINGS if len(word) >= k]]


@dataclass
class ToxicityModel:
    """Voters by term, and the weights of all voters (terms, then patterns) with the bias last."""

    voters: dict[str, int]
    weights: np.ndarray


class Votes:
    """Finds the voters that fire on a text."""

    def __init__(self, voters: dict[str, int]):
        self.voters = voters
        self.known: dict[str, tuple[int, ...]] = {}
        self.patterns = [re.compile(p) for p in PATTERNS]

    def of(self, text: str) -> set[int]:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        known, voters = self.known, self.voters
        words = set(_WORD.findall(text.lower()))
        for word in words.difference(known):
            known[word] = tuple(voters[t] for t in word_terms(word) if t in voters)
        fired = {v for word in words for v in known[word]}
        return fired | {len(voters) + k for k, p in enumerate(self.patterns) if p.search(text)}


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """(text, label) of about ``max_rows`` labelled documents at most, chosen by a hash of the id.

    A document with several labels counts as toxic if one says so.
    """
    labels = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    total = labels.count()
    share = min(1.0, max_rows / max(total, 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # At most about max_rows small rows, whatever the size of the tables.
    return docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "label")


def term_counts(sample: DataFrame) -> DataFrame:
    """Toxic and clean texts that contain each term; counted inside each task first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            labels = iter(batch.column(1).to_pylist())
            for texts in text_slices(batch.column(0)):
                for text in texts:
                    terms = {t for word in set(_WORD.findall(text.lower())) for t in word_terms(word)}
                    (toxic if next(labels) else clean).update(terms)
        terms = list(toxic | clean)
        for at in range(0, len(terms), 100_000):
            part = terms[at:at + 100_000]
            yield pa.record_batch([pa.array(part, pa.string()), pa.array([toxic[t] for t in part], pa.int64()),
                                   pa.array([clean[t] for t in part], pa.int64())], names=["term", "toxic", "clean"])

    return sample.mapInArrow(count, "term string, toxic bigint, clean bigint") \
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def induce_lexicon(counts: DataFrame, toxic: int, clean: int, size: int) -> list[str]:
    """The ``size`` terms most associated with toxic texts.

    The chi-square of a term must exceed what the best of as many unrelated terms
    would reach by chance.
    """
    n = float(toxic + clean)
    fired = F.col("toxic") + F.col("clean")
    lean = F.col("toxic") * float(clean) - F.col("clean") * float(toxic)
    chi = n * lean * lean / (fired * (n - fired + 0.5) * max(toxic, 1) * max(clean, 1))
    chance = 2 * math.log(counts.count() + 1)
    rows = counts.where((F.col("toxic") >= 2) & (lean > 0)).withColumn("chi", chi).where(F.col("chi") > chance) \
        .orderBy(F.desc("chi"), "term").limit(size).collect()
    return [r.term for r in rows]


def independent_voters(votes: np.ndarray, overlap: float = 0.8) -> list[int]:
    """The voters, strongest first, that don't nearly always fire together with a stronger one.

    This leaves out longer forms of a word beginning, and the ordinary words of a
    toxic text that occurs in many copies.
    """
    votes = votes.astype(np.float32)
    together = votes.T @ votes
    kept: list[int] = []
    for v in range(votes.shape[1]):
        if not kept or together[v, kept].max() < overlap * together[v, v]:
            kept.append(v)
    return kept


def label_posteriors(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """P(toxic) of every row from binary votes (rows x voters) and one fallible label each.

    Expectation-maximisation over the voters' firing rates in both classes.  A
    voter's evidence is divided by the sum of its correlations with the others
    inside the classes, so voters that repeat each other count about once.
    """
    votes = np.column_stack([votes, labels]).astype(np.float64)
    posterior = np.where(labels > 0, 0.95, 0.05)

    def rates() -> np.ndarray:
        both = np.stack([posterior, 1 - posterior])
        return (both @ votes + 0.5) / (both.sum(axis=1)[:, None] + 1.0)

    # Correlations inside the classes as labelled; the label itself stands alone.
    rest = (votes - np.where(labels[:, None] > 0, *rates()))[:, :-1]
    spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-6
    correlation = np.abs(rest.T @ rest / len(rest) / np.outer(spread, spread))
    correlation[correlation < 0.1] = 0
    np.fill_diagonal(correlation, 1)
    share = np.append(1 / correlation.sum(axis=1), 1.0)
    # The class balance stays as labelled.
    prior = np.log(((labels > 0).sum() + 1) / ((labels <= 0).sum() + 1))
    for _ in range(rounds):
        toxic, clean = rates()
        fires, rests = share * np.log(toxic / clean), share * np.log((1 - toxic) / (1 - clean))
        odds = prior + votes @ fires + (1 - votes) @ rests
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def fit_linear(votes: np.ndarray, target: np.ndarray, penalty: float = 0.05, rounds: int = 25) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps; the bias comes last, without penalty."""
    x = np.column_stack([votes, np.ones(len(votes))]).astype(np.float64)
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (target - p) - ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, max_rows: int = 20_000, lexicon_size: int = 1024) -> ToxicityModel:
    """Train on ``docs`` (doc_id, text) and ``labels`` (doc_id, label 0/1).

    At most about ``max_rows`` labelled rows are used.  Without toxic or clean
    examples the model has no lexicon and scores every text alike.
    """
    sample = labelled_sample(docs, labels, max_rows)
    found = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sum(n for k, n in found.items() if k), found.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, np.array([0.0] * len(PATTERNS) + [3.0 if toxic else -3.0]))
    counts = materialize(term_counts(sample), "toxicity-terms")
    voters = {t: k for k, t in enumerate(induce_lexicon(counts, toxic, clean, lexicon_size))}
    fired = sample.select(fired_voters("text", voters).alias("fired"), "label").toPandas()  # bounded by max_rows
    votes = np.zeros((len(fired), len(voters) + len(PATTERNS)), bool)
    for row, on in enumerate(fired["fired"]):
        votes[row, on] = True
    kept = independent_voters(votes[:, :len(voters)])
    terms = list(voters)
    voters = {terms[v]: k for k, v in enumerate(kept)}
    votes = votes[:, [*kept, *range(len(terms), votes.shape[1])]]
    posterior = label_posteriors(votes, fired["label"].to_numpy() > 0)
    return ToxicityModel(voters, fit_linear(votes, posterior))


def fired_voters(text: Column | str, voters: dict[str, int]) -> Column:
    """The numbers of the voters that fire on each text (array<int>)."""
    @arrow_udf("array<int>")
    def fire(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        votes = Votes(voters)
        for batch in batches:
            yield pa.array([sorted(votes.of(t)) for texts in text_slices(batch) for t in texts], pa.list_(pa.int32()))

    return fire(text)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """P(toxic) of each whole text, 0 to 1; null reads as empty."""
    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        votes = Votes(model.voters)
        weights = model.weights.tolist()
        for batch in batches:
            odds = np.array([sum([weights[v] for v in sorted(votes.of(t))], weights[-1])
                             for texts in text_slices(batch) for t in texts], float)
            yield pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return score(text)
