"""Gradient descent for a linear model over sparse rows with any number of features.

The model and its update are those of ``sparkfold.models.descent``: squared loss, a
bias, all weights 0 at the start and no early stop.  Rows come in long form, one per
document and feature, as word counts do.

After ``t`` updates the weights are a polynomial in ``G = XᵀX/n`` applied to
``Xᵀy/n``.  The Lanczos method builds an orthonormal basis in which ``G`` is a small
tridiagonal matrix, with one pass over the rows for each basis vector, and all
updates are applied there at once.  That gives the same weights as single updates,
up to rounding, in far fewer passes.  The basis is kept on the driver, so this way
is taken for up to `DRIVER_FEATURES` features.  With more, every update joins the
rows with a table of weights, and nothing grows with their number but tables.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.models.descent import check_finite, updated_weights
from sparkfold.session import materialize

# Workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Features whose weights the driver and the tasks hold; a basis vector takes 8 bytes for each.
DRIVER_FEATURES = 1_000_000
# Share of the weights that the last basis vector may hold when no more are needed.
TOLERANCE = 1e-12


def descent_predictions(labels: DataFrame, entries: DataFrame, doc: str, *, step: float, updates: int) -> DataFrame:
    """(doc, label, prediction) for every row of ``labels`` (doc, label), fitted on those with a label.

    ``entries`` holds (doc, feature, value), each feature of a document once and zeros
    left out; a document without entries has the bias as its prediction.  All
    predictions are NULL when no document has a label.
    """
    labels = materialize(labels.select(doc, F.col("label").cast("double").alias("label")), "labels")
    rated = labels.where(F.col("label").isNotNull()).count()
    if not rated:
        return labels.withColumn("prediction", F.lit(None).cast("double"))
    entries = materialize(entries.select(doc, "feature", "value"), "feature-entries")
    features = materialize(entries.select("feature").distinct(), "features")
    width = features.count()
    if width > DRIVER_FEATURES:
        return _joined_predictions(labels, entries, doc, rated, step, updates)
    # Bounded by the check above, so one task can number them.
    numbered = features.select("feature", (F.row_number().over(Window.orderBy("feature")) - 1).alias("id"))
    lists = entries.join(numbered, "feature").groupBy(doc).agg(F.array_sort(F.collect_list(F.struct("id", "value"))).alias("_e"))
    rows = materialize(labels.join(lists, doc, "left").select(doc, "label", F.col("_e.id").alias("ids"), F.col("_e.value").alias("values")),
                       "sparse-rows")
    return _scored(rows, doc, _fitted(rows.where(F.col("label").isNotNull()), width, rated, step, updates))


def _fitted(rows: DataFrame, width: int, n: int, step: float, updates: int) -> np.ndarray:
    """The weights of all features, then the bias, after so many updates."""
    cross = _moved(rows, width, None) / n
    length = float(np.linalg.norm(cross))
    if not updates or not length:
        return np.zeros(width + 1)
    basis, diagonal, beside = [cross / length], [], []
    while True:
        image = _moved(rows, width, basis[-1]) / n
        diagonal.append(float(image @ basis[-1]))
        for _ in range(2):  # the second time removes what rounding left
            for vector in basis:
                image -= (image @ vector) * vector
        gram = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
        inside = updated_weights(np.zeros(len(basis)), gram, np.eye(len(basis))[0] * length, step, updates)
        check_finite(inside)
        rest = float(np.linalg.norm(image))
        if len(basis) >= min(updates, width + 1) or rest <= TOLERANCE or abs(inside[-1]) <= TOLERANCE * np.linalg.norm(inside):
            return sum(share * vector for share, vector in zip(inside, basis))
        basis.append(image / rest)
        beside.append(rest)


def _moved(rows: DataFrame, width: int, vector: np.ndarray | None) -> np.ndarray:
    """``XᵀX vector``, or ``Xᵀy`` without a vector; X ends in a constant 1."""
    context = rows.sparkSession.sparkContext
    shared = context.broadcast(vector)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given, sums = shared.value, np.zeros(width + 1)
        for batch in batches:
            label, ids, values = batch.columns
            owner = np.repeat(np.arange(len(label)), pc.fill_null(pc.list_value_length(ids), 0).to_numpy())
            ids, values = (pc.list_flatten(c).to_numpy(zero_copy_only=False) for c in (ids, values))
            factor = label.to_numpy(zero_copy_only=False) if given is None else \
                np.bincount(owner, values * given[ids], len(label)) + given[-1]
            sums[:-1] += np.bincount(ids, values * factor[owner], width)
            sums[-1] += factor.sum()
        met = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(met), pa.array(sums[met])], names=["id", "part"])

    parts = rows.select("label", "ids", "values").mapInArrow(add_up, "id bigint, part double")
    total = parts.groupBy("id").agg(F.sum("part").alias("part")).toArrow()
    shared.destroy()
    result = np.zeros(width + 1)
    result[total["id"].to_numpy()] = total["part"].to_numpy()
    return result


def _scored(rows: DataFrame, doc: str, weights: np.ndarray) -> DataFrame:
    """Adds up each row's products in the order of the features, so equal rows get equal predictions."""
    shared = rows.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, label, ids, values = batch.columns
            owner = np.repeat(np.arange(len(key)), pc.fill_null(pc.list_value_length(ids), 0).to_numpy())
            ids, values = (pc.list_flatten(c).to_numpy(zero_copy_only=False) for c in (ids, values))
            found = np.bincount(owner, values * shared.value[ids], len(key)) + shared.value[-1]
            yield pa.record_batch([key, label, pa.array(found)], names=[doc, "label", "prediction"])

    return rows.select(doc, "label", "ids", "values").mapInArrow(
        score, f"`{doc}` {dict(rows.dtypes)[doc]}, label double, prediction double")


def _joined_predictions(labels: DataFrame, entries: DataFrame, doc: str, n: int, step: float, updates: int) -> DataFrame:
    """One join of the rows with the weights and one with the errors for each update."""
    rated = labels.where(F.col("label").isNotNull())
    fitted = materialize(entries.join(rated.select(doc), doc, "left_semi"), "fitted-entries")
    weights, bias = entries.select("feature").distinct().withColumn("weight", F.lit(0.0)), 0.0
    product = F.col("value") * F.col("weight")
    for _ in range(updates):
        sums = fitted.join(weights, "feature").groupBy(doc).agg(F.sum(product).alias("_sum"))
        errors = materialize(rated.join(sums, doc, "left").select(
            doc, (F.coalesce("_sum", F.lit(0.0)) + F.lit(bias) - F.col("label")).alias("_error")), "descent-errors")
        slopes = fitted.join(errors, doc).groupBy("feature").agg((F.sum(F.col("value") * F.col("_error")) / n).alias("_slope"))
        weights = materialize(weights.join(slopes, "feature", "left").select(
            "feature", (F.col("weight") - F.coalesce("_slope", F.lit(0.0)) * step).alias("weight")), "descent-weights")
        bias -= step * errors.agg(F.sum("_error")).first()[0] / n
        check_finite(np.array([bias]))
    # In the order of the features, so equal rows get equal predictions.
    products = entries.join(weights, "feature").groupBy(doc).agg(F.array_sort(F.collect_list(F.struct("feature", product.alias("p")))).alias("_p"))
    total = F.aggregate(F.coalesce(F.col("_p.p"), F.array().cast("array<double>")), F.lit(0.0), lambda a, b: a + b)
    return labels.join(products, doc, "left").select(doc, "label", (total + F.lit(bias)).alias("prediction"))
