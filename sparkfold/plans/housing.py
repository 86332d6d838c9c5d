"""House-value regression on district features, with a positional holdout.

Rows with a NULL feature or label are quarantined and left out.  The kept
training rows are ordered by ``row_no`` (positions 0..n-1); with
``k = floor(0.8 n)`` the fit set is positions 0..k inclusive and validation is
k+1..n-1.  Nothing is shuffled, and the model is never refitted on all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.models.descent import LinearDescentRegressor
from sparkfold.operators.least_squares import fit_least_squares
from sparkfold.operators.positions import global_positions
from sparkfold.operators.regression import dot, gram_statistics
from sparkfold.session import fresh_dir, materialize
from sparkfold.sources.csv import write_lines
from sparkfold.sources.tables import HOUSING_FEATURES, HOUSING_LABEL, read_table

FEATURES = HOUSING_FEATURES
LABEL = HOUSING_LABEL
FIT_SHARE = (4, 5)   # the fit set is the first floor(4n/5) + 1 positions
LEARNING_PERCENTS = tuple(range(10, 90, 10))


def _complete() -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in FEATURES + [LABEL]])


def feature_array() -> Column:
    """The eight district features as one ARRAY<DOUBLE> column, in FEATURES order."""
    return F.array(*[F.col(c) for c in FEATURES])


def housing_rows(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Rows of ``table`` with every feature and the label present."""
    return read_table(spark, data_dir, table).where(_complete())


def holdout_evaluation(train: DataFrame, test: DataFrame, output: str) -> DataFrame:
    """Fit on the head of ``train``; report validation and test MSE; write side outputs.

    ``output`` must not exist yet.  Under it: ``quarantine/train`` and
    ``quarantine/test`` hold rows with a NULL feature or label, ``predictions``
    one test prediction per line in ``row_no`` order.
    """
    train.where(~_complete()).write.parquet(f"{output}/quarantine/train")
    test.where(~_complete()).write.parquet(f"{output}/quarantine/test")
    split = holdout_split(train.where(_complete()))
    coefficients, intercept = fit_least_squares(split.where(F.col("split") == "fit"),
                                                FEATURES, LABEL)
    validation = _scored(split.where(F.col("split") == "validation"), coefficients, intercept)
    scored_test = _scored(test.where(_complete()), coefficients, intercept)
    write_lines(scored_test, "prediction", f"{output}/predictions", order="row_no")
    return _mse(validation, "validation").unionByName(_mse(scored_test, "test"))


def holdout_split(train: DataFrame, rows_per_range: int = 2_000_000,
                  order: str = "row_no", share: tuple[int, int] = FIT_SHARE) -> DataFrame:
    """Rows with their ``position`` and ``split`` ('fit' or 'validation').

    ``share`` is the fraction of the rows to fit on, as a numerator and a denominator.
    """
    positioned, n = global_positions(train, order, "position", rows_per_range)
    last_fit = (share[0] * n) // share[1]
    split = F.when(F.col("position") <= F.lit(last_fit), "fit").otherwise("validation")
    return positioned.withColumn("split", split)


def housing_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_no, position, split) for every complete training row."""
    split = holdout_split(housing_rows(spark, data_dir, "housing_train"))
    return split.select("row_no", "position", "split")


def holdout_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[float], float]:
    """The split training rows and the least-squares model fitted on the fit part."""
    split = holdout_split(housing_rows(spark, data_dir, "housing_train"))
    coefficients, intercept = fit_least_squares(split.where(F.col("split") == "fit"),
                                                FEATURES, LABEL)
    return split, coefficients, intercept


def _scored(df: DataFrame, coefficients, intercept) -> DataFrame:
    return df.withColumn("prediction", dot(feature_array(), coefficients, intercept))


def _mse(df: DataFrame, name: str) -> DataFrame:
    error = (F.col(LABEL) - F.col("prediction")) ** 2
    return df.agg(F.lit(name).alias("split"), F.count(F.lit(1)).cast("long").alias("rows"),
                  F.avg(error).alias("mse"))


def housing_ols_holdout(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Validation and test MSE of the model fitted on the head of the training rows."""
    target = output or fresh_dir(spark, "housing-holdout")
    return holdout_evaluation(read_table(spark, data_dir, "housing_train"),
                              read_table(spark, data_dir, "housing_test"), target)


def housing_test_predictions(spark: SparkSession, data_dir: str,
                             output: str | None = None) -> DataFrame:
    """(row_no, prediction) for complete test rows, also written one per line in row_no order."""
    _, coefficients, intercept = holdout_model(spark, data_dir)
    test = read_table(spark, data_dir, "housing_test").where(
        reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in FEATURES]))
    scored = _scored(test, coefficients, intercept).select("row_no", "prediction")
    write_lines(scored, "prediction", output or fresh_dir(spark, "housing-predictions"),
                order="row_no")
    return scored


def _coefficient_rows(spark: SparkSession, coefficients, intercept) -> DataFrame:
    rows = [("intercept", float(intercept))] + list(zip(FEATURES, map(float, coefficients)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def housing_learning_curve(spark: SparkSession, data_dir: str, percents: Sequence[int] = LEARNING_PERCENTS) -> DataFrame:
    """(percent, fit_rows, fit_mse, validation_mse) of models fitted on growing shares of the training file.

    Validation rows are those of the holdout split at every percent, so the errors
    can be compared.  One pass measures all models.
    """
    split = materialize(holdout_split(housing_rows(spark, data_dir, "housing_train")), "learning-curve")
    n = split.count()
    cells = []
    for percent in percents:
        fit = F.col("position") <= n * percent // 100
        coefficients, intercept = fit_least_squares(split.where(fit), FEATURES, LABEL) if n else ([0.0] * len(FEATURES), 0.0)
        error = (F.col(LABEL) - dot(feature_array(), coefficients, intercept)) ** 2
        cells.append(F.struct(F.lit(percent).alias("percent"), F.count_if(fit).alias("fit_rows"), F.avg(F.when(fit, error)).alias("fit_mse"),
                              F.avg(F.when(F.col("split") == "validation", error)).alias("validation_mse")))
    return split.agg(F.array(*cells).alias("models")).select(F.inline("models"))


def housing_ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients on all complete training rows, one row per term."""
    coefficients, intercept = fit_least_squares(housing_rows(spark, data_dir, "housing_train"),
                                                FEATURES, LABEL)
    return _coefficient_rows(spark, coefficients, intercept)


# A fixed model: intercept, then one coefficient per feature in FEATURES order.
GIVEN_INTERCEPT = -33.0
GIVEN_COEFFICIENTS = [0.4, 0.01, -0.1, 0.6, 0.0, 0.0, -0.4, -0.4]


def linear_model_mse(spark: SparkSession, data_dir: str, intercept: float = GIVEN_INTERCEPT,
                     coefficients=tuple(GIVEN_COEFFICIENTS)) -> DataFrame:
    """Rows scored and mean squared error of a fixed linear model on the complete test rows."""
    test = _scored(housing_rows(spark, data_dir, "housing_test"), list(coefficients), intercept)
    return _mse(test, "test").select("rows", "mse")


def housing_gd_fit(spark: SparkSession, data_dir: str, iterations: int = 10**13) -> DataFrame:
    """Descent on the raw (unscaled) features with a step of 1 / largest eigenvalue of XᵀX/n.

    That step is the largest one that is safe for any scaling of the inputs.  Raw
    features differ widely in size, so it takes this many updates to come near to
    least squares; they cost no more than a few.
    """
    rows = housing_rows(spark, data_dir, "housing_train").select(
        feature_array().alias("features"), F.col(LABEL).alias("label"))
    _, gram, _ = gram_statistics(rows, F.col("features"), F.col("label"), len(FEATURES))
    step = 1.0 / float(np.linalg.eigvalsh(gram).max())
    model = LinearDescentRegressor(stepSize=step, maxIter=iterations).fit(rows)
    return _coefficient_rows(spark, model.getWeights(), model.getBias())


# --- DuckDB statements of the same results ---------------------------------

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in FEATURES + [LABEL])

HOUSING_HOLDOUT_SPLIT_SQL = f"""
WITH kept AS (SELECT row_no FROM housing_train WHERE {_COMPLETE}),
positioned AS (SELECT row_no, row_number() OVER (ORDER BY row_no) - 1 AS position,
                      count(*) OVER () AS n FROM kept)
SELECT row_no, CAST(position AS BIGINT) AS position,
       CASE WHEN position <= (4 * n) // 5 THEN 'fit' ELSE 'validation' END AS split
FROM positioned"""

LINEAR_MODEL_MSE_SQL = f"""
WITH scored AS (
    SELECT med_house_value AS y,
           ((((((((-33.0 + 0.4 * med_inc) + 0.01 * house_age) + -0.1 * ave_rooms)
              + 0.6 * ave_bedrms) + 0.0 * population) + 0.0 * ave_occup)
              + -0.4 * latitude) + -0.4 * longitude) AS prediction
    FROM housing_test WHERE {_COMPLETE})
SELECT CAST(count(*) AS BIGINT) AS rows, avg((y - prediction) ** 2) AS mse FROM scored"""
