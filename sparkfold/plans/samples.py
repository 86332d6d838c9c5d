"""Linear models on the regression samples (three features, a planted linear label)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.models.descent import LinearDescentModel, LinearDescentRegressor
from sparkfold.operators.least_squares import fit_least_squares
from sparkfold.operators.regression import dot, mean_gradient
from sparkfold.session import fresh_dir
from sparkfold.sources.tables import read_table

# Descent settings: step size and iteration count (iterations - 1 updates).
STEP = 0.8
ITERATIONS = 200
# The linear model planted in the samples' labels: weights in feature order, then bias.
PLANTED_WEIGHTS = [1.5, 0.3, -0.7]
PLANTED_BIAS = -1.0


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regression samples with their declared schema."""
    return read_table(spark, data_dir, "regression_samples")


def descent(step: float = STEP, iterations: int = ITERATIONS) -> LinearDescentRegressor:
    """An unfitted descent estimator over the samples' columns."""
    return LinearDescentRegressor(featuresCol="features", labelCol="label",
                                  predictionCol="prediction", stepSize=step, maxIter=iterations)


def _model_row(spark: SparkSession, weights, bias) -> DataFrame:
    return spark.createDataFrame([([float(w) for w in weights], float(bias))],
                                 "weights array<double>, bias double")


def sample_gd_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights and bias fitted by full-batch descent (rows with a NULL label left out)."""
    model = descent().fit(samples(spark, data_dir))
    return _model_row(spark, model.getWeights(), model.getBias())


def sample_mean_gradient(spark: SparkSession, data_dir: str,
                         weights=(0.5, 0.5, 0.5), bias: float = 0.0) -> DataFrame:
    """The mean squared-loss gradient at the given weights and bias (bias entry last)."""
    rows = samples(spark, data_dir)
    return mean_gradient(rows, F.col("features"), F.col("label"), list(weights), bias)


def sample_linear_predict(spark: SparkSession, data_dir: str, weights=tuple(PLANTED_WEIGHTS),
                          bias: float = PLANTED_BIAS) -> DataFrame:
    """Every sample scored with the given model, its label kept unchanged."""
    rows = samples(spark, data_dir)
    return rows.select("sample_id", "label",
                       dot(F.col("features"), list(weights), bias).alias("prediction"))


def sample_ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact least-squares weights and bias (rows with a NULL label left out)."""
    rows = samples(spark, data_dir).where(F.col("label").isNotNull())
    coefficients, intercept = fit_least_squares(rows, "features", "label")
    return _model_row(spark, coefficients, intercept)


def sample_gd_saved_model_scoring(spark: SparkSession, data_dir: str,
                                  location: str | None = None) -> DataFrame:
    """Fit, save the fitted pipeline, reload it in a fresh session and score every sample."""
    target = location or fresh_dir(spark, "descent-model")
    fitted = Pipeline(stages=[descent()]).fit(samples(spark, data_dir))
    fitted.write().save(target)
    fresh = spark.newSession()
    reloaded = PipelineModel.read().session(fresh).load(target)
    scored = reloaded.transform(samples(fresh, data_dir))
    return scored.select("sample_id", "label", "prediction")


def sample_gd_saved_recipe_training(spark: SparkSession, data_dir: str,
                                    location: str | None = None) -> DataFrame:
    """Save the unfitted recipe, reload it, then fit it."""
    target = location or fresh_dir(spark, "descent-recipe")
    Pipeline(stages=[descent()]).write().save(target)
    recipe = Pipeline.read().session(spark).load(target)
    model = recipe.fit(samples(spark, data_dir)).stages[-1]
    assert isinstance(model, LinearDescentModel)
    return _model_row(spark, model.getWeights(), model.getBias())


# --- DuckDB statements of the same results ---------------------------------

SAMPLE_MEAN_GRADIENT_SQL = """
WITH r AS (
    SELECT features AS x,
           (((0.0 + 0.5 * features[1]) + 0.5 * features[2]) + 0.5 * features[3]) - label AS res
    FROM regression_samples WHERE label IS NOT NULL)
SELECT CASE WHEN count(*) > 0
            THEN [avg(res * x[1]), avg(res * x[2]), avg(res * x[3]), avg(res)] END AS gradient
FROM r"""

SAMPLE_LINEAR_PREDICT_SQL = """
SELECT sample_id, label,
       ((-1.0 + 1.5 * features[1]) + 0.3 * features[2]) + -0.7 * features[3] AS prediction
FROM regression_samples"""
