"""Exact least squares with an intercept, using Spark ML's normal-equation solver.

The solver aggregates XᵀX and Xᵀy in one distributed pass and solves the small
system on the driver; no regularisation and no feature scaling of the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _vectors(df: DataFrame, features: str | Sequence[str]) -> DataFrame:
    if isinstance(features, str):
        column = F.col(features).cast(T.ArrayType(T.DoubleType()))
        return df.withColumn("_features", array_to_vector(column))
    return VectorAssembler(inputCols=list(features), outputCol="_features",
                           handleInvalid="error").transform(df)


def fit_least_squares(df: DataFrame, features: str | Sequence[str],
                      label: str) -> tuple[list[float], float]:
    """(coefficients in feature order, intercept) minimising the sum of squared residuals.

    ``features`` is an array column or a list of numeric columns; rows must be
    free of NULLs.
    """
    data = _vectors(df, features).select("_features", F.col(label).cast("double").alias("_label"))
    model = LinearRegression(featuresCol="_features", labelCol="_label", solver="normal",
                             regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                             standardization=False).fit(data)
    return [float(c) for c in model.coefficients], float(model.intercept)
