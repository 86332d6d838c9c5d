"""Linear regression with bias fitted by full-batch gradient descent.

``LinearDescentRegressor`` is a pipeline stage with column and step
parameters; ``LinearDescentModel`` holds the fitted weights and bias as
parameters, so both persist through ``Pipeline.save`` / ``PipelineModel.save``
and reload in any session.

The update is ``w := w - step * g`` with ``g`` the mean over rows of
``(x·w - y) * x``, where x ends in a constant 1 whose weight is the bias (no
factor 2).  ``maxIter`` counts iterations including the starting point, so it
performs ``maxIter - 1`` updates, with no early stop.

For squared loss ``g = G w - c`` with ``G = XᵀX/n`` and ``c = Xᵀy/n``; both come
from one distributed aggregate.  Along an eigenvector of ``G`` an update only
scales the distance to the solution, so any number of updates is applied at once.
That is the ``solver`` "moments", whose aggregate grows with the square of the
number of features.  The solver "gradient" makes one aggregate per update over a
projection written once to the shared folder.  "auto" takes the first for up to
`UNROLLED` features and the second for wider rows.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol,
                                     HasStepSize)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.operators.regression import (UNROLLED, as_array, check_features, dot, feature_width,
                                            gram_statistics, mean_gradient)
from sparkfold.session import materialize


class _DescentParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasMaxIter, HasStepSize):
    initialWeights = Param(Params._dummy(), "initialWeights",
                           "starting weights with the bias last; zeros when unset",
                           typeConverter=TypeConverters.toListFloat)
    solver = Param(Params._dummy(), "solver",
                   "'moments' (one aggregate), 'gradient' (one aggregate per update) or 'auto' (by width)",
                   typeConverter=TypeConverters.toString)

    def __init__(self, *args):
        super().__init__(*args)
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="prediction",
                         maxIter=1000, stepSize=1e-3, solver="auto")


class LinearDescentRegressor(Estimator, _DescentParams, DefaultParamsReadable,
                             DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction",
                 maxIter=1000, stepSize=1e-3, initialWeights=None, solver="auto"):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    @keyword_only
    def setParams(self, *, featuresCol="features", labelCol="label", predictionCol="prediction",
                  maxIter=1000, stepSize=1e-3, initialWeights=None, solver="auto"):
        return self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "LinearDescentModel":
        features_col, label_col = self.getFeaturesCol(), self.getLabelCol()
        check_features(dataset, features_col, label_col)
        x = as_array(dataset, features_col)
        y = F.col(label_col).cast("double")
        rows = dataset.where(y.isNotNull()).select(x.alias("_x"), y.alias("_y"))
        width = feature_width(rows, F.col("_x"))
        weights = self._start(width)
        step, updates = self.getStepSize(), max(self.getMaxIter() - 1, 0)
        solver = self.getOrDefault(self.solver)
        if solver == "moments" or solver == "auto" and width <= UNROLLED:
            n, gram, cross = gram_statistics(rows, F.col("_x"), F.col("_y"), width)
            if n == 0:
                raise ValueError("no rows with a label to fit")
            weights = updated_weights(weights, gram, cross, step, updates)
            check_finite(weights)
        else:
            projected = materialize(rows, "descent-rows")
            for _ in range(updates):
                grad = mean_gradient(projected, F.col("_x"), F.col("_y"),
                                     weights[:-1].tolist(), float(weights[-1])).first()[0]
                weights = weights - step * np.asarray(grad, dtype=float)
                check_finite(weights)
        model = LinearDescentModel(weights=weights[:-1].tolist(), bias=float(weights[-1]))
        return self._copyValues(model)

    def _start(self, width: int) -> np.ndarray:
        if self.isSet(self.initialWeights):
            start = np.asarray(self.getOrDefault(self.initialWeights), dtype=float)
            if start.shape != (width + 1,):
                raise ValueError(f"initialWeights needs {width + 1} values (bias last)")
            return start
        return np.zeros(width + 1)


def updated_weights(weights: np.ndarray, gram: np.ndarray, cross: np.ndarray, step: float,
             updates: int) -> np.ndarray:
    """The weights after ``updates`` steps of ``w := w - step * (gram w - cross)``."""
    values, vectors = np.linalg.eigh(gram)
    with np.errstate(all="ignore"):
        kept = np.power(1 - step * values, float(updates))
        # 1 - kept, exact also where an update changes next to nothing.
        gone = np.where(step * values < 0.5, -np.expm1(updates * np.log1p(-step * values)), 1 - kept)
        moved = np.where(values == 0, step * updates, gone / values)
        return vectors @ (kept * (vectors.T @ weights) + moved * (vectors.T @ cross))


def check_finite(weights: np.ndarray) -> None:
    if not np.all(np.isfinite(weights)):
        raise ArithmeticError("gradient descent diverged: weights are no longer finite")


class LinearDescentModel(Model, _DescentParams, DefaultParamsReadable, DefaultParamsWritable):
    weights = Param(Params._dummy(), "weights", "feature weights in feature order",
                    typeConverter=TypeConverters.toListFloat)
    bias = Param(Params._dummy(), "bias", "intercept", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, weights=None, bias=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def getWeights(self) -> list[float]:
        return self.getOrDefault(self.weights)

    def getBias(self) -> float:
        return self.getOrDefault(self.bias)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        check_features(dataset, self.getFeaturesCol())
        x = as_array(dataset, self.getFeaturesCol())
        return dataset.withColumn(self.getPredictionCol(),
                                  dot(x, self.getWeights(), self.getBias()))
