"""Linear-model statistics as DataFrame aggregates.

Features are ``ARRAY<DOUBLE>`` columns (or ML vectors, converted on the JVM).
A linear model is a list of weights plus a bias; the intercept is a constant
1 appended to every feature row.  Dot products of short arrays are unrolled
into plain arithmetic so they stay inside generated code; those of wide arrays
are single expressions, so plans don't grow with the number of features.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Features up to which sums are written out one by one.
UNROLLED = 64


def as_array(df: DataFrame, column: str) -> Column:
    """The column as ARRAY<DOUBLE>, converting ML vectors on the JVM."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, VectorUDT):
        return vector_to_array(F.col(column))
    return F.col(column).cast(T.ArrayType(T.DoubleType()))


def with_intercept(features: Column, first: bool = False) -> Column:
    """The feature array with a constant 1.0 added last (or first)."""
    one = F.lit(1.0)
    return F.array_prepend(features, one) if first else F.array_append(features, one)


def check_features(df: DataFrame, features: str, label: str | None = None) -> None:
    """Raise ``TypeError`` unless features is a numeric array or vector and label is numeric."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    if features not in fields:
        raise TypeError(f"missing features column {features!r}")
    ftype = fields[features]
    numeric_array = isinstance(ftype, T.ArrayType) and isinstance(ftype.elementType, T.NumericType)
    if not (numeric_array or isinstance(ftype, VectorUDT)):
        raise TypeError(f"features column {features!r} must be a numeric array or vector, "
                        f"not {ftype.simpleString()}")
    if label is not None:
        if label not in fields:
            raise TypeError(f"missing label column {label!r}")
        if not isinstance(fields[label], T.NumericType):
            raise TypeError(f"label column {label!r} must be numeric, "
                            f"not {fields[label].simpleString()}")


def dot(features: Column, weights: Sequence[float], bias: float = 0.0) -> Column:
    """``bias + w1*x1 + ... + wd*xd`` for an array column, summed left to right.

    An array of another length raises an error instead of yielding a silent NULL.
    """
    total = F.lit(float(bias))
    if len(weights) > UNROLLED:
        # One literal, however many weights there are.
        given = F.split(F.lit(",".join(repr(float(w)) for w in weights)), ",").cast("array<double>")
        total = F.aggregate(F.zip_with(features, given, lambda x, w: x * w), total, lambda a, b: a + b)
    else:
        for i, w in enumerate(weights):
            total = total + F.lit(float(w)) * F.element_at(features, i + 1)
    size_ok = F.size(features) == len(weights)
    return F.when(features.isNull(), F.lit(None).cast("double")).when(size_ok, total).otherwise(
        F.raise_error(F.concat(F.lit(f"expected {len(weights)} features, got "),
                               F.size(features).cast("string"))).cast("double"))


def feature_width(df: DataFrame, features: Column) -> int:
    """The common length of the feature arrays; raises if lengths differ."""
    row = df.agg(F.min(F.size(features)).alias("lo"), F.max(F.size(features)).alias("hi")).first()
    if row["lo"] is None:
        return 0
    if row["lo"] != row["hi"]:
        raise ValueError(f"feature arrays differ in length: {row['lo']} to {row['hi']}")
    return int(row["lo"])


def mean_gradient(df: DataFrame, features: Column, label: Column, weights: Sequence[float],
                  bias: float) -> DataFrame:
    """One row: ``gradient``, the mean of (x·w + b - y) * x with x ending in a constant 1.

    Rows with a NULL label are left out; no factor 2.  NULL when no row is kept.
    """
    rows = df.where(label.isNotNull()).select(features.alias("_x"),
                                              label.cast("double").alias("_y"))
    residual = dot(F.col("_x"), weights, bias) - F.col("_y")
    rows = rows.select("_x", residual.alias("_r"))
    if len(weights) > UNROLLED:
        products = F.transform(with_intercept(F.col("_x")), lambda x: x * F.col("_r"))
        # The constant group gives no row when there are none to sum up; the outer aggregate then gives NULL.
        means = rows.groupBy(F.lit("all")).agg(Summarizer.mean(array_to_vector(products)).alias("_m"))
        return means.agg(F.first(vector_to_array("_m")).alias("gradient"))
    parts = [F.avg(F.col("_r") * F.element_at("_x", i + 1)) for i in range(len(weights))]
    parts.append(F.avg("_r"))
    return rows.agg(F.when(F.count(F.lit(1)) > 0, F.array(*parts)).alias("gradient"))


def gram_statistics(df: DataFrame, features: Column, label: Column,
                    width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """n, G = XᵀX / n and c = Xᵀy / n, with X the features plus a trailing 1.

    One distributed aggregate of (width+1)(width+2)/2 + width+1 sums; only the
    small matrices come back to the driver.
    """
    x = [F.element_at(features, i + 1) for i in range(width)] + [F.lit(1.0)]
    d = width + 1
    sums = [F.count(F.lit(1)).alias("n")]
    for i in range(d):
        for j in range(i, d):
            sums.append(F.sum(x[i] * x[j]).alias(f"g_{i}_{j}"))
        sums.append(F.sum(x[i] * label).alias(f"c_{i}"))
    row = df.agg(*sums).first()
    n = int(row["n"])
    gram = np.zeros((d, d))
    cross = np.zeros(d)
    if n == 0:
        return 0, gram, cross
    for i in range(d):
        for j in range(i, d):
            gram[i, j] = gram[j, i] = row[f"g_{i}_{j}"] / n
        cross[i] = row[f"c_{i}"] / n
    return n, gram, cross
