"""The one-line text form of a (n, mean, variance) summary: ``"n mean variance"``.

Values are separated by single spaces; a missing mean or variance is written as
``null``.  Reading accepts any number of such lines in any number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MISSING = "null"


def _text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(MISSING))


def summary_lines(df: DataFrame, n: str = "n", mean: str = "mean",
                  variance: str | None = "variance") -> DataFrame:
    """One text line per summary row: n, mean and variance joined by single spaces."""
    parts = [_text(n), _text(mean)] + ([_text(variance)] if variance else [])
    return df.select(F.concat_ws(" ", *parts).alias("value"))


def write_summary(df: DataFrame, path: str, variance: str | None = "variance") -> str:
    """Write each summary row as one text line, in as many files as ``df`` has partitions."""
    summary_lines(df, variance=variance).write.text(path)
    return path


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Parse summary lines back into ``n BIGINT, mean DOUBLE, variance DOUBLE``."""
    parts = F.split(F.trim(F.col("value")), " ")
    lines = spark.read.text(path).where(F.trim("value") != "")
    return lines.select(
        F.element_at(parts, 1).try_cast("long").alias("n"),
        F.element_at(parts, 2).try_cast("double").alias("mean"),
        F.element_at(parts, 3).try_cast("double").alias("variance"))
