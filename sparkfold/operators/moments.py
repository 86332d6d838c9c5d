"""Count, mean and population variance: direct, per group, merged and running.

The summary ``(n, mean, variance)`` of a set of numbers is mergeable: the
summaries of disjoint sets combine into the summary of their union without
the raw values.  Every operator here returns ``n`` as BIGINT and, for an
empty set, ``n = 0`` with NULL mean and variance; one value has variance 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold.operators.positions import RANGE_COL, with_order_ranges


def moments(df: DataFrame, value: str, by: Sequence[str] = (),
            with_variance: bool = True) -> DataFrame:
    """Summary of the non-NULL values of ``value``, overall or per ``by`` group.

    Built-in ``count``/``avg``/``var_pop`` aggregate map-side first, so skewed
    groups are combined before the shuffle.
    """
    aggs = [F.count(value).cast("long").alias("n"), F.avg(value).alias("mean")]
    if with_variance:
        aggs.append(F.var_pop(value).alias("variance"))
    grouped = df.groupBy(*by) if by else df
    return grouped.agg(*aggs)


def merge_moments(summaries: DataFrame, n: str = "n", mean: str = "mean",
                  variance: str = "variance", by: Sequence[str] = ()) -> DataFrame:
    """Combine partial summaries: N = sum n, M = sum(n mean)/N, V = sum n (v + (m - M)^2) / N.

    Summaries with n = 0 contribute nothing.  Two passes over the summary table
    keep the variance free of cancellation; the first pass has one row per
    group, and it is joined back on the group key.
    """
    keys = list(by) or ["_all"]
    kept = summaries.where(F.col(n) > 0)
    if not by:
        kept = kept.withColumn("_all", F.lit(0))
    kept = kept.select(*keys, F.col(n).cast("long").alias("_n"),
                       F.col(mean).cast("double").alias("_m"),
                       F.col(variance).cast("double").alias("_v"))
    weighted_mean = F.sum(F.col("_n") * F.col("_m")) / F.sum("_n")
    first = kept.groupBy(*keys).agg(F.sum("_n").alias("_total_n"),
                                    weighted_mean.alias("_total_m"))
    spread = F.col("_n") * (F.col("_v") + (F.col("_m") - F.col("_total_m")) ** 2)
    merged = kept.join(first, keys).groupBy(*keys, "_total_n", "_total_m") \
        .agg(F.sum(spread).alias("_spread"))
    result = merged.select(*keys, F.col("_total_n").cast("long").alias("n"),
                           F.col("_total_m").alias("mean"),
                           (F.col("_spread") / F.col("_total_n")).alias("variance"))
    if by:
        return result
    return with_empty_default(result.drop("_all"))


def with_empty_default(summary: DataFrame) -> DataFrame:
    """The single summary row, or ``(0, NULL, NULL)`` when ``summary`` has no row.

    A union with a lower-priority default row and one aggregate; no join.
    """
    spark = summary.sparkSession
    default = spark.createDataFrame([(0, None, None, 0)],
                                    "n long, mean double, variance double, _priority int")
    rows = summary.select("n", "mean", "variance", F.lit(1).alias("_priority")).unionByName(default)
    best = F.max_by(F.struct("n", "mean", "variance"), F.col("_priority")).alias("_best")
    return rows.agg(best).select("_best.n", "_best.mean", "_best.variance")


def _combine(n_a, mean_a, m2_a, n_b, mean_b, m2_b):
    """Chan's pairwise update of (count, mean, sum of squared deviations)."""
    if n_a == 0:
        return n_b, mean_b, m2_b
    if n_b == 0:
        return n_a, mean_a, m2_a
    total = n_a + n_b
    delta = mean_b - mean_a
    return (total, mean_a + delta * n_b / total,
            m2_a + m2_b + delta * delta * n_a * n_b / total)


def running_moments(df: DataFrame, order: str, value: str,
                    rows_per_range: int = 2_000_000) -> DataFrame:
    """For each row in ascending ``order`` (unique, non-NULL), the summary of all rows up to it.

    Rows with NULL ``value`` must be removed beforehand.  The key is cut into
    contiguous ranges of about ``rows_per_range`` rows; each range runs a
    cumulative window in its own task, and the summaries of all earlier ranges
    (a table with one row per range) are merged in.  No step puts the whole
    input into one partition.
    """
    ranged, n_ranges, _ = with_order_ranges(df, order, rows_per_range)
    frame = (Window.partitionBy(RANGE_COL).orderBy(order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.select(
        "*",
        F.count(value).over(frame).alias("_wn"),
        F.avg(value).over(frame).alias("_wm"),
        F.var_pop(value).over(frame).alias("_wv"))
    if n_ranges == 1:
        return local.select(*[c for c in df.columns], F.col("_wn").cast("long").alias("n"),
                            F.col("_wm").alias("mean"), F.col("_wv").alias("variance"))
    per_range = (ranged.groupBy(RANGE_COL)
                 .agg(F.count(value).alias("n"), F.avg(value).alias("m"),
                      F.var_pop(value).alias("v")).collect())
    rows = sorted(per_range, key=lambda r: r[RANGE_COL])
    acc = (0, 0.0, 0.0)
    prefix = []
    for r in rows:
        prefix.append((int(r[RANGE_COL]), acc[0], acc[1], acc[2]))
        acc = _combine(*acc, r["n"], r["m"], (r["v"] or 0.0) * r["n"])
    spark = df.sparkSession
    schema = T.StructType([T.StructField(RANGE_COL, T.IntegerType()),
                           T.StructField("_pn", T.LongType()),
                           T.StructField("_pm", T.DoubleType()),
                           T.StructField("_pm2", T.DoubleType())])
    offsets = spark.createDataFrame(prefix, schema)
    joined = local.join(F.broadcast(offsets), RANGE_COL)
    total = F.col("_pn") + F.col("_wn")
    delta = F.col("_wm") - F.col("_pm")
    mean = F.col("_pm") + delta * F.col("_wn") / total
    m2 = (F.col("_pm2") + F.col("_wv") * F.col("_wn")
          + delta * delta * F.col("_pn") * F.col("_wn") / total)
    return joined.select(*[c for c in df.columns], total.cast("long").alias("n"),
                         mean.alias("mean"), (m2 / total).alias("variance"))
