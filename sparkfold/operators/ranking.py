"""Top-k, per-group top-k, group leaders and ties at the maximum.

Every ordering ends in a unique tie-breaker so results never depend on how
rows are partitioned.  The operators are chosen for skew:

* ``top_k`` becomes ``TakeOrderedAndProject``: each task keeps its own k best
  rows and only those reach the final merge.
* ``top_per_group`` filters ``row_number() <= k``; Spark inserts a partial
  ``WindowGroupLimit`` before the shuffle, so a hot group sends at most k rows
  per input partition across the network.
* ``group_leader`` is a plain aggregate (minimum of an ordering struct) with a
  map-side partial step, so a group holding a third of all rows is reduced
  before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``."""
    return df.orderBy(*order).limit(k)


def top_k_ranked(df: DataFrame, order: Sequence[Column], k: int,
                 rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    The window runs over at most ``k`` rows after the ordered limit.
    """
    top = top_k(df, order, k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order``, with their 1-based position."""
    window = Window.partitionBy(*_cols(keys)).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(window).cast("int"))
    return ranked.where(F.col(rank_col) <= k)


def group_leader(df: DataFrame, keys: Sequence[str], measure: str, tie: str,
                 payload: Sequence[str], measure_alias: str) -> DataFrame:
    """For each group, the row with the largest ``measure`` (NULL last), ties by smallest ``tie``.

    Returns the keys, ``tie``, the payload columns and the leader's measure as
    ``measure_alias``.
    """
    best = F.min(F.struct(
        F.col(measure).isNull().alias("_missing"),
        (-F.col(measure).cast("long")).alias("_negated"),
        F.col(tie).alias(tie),
        *[F.col(p).alias(p) for p in payload],
        F.col(measure).alias(measure_alias),
    )).alias("_best")
    leaders = df.groupBy(*keys).agg(best)
    return leaders.select(*keys, f"_best.{tie}", *[f"_best.{p}" for p in payload],
                          f"_best.{measure_alias}")


def rows_at_max(df: DataFrame, measure: str) -> DataFrame:
    """Every row whose ``measure`` equals the largest non-NULL value, ties included.

    The maximum is a one-row aggregate, so broadcasting it is always safe.
    """
    peak = df.agg(F.max(measure).alias("_peak"))
    return df.join(F.broadcast(peak), F.col(measure) == F.col("_peak"), "inner").drop("_peak")
