"""Generated row ids that stay the same in every branch that reads them.

``monotonically_increasing_id`` is unique but depends on partitioning, so a
plan that evaluates it twice (two branches, or a recomputation after a lost
executor) can see different ids.  Writing the rows once with their ids fixes
them.  Prefer a natural key when the data has one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.session import materialize


def with_row_id(df: DataFrame, column: str = "row_id") -> DataFrame:
    """``df`` with a unique, non-consecutive BIGINT id, materialised so it never changes."""
    return materialize(df.withColumn(column, F.monotonically_increasing_id()), "row-ids")
