"""Global order without a single-partition window.

An unpartitioned window (``row_number() OVER (ORDER BY key)``) runs in one
task.  Instead the key is cut into contiguous ranges at approximate quantiles;
each range is numbered in its own task and shifted by the row count of all
earlier ranges, which is a table with one row per range.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold.session import materialize

RANGE_COL = "_range"
# Upper bound on the number of ranges, which bounds the per-range table that is
# collected and broadcast (a few MB at most); beyond it ranges grow instead.
MAX_RANGES = 50_000


def with_order_ranges(df: DataFrame, order: str,
                      rows_per_range: int = 2_000_000) -> tuple[DataFrame, int, int]:
    """Add ``_range``: ranges are contiguous in ``order`` and hold about ``rows_per_range`` rows.

    Returns the frame, the number of ranges and the number of rows.  The input
    is written once to the shared folder, because the count, the quantiles, the
    per-range summary and the final pass all read it.
    """
    df = materialize(df, "ordered-input")
    n = df.count()
    wanted = min(MAX_RANGES, max(1, math.ceil(n / rows_per_range)))
    if wanted == 1:
        return df.withColumn(RANGE_COL, F.lit(0)), 1, n
    probabilities = [i / wanted for i in range(1, wanted)]
    cuts = df.approxQuantile(order, probabilities, 0.25 / wanted)
    splits = [-math.inf] + sorted(set(cuts)) + [math.inf]
    # Cutting on the key cast to double is monotone, so ranges stay contiguous.
    keyed = df.withColumn("_key_double", F.col(order).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_key_double", outputCol="_bucket") \
        .transform(keyed)
    ranged = bucketed.withColumn(RANGE_COL, F.col("_bucket").cast("int")) \
        .drop("_key_double", "_bucket")
    return ranged, len(splits) - 1, n


def global_positions(df: DataFrame, order: str, position: str = "position",
                     rows_per_range: int = 2_000_000) -> tuple[DataFrame, int]:
    """Add the 0-based position of each row in ascending ``order`` (unique, non-NULL).

    Returns the frame and the total row count.
    """
    ranged, n_ranges, n_rows = with_order_ranges(df, order, rows_per_range)
    local = F.row_number().over(Window.partitionBy(RANGE_COL).orderBy(order)) - 1
    if n_ranges == 1:
        out = ranged.withColumn(position, local.cast("long")).drop(RANGE_COL)
        return out, n_rows
    counts = sorted(ranged.groupBy(RANGE_COL).count().collect(), key=lambda r: r[RANGE_COL])
    offsets, running = [], 0
    for r in counts:
        offsets.append((int(r[RANGE_COL]), running))
        running += r["count"]
    schema = T.StructType([T.StructField(RANGE_COL, T.IntegerType()),
                           T.StructField("_offset", T.LongType())])
    table = df.sparkSession.createDataFrame(offsets, schema)
    out = (ranged.withColumn("_local", local)
           .join(F.broadcast(table), RANGE_COL)
           .withColumn(position, (F.col("_offset") + F.col("_local")).cast("long"))
           .drop(RANGE_COL, "_offset", "_local"))
    return out, running
