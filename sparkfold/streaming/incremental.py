"""Running a streaming aggregate into a folder of per-batch updates.

Each micro-batch writes the rows that changed in it (``update`` output mode)
to a new folder ``<output>/batch=<id>/attempt=<uuid>``.  Every row holds a
key's complete current value, not an increment, so a batch replayed after a
failure only repeats identical rows, and nothing is ever deleted.  The
checkpoint records which input files were consumed, so a stopped job resumes
without losing or double-counting rows.
The current result is, for every key, the row from the latest batch that
touched it: a grouped ``max_by`` that scales with the number of keys.
``compact_updates`` writes that result as a snapshot; later reads start from
the newest snapshot and only read the batches after it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "batch"
ATTEMPT_COL = "attempt"
SNAPSHOT_COL = "upto"
# Snapshots live in a folder whose name starts with "_", which Spark's file
# listing skips, so reading the batch folders never picks them up.
SNAPSHOTS = "_snapshots"
ROCKSDB_PROVIDER = \
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``path`` as a stream (oldest files first)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


def start_updates(updates: DataFrame, output: str, checkpoint: str,
                  available_now: bool = True,
                  state_partitions: int | None = None, disk_state: bool = False) -> StreamingQuery:
    """Start writing the update stream; with ``available_now`` it stops when input runs out.

    ``state_partitions`` sets how many partitions the query's state is kept in.
    ``disk_state`` keeps the state in RocksDB (on local disk, checkpointed) instead
    of executor heap, for state that grows with the number of distinct keys ever seen.
    A stream fixes both in its checkpoint when it first starts, so they are set in
    the session only at start and the session's own settings are restored.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{output}/{BATCH_COL}={batch_id}/{ATTEMPT_COL}={uuid.uuid4().hex}")

    writer = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    settings = {}
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    if disk_state:
        settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
    conf = updates.sparkSession.conf
    previous = {key: conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key, value in previous.items():
            conf.unset(key) if value is None else conf.set(key, value)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _read_updates(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame | None:
    full = T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType()),
                                         T.StructField(ATTEMPT_COL, T.StringType())])
    try:
        return spark.read.schema(full).parquet(output)
    except AnalysisException:
        # The output folder does not exist before the first batch is written.
        return None


def _latest_snapshot(spark: SparkSession, output: str,
                     schema: T.StructType) -> tuple[int, DataFrame] | None:
    """The newest compacted snapshot as (last batch it covers, rows), if any."""
    full = T.StructType(schema.fields + [T.StructField(SNAPSHOT_COL, T.LongType()),
                                         T.StructField(ATTEMPT_COL, T.StringType())])
    try:
        snapshots = spark.read.schema(full).parquet(f"{output}/{SNAPSHOTS}")
    except AnalysisException:
        return None
    upto = snapshots.agg(F.max(SNAPSHOT_COL)).first()[0]
    if upto is None:
        return None
    return upto, snapshots.where(F.col(SNAPSHOT_COL) == upto).drop(ATTEMPT_COL)


def current_result(spark: SparkSession, output: str, keys: Sequence[str],
                   values: Sequence[str], schema: T.StructType) -> DataFrame:
    """Latest row per key; empty when nothing was written yet.

    With a compacted snapshot, only the snapshot and the batch folders after it
    are read (the partition filter prunes the older folders).
    """
    updates = _read_updates(spark, output, schema)
    if updates is None:
        return spark.createDataFrame([], schema)
    snapshot = _latest_snapshot(spark, output, schema)
    rows = updates.select(*schema.fieldNames(), BATCH_COL)
    if snapshot is not None:
        upto, snapshot_rows = snapshot
        rows = rows.where(F.col(BATCH_COL) > upto).unionByName(
            snapshot_rows.withColumnRenamed(SNAPSHOT_COL, BATCH_COL))
    latest = F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_latest")
    grouped = rows.groupBy(*keys) if keys else rows
    return grouped.agg(latest).select(*keys, *[f"_latest.{v}" for v in values])


def compact_updates(spark: SparkSession, output: str, keys: Sequence[str],
                    values: Sequence[str], schema: T.StructType) -> int | None:
    """Write the current result as a snapshot covering every batch written so far.

    Returns the last batch the snapshot covers (None when there is nothing yet).
    Earlier folders are left in place; readers stop reading them.
    """
    updates = _read_updates(spark, output, schema)
    if updates is None:
        return None
    upto = updates.agg(F.max(BATCH_COL)).first()[0]
    if upto is None:
        return None
    result = current_result(spark, output, keys, values, schema)
    target = f"{output}/{SNAPSHOTS}/{SNAPSHOT_COL}={upto}/{ATTEMPT_COL}={uuid.uuid4().hex}"
    result.write.parquet(target)
    return upto
