"""Session construction and the shared work folder used for side outputs.

Jobs that write tables, files or streaming progress need a folder that every
executor can reach.  That folder is the one the cluster names in
``spark.checkpoint.dir``; a job never invents a machine-local one unless Spark
runs in local mode and the setting is absent.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Where a local session without spark.checkpoint.dir keeps its work folder
# (the core setting cannot change once the session runs).
LOCAL_WORK_DIR_KEY = "sparkfold.localWorkDir"


def build_session(app_name: str = "sparkfold", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and side outputs.

    Read from ``spark.checkpoint.dir``.  When it is unset and Spark runs in local
    mode, a fresh temporary folder is created once per session; on a cluster an
    unset value is an error.
    """
    base = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.conf.get(LOCAL_WORK_DIR_KEY, None)
    if not base:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="sparkfold-")
        spark.conf.set(LOCAL_WORK_DIR_KEY, base)
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared folder."""
    return f"{shared_dir(spark)}/sparkfold/{name}-{uuid.uuid4().hex[:12]}"


def fresh_table_name(name: str) -> str:
    """A catalog table name that no earlier run has used."""
    return f"{name}_{uuid.uuid4().hex[:10]}"


def spread(df: DataFrame, minimum: int | None = None) -> DataFrame:
    """Repartition only when the scan yields fewer partitions than the cluster has cores.

    Large inputs already arrive as many splits and are left alone; a small file
    read as one split would otherwise run its per-row work in a single task.
    """
    try:
        cores = minimum or df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the scan as it is
        return df
    return df.repartition(cores) if partitions < cores else df


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder in the shared work folder and read it back.

    Used where one intermediate table feeds several branches or actions: the
    branches read the written table instead of recomputing its lineage, and the
    files survive the loss of any executor.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def partitions_for_rows(spark: SparkSession, rows: int, rows_per_partition: int = 20_000) -> int:
    """Partitions for CPU-heavy per-row work: about one per ``rows_per_partition`` rows,
    at least one per core and at most the session's shuffle partitions."""
    ceiling = shuffle_partitions(spark)
    try:
        cores = spark.sparkContext.defaultParallelism
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        cores = 1
    wanted = max(cores, math.ceil(rows / rows_per_partition))
    return max(1, min(ceiling, wanted))


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's ``spark.sql.shuffle.partitions``."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
