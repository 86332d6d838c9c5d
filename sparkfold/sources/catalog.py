"""Named catalog tables whose files live in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkfold.session import fresh_dir


def replace_table(df: DataFrame, name: str, location: str | None = None,
                  compression: str = "snappy") -> DataFrame:
    """Write ``df`` as catalog table ``name``, replacing any earlier version, and read it back.

    The table is external: its files go to ``location`` (a fresh folder under the
    shared work folder by default), so a later session never meets a leftover
    managed-table folder.  The files are written before the name moves to them: a
    failed write leaves the earlier table as it was.
    """
    spark = df.sparkSession
    path = location or fresh_dir(spark, f"table-{name}")
    df.write.parquet(path, compression=compression)
    drop_external(spark, name)
    spark.catalog.createTable(name, path, source="parquet")
    return spark.table(name)


def merge_into_table(newer: DataFrame, name: str, key: str) -> DataFrame:
    """Refresh catalog table ``name`` from a newer export that holds each ``key`` once.

    A row of the table takes every value of its newer row, nulls included; new keys
    are added and keys missing from the export stay.  The merged rows are written to
    a fresh folder before the table moves to it, so a failed or repeated merge leaves
    the table right.
    """
    spark = newer.sparkSession
    current = spark.table(name)
    kept = current.join(newer.select(key), key, "left_anti")
    path = fresh_dir(spark, f"table-{name}")
    kept.unionByName(newer).select(current.columns).write.parquet(path)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def drop_external(spark: SparkSession, name: str) -> None:
    """Forget table ``name`` if it exists; its files stay where they are.

    Only external tables are dropped: dropping a managed table would delete
    data this library did not write.
    """
    if not spark.catalog.tableExists(name):
        return
    kind = spark.catalog.getTable(name).tableType
    if kind != "EXTERNAL":
        raise ValueError(f"table {name!r} is {kind.lower()}; refusing to replace it")
    spark.sql(f"DROP TABLE {name}")
