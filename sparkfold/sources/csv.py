"""CSV readers and writers.

Quoted exports can hold commas, doubled quotes and line breaks inside one
field.  Their records are cut apart first, by many tasks even for one large file,
and then parsed, so a record never splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold.sources.catalog import replace_table
from sparkfold.sources.records import quoted_records

QUOTED_CSV = {"sep": ",", "quote": '"', "escape": '"', "multiLine": "true"}
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
                    header: bool = True) -> DataFrame:
    """Read a quoted CSV export; with ``schema`` the header names are checked against it."""
    records = quoted_records(spark, path)
    names = spark.read.options(**QUOTED_CSV).option("header", str(header).lower()).csv(path).columns
    if header:
        texts = T.StructType([T.StructField(name, T.StringType()) for name in names])
        wanted = [F.lit(name.lower()) for name in (schema.names if schema else names)]
        found = F.array(*[F.lower(parsed(texts)[name]) for name in names])
        records = records.where(F.when(~F.col("first"), True).when(found == F.array(*wanted), False)
                                .otherwise(F.raise_error(F.concat(F.lit("CSV header does not conform to the schema: "), "record"))))
    if schema is None:
        types = spark.read.options(**QUOTED_CSV).option("inferSchema", "true").csv(records.select("record").rdd.map(lambda r: r[0])).schema
        schema = T.StructType([T.StructField(name, field.dataType) for name, field in zip(names, types)])
    return records.select(parsed(schema).alias("fields")).select("fields.*")


def parsed(schema: T.StructType) -> Column:
    """The fields of column ``record``; missing ones are NULL, further ones are left out."""
    columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema)
    return F.from_csv("record", columns, QUOTED_CSV | {"timestampNTZFormat": TIMESTAMP_TEXT})


def csv_to_parquet(spark: SparkSession, source: str, table: str,
                   schema: T.StructType | None = None) -> DataFrame:
    """Convert a CSV export with a header into uncompressed Parquet, read as table ``table``.

    Each run writes a new folder and then points the table at it, so a rerun
    replaces the rows without touching the earlier files.
    """
    return replace_table(read_quoted_csv(spark, source, schema), table, compression="none")


def positional_field(spark: SparkSession, path: str, index: int,
                     alias: str = "field") -> DataFrame:
    """The zero-based field ``index`` of every record, the header line included.

    Records with fewer fields give NULL, as does an empty field.
    """
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(index + 1)])
    return quoted_records(spark, path).select(parsed(schema)[f"_c{index}"].alias(alias))


def read_labeled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Numeric CSV with one header line: ``features`` (all but the last field) and ``label``.

    Every field is read as a double; an empty field gives NULL.
    """
    frame = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    values = [F.col(f"`{c}`").try_cast("double") for c in frame.columns]
    return frame.select(F.array(*values[:-1]).alias("features"), values[-1].alias("label"))


def write_single_csv(df: DataFrame, path: str, header: bool = True, files: int = 1) -> str:
    """Write ``df`` as ``files`` CSV part files (one by default) with a header; returns the folder.

    One file means one writing task: only the final write is serial, the
    upstream stages keep their parallelism.  Large exports should pass more files.
    """
    return write_csv(df.repartition(files), path, header)


def write_csv(df: DataFrame, path: str, header: bool = True) -> str:
    """Write every partition of ``df`` as one CSV part file; returns the folder."""
    df.write.option("header", str(header).lower()).option("escape", '"').csv(path)
    return path


def write_lines(df: DataFrame, column: str, path: str, order: str | None = None) -> str:
    """Write one text line per row of ``column``, optionally sorted by ``order``.

    A sort by ``order`` range-partitions the rows, so the part files, read in
    name order, hold the lines in order without funnelling them through one task.
    """
    frame = df.orderBy(order) if order else df
    frame.select(F.col(column).cast("string")).write.text(path)
    return path
