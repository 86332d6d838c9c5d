"""Typed catalog tables over delimited text files, loaded by overwrite or append.

A table is declared with an explicit schema and delimiter and can then be
listed and queried by name.  Its text format has no quoting and no header:
each line is cut at every delimiter, missing trailing fields are NULL, extra
fields are ignored, and ``\\N`` or an empty field reads as NULL.  A field that
does not parse as the column's type (an INT column holding ``abc``) reads as
NULL without touching the other fields of the line.

Loading never deletes files: an overwrite writes the new rows to a fresh folder
in the shared work folder and points the table there; an append adds files to
the table's current folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparkfold.session import fresh_dir
from sparkfold.sources.catalog import drop_external


@dataclass(frozen=True)
class DelimitedFormat:
    sep: str = ","
    null_value: str = "\\N"

    def options(self) -> dict[str, str]:
        return {"sep": self.sep, "quote": "", "escape": "", "header": "false",
                "nullValue": self.null_value, "emptyValue": "", "mode": "PERMISSIVE",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


TEXT_TABLE = DelimitedFormat()


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def declare_delimited_table(spark: SparkSession, name: str, schema: T.StructType,
                            location: str, fmt: DelimitedFormat = TEXT_TABLE) -> DataFrame:
    """Create (or re-create) table ``name`` over delimited text files at ``location``."""
    options = ", ".join(f"'{k}' '{_escape(v)}'" for k, v in fmt.options().items())
    drop_external(spark, name)
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING csv "
              f"OPTIONS ({options}) LOCATION '{_escape(location)}'")
    return spark.table(name)


def _escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def read_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   fmt: DelimitedFormat = TEXT_TABLE) -> DataFrame:
    """Read delimited text with ``schema`` under the table format rules."""
    return spark.read.options(**fmt.options()).schema(schema).csv(path)


def load_into_table(spark: SparkSession, path: str, table: str, overwrite: bool = False,
                    fmt: DelimitedFormat = TEXT_TABLE) -> DataFrame:
    """Load the delimited file(s) at ``path`` into ``table``.

    ``overwrite=True`` replaces the table's rows; otherwise the rows are added as
    new files and the earlier files stay untouched.
    """
    schema = spark.table(table).schema
    rows = read_delimited(spark, path, schema, fmt)
    if overwrite:
        target = fresh_dir(spark, f"table-{table}")
        rows.write.options(**fmt.options()).csv(target)
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{_escape(target)}'")
    else:
        rows.write.insertInto(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)
