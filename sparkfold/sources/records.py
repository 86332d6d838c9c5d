"""Records of quoted CSV files, cut apart by many tasks.

A field in quotes can hold line breaks, so whether a line ends a record depends
on all lines before it.  One pass notes for every part of a file how it would end
if it began between records, and if it began inside quotes.  Chained up, these tell
where each part begins.  A second pass joins the lines of every record.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A quote inside an unquoted field is plain text, as is what follows a closing quote.
_PLAIN = '(?:[^",][^,]*)?'
_QUOTED = '"(?:[^"]|"")*'
_FIELDS = f'(?:(?:{_QUOTED}")?{_PLAIN},)*'
# Lines after which a quote is open: those that begin a record, and those that begin inside quotes.
OPENED = f"^{_FIELDS}{_QUOTED}$"
LEFT_OPEN = f'^(?:[^"]|"")*(?:"{_PLAIN},{_FIELDS}{_QUOTED})?$'


def open_after(lines: pa.Array, inside: tuple[bool, ...]) -> list[np.ndarray]:
    """Whether a quote is open after each line, for each way in which the first one may begin."""
    opened, left_open = (pc.match_substring_regex(lines, rule).to_numpy(zero_copy_only=False) for rule in (OPENED, LEFT_OPEN))
    # After some lines this doesn't depend on those before; others keep it or turn it.
    fixed = np.maximum.accumulate(np.where(opened == left_open, np.arange(len(lines)), -1))
    turns = np.cumsum(opened & ~left_open)
    return [np.where(fixed < 0, begin, opened[fixed]) ^ ((turns - np.where(fixed < 0, 0, turns[fixed])) % 2 == 1) for begin in inside]


def _file_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """Lines that follow each other, with their file and where its part begins."""
    for batch in batches:
        runs, at = pc.run_end_encode(batch["part"]), 0
        for part, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            start, file = part.split(" ", 1)
            yield (file, int(start)), batch["value"].slice(at, end - at)
            at = end


def _begun_inside(lines: DataFrame) -> set[tuple[str, int]]:
    """The parts of files that begin inside quotes."""
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, int], tuple[bool, ...]] = {}
        for part, values in _file_parts(batches):
            found[part] = tuple(bool(after[-1]) for after in open_after(values, found.get(part, (False, True))))
        yield pa.RecordBatch.from_pylist([{"file": f, "start": s, "outside": a, "inside": b} for (f, s), (a, b) in found.items()],
                                         pa.schema([("file", pa.string()), ("start", pa.int64()), ("outside", pa.bool_()), ("inside", pa.bool_())]))

    result, inside = set(), False
    for row in sorted(lines.mapInArrow(ends, "file string, start bigint, outside boolean, inside boolean").collect()):
        inside = inside and row.start > 0
        if inside:
            result.add((row.file, row.start))
        inside = row.inside if inside else row.outside
    return result


def quoted_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV files as it is written: (record, first), where ``first`` marks the first one of a file."""
    lines = spark.read.option("lineSep", "\n").text(path) \
        .select("value", F.concat_ws(" ", F.col("_metadata.file_block_start").cast("string"), "_metadata.file_path").alias("part"))
    begun_inside = _begun_inside(lines)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, kept, begins, first, inside = None, [], True, False, False

        def rows(records: pa.Array, ends: bool) -> pa.RecordBatch:
            number = np.arange(len(records))
            return pa.record_batch([pa.array([current[0]] * len(records)), pa.array([current[1]] * len(records), pa.int64()), pa.array((number > 0) | begins),
                                    pa.array([ends] * len(records)), pa.array((number == 0) & first), records.cast(pa.string())],
                                   names=["file", "start", "begins", "ends", "first", "record"])

        for part, values in _file_parts(batches):
            if part != current:
                if kept:
                    yield rows(pa.array(["\n".join(kept)]), False)
                current, kept, inside, first = part, [], part in begun_inside, part[1] == 0
                begins = not inside
            after, = open_after(values, (inside,))
            inside = bool(after[-1])
            stops = np.flatnonzero(~after) + 1
            if len(stops):
                records = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, stops), pa.int32()), values), "\n")
                if kept:
                    records = pa.concat_arrays([pa.array(["\n".join([*kept, records[0].as_py()])]), records[1:]])
                yield rows(records, True)
                kept, begins, first = [], True, False
            kept += values[int(stops[-1]) if len(stops) else 0:].to_pylist()
        if kept:
            yield rows(pa.array(["\n".join(kept)]), False)

    pieces = lines.mapInArrow(cut, "file string, start bigint, begins boolean, ends boolean, first boolean, record string")
    whole = F.col("begins") & F.col("ends")
    # At most two pieces of a part belong to records that reach into others.
    earlier = Window.partitionBy("file").orderBy("start", "begins")
    joined = pieces.where(~whole).withColumn("number", F.sum(F.col("begins").cast("int")).over(earlier)).groupBy("file", "number").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("start", "begins", "record"))).getField("record"), "\n").alias("record"), F.max("first").alias("first"))
    records = pieces.where(whole).select("record", "first").unionByName(joined.select("record", "first"))
    return records.withColumn("record", F.regexp_replace("record", r"\r\z", "")).where("record != ''")
