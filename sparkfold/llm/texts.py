"""Helpers shared by the operators that read whole texts."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters handled at once inside a task; bounds the Python objects alive at a time.
SLICE_CHARS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def sample_texts(texts: DataFrame, size: int, only: Column, most: float = 1.0) -> tuple[list[str], int]:
    """About ``size`` different texts of column ``text`` that meet ``only``, and the hash up to which they were taken.

    The hash limit follows from the number of different texts, so only the sample
    itself comes to the driver.  At most the share ``most`` of the texts is taken.
    """
    code = F.xxhash64("text")
    different = texts.where(only).agg(F.approx_count_distinct(code)).first()[0]
    last = min(int(min(most, size / max(different, 1)) * 2**64) - 2**63, 2**63 - 1)
    rows = texts.where((code <= last) & only).groupBy(code.alias("hash")).agg(F.min("text").alias("text")).collect()
    return [r.text for r in sorted(rows)], last


def text_slices(batch: pa.Array, limit: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts of an Arrow array in consecutive lists of about ``limit`` characters."""
    part: list[str] = []
    size = 0
    for value in batch:
        text = value.as_py() or ""
        part.append(text)
        size += len(text)
        if size >= limit:
            yield part
            part, size = [], 0
    if part:
        yield part


def int_lists(parts: list[bytes]) -> pa.Array:
    """An Arrow list<int32> array from little-endian int32 buffers, one per row."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) // 4 for p in parts], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), np.int32)))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``.

    It is read once where the job is planned and travels with the task code, so
    executors need no copy of the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
