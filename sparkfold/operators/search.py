"""Exact nearest neighbours of a table of query vectors, in one pass over the searched table.

Every task compares its rows with all queries of a block at once and passes on only
the best k of each query, so the shuffle holds k rows for each query and task.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Task code travels by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ENTRIES = 2_000_000   # stored values of all queries that are sent to the tasks at once
BLOCK_QUERIES = 1_000
COMPARED = 4_000_000        # products held in memory by a task

Measure = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def cosine_measure(dots: np.ndarray, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Cosine distances (queries x rows) from dot products and sums of squares; 1 where one is 0."""
    lengths = np.sqrt(queries)[:, None] * np.sqrt(rows)
    return 1.0 - np.divide(dots, lengths, out=np.zeros_like(dots), where=lengths > 0)


def jaccard_measure(common: np.ndarray, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Jaccard distances of sets, given as vectors of ones; 1 for two empty sets."""
    either = queries[:, None] + rows - common
    return 1.0 - np.divide(common, either, out=np.zeros_like(common), where=either > 0)


class QueryBlock:
    """Some query vectors, ready to be compared with batches of rows."""

    def __init__(self, ids: list, indices: list[list[int]], values: list[list[float]]) -> None:
        self.ids = ids
        owner = np.repeat(np.arange(len(ids)), [len(i) for i in indices])
        flat = np.array([v for vs in values for v in vs], float)
        self.squares = np.bincount(owner, flat * flat, minlength=len(ids))
        self.used, column = np.unique(np.array([i for ids in indices for i in ids], np.int64), return_inverse=True)
        # Entries sorted by dimension, so those of one dimension lie together.
        order = np.argsort(column, kind="stable")
        self.owner, self.values = owner[order], flat[order]
        self.start = np.searchsorted(column[order], np.arange(len(self.used) + 1))

    def dots(self, indices: np.ndarray, values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
        """Dot products (queries x rows) with the vectors whose entries are given one row after another."""
        total = np.zeros(len(self.ids) * rows)
        at = np.minimum(np.searchsorted(self.used, indices), max(len(self.used) - 1, 0))
        met = np.flatnonzero(self.used[at] == indices) if len(self.used) else np.zeros(0, np.int64)
        at, values, row = at[met], values[met], row[met]
        counts = self.start[at + 1] - self.start[at]
        ends = np.cumsum(counts)
        first = 0
        while first < len(counts):
            stop = max(first + 1, int(np.searchsorted(ends, ends[first] - counts[first] + COMPARED, "right")))
            own = np.repeat(np.arange(first, stop), counts[first:stop])
            entry = self.start[at[own]] + np.arange(len(own)) - (ends[own] - counts[own] - ends[first] + counts[first])
            total += np.bincount(self.owner[entry] * rows + row[own], values[own] * self.values[entry], minlength=len(total))
            first = stop
        return total.reshape(len(self.ids), rows)


def nearest_to_queries(items: DataFrame, queries: DataFrame, key: str, k: int, measure: Measure = cosine_measure,
                       below: float = 1.0, decimals: int = 9) -> DataFrame:
    """(query_id, rank, key, distance): for each query the k nearest items at a distance less than ``below``.

    Both tables hold a key, ``indices`` and ``values`` of sparse vectors; a query
    needn't be among the items, and its rows don't depend on the other queries.
    Distances are rounded to ``decimals``; ties are ordered by key.  Queries are
    read by the driver in blocks of bounded size, each compared in one pass.
    """
    size, entries = queries.agg(F.count("*"), F.coalesce(F.sum(F.size("indices")), F.lit(0))).first()
    blocks = max(1, math.ceil(size / BLOCK_QUERIES), math.ceil(entries / BLOCK_ENTRIES))
    kinds = dict(queries.dtypes)[key], dict(items.dtypes)[key]
    vectors = items.select(key, "indices", F.col("values").cast("array<double>").alias("values"))

    def passed(block: int) -> DataFrame:
        rows = queries.where(F.pmod(F.xxhash64(key), F.lit(blocks)) == block).select(key, "indices", F.col("values").cast("array<double>")).collect()
        asked = [r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows]

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted = QueryBlock(*asked)
            best: list[list[tuple]] = [[] for _ in wanted.ids]
            limit = np.full(len(wanted.ids), below)
            step = max(1, COMPARED // max(1, len(wanted.ids)))
            for whole in batches:
                for start in range(0, whole.num_rows, step):
                    batch = whole.slice(start, step)
                    ids, lists = batch.column(0).to_pylist(), batch.column(1)
                    indices = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                    values = batch.column(2).flatten().to_numpy(zero_copy_only=False)
                    row = np.repeat(np.arange(len(ids)), np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
                    dots = wanted.dots(indices, values, row, len(ids))
                    distance = np.round(measure(dots, wanted.squares, np.bincount(row, values * values, minlength=len(ids))), decimals) + 0.0
                    near = (distance <= limit[:, None]) & (distance < below)
                    for query in np.flatnonzero(near.any(axis=1)).tolist():
                        hits = np.flatnonzero(near[query])
                        if len(hits) > k:  # all ties of the k-th stay until they are ordered
                            hits = hits[distance[query, hits] <= np.partition(distance[query, hits], k - 1)[k - 1]]
                        best[query] = sorted(best[query] + [(distance[query, h], ids[h]) for h in hits.tolist()])[:k]
                        if len(best[query]) == k:
                            limit[query] = best[query][-1][0]
            found = [(q, item, d) for q, rows in zip(wanted.ids, best) for d, item in rows]
            if found:
                yield pa.record_batch([pa.array(c) for c in zip(*found)], names=["query_id", key, "distance"])

        return vectors.mapInArrow(search, f"query_id {kinds[0]}, {key} {kinds[1]}, distance double")

    found = passed(0)
    for block in range(1, blocks):
        found = found.unionByName(passed(block))
    order = Window.partitionBy("query_id").orderBy("distance", key)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", key, "distance")
