"""Connected components of links between documents or vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.session import materialize


def join_roots(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Unite items linked inside one task; ``root`` maps every item to its smallest known partner."""
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node that isn't the smallest of its component.

    ``edges`` holds pairs (a, b) of bigint ids; their order, repeats and loops
    don't matter.  Each pass hangs all larger neighbours of a node on its smallest
    one, then the smaller neighbours, until every node hangs on its component's
    smallest id.  Passes are written to the shared work folder, so the lineage
    stays short and survives lost executors.
    """
    def larger(pairs: DataFrame) -> DataFrame:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))

    def smaller(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        moved = pairs.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.union(least)

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct(), "links")
    before, now = None, state(pairs)
    while now != before:
        hung = larger(pairs).where("a > b").distinct()
        pairs = materialize(smaller(hung).where("a > b").distinct(), "links")
        before, now = now, state(pairs)
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
