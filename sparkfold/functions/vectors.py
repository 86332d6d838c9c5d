"""Sparse-vector and set expressions, all evaluated on the JVM.

A sparse vector is a pair of columns: ``indices`` (ascending, distinct) and
``values`` of the same length.  Its set is the indices whose value is not 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nonzero_indices(indices: Column, values: Column) -> Column:
    """ARRAY<INT> of the indices whose stored value is not 0.0, in stored order."""
    kept = F.zip_with(indices, values, lambda i, v: F.when(v != F.lit(0.0), i))
    return F.filter(kept, lambda i: i.isNotNull())


def sparse_norm(values: Column) -> Column:
    """Euclidean length of the stored values."""
    return F.sqrt(F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v * v))


def sparse_dot(indices_a: Column, values_a: Column, indices_b: Column, values_b: Column) -> Column:
    """Dot product of two sparse vectors by a sorted merge of their entries.

    Entries of both vectors are sorted by index; equal neighbouring indices are
    one entry from each side (indices are distinct within a vector), and only
    those pairs contribute.  Cost O((n + m) log(n + m)), no per-entry lookups.
    """
    side_a = F.zip_with(indices_a, values_a, lambda i, v: F.struct(i.cast("long").alias("i"),
                                                                v.cast("double").alias("v")))
    side_b = F.zip_with(indices_b, values_b, lambda i, v: F.struct(i.cast("long").alias("i"),
                                                                v.cast("double").alias("v")))
    merged = F.array_sort(F.concat(side_a, side_b))
    start = F.struct(F.lit(-1).cast("long").alias("i"), F.lit(0.0).alias("v"),
                     F.lit(0.0).alias("s"))

    def step(acc, e):
        product = F.when(acc["i"] == e["i"], acc["v"] * e["v"]).otherwise(0.0)
        return F.struct(e["i"].alias("i"), e["v"].alias("v"), (acc["s"] + product).alias("s"))

    return F.aggregate(merged, start, step, lambda acc: acc["s"])


def cosine_distance(dot: Column, norm_a: Column, norm_b: Column) -> Column:
    """``1 - dot / (|a| |b|)`` kept inside [0, 2]; exactly 1.0 when either norm is 0."""
    raw = F.lit(1.0) - dot / (norm_a * norm_b)
    bounded = F.least(F.lit(2.0), F.greatest(F.lit(0.0), raw))
    return F.when((norm_a == 0) | (norm_b == 0), F.lit(1.0)).otherwise(bounded)


def jaccard_similarity(set_a: Column, set_b: Column) -> Column:
    """|A ∩ B| / |A ∪ B| of two arrays of distinct members (hash-based on the JVM)."""
    return F.size(F.array_intersect(set_a, set_b)) / F.size(F.array_union(set_a, set_b))


def sign_agreement(signs_a: Column, signs_b: Column) -> Column:
    """Fraction of positions where two sign arrays are equal (1 for identical signs)."""
    equal = F.zip_with(signs_a, signs_b, lambda x, y: x == y)
    return F.size(F.filter(equal, lambda e: e)) / F.size(signs_a)
