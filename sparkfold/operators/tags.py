"""Exploding packed tag strings and aggregating per tag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.functions.tags import TAG_SEPARATOR, tag_array


def explode_tags(df: DataFrame, tags_col: str, keep: Sequence[str],
                 separator: str = TAG_SEPARATOR) -> DataFrame:
    """One row per kept tag occurrence: ``keep`` columns, 1-based ``position`` and ``tag``.

    Positions count only the kept (non-empty) pieces, in string order.  NULL or
    empty tag strings give no rows.
    """
    exploded = df.select(*keep, F.posexplode(tag_array(tags_col, separator)).alias("_pos", "tag"))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias("position"), "tag")


def tag_occurrences(df: DataFrame, tags_col: str, separator: str = TAG_SEPARATOR) -> DataFrame:
    """Per tag: ``occurrences`` (every occurrence) and ``artists`` (rows of ``df`` carrying it).

    Repeats are recognised inside each row's own tags, so one aggregate, combined
    before its shuffle, gives both counts.
    """
    marked = F.transform("_tags", lambda tag, i: F.struct(
        tag.alias("tag"), (F.array_position("_tags", tag) == i + 1).cast("long").alias("first")))
    return df.select(tag_array(tags_col, separator).alias("_tags")).select(F.inline(marked)) \
        .groupBy("tag").agg(F.count(F.lit(1)).alias("occurrences"), F.sum("first").alias("artists"))


def tag_sums(tags: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Per tag, each measure summed over occurrences as BIGINT (0 when all are NULL)."""
    return tags.groupBy("tag").agg(*[
        F.coalesce(F.sum(F.col(src).cast("long")), F.lit(0).cast("long")).alias(alias)
        for alias, src in measures.items()])


def tag_pairs(df: DataFrame, tags_col: str, separator: str = TAG_SEPARATOR) -> DataFrame:
    """(tag_a, tag_b, artists): rows of ``df`` that carry both tags, for tag_a before tag_b.

    Pairs are formed inside each row's own tags, so the only shuffle is that of the
    counts, which are combined before it.
    """
    tags = F.array_sort(F.array_distinct(tag_array(tags_col, separator)))
    pairs = F.flatten(F.transform(F.col("_tags"), lambda a, i: F.transform(
        F.slice("_tags", i + 2, F.size("_tags")), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    return df.select(tags.alias("_tags")).select(F.explode(pairs).alias("_pair")) \
        .groupBy("_pair.tag_a", "_pair.tag_b").agg(F.count(F.lit(1)).alias("artists"))
