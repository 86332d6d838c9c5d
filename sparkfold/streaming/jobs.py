"""Streaming jobs: tag counts, listing price moments and review document frequencies.

Each ``start_*`` function takes a folder that receives Parquet files, an output
folder and a checkpoint folder, and returns the running query.  Each
``*_result`` function reads the current result from the output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sparkfold.functions.numeric import parse_plain_decimal
from sparkfold.functions.tags import tag_array
from sparkfold.functions.text import word_tokens
from sparkfold.operators.moments import with_empty_default
from sparkfold.sources.tables import ARTISTS, HOTEL_REVIEWS, LISTINGS
from sparkfold.streaming.incremental import current_result, file_stream, start_updates

TAG_COUNTS = T.StructType([T.StructField("tag", T.StringType()),
                           T.StructField("occurrences", T.LongType())])
MOMENTS = T.StructType([T.StructField("n", T.LongType()), T.StructField("mean", T.DoubleType()),
                        T.StructField("variance", T.DoubleType())])
DOC_FREQ = T.StructType([T.StructField("term", T.StringType()), T.StructField("df", T.LongType())])


def start_tag_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                     files_per_batch: int | None = None,
                     available_now: bool = True,
                     state_partitions: int | None = None) -> StreamingQuery:
    """Tag occurrence counts kept current as artist files arrive in ``source``."""
    artists = file_stream(spark, source, ARTISTS, files_per_batch)
    tags = artists.select(F.explode(tag_array("tags_lastfm")).alias("tag"))
    counts = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("occurrences"))
    return start_updates(counts, output, checkpoint, available_now, state_partitions)


def tag_counts_result(spark: SparkSession, output: str) -> DataFrame:
    """The current (tag, occurrences) table."""
    return current_result(spark, output, ["tag"], ["occurrences"], TAG_COUNTS)


def start_price_moments(spark: SparkSession, source: str, output: str, checkpoint: str,
                        files_per_batch: int | None = None,
                        available_now: bool = True,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Moments of usable prices over distinct listing ids seen so far.

    A listing counts once even when its repeat arrives in a later batch: the
    de-duplication state holds every listing id seen, so it is kept on disk.
    """
    listings = file_stream(spark, source, LISTINGS, files_per_batch)
    distinct = listings.select("listing_id", "price").dropDuplicates(["listing_id"])
    values = distinct.select(parse_plain_decimal("price").alias("value"))
    summary = values.agg(F.count("value").alias("n"), F.avg("value").alias("mean"),
                         F.var_pop("value").alias("variance"))
    return start_updates(summary, output, checkpoint, available_now, state_partitions, disk_state=True)


def price_moments_result(spark: SparkSession, output: str) -> DataFrame:
    """The current (n, mean, variance); (0, NULL, NULL) before any usable price."""
    latest = current_result(spark, output, [], ["n", "mean", "variance"], MOMENTS)
    return with_empty_default(latest)


def start_document_frequency(spark: SparkSession, source: str, output: str, checkpoint: str,
                             files_per_batch: int | None = None,
                             available_now: bool = True,
                             state_partitions: int | None = None) -> StreamingQuery:
    """Per-term document frequencies of distinct reviews, late arrivals included.

    No watermark: a review counts whenever it arrives, and its repeat never
    counts twice, so the review-id state is unbounded and kept on disk.
    """
    reviews = file_stream(spark, source, HOTEL_REVIEWS, files_per_batch)
    distinct = reviews.select("review_id", "review").dropDuplicates(["review_id"])
    terms = distinct.select(F.explode(F.array_distinct(word_tokens("review"))).alias("term"))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return start_updates(counts, output, checkpoint, available_now, state_partitions, disk_state=True)


def document_frequency_result(spark: SparkSession, output: str) -> DataFrame:
    """The current (term, df) table."""
    return current_result(spark, output, ["term"], ["df"], DOC_FREQ)
