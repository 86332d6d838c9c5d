"""Declared schemas of the project tables and a reader that enforces them.

Each table is stored as Parquet under a data folder as ``<folder>/<name>.parquet``.
Reading with the declared schema keeps jobs independent of how a file was
produced and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTINGS = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("host_id", T.LongType()),
    T.StructField("host_name", T.StringType()),
    T.StructField("neighbourhood_group", T.StringType()),
    T.StructField("neighbourhood", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("room_type", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("minimum_nights", T.IntegerType()),
    T.StructField("number_of_reviews", T.IntegerType()),
    T.StructField("last_review", T.TimestampNTZType()),
    T.StructField("reviews_per_month", T.DoubleType()),
    T.StructField("availability_365", T.IntegerType()),
])

ARTISTS = T.StructType([
    T.StructField("mbid", T.StringType()),
    T.StructField("artist_mb", T.StringType()),
    T.StructField("artist_lastfm", T.StringType()),
    T.StructField("country_mb", T.StringType()),
    T.StructField("country_lastfm", T.StringType()),
    T.StructField("tags_mb", T.StringType()),
    T.StructField("tags_lastfm", T.StringType()),
    T.StructField("listeners_lastfm", T.IntegerType()),
    T.StructField("scrobbles_lastfm", T.IntegerType()),
    T.StructField("ambiguous_artist", T.StringType()),
])

HOTEL_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("hotel_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("review", T.StringType()),
    T.StructField("posted_at", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

HOUSING_FEATURES = ["med_inc", "house_age", "ave_rooms", "ave_bedrms",
                    "population", "ave_occup", "latitude", "longitude"]
HOUSING_LABEL = "med_house_value"

HOUSING = T.StructType(
    [T.StructField("row_no", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in HOUSING_FEATURES + [HOUSING_LABEL]])

REGRESSION_SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("label", T.DoubleType()),
])

FEATURE_VECTORS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("indices", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])

PRICE_SUMMARIES = T.StructType([
    T.StructField("summary_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("variance", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "listings": LISTINGS,
    "artists": ARTISTS,
    "hotel_reviews": HOTEL_REVIEWS,
    "housing_train": HOUSING,
    "housing_test": HOUSING,
    "regression_samples": REGRESSION_SAMPLES,
    "feature_vectors": FEATURE_VECTORS,
    "price_summaries": PRICE_SUMMARIES,
}


def table_path(folder: str, name: str) -> str:
    """The Parquet location of table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))
