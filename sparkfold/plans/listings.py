"""Nightly price statistics over the listings export.

A listing is a distinct ``listing_id`` (rows repeated by a double load count
once).  A price counts only when its raw text is a plain decimal number; all
other prices are quarantined, so every listing is either counted or rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.functions.numeric import is_plain_decimal, parse_plain_decimal
from sparkfold.operators.moments import merge_moments, moments, running_moments
from sparkfold.session import fresh_dir
from sparkfold.sources.summaries import read_summaries, write_summary
from sparkfold.sources.tables import read_table


def distinct_listings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``listing_id`` plus ``columns``, one row per listing.

    Only the needed columns enter the de-duplicating shuffle.
    """
    listings = read_table(spark, data_dir, "listings")
    return listings.select("listing_id", *columns).dropDuplicates(["listing_id"])


def prices_of(listings: DataFrame, *columns: str) -> DataFrame:
    """One row per listing_id with ``price``, ``columns`` and ``value``, the parsed price."""
    rows = listings.select("listing_id", "price", *columns).dropDuplicates(["listing_id"])
    return rows.withColumn("value", parse_plain_decimal("price"))


def listing_prices(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct listings with ``value``, the parsed price (NULL when not usable)."""
    return prices_of(read_table(spark, data_dir, "listings"), *columns)


def price_moments(listings: DataFrame) -> DataFrame:
    """Count, mean and population variance of the parsed prices of distinct listings."""
    return moments(listings, "value")


def listing_price_moments(spark: SparkSession, data_dir: str,
                          output: str | None = None) -> DataFrame:
    """Count, mean and population variance of usable prices, written as one text line.

    Returns the summary read back from the written line.
    """
    target = output or fresh_dir(spark, "price-moments")
    write_summary(price_moments(listing_prices(spark, data_dir)), target)
    return read_summaries(spark, target)


def listing_price_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean of usable prices over distinct listings."""
    return moments(listing_prices(spark, data_dir), "value", with_variance=False)


def listing_price_moments_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price moments per neighbourhood group; groups without a usable price get n = 0."""
    prices = listing_prices(spark, data_dir, "neighbourhood_group")
    return moments(prices, "value", by=["neighbourhood_group"])


def listing_price_quantiles_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of usable prices per neighbourhood group, interpolated linearly.

    The aggregate keeps a count for each distinct price, combined before the shuffle.
    """
    prices = listing_prices(spark, data_dir, "neighbourhood_group")
    found = prices.groupBy("neighbourhood_group").agg(
        F.count("value").alias("n"), F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    return found.select("neighbourhood_group", "n", *[F.col("_q")[i].alias(name)
                                                      for i, name in enumerate(("q1", "median", "q3"))])


def listing_price_moments_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price moments per host.  Hosts are heavily skewed (one may hold a tenth of all
    listings); the moments aggregate combines each host map-side before the shuffle."""
    prices = listing_prices(spark, data_dir, "host_id")
    return moments(prices, "value", by=["host_id"])


def listing_price_running_moments(spark: SparkSession, data_dir: str,
                                  rows_per_range: int = 2_000_000) -> DataFrame:
    """Summary of the first n usable prices in ``listing_id`` order, for every n."""
    counted = listing_prices(spark, data_dir).where(F.col("value").isNotNull()) \
        .select("listing_id", "value")
    running = running_moments(counted, "listing_id", "value", rows_per_range)
    return running.select("listing_id", "n", "mean", "variance")


def listing_price_rejects(spark: SparkSession, data_dir: str,
                          quarantine: str | None = None) -> DataFrame:
    """Listings whose raw price is not usable, written to a quarantine folder."""
    target = quarantine or fresh_dir(spark, "price-quarantine")
    rejected = distinct_listings(spark, data_dir, "price").where(~is_plain_decimal("price"))
    rejected.select("listing_id", "price").write.parquet(target)
    return spark.read.parquet(target)


def merge_summary_files(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Merge summary lines found under ``source`` into one summary line at ``output``."""
    target = output or fresh_dir(spark, "merged-moments")
    write_summary(merge_moments(read_summaries(spark, source)), target)
    return read_summaries(spark, target)


def listing_price_outliers(spark: SparkSession, data_dir: str, limit: float = 3.0) -> DataFrame:
    """Listings whose price is more than ``limit`` standard deviations from the mean of their neighbourhood group.

    (listing_id, neighbourhood_group, price, group_mean, deviations); negative below the mean.
    """
    prices = listing_prices(spark, data_dir, "neighbourhood_group").where(F.col("value").isNotNull())
    groups = moments(prices, "value", by=["neighbourhood_group"]).where(F.col("variance") > 0) \
        .select(F.col("neighbourhood_group").alias("_group"), F.col("mean").alias("group_mean"), F.sqrt("variance").alias("_deviation"))
    deviations = (F.col("value") - F.col("group_mean")) / F.col("_deviation")
    return prices.join(groups, F.col("neighbourhood_group").eqNullSafe(F.col("_group"))) \
        .select("listing_id", "neighbourhood_group", F.col("value").alias("price"), "group_mean", deviations.alias("deviations")) \
        .where(F.abs("deviations") > limit)


def listings_preview(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Any k rows of the listings table, as stored, to check that a load worked."""
    return read_table(spark, data_dir, "listings").limit(k)


# --- DuckDB statements of the same results ---------------------------------

_PRICES_CTE = r"""
distinct_listings AS (SELECT DISTINCT ON (listing_id) listing_id, host_id, neighbourhood_group,
                             price FROM listings),
trimmed AS (SELECT *, regexp_replace(price, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS t
            FROM distinct_listings),
prices AS (SELECT *, CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                          THEN CAST(t AS DOUBLE) END AS value
           FROM trimmed)"""

LISTING_PRICE_MOMENTS_SQL = f"""
WITH {_PRICES_CTE}
SELECT CAST(count(value) AS BIGINT) AS n, avg(value) AS mean, var_pop(value) AS variance FROM prices"""

LISTING_PRICE_MEAN_SQL = f"""
WITH {_PRICES_CTE}
SELECT CAST(count(value) AS BIGINT) AS n, avg(value) AS mean FROM prices"""

LISTING_PRICE_MOMENTS_BY_GROUP_SQL = f"""
WITH {_PRICES_CTE}
SELECT neighbourhood_group, CAST(count(value) AS BIGINT) AS n, avg(value) AS mean,
       var_pop(value) AS variance
FROM prices GROUP BY neighbourhood_group"""

LISTING_PRICE_MOMENTS_BY_HOST_SQL = f"""
WITH {_PRICES_CTE}
SELECT host_id, CAST(count(value) AS BIGINT) AS n, avg(value) AS mean, var_pop(value) AS variance
FROM prices GROUP BY host_id"""

LISTING_PRICE_RUNNING_MOMENTS_SQL = f"""
WITH {_PRICES_CTE}
SELECT listing_id, CAST(count(value) OVER w AS BIGINT) AS n, avg(value) OVER w AS mean,
       var_pop(value) OVER w AS variance
FROM prices WHERE value IS NOT NULL
WINDOW w AS (ORDER BY listing_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

LISTING_PRICE_REJECTS_SQL = f"""
WITH {_PRICES_CTE}
SELECT listing_id, price FROM prices WHERE value IS NULL"""

LISTING_PRICE_OUTLIERS_SQL = f"""
WITH {_PRICES_CTE},
groups AS (SELECT neighbourhood_group AS g, avg(value) AS m, stddev_pop(value) AS s FROM prices GROUP BY neighbourhood_group)
SELECT listing_id, neighbourhood_group, value AS price, m AS group_mean, (value - m) / s AS deviations
FROM prices JOIN groups ON neighbourhood_group IS NOT DISTINCT FROM g WHERE s > 0 AND abs(value - m) > 3 * s"""
