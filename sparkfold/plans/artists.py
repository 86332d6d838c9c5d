"""Artist and tag rankings over the artists table.

Tags come from ``tags_lastfm``: lower-cased, split at ``'; '``, empty pieces
dropped, no trimming, repeats kept.  Every ranking breaks ties on a unique key
(``mbid`` or ``tag``, in code-point order) and sorts NULL measures last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.functions.tags import tag_array
from sparkfold.operators.ranking import (group_leader, rows_at_max, top_k, top_k_ranked,
                                         top_per_group)
from sparkfold.operators.similar_sets import most_similar_sets
from sparkfold.operators.tags import explode_tags, tag_occurrences, tag_pairs, tag_sums
from sparkfold.sources.catalog import replace_table
from sparkfold.sources.tables import read_table

ARTIST_COLS = ["mbid", "artist_lastfm", "scrobbles_lastfm"]
TOP_TAGS_TABLE = "top_tags"
ARTIST_TAGS_TABLE = "artist_tags"



def by_plays() -> list:
    """Most scrobbles first, NULL last, ties by smallest mbid."""
    return [F.col("scrobbles_lastfm").desc_nulls_last(), F.col("mbid").asc()]


def artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artists table with its declared schema."""
    return read_table(spark, data_dir, "artists")


def artist_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag occurrence with the carrier's measures (lazy, not materialised)."""
    return explode_tags(artists(spark, data_dir), "tags_lastfm",
                        ["mbid", "artist_lastfm", "listeners_lastfm", "scrobbles_lastfm"])


# --- single artists -------------------------------------------------------

def top_artist_by_scrobbles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-played artist: (mbid, artist_lastfm, scrobbles_lastfm), one row.

    NULL plays sort last and ties go to the smallest mbid, so the answer is unique."""
    return top_k(artists(spark, data_dir).select(*ARTIST_COLS), by_plays(), 1)


def max_scrobble_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every artist whose plays equal the largest value, ties included (no rows if all are NULL)."""
    return rows_at_max(artists(spark, data_dir).select(*ARTIST_COLS), "scrobbles_lastfm")


def top_artists_in_country(spark: SparkSession, data_dir: str, country: str = "Ireland",
                           k: int = 5) -> DataFrame:
    """The k most-played artists whose country_lastfm equals ``country`` exactly, ranked from 1."""
    candidates = artists(spark, data_dir).where(F.col("country_lastfm") == country)
    ranked = top_k_ranked(candidates.select(*ARTIST_COLS), by_plays(), k)
    return ranked.select("rank", *ARTIST_COLS)


def top_artists_per_country(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most-played artists of every non-NULL country_lastfm, ranked from 1 within it."""
    rows = artists(spark, data_dir).where(F.col("country_lastfm").isNotNull())
    ranked = top_per_group(rows.select("country_lastfm", *ARTIST_COLS),
                           ["country_lastfm"], by_plays(), k)
    return ranked.select("country_lastfm", "rank", *ARTIST_COLS)


def artist_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of artists and the largest plays and listeners (NULL when none is known)."""
    return artists(spark, data_dir).agg(
        F.count(F.lit(1)).cast("long").alias("artists"),
        F.max("scrobbles_lastfm").alias("max_scrobbles"),
        F.max("listeners_lastfm").alias("max_listeners"))


# --- tags -----------------------------------------------------------------

def artist_tags_exploded(spark: SparkSession, data_dir: str,
                         table: str = ARTIST_TAGS_TABLE) -> DataFrame:
    """Exploded tags, also written as a catalog table."""
    exploded = explode_tags(artists(spark, data_dir), "tags_lastfm", ["mbid"])
    return replace_table(exploded.select("mbid", "position", "tag"), table)


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: occurrences over all artists (repeats count) and distinct artists carrying it."""
    return tag_occurrences(artists(spark, data_dir), "tags_lastfm")


def tag_cooccurrence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of artists carrying both tags, for every pair of tags that occur together."""
    return tag_pairs(artists(spark, data_dir), "tags_lastfm")


def tag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: listeners and plays summed over every occurrence, as BIGINT (0 if all NULL)."""
    return tag_sums(artist_tags(spark, data_dir),
                    {"listeners": "listeners_lastfm", "scrobbles": "scrobbles_lastfm"})


def _tag_metric(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    """(tag, metric value) where metric is occurrences, listeners or scrobbles."""
    tags = artist_tags(spark, data_dir)
    if metric == "occurrences":
        return tags.groupBy("tag").agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
    source = {"listeners": "listeners_lastfm", "scrobbles": "scrobbles_lastfm"}[metric]
    return tag_sums(tags, {metric: source})


def _top_tag(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    totals = _tag_metric(spark, data_dir, metric)
    return top_k(totals, [F.col(metric).desc(), F.col("tag").asc()], 1).select("tag", metric)


def top_tag_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag with the most occurrences (ties by smallest tag); no row when no artist has tags."""
    return _top_tag(spark, data_dir, "occurrences")


def top_tag_by_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag with the largest summed listeners (ties by smallest tag)."""
    return _top_tag(spark, data_dir, "listeners")


def top_tag_by_scrobbles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag with the largest summed plays (ties by smallest tag)."""
    return _top_tag(spark, data_dir, "scrobbles")


def chosen_tags(spark: SparkSession, data_dir: str, metric: str = "occurrences",
                k: int = 10) -> DataFrame:
    """The k tags with the largest metric, ties by tag, ranked from 1."""
    totals = _tag_metric(spark, data_dir, metric)
    ranked = top_k_ranked(totals, [F.col(metric).desc(), F.col("tag").asc()], k)
    return ranked.select("rank", "tag", metric)


def top_tags_table(spark: SparkSession, data_dir: str, k: int = 10,
                   table: str = TOP_TAGS_TABLE) -> DataFrame:
    """The k most frequent tags written as catalog table ``table`` (replacing it)."""
    return replace_table(chosen_tags(spark, data_dir, "occurrences", k), table)


def leaders_of(tags: DataFrame, chosen: DataFrame) -> DataFrame:
    """Leader of each chosen tag, ranked by the leader's plays then tag.

    ``chosen`` holds at most k rows, so it is broadcast into a semi join and only
    the chosen tags' occurrences reach the leader aggregate.
    """
    carriers = tags.join(F.broadcast(chosen.select("tag")), "tag", "left_semi")
    leaders = group_leader(carriers, ["tag"], "scrobbles_lastfm", "mbid",
                           ["artist_lastfm"], "max_scrobbles")
    order = [F.col("max_scrobbles").desc_nulls_last(), F.col("tag").asc()]
    # At most k leaders, so the unpartitioned window is bounded.
    ranked = leaders.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "tag", "mbid", "artist_lastfm", "max_scrobbles")


def tag_leaders_by_count(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Leaders of the k most frequent tags; the chosen tags are kept as their own table."""
    chosen = top_tags_table(spark, data_dir, k)
    return leaders_of(artist_tags(spark, data_dir), chosen)


def tag_leaders_by_listeners(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Leaders of the k tags with the most summed listeners; leaders are still chosen by plays."""
    chosen = chosen_tags(spark, data_dir, "listeners", k)
    return leaders_of(artist_tags(spark, data_dir), chosen)


def tag_leaders_by_scrobbles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Leaders of the k tags with the most summed plays."""
    chosen = chosen_tags(spark, data_dir, "scrobbles", k)
    return leaders_of(artist_tags(spark, data_dir), chosen)


def tag_leaders_all_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-played artist of every tag (NULL plays last, ties by mbid) and its plays."""
    return group_leader(artist_tags(spark, data_dir), ["tag"], "scrobbles_lastfm", "mbid",
                        ["artist_lastfm"], "max_scrobbles")


def artist_similar_by_tags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every artist with tags, the k others whose tag sets are most similar: a recommendation table.

    (mbid, rank, similar_mbid, similar_artist, jaccard); ties go to the most-played artist.
    """
    sets = artists(spark, data_dir).select("mbid", F.col("artist_lastfm").alias("artist"), "scrobbles_lastfm",
                                           F.array_distinct(tag_array("tags_lastfm")).alias("tags"))
    return most_similar_sets(sets, "mbid", "tags", "scrobbles_lastfm", k, label="artist") \
        .select("mbid", "rank", "similar_mbid", "similar_artist", "jaccard")


# --- DuckDB statements of the same results ---------------------------------

_TAGS_CTE = """
tags AS (
    SELECT mbid, artist_lastfm, listeners_lastfm, scrobbles_lastfm,
           unnest(list_filter(string_split(lower(tags_lastfm), '; '), lambda x: x <> '')) AS tag
    FROM artists)"""

TOP_ARTIST_BY_SCROBBLES_SQL = """
SELECT mbid, artist_lastfm, scrobbles_lastfm FROM artists
ORDER BY scrobbles_lastfm DESC NULLS LAST, mbid LIMIT 1"""

MAX_SCROBBLE_ARTISTS_SQL = """
SELECT mbid, artist_lastfm, scrobbles_lastfm FROM artists
WHERE scrobbles_lastfm = (SELECT max(scrobbles_lastfm) FROM artists)"""

TOP_ARTISTS_IN_IRELAND_SQL = """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY scrobbles_lastfm DESC NULLS LAST, mbid) AS INTEGER) AS rank,
           mbid, artist_lastfm, scrobbles_lastfm
    FROM artists WHERE country_lastfm = 'Ireland') WHERE rank <= 5"""

TOP_ARTISTS_PER_COUNTRY_SQL = """
SELECT * FROM (
    SELECT country_lastfm,
           CAST(row_number() OVER (PARTITION BY country_lastfm
                ORDER BY scrobbles_lastfm DESC NULLS LAST, mbid) AS INTEGER) AS rank,
           mbid, artist_lastfm, scrobbles_lastfm
    FROM artists WHERE country_lastfm IS NOT NULL) WHERE rank <= 5"""

ARTIST_TOTALS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS artists, max(scrobbles_lastfm) AS max_scrobbles,
       max(listeners_lastfm) AS max_listeners FROM artists"""

ARTIST_TAGS_EXPLODED_SQL = """
SELECT mbid, CAST(generate_subscripts(l, 1) AS INTEGER) AS position, unnest(l) AS tag
FROM (SELECT mbid, list_filter(string_split(lower(tags_lastfm), '; '), lambda x: x <> '') AS l
      FROM artists)"""

TAG_COUNTS_SQL = f"""
WITH {_TAGS_CTE}
SELECT tag, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT mbid) AS BIGINT) AS artists
FROM tags GROUP BY tag"""

TAG_TOTALS_SQL = f"""
WITH {_TAGS_CTE}
SELECT tag, CAST(coalesce(sum(listeners_lastfm), 0) AS BIGINT) AS listeners,
       CAST(coalesce(sum(scrobbles_lastfm), 0) AS BIGINT) AS scrobbles
FROM tags GROUP BY tag"""

TOP_TAG_BY_COUNT_SQL = f"""
WITH {_TAGS_CTE}
SELECT tag, CAST(count(*) AS BIGINT) AS occurrences FROM tags
GROUP BY tag ORDER BY occurrences DESC, tag LIMIT 1"""

TOP_TAG_BY_LISTENERS_SQL = f"""
WITH {_TAGS_CTE}
SELECT tag, CAST(coalesce(sum(listeners_lastfm), 0) AS BIGINT) AS listeners FROM tags
GROUP BY tag ORDER BY listeners DESC, tag LIMIT 1"""

TOP_TAG_BY_SCROBBLES_SQL = f"""
WITH {_TAGS_CTE}
SELECT tag, CAST(coalesce(sum(scrobbles_lastfm), 0) AS BIGINT) AS scrobbles FROM tags
GROUP BY tag ORDER BY scrobbles DESC, tag LIMIT 1"""

TOP_TAGS_TABLE_SQL = f"""
WITH {_TAGS_CTE}
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, tag) AS INTEGER) AS rank, tag, occurrences
FROM (SELECT tag, CAST(count(*) AS BIGINT) AS occurrences FROM tags GROUP BY tag
      ORDER BY occurrences DESC, tag LIMIT 10)"""


def _leaders_sql(metric_expr: str) -> str:
    return f"""
WITH {_TAGS_CTE},
chosen AS (SELECT tag FROM tags GROUP BY tag ORDER BY {metric_expr} DESC, tag LIMIT 10),
ranked AS (
    SELECT tag, mbid, artist_lastfm, scrobbles_lastfm AS max_scrobbles,
           row_number() OVER (PARTITION BY tag ORDER BY scrobbles_lastfm DESC NULLS LAST, mbid) AS rn
    FROM tags WHERE tag IN (SELECT tag FROM chosen))
SELECT CAST(row_number() OVER (ORDER BY max_scrobbles DESC NULLS LAST, tag) AS INTEGER) AS rank,
       tag, mbid, artist_lastfm, max_scrobbles
FROM ranked WHERE rn = 1"""


TAG_LEADERS_BY_COUNT_SQL = _leaders_sql("count(*)")
TAG_LEADERS_BY_LISTENERS_SQL = _leaders_sql("coalesce(sum(CAST(listeners_lastfm AS BIGINT)), 0)")
TAG_LEADERS_BY_SCROBBLES_SQL = _leaders_sql("coalesce(sum(CAST(scrobbles_lastfm AS BIGINT)), 0)")

TAG_LEADERS_ALL_TAGS_SQL = f"""
WITH {_TAGS_CTE}
SELECT tag, mbid, artist_lastfm, max_scrobbles FROM (
    SELECT tag, mbid, artist_lastfm, scrobbles_lastfm AS max_scrobbles,
           row_number() OVER (PARTITION BY tag ORDER BY scrobbles_lastfm DESC NULLS LAST, mbid) AS rn
    FROM tags) WHERE rn = 1"""
