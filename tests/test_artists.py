"""Artist and tag rankings agree with the DuckDB statements on real and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkfold.plans import artists as A
from tests.oracle import assert_matches, duckdb_rows

CASES = [
    (A.top_artist_by_scrobbles, A.TOP_ARTIST_BY_SCROBBLES_SQL),
    (A.max_scrobble_artists, A.MAX_SCROBBLE_ARTISTS_SQL),
    (A.top_artists_in_country, A.TOP_ARTISTS_IN_IRELAND_SQL),
    (A.top_artists_per_country, A.TOP_ARTISTS_PER_COUNTRY_SQL),
    (A.artist_totals, A.ARTIST_TOTALS_SQL),
    (A.artist_tags_exploded, A.ARTIST_TAGS_EXPLODED_SQL),
    (A.tag_counts, A.TAG_COUNTS_SQL),
    (A.tag_totals, A.TAG_TOTALS_SQL),
    (A.top_tag_by_count, A.TOP_TAG_BY_COUNT_SQL),
    (A.top_tag_by_listeners, A.TOP_TAG_BY_LISTENERS_SQL),
    (A.top_tag_by_scrobbles, A.TOP_TAG_BY_SCROBBLES_SQL),
    (A.top_tags_table, A.TOP_TAGS_TABLE_SQL),
    (A.tag_leaders_by_count, A.TAG_LEADERS_BY_COUNT_SQL),
    (A.tag_leaders_by_listeners, A.TAG_LEADERS_BY_LISTENERS_SQL),
    (A.tag_leaders_by_scrobbles, A.TAG_LEADERS_BY_SCROBBLES_SQL),
    (A.tag_leaders_all_tags, A.TAG_LEADERS_ALL_TAGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), data_dir, sql)


def test_tables_are_listed_and_replaced(spark, tiny_dir):
    A.top_tags_table(spark, tiny_dir)
    first = spark.table(A.TOP_TAGS_TABLE).count()
    A.top_tags_table(spark, tiny_dir)
    assert spark.catalog.tableExists(A.TOP_TAGS_TABLE)
    assert spark.table(A.TOP_TAGS_TABLE).count() == first


def test_tag_laws(spark, small_dir):
    counts = A.tag_counts(spark, small_dir)
    assert counts.where(F.col("artists") > F.col("occurrences")).count() == 0
    total = counts.agg(F.sum("occurrences")).first()[0]
    assert total == A.artist_tags_exploded(spark, small_dir).count()
    # Restricted to the top tags, leaders of all tags equal the top-tag leaders.
    everyone = A.tag_leaders_all_tags(spark, small_dir)
    top = A.tag_leaders_by_count(spark, small_dir)
    joined = top.join(everyone, "tag").where(top["mbid"] != everyone["mbid"])
    assert joined.count() == 0


def test_country_law(spark, small_dir):
    per = A.top_artists_per_country(spark, small_dir).where("country_lastfm = 'Ireland'")
    one = A.top_artists_in_country(spark, small_dir)
    assert sorted(map(tuple, per.drop("country_lastfm").collect())) == \
        sorted(map(tuple, one.collect()))


def test_case_never_changes_top_tag(spark, tiny_dir, tmp_path):
    upper = spark.read.parquet(f"{tiny_dir}/artists.parquet") \
        .withColumn("tags_lastfm", F.upper("tags_lastfm"))
    upper.write.parquet(str(tmp_path / "artists.parquet"))
    assert A.top_tag_by_count(spark, str(tmp_path)).collect() == \
        A.top_tag_by_count(spark, tiny_dir).collect()


def test_separator_rules(spark, tmp_path):
    rows = [("a", "Rock; rock; ", 1, 5), ("b", "a;b", 2, 5), ("c", "", 3, 9), ("d", None, 4, 1),
            ("e", "rock ; Rock", None, None)]
    df = spark.createDataFrame(
        rows, "mbid string, tags_lastfm string, listeners_lastfm int, scrobbles_lastfm int")
    df = df.select("mbid", F.lit("x").alias("artist_mb"), F.col("mbid").alias("artist_lastfm"),
                   F.lit(None).cast("string").alias("country_mb"),
                   F.lit(None).cast("string").alias("country_lastfm"),
                   F.lit(None).cast("string").alias("tags_mb"), "tags_lastfm",
                   "listeners_lastfm", "scrobbles_lastfm", F.lit("FALSE").alias("ambiguous_artist"))
    df.write.parquet(str(tmp_path / "artists.parquet"))
    counts = {r["tag"]: r["occurrences"] for r in A.tag_counts(spark, str(tmp_path)).collect()}
    assert counts == {"rock": 3, "a;b": 1, "rock ": 1}
    names, expected = duckdb_rows(str(tmp_path), A.TAG_COUNTS_SQL)
    assert {r[0]: r[1] for r in expected} == counts


def test_ties_and_metric_separation(spark, tmp_path):
    # Made-up artists: two tie on plays, a third has the most listeners but fewer plays.
    rows = [("m2", "rock; pop", 10, 50), ("m1", "rock", 20, 50), ("m3", "rock; jazz", 900, 5),
            ("m4", "jazz", 1, None)]
    df = spark.createDataFrame(
        rows, "mbid string, tags_lastfm string, listeners_lastfm int, scrobbles_lastfm int")
    df = df.select("mbid", F.lit("x").alias("artist_mb"), F.col("mbid").alias("artist_lastfm"),
                   F.lit(None).cast("string").alias("country_mb"),
                   F.lit("Ireland").alias("country_lastfm"),
                   F.lit(None).cast("string").alias("tags_mb"), "tags_lastfm",
                   "listeners_lastfm", "scrobbles_lastfm", F.lit("FALSE").alias("ambiguous_artist"))
    df.write.parquet(str(tmp_path / "artists.parquet"))
    leaders = {r["tag"]: r["mbid"] for r in A.tag_leaders_by_listeners(spark, str(tmp_path)).collect()}
    assert leaders["rock"] == "m1"            # tie on plays: the smaller mbid leads
    assert leaders["jazz"] == "m3"            # NULL plays never lead
    top = A.top_artists_in_country(spark, str(tmp_path)).collect()
    assert [r["mbid"] for r in top] == ["m1", "m2", "m3", "m4"]
    assert A.top_artist_by_scrobbles(spark, str(tmp_path)).first()["mbid"] == "m1"
    assert sorted(r["mbid"] for r in A.max_scrobble_artists(spark, str(tmp_path)).collect()) == \
        ["m1", "m2"]
