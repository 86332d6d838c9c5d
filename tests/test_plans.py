"""Physical plans: no Cartesian products, no row-at-a-time Python, skew-safe shapes."""

from __future__ import annotations

import pytest

from sparkfold.plans import artists, housing, listings, reviews, samples, vectors

JOBS = [
    artists.top_artist_by_scrobbles, artists.max_scrobble_artists, artists.top_artists_in_country,
    artists.top_artists_per_country, artists.tag_counts, artists.tag_totals,
    artists.tag_leaders_all_tags, artists.tag_leaders_by_scrobbles, artists.top_tag_by_count,
    listings.listing_price_moments_by_group, listings.listing_price_moments_by_host,
    listings.listing_price_mean, listings.listing_price_running_moments,
    reviews.review_term_frequency, reviews.review_document_frequency, reviews.review_tfidf_scores,
    reviews.review_near_duplicates, reviews.review_similar_by_tfidf,
    housing.housing_holdout_split, housing.linear_model_mse,
    samples.sample_linear_predict, samples.sample_mean_gradient,
    vectors.vector_jaccard_join, vectors.vector_cosine_join, vectors.vector_jaccard_neighbors,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_or_row_python(spark, tiny_dir, job):
    plan = _plan(job(spark, tiny_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, bad


def test_top_per_group_limits_before_shuffle(spark, tiny_dir):
    df = artists.top_artists_per_country(spark, tiny_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job", [artists.tag_counts, artists.tag_totals,
                                 listings.listing_price_moments_by_host,
                                 artists.tag_leaders_all_tags])
def test_skewed_groups_combine_before_shuffle(spark, tiny_dir, job):
    plan = _plan(job(spark, tiny_dir))
    assert "partial_" in plan


def test_term_counting_reuses_document_partitioning(spark, tiny_dir):
    plan = _plan(reviews.review_term_frequency(spark, tiny_dir))
    assert plan.count("Exchange") == 1


def test_scan_prunes_columns_and_pushes_filters(spark, tiny_dir):
    df = artists.top_artists_in_country(spark, tiny_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(country_lastfm), EqualTo(country_lastfm,Ireland)]" in plan
    assert "tags_lastfm" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_terms_are_counted_inside_their_review(spark, tiny_dir):
    """The only aggregate removes repeated reviews; none holds all terms of many reviews."""
    plan = _plan(reviews.review_term_frequency(spark, tiny_dir))
    assert plan.count("Aggregate") == 2  # before and after the shuffle
