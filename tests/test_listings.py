"""Price statistics agree with DuckDB and obey the summary laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sparkfold.functions.numeric import parse_plain_decimal
from sparkfold.operators.moments import merge_moments, moments, running_moments
from sparkfold.plans import listings as L
from tests.oracle import assert_matches

CASES = [
    (L.listing_price_moments, L.LISTING_PRICE_MOMENTS_SQL),
    (L.listing_price_mean, L.LISTING_PRICE_MEAN_SQL),
    (L.listing_price_moments_by_group, L.LISTING_PRICE_MOMENTS_BY_GROUP_SQL),
    (L.listing_price_running_moments, L.LISTING_PRICE_RUNNING_MOMENTS_SQL),
    (L.listing_price_rejects, L.LISTING_PRICE_REJECTS_SQL),
    (L.listing_price_moments_by_host, L.LISTING_PRICE_MOMENTS_BY_HOST_SQL),
    (L.listing_price_outliers, L.LISTING_PRICE_OUTLIERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), data_dir, sql, rel=1e-9)


def test_number_grammar(spark):
    texts = ["price", "1", "", "nan", "3", " 99 ", "\t7\n", "$85", "1,250", "120,00", "85.50",
             "70 USD", "N/A", "-", None, "+2", "-.5", "5.", "1e3", "1E-2", ".", "e5", "Infinity",
             "0x10", "1 2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_plain_decimal("t")).collect()]
    expected = [None, 1.0, None, None, 3.0, 99.0, 7.0, None, None, None, 85.5, None, None, None,
                None, 2.0, -0.5, 5.0, 1000.0, 0.01, None, None, None, None, None]
    assert got == expected


def test_edge_summaries(spark):
    empty = spark.createDataFrame([], "v double")
    assert tuple(moments(empty, "v").first()) == (0, None, None)
    one = spark.createDataFrame([(7.0,)], "v double")
    assert tuple(moments(one, "v").first()) == (1, 7.0, 0.0)
    junk = spark.createDataFrame([("price",), ("1",), ("",), ("nan",), ("3",)], "t string")
    n, mean, var = moments(junk.select(parse_plain_decimal("t").alias("v")), "v").first()
    assert (n, mean, var) == (2, 2.0, 1.0)


def test_merge_equals_pooled(spark):
    values = [(i % 7, float((i * 37) % 101) / 3.0) for i in range(500)]
    df = spark.createDataFrame(values, "g int, v double")
    direct = moments(df, "v").first()
    parts = moments(df, "v", by=["g"])
    merged = merge_moments(parts).first()
    assert merged["n"] == direct["n"]
    assert math.isclose(merged["mean"], direct["mean"], rel_tol=1e-12)
    assert math.isclose(merged["variance"], direct["variance"], rel_tol=1e-12)
    # Grouping the partial summaries differently gives the same merge.
    regrouped = merge_moments(moments(df.repartition(5), "v", by=["g"]).repartition(3)).first()
    assert math.isclose(regrouped["variance"], direct["variance"], rel_tol=1e-12)
    zero = spark.createDataFrame([(0, None, None)], "n long, mean double, variance double")
    assert tuple(merge_moments(zero).first()) == (0, None, None)


def test_running_ranges_agree(spark):
    df = spark.createDataFrame([(i * 3 + 1, float((i * 53) % 97)) for i in range(1000)],
                               "k long, v double")
    one = {r["k"]: r for r in running_moments(df, "k", "v").collect()}
    many = {r["k"]: r for r in running_moments(df, "k", "v", rows_per_range=90).collect()}
    assert one.keys() == many.keys()
    for k, r in one.items():
        assert r["n"] == many[k]["n"]
        assert math.isclose(r["mean"], many[k]["mean"], rel_tol=1e-12)
        assert math.isclose(r["variance"], many[k]["variance"], rel_tol=1e-9, abs_tol=1e-9)


def test_laws(spark, small_dir):
    whole = L.listing_price_moments(spark, small_dir).first()
    groups = L.listing_price_moments_by_group(spark, small_dir)
    merged = merge_moments(groups.where("n > 0")).first()
    assert merged["n"] == whole["n"]
    assert math.isclose(merged["variance"], whole["variance"], rel_tol=1e-9)
    rejects = L.listing_price_rejects(spark, small_dir).count()
    listings = spark.read.parquet(f"{small_dir}/listings.parquet")
    assert rejects + whole["n"] == listings.select("listing_id").distinct().count()
    last = L.listing_price_running_moments(spark, small_dir).orderBy(F.desc("listing_id")).first()
    assert last["n"] == whole["n"]
    assert math.isclose(last["variance"], whole["variance"], rel_tol=1e-9)


def test_preview(spark, tiny_dir):
    rows = L.listings_preview(spark, tiny_dir).collect()
    table = spark.read.parquet(f"{tiny_dir}/listings.parquet")
    assert len(rows) == 10
    assert table.columns == L.listings_preview(spark, tiny_dir).columns
    for r in rows:
        assert table.where(F.col("listing_id") == r["listing_id"]).count() >= 1


def test_merge_property_any_grouping(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    values = st.lists(st.tuples(st.integers(0, 5),
                                st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False)),
                      min_size=1, max_size=60)

    @settings(max_examples=12, deadline=None)
    @given(values)
    def check(rows):
        df = spark.createDataFrame(rows, "g int, v double")
        direct = moments(df, "v").first()
        merged = merge_moments(moments(df, "v", by=["g"])).first()
        assert merged["n"] == direct["n"]
        assert math.isclose(merged["mean"], direct["mean"], rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(merged["variance"], direct["variance"], rel_tol=1e-6, abs_tol=1e-3)

    check()
