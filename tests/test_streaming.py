"""Streaming jobs resume from their checkpoint without losing or double-counting rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sparkfold.functions.numeric import parse_plain_decimal
from sparkfold.plans import artists as A
from sparkfold.plans import listings as L
from sparkfold.plans import reviews as R
from sparkfold.streaming import jobs
from sparkfold.streaming.incremental import run_until_caught_up


def _split(df, parts):
    """Deterministic slices of a table, by a hash of all columns."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    return [df.where(bucket == i) for i in range(parts)]



def _resume(spark, tmp_path, table, start, data_dir, dup_in_later_batch=False):
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    slices = _split(df, 4)
    if dup_in_later_batch:
        slices.append(df.limit(25))        # repeats that arrive after their originals
    source, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, piece in enumerate(slices[:2]):
        piece.write.parquet(f"{source}/part{i}")
    run_until_caught_up(start(spark, f"{source}/*", out, ckpt, files_per_batch=1))
    for i, piece in enumerate(slices[2:], start=2):
        piece.write.parquet(f"{source}/part{i}")
    run_until_caught_up(start(spark, f"{source}/*", out, ckpt, files_per_batch=1))
    return out


def test_tag_counts_resume(spark, tmp_path, tiny_dir):
    out = _resume(spark, tmp_path, "artists", jobs.start_tag_counts, tiny_dir)
    got = {r["tag"]: r["occurrences"] for r in jobs.tag_counts_result(spark, out).collect()}
    want = {r["tag"]: r["occurrences"] for r in A.tag_counts(spark, tiny_dir).collect()}
    assert got == want


def test_price_moments_resume_with_late_repeats(spark, tmp_path, tiny_dir):
    out = _resume(spark, tmp_path, "listings", jobs.start_price_moments, tiny_dir,
                  dup_in_later_batch=True)
    got = jobs.price_moments_result(spark, out).first()
    want = L.listing_price_moments(spark, tiny_dir).first()
    assert got["n"] == want["n"]
    assert math.isclose(got["mean"], want["mean"], rel_tol=1e-12)
    assert math.isclose(got["variance"], want["variance"], rel_tol=1e-9)


def test_document_frequency_resume_with_late_repeats(spark, tmp_path, tiny_dir):
    out = _resume(spark, tmp_path, "hotel_reviews", jobs.start_document_frequency, tiny_dir,
                  dup_in_later_batch=True)
    got = {r["term"]: r["df"] for r in jobs.document_frequency_result(spark, out).collect()}
    want = {r["term"]: r["df"] for r in R.review_document_frequency(spark, tiny_dir).collect()}
    assert got == want


def test_empty_stream_result(spark, tmp_path):
    assert tuple(jobs.price_moments_result(spark, str(tmp_path / "none")).first()) == (0, None, None)
    assert jobs.tag_counts_result(spark, str(tmp_path / "none")).count() == 0


def test_repeats_count_once_and_settings_stay(spark, tmp_path, tiny_dir):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    listings = spark.read.parquet(f"{tiny_dir}/listings.parquet")
    for part in ("a", "b"):
        listings.write.parquet(str(tmp_path / "in" / part))
    run_until_caught_up(jobs.start_price_moments(spark, f"{tmp_path}/in/*", str(tmp_path / "out"), str(tmp_path / "ckpt"),
                                                 files_per_batch=1, state_partitions=2))
    assert spark.conf.get(provider, None) == before
    usable = listings.dropDuplicates(["listing_id"]).where(parse_plain_decimal("price").isNotNull()).count()
    assert jobs.price_moments_result(spark, str(tmp_path / "out")).first()["n"] == usable


def test_state_partitions_do_not_leak_into_the_session(spark, tmp_path, tiny_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    df = spark.read.parquet(f"{tiny_dir}/artists.parquet")
    df.write.parquet(str(tmp_path / "in" / "part0"))
    query = jobs.start_tag_counts(spark, f"{tmp_path}/in/*", str(tmp_path / "out"),
                                  str(tmp_path / "ckpt"), state_partitions=3)
    run_until_caught_up(query)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    got = {r["tag"]: r["occurrences"] for r in jobs.tag_counts_result(spark, str(tmp_path / "out")).collect()}
    want = {r["tag"]: r["occurrences"] for r in A.tag_counts(spark, tiny_dir).collect()}
    assert got == want


def test_compaction_keeps_results(spark, tmp_path, tiny_dir):
    from sparkfold.streaming.incremental import compact_updates
    df = spark.read.parquet(f"{tiny_dir}/artists.parquet")
    slices = _split(df, 4)
    source, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, piece in enumerate(slices[:2]):
        piece.write.parquet(f"{source}/part{i}")
    run_until_caught_up(jobs.start_tag_counts(spark, f"{source}/*", out, ckpt, files_per_batch=1))
    before = {r["tag"]: r["occurrences"] for r in jobs.tag_counts_result(spark, out).collect()}
    upto = compact_updates(spark, out, ["tag"], ["occurrences"], jobs.TAG_COUNTS)
    assert upto is not None
    after = {r["tag"]: r["occurrences"] for r in jobs.tag_counts_result(spark, out).collect()}
    assert after == before
    for i, piece in enumerate(slices[2:], start=2):
        piece.write.parquet(f"{source}/part{i}")
    run_until_caught_up(jobs.start_tag_counts(spark, f"{source}/*", out, ckpt, files_per_batch=1))
    got = {r["tag"]: r["occurrences"] for r in jobs.tag_counts_result(spark, out).collect()}
    want = {r["tag"]: r["occurrences"] for r in A.tag_counts(spark, tiny_dir).collect()}
    assert got == want
    moments_out = str(tmp_path / "none")
    assert compact_updates(spark, moments_out, [], ["n", "mean", "variance"], jobs.MOMENTS) is None
