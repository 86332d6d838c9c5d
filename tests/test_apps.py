"""The batch applications run end to end on the smallest tables."""

from __future__ import annotations

import glob
import os

from sparkfold.apps import housing_holdout, price_summary, tfidf_matrix
from sparkfold.plans import listings as L


def _lines(folder):
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as fh:
            out.extend(line.rstrip("\n") for line in fh if line.strip())
    return out


def test_price_summary(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "summary")
    price_summary.main(["--listings", f"{tiny_dir}/listings.parquet", "--output", out,
                        "--quarantine", str(tmp_path / "rejects")])
    line, = _lines(out)
    n, mean, variance = line.split(" ")
    want = L.listing_price_moments(spark, tiny_dir).first()
    assert int(n) == want["n"] and float(mean) == want["mean"]
    assert float(variance) == want["variance"]
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == \
        L.listing_price_rejects(spark, tiny_dir).count()


def test_housing_holdout(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "housing")
    housing_holdout.main(["--train", f"{tiny_dir}/housing_train.parquet",
                          "--test", f"{tiny_dir}/housing_test.parquet", "--output", out])
    metrics = spark.read.option("header", "true").csv(f"{out}/metrics").collect()
    assert sorted(r["split"] for r in metrics) == ["test", "validation"]
    test_rows = int([r for r in metrics if r["split"] == "test"][0]["rows"])
    assert len(_lines(f"{out}/predictions")) == test_rows


def test_tfidf_matrix(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "matrix")
    tfidf_matrix.main(["--reviews", f"{tiny_dir}/hotel_reviews.parquet", "--output", out])
    files = glob.glob(os.path.join(out, "part-*.csv"))
    assert len(files) == 1
    header = open(files[0], encoding="utf-8").readline().strip().split(",")
    assert header[0] == "review_id" and len(header) == 100
    assert all(h.startswith("t_") for h in header[1:])
