"""Count, mean and population variance of listing prices, written as one text line.

    spark-submit --py-files sparkfold.zip sparkfold/apps/price_summary.py \\
        --listings <listings parquet> --output <folder> [--quarantine <folder>]

Listings are read with their declared schema and de-duplicated by listing_id;
prices that are not plain decimal numbers are skipped (and, with
``--quarantine``, written there).
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from sparkfold.functions.numeric import is_plain_decimal
from sparkfold.operators.moments import moments
from sparkfold.plans.listings import prices_of
from sparkfold.session import build_session
from sparkfold.sources.summaries import write_summary
from sparkfold.sources.tables import LISTINGS


def main(argv: list[str] | None = None) -> None:
    """Parse arguments, summarise prices and write the summary line (and rejects)."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--listings", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--quarantine")
    args = parser.parse_args(argv)
    spark = build_session("price-summary")
    listings = spark.read.schema(LISTINGS).parquet(args.listings)
    prices = prices_of(listings)
    write_summary(moments(prices, "value"), args.output)
    if args.quarantine:
        rejected = prices.where(~is_plain_decimal(F.col("price"))).select("listing_id", "price")
        rejected.write.parquet(args.quarantine)


if __name__ == "__main__":
    main()
