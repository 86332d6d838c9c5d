"""TF-IDF matrix of reviews over the most widespread terms, exported as one CSV file.

    spark-submit --py-files sparkfold.zip sparkfold/apps/tfidf_matrix.py \\
        --reviews <hotel_reviews parquet> --output <folder> [--size 99]

The CSV has a header: review_id, then one column per vocabulary term named
``t_`` plus the term, in rank order; absent terms are 0.0.
"""

from __future__ import annotations

import argparse

from sparkfold.operators.tfidf import VOCABULARY_SIZE
from sparkfold.plans.reviews import tfidf_wide_of
from sparkfold.session import build_session
from sparkfold.sources.csv import write_csv
from sparkfold.sources.tables import HOTEL_REVIEWS


def main(argv: list[str] | None = None) -> None:
    """Parse arguments, build the TF-IDF matrix and write it as one CSV file."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--reviews", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--size", type=int, default=VOCABULARY_SIZE)
    parser.add_argument("--files", type=int, default=1,
                        help="number of CSV part files (one by default)")
    args = parser.parse_args(argv)
    spark = build_session("tfidf-matrix")
    reviews = spark.read.schema(HOTEL_REVIEWS).parquet(args.reviews)
    wide, _ = tfidf_wide_of(reviews, args.size, args.files)
    write_csv(wide, args.output)


if __name__ == "__main__":
    main()
