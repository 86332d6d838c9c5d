"""Least-squares house-value model fitted on the head of the training file.

    spark-submit --py-files sparkfold.zip sparkfold/apps/housing_holdout.py \\
        --train <parquet> --test <parquet> --output <folder>

Writes ``<output>/metrics`` (split, rows, mse as CSV with a header),
``<output>/predictions`` (one test prediction per line in row_no order) and
``<output>/quarantine`` (rows with a NULL feature or label).
"""

from __future__ import annotations

import argparse

from sparkfold.plans.housing import holdout_evaluation
from sparkfold.session import build_session
from sparkfold.sources.csv import write_single_csv
from sparkfold.sources.tables import HOUSING


def main(argv: list[str] | None = None) -> None:
    """Parse arguments, fit and evaluate, and write metrics, predictions and quarantine."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--train", required=True)
    parser.add_argument("--test", required=True)
    parser.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    spark = build_session("housing-holdout")
    train = spark.read.schema(HOUSING).parquet(args.train)
    test = spark.read.schema(HOUSING).parquet(args.test)
    metrics = holdout_evaluation(train, test, args.output)
    write_single_csv(metrics, f"{args.output}/metrics")


if __name__ == "__main__":
    main()
