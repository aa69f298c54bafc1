"""Command-line entry point: `python -m tickerstar.llm PLAN --data FOLDER --output FOLDER`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickerstar.llm import plans
from tickerstar.session import build_session

PLANS = (
    plans.deduplicated_lines,
    plans.exact_duplicates,
    plans.near_duplicates,
    plans.repeated_passages,
    plans.benchmark_overlap,
    plans.document_languages,
    plans.quality_scores,
    plans.url_verdicts,
    plans.packed_sequences,
    plans.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickerstar.llm")
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for plan in PLANS:
        summary = plan.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            plan.__name__, help=summary, description=plan.__doc__
        )
        subparser.set_defaults(plan=plan)
        subparser.add_argument(
            "--data", required=True, help="a folder of NAME.parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.plan(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
