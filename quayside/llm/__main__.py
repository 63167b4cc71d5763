"""Run one training-data job on a folder of Parquet tables."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quayside.llm import queries
from quayside.session import start_session

JOBS = (
    queries.document_languages,
    queries.deduplicated_lines,
    queries.simhash_groups,
    queries.personal_data,
    queries.token_counts,
    queries.bpe_round_trip,
    queries.packed_sequences,
    queries.document_shards,
    queries.nearest_neighbours,
    queries.top_inner_products,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m quayside.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "--tables", required=True, help="folder of the input tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session()
    args.job(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
