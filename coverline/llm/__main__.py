"""Run one corpus job over a data folder and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from coverline.llm import queries
from coverline.session import build_session

JOBS = (
    queries.page_texts,
    queries.document_quality,
    queries.toxicity_scores,
    queries.near_duplicate_classes,
    queries.personal_data,
    queries.source_mix,
    queries.chat_texts,
    queries.nearest_embeddings,
    queries.piece_ids,
    queries.token_file_digests,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="coverline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        command = subparsers.add_parser(job.__name__, help=job.__doc__)
        command.add_argument(
            "--data", required=True, help="folder of <table>.parquet inputs"
        )
        command.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        command.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.job(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
