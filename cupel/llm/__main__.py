"""Apply one training-data operator to a folder of raw tables and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from cupel.llm import queries
from cupel.session import create_session

JOBS = (
    queries.page_texts,
    queries.predicted_languages,
    queries.exact_duplicate_groups,
    queries.near_duplicate_groups,
    queries.texts_without_repeats,
    queries.pseudonymised_texts,
    queries.source_mix,
    queries.token_digests,
    queries.nearest_neighbours,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected job, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    secrets = {"key": args.key_file.read_text().strip()} if "key_file" in args else {}
    spark = spark or create_session(f"cupel {args.job.__name__}")
    args.job(spark, args.data, **secrets).write.parquet(args.out)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("python -m cupel.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--data", required=True, help="the folder of the raw Parquet tables"
        )
        command.add_argument(
            "--out", required=True, help="a folder that does not exist yet"
        )
        if job is queries.pseudonymised_texts:
            command.add_argument(
                "--key-file", required=True, type=Path, help="holds a secret key"
            )
    return parser


if __name__ == "__main__":
    main()
