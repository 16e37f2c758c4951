"""CLI entry point: run ``python -m cupel {list,run,report,compact}`` or use ``spark-submit``."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from cupel.bundled import JOBS, REPORTS
from cupel.plans.declaration import LAYERS
from cupel.plans.job_files import load_job
from cupel.plans.run import GateFailure, describe
from cupel.plans.runner import run_job
from cupel.session import create_session
from cupel.sources.compaction import TARGET_BYTES, compact
from cupel.sources.lake import STORAGE_FORMATS, Lake
from cupel.streaming.extraction import run_job_incrementally


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command, creating a Spark session if needed. Return 1 if a quality gate fails."""
    args = _build_parser().parse_args(argv)
    return args.command(args, spark)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cupel", description="Gated lake jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    list_parser = subparsers.add_parser(
        "list", help="name the bundled jobs and reports"
    )
    list_parser.set_defaults(command=_list_command)

    run_parser = subparsers.add_parser(
        "run", help="take a job from its source files to its marts"
    )
    run_parser.set_defaults(command=_run_command)
    run_parser.add_argument(
        "job", help=f"a TOML, YAML or JSON job file, or one of {', '.join(JOBS)}"
    )
    run_parser.add_argument("--lake", required=True, help="root folder of the lake")
    run_parser.add_argument(
        "--format", choices=STORAGE_FORMATS, default="parquet", help="of the tables"
    )
    mode_group = run_parser.add_mutually_exclusive_group()
    mode_group.add_argument("--layers", nargs="+", choices=LAYERS, default=LAYERS)
    mode_group.add_argument(
        "--backfill", action="store_true", help="replace only the delivered slices"
    )
    mode_group.add_argument(
        "--follow", nargs="+", metavar="SOURCE", help="add only their new files"
    )
    run_parser.add_argument(
        "--source-base", help="read the sources from this folder instead"
    )
    run_parser.add_argument("--run-id", help="name of the run in the audit tables")
    run_parser.add_argument(
        "--lenient", action="store_true", help="only record failed checks"
    )

    report_parser = subparsers.add_parser(
        "report", help="store a bundled report as gold/reports/NAME"
    )
    report_parser.set_defaults(command=_report_command)
    report_parser.add_argument("name", choices=REPORTS, metavar="NAME")
    report_parser.add_argument(
        "--data", required=True, help="folder of the raw Parquet tables"
    )
    report_parser.add_argument("--lake", required=True, help="root folder of the lake")

    compact_parser = subparsers.add_parser(
        "compact", help="rewrite a table's small files into few"
    )
    compact_parser.set_defaults(command=_compact_command)
    compact_parser.add_argument(
        "table", nargs=3, metavar="NAME", help="layer, job and table"
    )
    compact_parser.add_argument("--lake", required=True, help="root folder of the lake")
    compact_parser.add_argument(
        "--format", choices=STORAGE_FORMATS, default="parquet", help="of the table"
    )
    compact_parser.add_argument("--target-bytes", type=int, default=TARGET_BYTES)
    return parser


def _list_command(*_) -> int:
    for name, job_factory in JOBS.items():
        print(f"run {name}: {job_factory().description}")
    for name, report in REPORTS.items():
        print(f"report {name}: {report.__doc__.splitlines()[0]}")
    return 0


def _run_command(chosen: argparse.Namespace, spark: SparkSession | None) -> int:
    job = JOBS[chosen.job]() if chosen.job in JOBS else load_job(chosen.job)
    job = replace(job, strict=job.strict and not chosen.lenient)
    lake = Lake(
        spark or create_session(f"cupel {job.name}", job.spark),
        chosen.lake,
        chosen.format,
    )
    exit_code = 0
    run_kwargs = {"source_base": chosen.source_base, "run_id": chosen.run_id}
    try:
        if chosen.follow:
            run = run_job_incrementally(job, chosen.follow, lake, **run_kwargs)
        else:
            run = run_job(
                job, lake, layers=chosen.layers, backfill=chosen.backfill, **run_kwargs
            )
    except GateFailure as failure:
        run, exit_code = failure.run, 1
    print(f"run {run.run_id} of {run.job_name}")
    for load in run.loads:
        print(
            "{layer}.{table_name}: {status}, {row_count} rows in {seconds} s".format(
                **load
            )
        )
    for result in run.failed_checks:
        print(f"failed: {describe(result)}")
    return exit_code


def _report_command(chosen: argparse.Namespace, spark: SparkSession | None) -> int:
    report = REPORTS[chosen.name]
    lake = Lake(spark or create_session(f"cupel {chosen.name}"), chosen.lake)
    report_kwargs = (
        {"lake": lake} if "lake" in inspect.signature(report).parameters else {}
    )
    table = lake.table("gold", "reports", chosen.name)
    row_count = table.overwrite(report(lake.spark, chosen.data, **report_kwargs))
    print(f"{row_count} rows in {table.location.uri}")
    return 0


def _compact_command(chosen: argparse.Namespace, spark: SparkSession | None) -> int:
    lake = Lake(spark or create_session("cupel compact"), chosen.lake, chosen.format)
    print(
        f"{len(compact(lake.table(*chosen.table), chosen.target_bytes))} folders rewritten"
    )
    return 0


if __name__ == "__main__":
    sys.exit(main())
