"""Entry points for running the title job on a directory of source files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.summaries import union_tagged
from cupel.plans.declaration import Job
from cupel.plans.run import GateFailure, check_results, load_log
from cupel.plans.runner import run_job
from cupel.sources.extract import lineage_columns
from cupel.sources.lake import Lake
from cupel.sources.literals import literal_rows


def summarise_series(job: Job, lake: Lake, source_base: str) -> DataFrame:
    """Run a single-series title job and return its season summary.

    Returns an empty DataFrame if a quality gate stops the run.
    """
    try:
        run_job(job, lake, source_base=source_base)
    except GateFailure:
        stats_ddl = "episodes bigint, avg_rating double, median_rating double, total_votes bigint"
        return literal_rows(lake.spark, [], f"season int, {stats_ddl}")
    return lake.read("gold", job.name, "season_summary").drop("series_id")


def run_quality_summary(job: Job, lake: Lake, source_base: str) -> DataFrame:
    """Run a job and return each written table's row count and whether all its checks passed."""
    run = run_job(job, lake, source_base=source_base)
    join_keys = ["layer", "table_name"]
    gate_results = (
        check_results(run).groupBy(*join_keys).agg(F.bool_and("passed").alias("passed"))
    )
    return (
        load_log(lake, job.name)
        .filter(F.col("run_id") == run.run_id)
        .join(gate_results, join_keys, "left")
        .select(
            *join_keys,
            "row_count",
            F.coalesce("passed", F.lit(True)).alias("gate_passed"),
        )
    )


def ingest_dumps(job: Job, lake: Lake, source_base: str) -> DataFrame:
    """Load only Bronze and union its tables into one schema: title id, other values and lineage."""
    run_job(job, lake, layers=["bronze"], source_base=source_base)
    tables = {}
    for source in job.sources:
        df = lake.read("bronze", job.name, source.name)
        value_cols = [
            name for name in df.columns if name != "tconst" and not name.startswith("_")
        ]
        tables[source.name] = df.select(
            "tconst", F.array(*value_cols).alias("other_values"), *lineage_columns()
        )
    return union_tagged(tables, "table_name")
