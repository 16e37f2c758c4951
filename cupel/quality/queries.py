"""Predefined data quality reports over a directory of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.numbers import strict_integer
from cupel.functions.text import MISSING_MARKER
from cupel.operators.joins import skew_join
from cupel.operators.refine import cast_columns
from cupel.operators.summaries import union_all, union_tagged
from cupel.plans.run import Run, check_log
from cupel.quality import discovery, history, profile, run_reports, sketches
from cupel.quality.checks import (
    evaluate_checks,
    in_range,
    max_null_fraction,
    not_empty,
    not_null,
    run_checks,
    unique,
)
from cupel.quality.suggest import suggest_checks
from cupel.sources.datasets import read_dataset
from cupel.sources.lake import Lake

NUMERIC_COLUMNS = {
    "title_episode": {"season_number": "int", "episode_number": "int"},
    "title_ratings": {"average_rating": "double", "num_votes": "int"},
    "title_basics": {"start_year": "int", "end_year": "int", "runtime_minutes": "int"},
    "rating_changes": {"average_rating": "double", "num_votes": "int"},
}
SKEW_PRONE_KEYS = {
    "title_principals": "nconst",
    "title_episode": "parent_tconst",
    "rating_changes": "tconst",
}
_TITLE_DATASETS = ("title_basics", "title_episode", "title_ratings")


def check_null_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each title column's null fraction after casting is within its threshold."""
    thresholds = {
        "start_year": 0.1,
        "end_year": 0.5,
        "runtime_minutes": 0.4,
        "primary_title": 0,
        "genres": 0.01,
    }
    checks = [
        max_null_fraction(column, threshold) for column, threshold in thresholds.items()
    ]
    return run_checks(
        _read_typed_dataset(spark, data_dir, "title_basics"), checks
    ).select("column_name", "max_fraction", "nulls", "null_fraction", "passed")


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exact uniqueness checks on the single and composite keys of the large raw tables."""
    suites = {
        "title_principals": [
            unique("tconst", "ordering"),
            unique("tconst", "nconst", "category"),
        ],
        "title_episode": [unique("parent_tconst", "season_number", "episode_number")],
        "title_ratings": [unique("tconst")],
    }
    results = {
        name: run_checks(read_dataset(spark, data_dir, name), checks)
        for name, checks in suites.items()
    }
    return union_tagged(results, "table_name").selectExpr(
        "table_name",
        "column_name AS key_columns",
        "row_count",
        "distinct_keys",
        "passed",
    )


def check_range_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the change feed's numeric and timestamp columns against one- and two-sided bounds."""
    checks = [
        in_range("average_rating", 0, 10),
        in_range("num_votes", high=100_000_000),
        in_range("changed_at", low="2025-03-01 00:00:00"),
        in_range("published_at", high="2025-05-01 00:00:00"),
    ]
    return run_checks(
        _read_typed_dataset(spark, data_dir, "rating_changes"), checks
    ).select("column_name", "observed_min", "observed_max", "passed")


def check_suite_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a suite with four misconfigured checks, which fail without affecting the others."""
    checks = [
        not_empty(),
        not_null("score"),
        unique("tconst"),
        {"type": "is_sorted", "column": "tconst"},
        in_range("average_rating", 0, 10),
        {"type": "max_null_fraction", "column": "num_votes"},
        not_null("num_votes"),
        {"type": "unique"},
        in_range("num_votes", low=5),
    ]
    return run_checks(
        _read_typed_dataset(spark, data_dir, "title_ratings"), checks
    ).selectExpr("position", "rule", "passed", "error IS NOT NULL AS errored", "error")


def check_runtime_isolation(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Run and record checks on strictly cast titles, isolating runtime errors per check."""
    integer_columns = ("is_adult", "start_year", "end_year", "runtime_minutes")
    titles = read_dataset(spark, data_dir, "title_basics").withColumns(
        {
            name: strict_integer(F.nullif(name, F.lit(MISSING_MARKER)))
            for name in integer_columns
        }
    )
    checks = [
        not_empty(),
        in_range("start_year", 1900, 2030),
        not_null("tconst"),
        in_range("is_adult", 0, 1),
        max_null_fraction("runtime_minutes", 0.4),
        unique("tconst", "start_year"),
        unique("tconst"),
        in_range("end_year", 1900, 2030),
    ]
    with Run(lake or Lake.temporary(spark), "strict_titles") as run:
        run.record_checks("silver", "basics", evaluate_checks(titles, checks))
    metric_expr = """CASE rule
        WHEN 'not_empty' THEN row_count WHEN 'not_null' THEN nulls WHEN 'unique' THEN distinct_keys
        WHEN 'range' THEN observed_max ELSE coalesce(try_divide(nulls, row_count), null_fraction)
        END AS measured"""
    results = check_log(run.lake, run.job_name).filter(F.col("run_id") == run.run_id)
    return results.selectExpr(
        "position",
        "rule",
        "passed",
        "error IS NOT NULL AS errored",
        metric_expr,
        "error",
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of ``title_basics`` as a basis for defining casts and checks."""
    return profile.profile_columns(_tables(spark, data_dir, "title_basics")).drop(
        "table_name"
    )


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values silently nulled or truncated by casting the title datasets' numeric columns."""
    casts = {name: NUMERIC_COLUMNS[name] for name in _TITLE_DATASETS}
    return profile.cast_losses(_tables(spark, data_dir, *_TITLE_DATASETS), casts)


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows an inner join would drop because their title or person has no parent row."""

    def read_columns(table: str, *names: str) -> DataFrame:
        return read_dataset(spark, data_dir, table).select(*names)

    title_refs = {
        "title_episode": read_columns("title_episode", "tconst", "parent_tconst"),
        "title_ratings": read_columns("title_ratings", "tconst"),
        "title_crew": read_columns("title_crew", "tconst"),
        "title_principals": read_columns("title_principals", "tconst"),
    }
    person_refs = {"title_principals": read_columns("title_principals", "nconst")}
    return profile.orphan_keys(
        title_refs, read_columns("title_basics", "tconst")
    ).unionByName(
        profile.orphan_keys(person_refs, read_columns("name_basics", "nconst"))
    )


def suggest_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest initial casts and checks for the title datasets, with the evidence for each."""
    return suggest_checks(_tables(spark, data_dir, *_TITLE_DATASETS))


def suggest_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer foreign keys between the title datasets from their values alone."""
    tables = _tables(
        spark,
        data_dir,
        *_TITLE_DATASETS,
        "title_crew",
        "title_principals",
        "name_basics",
    )
    return discovery.infer_foreign_keys(tables)


def label_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair variants of title types, credit categories and genres with their canonical spelling."""
    genre = F.explode(F.flatten(F.array_compact("data.genres"))).alias("genre")
    labels = {
        "title_basics": "title_type",
        "title_principals": "category",
        "anime_pages": genre,
        "manga_pages": genre,
    }
    return discovery.find_spelling_variants(
        {
            name: read_dataset(spark, data_dir, name).select(label)
            for name, label in labels.items()
        }
    )


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate key cardinality in the largest sources as a cheap first pass before exact checks."""
    keys = {
        "title_principals": [["tconst"], ["nconst"], ["tconst", "nconst"]],
        "title_episode": [["tconst"], ["parent_tconst"]],
        "title_basics": [["primary_title"]],
    }
    tables = _tables(spark, data_dir, *keys)
    return union_tagged(
        {
            name: sketches.estimate_distinct_keys(df, keys[name])
            for name, df in tables.items()
        },
        "table_name",
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for 1% or more of a source's rows and will skew its joins."""
    return union_all(
        sketches.frequent_values(read_dataset(spark, data_dir, table), column).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"
        )
        for table, column in SKEW_PRONE_KEYS.items()
    )


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the long-tailed vote counts per title type, for setting bounds and thresholds."""
    votes = _read_typed_dataset(spark, data_dir, "title_ratings").filter(
        F.col("num_votes").isNotNull()
    )
    basics = read_dataset(spark, data_dir, "title_basics")
    title_types = basics.groupBy("tconst").agg(F.min("title_type").alias("title_type"))
    summary = sketches.quantile_summary(
        skew_join(votes, title_types, "tconst", "left"), ["title_type"], "num_votes"
    )
    return summary.withColumnsRenamed(
        {"values": "titles", "lowest": "min_votes", "highest": "max_votes"}
    )


def run_report_import(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Import nested run reports into audit tables and return the writes and checks.

    Write rows have a ``check_no`` of 0.
    """
    reports = read_dataset(spark, data_dir, "run_reports")
    writes, checks = run_reports.import_reports(reports, lake or Lake.temporary(spark))
    return union_all(
        [writes.read().withColumn("check_no", F.lit(0)), checks.read()]
    ).select(
        *(
            "file_path",
            "event_no",
            "check_no",
            "job_name",
            "run_id",
            "layer",
            "table_name",
        ),
        *("row_count", "seconds", "status", "rule", "passed", "column_name", "error"),
    )


def load_volume_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reported load with the previous one, flagging row count drops and spikes."""
    writes = run_reports.report_writes(read_dataset(spark, data_dir, "run_reports"))
    writes = writes.select(
        "file_path", "event_no", *history.TABLE_KEYS, "run_id", "row_count"
    )
    return history.volume_drift(writes, run_reports.EVENT_ORDER)


def check_failure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quality gate failure counts and streaks for each table in the run reports."""
    gate_results = run_reports.extract_gate_results(
        read_dataset(spark, data_dir, "run_reports")
    )
    return history.failure_streaks(gate_results, run_reports.EVENT_ORDER)


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freshness of each table in the run reports, flagging overdue loads."""
    reports = read_dataset(spark, data_dir, "run_reports")
    return history.freshness(run_reports.report_writes(reports))


def _tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_dataset(spark, data_dir, name) for name in names}


def _read_typed_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return cast_columns(read_dataset(spark, data_dir, name), NUMERIC_COLUMNS[name])
