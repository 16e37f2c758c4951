"""Run history reports: volume drift, quality gate failures and table freshness.

The reports take flattened rows from imported run reports or from a lake's own audit tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.sequences import add_running_totals_and_lags
from cupel.sources.scratch import materialize

TABLE_KEYS = ["job_name", "layer", "table_name"]


def volume_drift(
    writes: DataFrame,
    order: Sequence[str] = ("run_id",),
    min_ratio: float = 0.5,
    max_ratio: float = 1.5,
) -> DataFrame:
    """Compare each write's ``row_count`` with the previous write to the same table.

    Adds ``previous_rows``, the row count ``ratio`` and a ``verdict``: first, drop, jump or steady.
    """
    with_counts = writes.filter(F.col("row_count").isNotNull())
    with_lag = add_running_totals_and_lags(
        with_counts, TABLE_KEYS, order, previous={"_earlier": ("row_count", 1)}
    )
    row_count = F.col("row_count")
    prev_count = F.get("_earlier", 0)
    drift_status = (
        F.when(prev_count.isNull(), "first")
        .when(row_count < min_ratio * prev_count, "drop")
        .when(row_count > max_ratio * prev_count, "jump")
        .otherwise("steady")
    )
    return with_lag.withColumns(
        {
            "previous_rows": prev_count,
            "ratio": F.try_divide(row_count, prev_count),
            "verdict": drift_status,
        }
    ).drop("_earlier")


def failure_streaks(
    gate_results: DataFrame, order: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Summarize quality gate failures and consecutive failure streaks per table.

    ``gate_results`` must have one row per gate evaluation, with a boolean ``failed`` column.
    """
    failed = F.col("failed")
    # Gaps and islands: consecutive failures share the same running count of passes.
    with_pass_count = add_running_totals_and_lags(
        gate_results, TABLE_KEYS, order, totals={"passes": (~failed).cast("long")}
    )
    streaks = with_pass_count.groupBy(*TABLE_KEYS, "passes").agg(
        F.count("*").alias("gates"),
        F.count_if(failed).alias("streak"),
        F.max(F.when(failed, F.col("run_id"))).alias("last_failed_run"),
    )
    return streaks.groupBy(*TABLE_KEYS).agg(
        F.sum("gates").alias("gates"),
        F.sum("streak").alias("failed_gates"),
        F.max("streak").alias("longest_streak"),
        F.max_by("streak", "passes").alias("current_streak"),
        F.max("last_failed_run").alias("last_failed_run"),
    )


def freshness(writes: DataFrame, overdue_factor: float = 3.0) -> DataFrame:
    """Report each table's successful load count, and its mean load interval and age in hours.

    Age runs from the table's last load to the latest load of any table. A table is ``overdue``
    when its age exceeds ``overdue_factor`` times its mean interval. The flag is null for a table
    loaded only once.
    """
    timestamp_str = F.concat(F.regexp_extract("run_id", r"^\d{8}T\d{6}", 0), F.lit("Z"))
    started_at = F.try_to_timestamp(timestamp_str, F.lit("yyyyMMdd'T'HHmmssX")).cast(
        "long"
    )
    load_stats = materialize(
        writes.withColumn("started", started_at)
        .filter("status = 'ok' AND started IS NOT NULL")
        .groupBy(*TABLE_KEYS)
        .agg(
            F.count("*").alias("loads"),
            F.max("run_id").alias("last_run"),
            F.min("started").alias("first"),
            F.max("started").alias("last"),
        )
    )
    mean_interval = F.try_divide(F.col("last") - F.col("first"), F.col("loads") - 1)
    age = load_stats.agg(F.max("last")).scalar() - F.col("last")
    return load_stats.withColumn("age", age).select(
        *TABLE_KEYS,
        "loads",
        "last_run",
        (mean_interval / 3600).alias("interval_hours"),
        (F.col("age") / 3600).alias("age_hours"),
        (F.col("age") > overdue_factor * mean_interval).alias("overdue"),
    )
