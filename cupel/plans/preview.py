"""Preview the effect of Silver transformations before deploying them to production."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.changes import diff_snapshots
from cupel.operators.refine import Refinement, refine
from cupel.operators.summaries import union_all


def reconcile_row_counts(bronze_df: DataFrame, steps: Refinement) -> DataFrame:
    """Return a single row reconciling the Bronze and Silver row counts.

    The ``bronze_rows`` yield ``records``, which equals ``filtered_out`` + ``duplicates`` +
    ``silver_rows``. Only keys and counts are shuffled.
    """
    records_df = refine(bronze_df, replace(steps, where=None, dedup=(), drop=()))
    predicate = "true" if steps.where is None else steps.where
    matched_count = F.count_if(
        F.expr(predicate) if isinstance(predicate, str) else predicate
    )
    silver_count = F.least(matched_count, F.lit(1)) if steps.dedup else matched_count
    key_counts_df = records_df.groupBy(*steps.dedup).agg(
        F.count("*").alias("records"),
        (F.count("*") - matched_count).alias("filtered_out"),
        (matched_count - silver_count).alias("duplicates"),
        silver_count.alias("silver_rows"),
    )
    counts_df = union_all(
        [
            bronze_df.agg(F.count("*").alias("bronze_rows")),
            key_counts_df.drop(*steps.dedup),
        ]
    )
    return counts_df.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts_df.columns)
    )


def preview_refresh(
    bronze_df: DataFrame, silver_df: DataFrame, steps: Refinement
) -> DataFrame:
    """Diff a Silver table against a rebuild with the given steps, without writing anything.

    Returns the deduplication key, which must be non-null, the ``change_type`` and, for updates,
    the comma-separated ``changed_columns``.
    """
    if not steps.dedup:
        raise ValueError("rows can be compared only by a deduplication key")
    rebuilt_df = refine(bronze_df, steps)
    non_key_cols = set(rebuilt_df.columns) - set(steps.dedup)
    compare_cols = [column for column in silver_df.columns if column in non_key_cols]
    old, new = F.col("old"), F.col("new")
    changed_cols = F.concat_ws(
        ",", *(F.when(~old[c].eqNullSafe(new[c]), c) for c in compare_cols)
    )
    return diff_snapshots(silver_df, rebuilt_df, steps.dedup, compare_cols).select(
        *steps.dedup,
        "change_type",
        F.when(F.col("change_type") == "update", changed_cols).alias("changed_columns"),
    )
