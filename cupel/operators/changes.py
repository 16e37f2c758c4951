"""Snapshot-based change data capture and slowly changing dimension (SCD) Type 2 history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.operators.ranking import sort_order


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the changes between two snapshots with unique, non-null keys.

    Output columns are the keys, ``change_type`` (insert, update or delete) and both rows as ``old``
    and ``new`` structs. Updates are detected by a null-safe comparison of ``compare_cols``.
    """

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        return df.select(*keys, F.struct(*df.drop(*keys).columns).alias(side))

    def get_compared_values(side: str):
        return F.struct(
            *(F.col(side).getField(column).alias(column) for column in compare_cols)
        )

    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .when(
            ~get_compared_values("old").eqNullSafe(get_compared_values("new")), "update"
        )
    )
    joined_df = pack_values(old_df, "old").join(
        pack_values(new_df, "new"), list(keys), "full"
    )
    return joined_df.withColumn("change_type", change_type).filter(
        F.col("change_type").isNotNull()
    )


def build_scd2_history(
    changes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
    deleted_col: str,
    *,
    period: str,
    prefer: Sequence[str] = (),
) -> DataFrame:
    """Build an SCD Type 2 history from a change log.

    If a key has several changes with the same timestamp, the first in ``prefer`` order is kept.
    A version starts when ``tracked_cols`` differ from the current version, and ends at the next
    version or delete. Output columns are the keys, a 1-based ``version_no``, the tracked columns,
    ``valid_from``, ``valid_to`` (exclusive; null for the current version) and ``is_current``.

    ``period`` is a SQL expression that truncates the non-null timestamp, for example to the hour.
    Changes are shuffled once, by key and period, so no task sorts all changes for a hot key. The
    windows that span a whole key process only one summary row per period.
    """
    # Structs are never null, so the join adds no null filter and both sides reuse one shuffle.
    partition_cols = ["_key", "_period"]
    state = F.col("_state")
    change_time = F.col(time_col)
    period_window = Window.partitionBy(*partition_cols).orderBy(
        time_col, *map(sort_order, prefer)
    )
    running_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Keep each period's first change, since only the previous period shows whether it is a no-op.
    transitions = (
        changes.withColumns(
            {
                "_key": F.struct(*keys),
                "_period": F.struct(F.expr(period)),
                "_state": F.when(~F.col(deleted_col), F.struct(*tracked_cols)),
            }
        )
        .withColumn("_before", F.lag(time_col).over(period_window))
        .filter(~change_time.eqNullSafe(F.col("_before")))
        .withColumn("_leads", F.isnull("_before"))
        .withColumn("_turns", ~state.eqNullSafe(F.lag(state).over(period_window)))
        .filter("_leads OR _turns")
        .withColumn(
            "_opened",
            F.count_if(state.isNotNull() & ~F.col("_leads")).over(running_window),
        )
        .withColumn("_next", F.lead(time_col).over(period_window))
    )

    key_window = Window.partitionBy("_key").orderBy("_period")
    key_window_desc = Window.partitionBy("_key").orderBy(F.desc("_period"))
    first_opens_version = (F.col("_first_turns") & F.isnotnull("_first")).cast("long")
    first_transition_time = F.when(F.col("_first_turns"), F.col("_start")).otherwise(
        F.col("_second")
    )
    period_summaries = (
        transitions.groupBy(*partition_cols)
        .agg(
            F.min_by(state, time_col).alias("_first"),
            F.max_by(state, time_col).alias("_last"),
            F.min(time_col).alias("_start"),
            F.min("_next").alias("_second"),
            F.max("_opened").alias("_later"),
        )
        .withColumn(
            "_first_turns", ~F.col("_first").eqNullSafe(F.lag("_last").over(key_window))
        )
        .select(
            *partition_cols,
            "_first_turns",
            (
                F.sum(first_opens_version + F.col("_later")).over(key_window)
                - F.col("_later")
            ).alias("_base"),
            F.min(first_transition_time)
            .over(key_window_desc.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_beyond"),
        )
    )
    valid_to = F.coalesce("_next", "_beyond")
    return (
        transitions.join(period_summaries, partition_cols)
        .filter(state.isNotNull() & (F.col("_first_turns") | ~F.col("_leads")))
        .select(
            "_key.*",
            (F.col("_base") + F.col("_opened")).alias("version_no"),
            "_state.*",
            change_time.alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )
