"""Running totals, lags and gap detection that scale to any number of rows per key.

A window partitioned by a key sorts all of that key's rows in one task. These operators split the
ordered rows into blocks, process each block independently, and pass only summaries between blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.operators.joins import join_null_safe
from cupel.operators.ranking import sort_order
from cupel.sources.scratch import materialize

_NUMBERS_PER_BLOCK = 4096


def add_running_totals_and_lags(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, tuple[str, int]] | None = None,
    blocks: int | None = None,
) -> DataFrame:
    """Add running totals and lagged values per key. Key values may be null and ``keys`` empty.

    ``order`` must be unique within a key. ``totals`` maps output columns to non-null values that
    are summed up to and including the current row; summing 1 gives row numbers. ``previous`` maps
    output columns to ``(column, n)`` and produces an array of up to ``n`` preceding values of that
    column, nearest first. ``blocks`` is the number of equal-sized range partitions and defaults to
    the session's shuffle partition count.
    """
    totals, previous = totals or {}, previous or {}
    sort_cols = [sort_order(term) for term in order]
    partition_args = (
        [*keys, *sort_cols] if blocks is None else [blocks, *keys, *sort_cols]
    )
    partitioned_df = df.repartitionByRange(*partition_args).withColumn(
        "_block", F.spark_partition_id()
    )

    block_window = Window.partitionBy(*keys, "_block").orderBy(*sort_cols)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    block_exprs = {
        name: F.sum(value).over(running_window) for name, value in totals.items()
    }
    for name, (column, max_lag) in previous.items():
        lags = F.array(
            *(
                F.lag(column, offset).over(block_window)
                for offset in range(1, max_lag + 1)
            )
        )
        block_exprs[name] = F.slice(lags, 1, F.row_number().over(block_window) - 1)
    block_exprs["_ends_block"] = F.lead(F.lit(True), 1, False).over(
        block_window
    ) == F.lit(False)
    # Range boundaries are sampled, so materialize to give both consumers below the same blocks.
    partial_df = materialize(partitioned_df.withColumns(block_exprs))

    key_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_exprs = {name: F.sum(name).over(preceding_window) for name in totals}
    for name, (column, max_lag) in previous.items():
        tails = F.collect_list(F.concat(F.array(column), name)).over(
            key_window.rowsBetween(-max_lag, -1)
        )
        carry_exprs[name] = F.flatten(F.reverse(tails))
    carry_df = (
        partial_df.filter("_ends_block")
        .select(
            *keys,
            "_block",
            F.struct(*(value.alias(name) for name, value in carry_exprs.items())).alias(
                "_carry"
            ),
            (F.row_number().over(key_window) > 1).alias("_continues"),
        )
        .filter("_continues")
    )

    # Only a block's first key can continue from an earlier block, so the broadcast has at most one
    # row per block.
    joined_df = join_null_safe(
        partial_df, F.broadcast(carry_df), [*keys, "_block"], "left"
    )
    final_exprs = {
        name: F.coalesce(F.col(name) + F.col(f"_carry.{name}"), name) for name in totals
    }
    for name, (_, max_lag) in previous.items():
        final_exprs[name] = F.coalesce(
            F.slice(F.concat(name, f"_carry.{name}"), 1, max_lag), name
        )
    return joined_df.withColumns(final_exprs).drop(
        "_block", "_ends_block", "_carry", "_continues"
    )


def find_sequence_gaps(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Find gaps in each key's 1-based sequence. Values in ``sequence_col`` must be at least 1.

    Output columns are the keys, ``gap_from`` and ``gap_to``. Cost does not depend on gap length.
    Values are grouped into blocks of 4,096 consecutive numbers, and only each block's minimum and
    maximum are compared across blocks.
    """
    block_id = F.floor(F.col(sequence_col) / _NUMBERS_PER_BLOCK)
    blocks = df.groupBy(*keys, block_id).agg(
        F.sort_array(F.collect_set(sequence_col)).alias("_low")
    )
    next_values = F.slice("_low", 2, _NUMBERS_PER_BLOCK).alias("_high")
    within_block_pairs = blocks.select(
        *keys, F.inline(F.arrays_zip("_low", next_values))
    )

    block_min = F.array_min("_low")
    block_max = F.array_max("_low")
    block_bounds = blocks.select(
        *keys, block_min.alias("_high"), block_max.alias("_end")
    )
    previous_max = F.lag("_end", 1, 0).over(Window.partitionBy(*keys).orderBy("_high"))
    cross_block_pairs = block_bounds.select(*keys, previous_max.alias("_low"), "_high")
    return (
        within_block_pairs.unionByName(cross_block_pairs)
        .filter("_high - _low > 1")
        .select(*keys, F.expr("_low + 1 AS gap_from"), F.expr("_high - 1 AS gap_to"))
    )
