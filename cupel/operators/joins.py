"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.text import column_named

MAX_BROADCAST_KEYS = 500_000
"""Maximum number of filter keys to broadcast. A hash table of this many IDs is under 100 MB."""

_NO_LIMIT = 2**31 - 1


def skew_join(
    left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join two DataFrames so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a hot key only if both sides come directly from the join's own shuffles and no
    downstream operator relies on the join's partitioning. An input that was just aggregated by the
    join key, as most lookup tables are, silently disables this. A ``coalesce`` that does not reduce
    the partition count moves no data but hides the partitioning from the planner, which restores
    both conditions. Spark's size estimate still decides whether to broadcast either side.
    """
    return (
        left.coalesce(_NO_LIMIT)
        .join(right.coalesce(_NO_LIMIT), on, how)
        .coalesce(_NO_LIMIT)
    )


def rebalance_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Shuffle rows by key into partitions of Spark's advisory size.

    An aggregation directly over a scan holds every key in an input split, which can exceed ten
    million for a compressed split. After rebalancing, it holds only one shuffle partition's keys.
    As in :func:`skew_join`, the partitioning is hidden so that a hot key can be split; the
    aggregation's own shuffle merges the partial results.
    """
    return df.hint("rebalance", *map(column_named, keys)).coalesce(_NO_LIMIT)


def hint_merge_join_if_large(keys: DataFrame) -> DataFrame:
    """Eagerly count ``keys`` and add a sort-merge join hint if there are too many to broadcast.

    Spark estimates size from compressed files, so millions of IDs can look like a few megabytes
    when their hash table needs hundreds. Small key sets get no hint, so a selective filter can
    still be broadcast and avoid shuffling the table it filters.
    """
    return keys.hint("merge") if keys.count() > MAX_BROADCAST_KEYS else keys


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` with a semi join on all columns of ``keys``. Null keys never match."""
    distinct_keys = hint_merge_join_if_large(keys).distinct()
    return skew_join(df, distinct_keys, keys.columns, "left_semi").select(df["*"])


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe key equality."""
    right_aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
