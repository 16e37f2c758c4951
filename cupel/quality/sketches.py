"""Approximate profiling for very large sources: one scan each, and only sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.summaries import QUANTILE_ACCURACY

_REGISTER_BITS = 14


def estimate_distinct_keys(df: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Estimate the distinct count of each key with HyperLogLog.

    Returns the exact ``row_count`` and the estimate ``approx_keys``, accurate to about 1%. Null
    counts as a distinct value.
    """
    estimates = []
    for columns in keys:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        key_hash = F.xxhash64(*columns, *(F.isnull(column) for column in columns))
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(key_hash, _REGISTER_BITS))
        estimates.append(
            F.struct(
                F.lit(",".join(columns)).alias("key_columns"),
                F.count("*").alias("row_count"),
                F.least(estimate, F.count("*")).alias("approx_keys"),
            )
        )
    return df.agg(F.array(*estimates).alias("estimates")).select(F.inline("estimates"))


def frequent_values(df: DataFrame, column: str, support: float = 0.01) -> DataFrame:
    """Find all values that occur in at least a ``support`` fraction of a column's non-null rows.

    Less frequent values may be included, but none below half of ``support``. Returns
    ``key_value``, ``approx_rows`` and the exact ``total_rows``. The error in ``approx_rows`` is
    less than ``support * total_rows / 10``.
    """
    k = math.ceil(2 / support)
    max_items_tracked = math.ceil(40 / support)
    top_k = F.call_function(
        "approx_top_k", F.col(column), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        df.filter(F.col(column).isNotNull())
        .agg(top_k.alias("top"), F.count("*").alias("total_rows"))
        .select(F.inline("top").alias("key_value", "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") >= 0.75 * support * F.col("total_rows"))
    )


def quantile_summary(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute approximate quantiles per group, in columns named like ``p50``.

    Also returns the exact non-null count (``values``), min (``lowest``) and max (``highest``).
    """
    quantiles = F.percentile_approx(
        column, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return df.groupBy(*group_by).agg(
        F.count(column).alias("values"),
        F.min(column).alias("lowest"),
        *(
            quantiles[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
        F.max(column).alias("highest"),
    )
