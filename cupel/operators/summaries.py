"""Union and aggregation helpers for building summary tables."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000
"""Quantiles have a rank error of at most n / 10,000 and are exact for fewer than 5,000 values."""


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding each row's source name as the first column, ``label_col``."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def mean(column: str | Column, scale: int) -> Column:
    """Return the mean of the non-null values, rounded half up to ``scale`` decimal places."""
    return F.round(F.avg(column), scale)


def median(column: str | Column, accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Return the approximate median, without interpolation, using a bounded-size mergeable sketch."""
    return F.percentile_approx(column, 0.5, accuracy)


def count_and_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the row ``count`` and exact lower ``median`` of a low-cardinality column per key.

    Rows are counted by value first, which runs as a plain hash aggregate, unlike a per-key sketch.
    """
    non_null_count = F.when(F.isnotnull(value_col), F.col("count"))
    window = Window.partitionBy(*keys)
    reaches_median = 2 * F.sum(non_null_count).over(window.orderBy(value_col)) >= F.sum(
        non_null_count
    ).over(window)
    return (
        df.groupBy(*keys, value_col)
        .count()
        .withColumn(value_col, F.when(reaches_median, F.col(value_col)))
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), F.min(value_col).alias("median"))
    )


def nan_safe_median(column: str | Column) -> Column:
    """Return the approximate median of floating-point values, treating NaN as the largest value.

    The quantile sketch cannot order NaN, so NaN is replaced with infinity in its input.
    """
    mostly_nan = 2 * F.count_if(F.isnan(column)) > F.count(column)
    return F.when(mostly_nan, math.nan).otherwise(
        median(F.nanvl(column, F.lit(math.inf)))
    )
