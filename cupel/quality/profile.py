"""Exact profiling of raw string columns: column statistics, cast failures and orphan keys.

Each report first counts rows per distinct value. Partial aggregation runs before the shuffle, so a
skewed value shuffles only one row per partition, and later steps process each value once.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cupel.functions.labels import map_values
from cupel.functions.numbers import INTEGER_TYPES, has_fraction, lenient_cast
from cupel.functions.text import MISSING_MARKER, column_named, is_known
from cupel.operators.summaries import union_all
from cupel.sources.literals import literal_rows

COLUMN_KEYS = ["table_name", "column_name"]


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count ``n`` per ``table_name``, ``column_name`` and string ``value``.

    Scans each table once. Every column gets a row for the null value, so empty tables still
    appear in reports.
    """
    spark = next(iter(tables.values())).sparkSession
    seed_rows = [
        {"table_name": table, "column_name": column, "n": 0}
        for table, df in tables.items()
        for column in df.columns
    ]
    dfs = [
        literal_rows(
            spark, seed_rows, "table_name string, column_name string, n bigint"
        )
    ]
    for table, df in tables.items():
        string_df = df.select(
            *(column_named(c).cast("string").alias(c) for c in df.columns)
        )
        unpivoted = string_df.unpivot([], None, "column_name", "value")
        dfs.append(unpivoted.withColumns({"table_name": F.lit(table), "n": F.lit(1)}))
    return union_all(dfs).groupBy(*COLUMN_KEYS, "value").agg(F.sum("n").alias("n"))


def count_rows_where(condition: Column) -> Column:
    """Count the source rows matching ``condition`` by summing ``n`` over the value counts."""
    return F.sum(F.when(condition, F.col("n")).otherwise(0))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column: row, null and missing-marker counts, and non-missing value stats."""
    value = F.col("value")
    non_missing = F.when(is_known(value), value)
    mode = _most_frequent(is_known(value))
    return (
        value_counts(tables)
        .groupBy(*COLUMN_KEYS)
        .agg(
            F.sum("n").alias("row_count"),
            count_rows_where(value.isNull()).alias("nulls"),
            count_rows_where(value == MISSING_MARKER).alias("markers"),
            F.count(non_missing).alias("distinct_values"),
            F.min(non_missing).alias("min_value"),
            F.max(non_missing).alias("max_value"),
            F.max(F.length(non_missing)).alias("max_length"),
            mode.value.alias("top_value"),
            (-mode.rarity).alias("top_count"),
        )
    )


def cast_losses(
    tables: Mapping[str, DataFrame], casts: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Count the missing, failed, successful and truncated values for each configured cast.

    ``casts`` maps each table to the target types of its columns.
    """
    target_types = {
        f"{table}.{column}": target
        for table in casts
        for column, target in casts[table].items()
    }
    value = F.col("value")
    target = map_values(F.concat_ws(".", *COLUMN_KEYS), target_types)
    is_castable = F.lit(False)
    for dtype in sorted(set(target_types.values())):
        is_castable |= (F.col("target") == dtype) & lenient_cast(
            value, StringType(), dtype
        ).isNotNull()

    counts = value_counts(
        {table: tables[table].select(*casts[table]) for table in casts}
    )
    cast_succeeded = is_known(value) & F.col("readable")
    cast_failed = is_known(value) & ~F.col("readable")
    is_truncated = F.col("target").isin(*INTEGER_TYPES) & has_fraction(value)
    return (
        counts.withColumn("target", target)
        .withColumn("readable", is_castable)
        .groupBy(*COLUMN_KEYS)
        .agg(
            count_rows_where(~is_known(value)).alias("missing"),
            count_rows_where(cast_failed).alias("lost"),
            count_rows_where(cast_succeeded).alias("typed"),
            count_rows_where(cast_succeeded & is_truncated).alias("truncated"),
            _most_frequent(cast_failed).value.alias("top_lost_value"),
        )
    )


def orphan_keys(
    foreign_keys: Mapping[str, DataFrame], parent_keys: DataFrame
) -> DataFrame:
    """Count the rows whose foreign key is missing or has no match in the parent table, per column.

    The tables in ``foreign_keys`` must contain only columns that reference the single column of
    ``parent_keys``.
    """
    value = F.col("value")
    key_lookup = parent_keys.toDF("value").distinct().withColumn("found", F.lit(True))
    is_orphan = is_known(value) & F.col("found").isNull()
    return (
        value_counts(foreign_keys)
        .join(key_lookup, "value", "left")
        .groupBy(*COLUMN_KEYS)
        .agg(
            F.sum("n").alias("row_count"),
            count_rows_where(~is_known(value)).alias("missing_keys"),
            count_rows_where(is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
    )


def _most_frequent(condition: Column) -> Column:
    """Return the most frequent matching ``value`` (the smallest on ties) and its negated count."""
    return F.min(F.when(condition, F.struct((-F.col("n")).alias("rarity"), "value")))
