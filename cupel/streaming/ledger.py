"""Exactly-once ingestion of a feed that may redeliver a row at any later time.

Streaming deduplication would need unbounded state to track every ID. A duplicate matches the
original in all columns, so it has the same day. Batches are therefore deduplicated against the
target table, which is partitioned by day, reading only the partitions present in the batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cupel.sources.lake import Table


def get_day_partitions(df: DataFrame) -> list[str]:
    """Collect the partition paths for the non-null ``day`` column (at most 366 per year)."""
    return [
        f"day={day}" for (day,) in df.selectExpr("string(day)").distinct().collect()
    ]


def append_new_rows(
    table: Table, df: DataFrame, keys: Sequence[str], partitions: Sequence[str]
) -> None:
    """Append rows whose ``keys`` are new for their ``day``; ``partitions`` must cover all rows."""
    new_df = df.dropDuplicates(list(keys))
    if table.recover():
        new_df = new_df.join(
            table.read(partitions).select(*keys), list(keys), "left_anti"
        )
    table.append(new_df.hint("rebalance", "day"), partition_by=["day"])
