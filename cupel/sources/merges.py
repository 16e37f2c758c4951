"""Upsert batches into a lake table by key.

The table is partitioned into buckets by a hash of the key. Merges are copy-on-write: they read and
rewrite only the buckets affected by the batch, so there is no merge cost at read time.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.text import column_named
from cupel.operators.ranking import deduplicate
from cupel.operators.summaries import union_all
from cupel.sources.lake import KEY_BUCKET, StagedWrite, Table
from cupel.sources.schemas import conform_to_schema
from cupel.threads import run_concurrently


def upsert(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    deleted: str | None = None,
    *,
    bucket_by: Sequence[str] | None = None,
    within_batch: Sequence[str] = (),
) -> list[str]:
    """Merge ``df`` into the table, keeping the first row per key according to ``order_by``.

    Ties go to the later write, regardless of its size, and merging a batch is idempotent.
    ``within_batch`` breaks ties among incoming rows, which avoids a separate shuffle for them.
    A row whose boolean ``deleted`` column is true deletes its key. It is kept as a tombstone in
    ``<name>.deleted``, so that an older, late-arriving row cannot reinsert the key.

    ``bucket_by`` lists the key columns that determine a row's bucket (all by default). A new table
    uses the lake's ``key_buckets`` as its bucket count. Returns the rewritten partition paths.
    """
    merge_config = {
        "keys": list(keys),
        "prefer": list(order_by),
        "bucket_by": list(bucket_by or keys),
    }
    current_layout = table.recover()
    notes = (
        current_layout.notes
        if current_layout
        else {**merge_config, "buckets": table.lake.key_buckets}
    )
    if any(notes.get(name) != value for name, value in merge_config.items()):
        raise ValueError(
            f"{table.location.uri} is not kept by {keys} in order {order_by}"
        )

    df = _with_deleted_flag(
        df, F.col(deleted).eqNullSafe(True) if deleted else False
    ).drop(deleted or "")
    if current_layout:
        df = conform_to_schema(df, _with_deleted_flag(table.read([]), False).schema)
    merge = partial(_merge, table, notes=notes, within_batch=within_batch)
    if not current_layout and not deleted:
        # An initial load writes every bucket and reads its input once, so skip staging the batch.
        touched = [f"{KEY_BUCKET}={bucket}" for bucket in range(notes["buckets"])]
        merge(df, touched, [])
        return touched

    bucket_exprs = [
        _bucket_folder(notes),
        F.when(F.col("_deleted"), _bucket_folder(notes)),
    ]
    staged_batch = table.stage(
        df, observe=[F.array_join(F.collect_set(expr), " ") for expr in bucket_exprs]
    )
    touched, with_deletes = (paths.split() for paths in staged_batch.observed)
    try:
        merge(staged_batch.read(), touched, with_deletes)
    finally:
        staged_batch.discard()
    return touched


def _merge(
    table: Table,
    batch: DataFrame,
    touched: list[str],
    with_deletes: list[str],
    notes: dict,
    within_batch: Sequence[str],
) -> None:
    """Stage the data and tombstone tables concurrently, and publish the tombstones first."""
    tombstone_table = table.lake.table(table.layer, table.job, f"{table.name}.deleted")
    existing_dfs = (
        [_with_deleted_flag(table.read(touched), False)] if table.exists() else []
    )
    tombstone_dfs = (
        [_with_deleted_flag(tombstone_table.read(touched), True)]
        if tombstone_table.recover()
        else []
    )
    get_latest = partial(
        _get_latest_records,
        keys=notes["keys"],
        order=[*notes["prefer"], "_age", *within_batch],
    )

    write_plans = []
    if with_deletes:
        tombstone_filter = F.col("_deleted") & _bucket_folder(notes).isin(with_deletes)
        latest_tombstones_df = get_latest(
            [df.filter(tombstone_filter) for df in (batch, *tombstone_dfs)]
        )
        write_plans.append((tombstone_table, latest_tombstones_df, with_deletes))
    write_plans.append(
        (
            table,
            get_latest([batch, *existing_dfs, *tombstone_dfs]).filter("NOT _deleted"),
            touched,
        )
    )

    def stage(target: Table, df: DataFrame) -> StagedWrite:
        bucketed_df = df.drop("_deleted").withColumn(KEY_BUCKET, _bucket_id(notes))
        return target.stage(bucketed_df, [KEY_BUCKET], **notes)

    staged_writes = run_concurrently(
        table.lake.spark, [partial(stage, *plan[:2]) for plan in write_plans]
    )
    for (target, _, partitions), staged in zip(write_plans, staged_writes):
        target.publish(staged, partitions)


def _bucket_id(notes: dict) -> Column:
    """Compute the bucket ID with Spark's shuffle hash, so each merge task writes to few buckets."""
    return F.pmod(F.hash(*notes["bucket_by"]), notes["buckets"])


def _bucket_folder(notes: dict) -> Column:
    return F.concat(F.lit(f"{KEY_BUCKET}="), _bucket_id(notes))


def _with_deleted_flag(df: DataFrame, deleted: Column | bool) -> DataFrame:
    return df.withColumn("_deleted", F.lit(deleted))


def _get_latest_records(
    writes: Sequence[DataFrame], keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate ``writes`` by key according to ``order``, breaking ties by row hash.

    Pass the writes newest first: each one's position becomes its ``_age``.
    """
    combined_df = union_all(
        df.withColumn("_age", F.lit(age)) for age, df in enumerate(writes)
    )
    hashable_cols = [
        name
        for name, dtype in combined_df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_hash = F.xxhash64(*map(column_named, hashable_cols))
    return deduplicate(combined_df, keys, [*order, row_hash]).drop("_age")
