"""Tests for overwriting, appending to, upserting into and compacting lake tables."""

import random
from itertools import count
from pathlib import Path

import pyarrow.dataset as ds
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from cupel import Lake, SchemaMismatch, compact, upsert
from cupel.sources.folders import Location
from cupel.sources.scratch import materialize
from tests.support import assert_rows, data_files, make_df


@pytest.fixture
def table(lake):
    return lake.table("silver", "job", "name")


def read_with_pyarrow(table, *columns: str) -> list[tuple]:
    dataset = ds.dataset(
        table.location.uri, format=table.lake.format, partitioning="hive"
    )
    return sorted(
        tuple(row.values()) for row in dataset.to_table(list(columns)).to_pylist()
    )


def test_overwrite_replaces_table_and_is_readable_by_name(spark, lake, table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.overwrite(spark.range(5).orderBy(F.desc("id"))) == 5
    assert table.overwrite(make_df(spark, "name string", [("a",)])) == 1
    assert_rows(Lake(spark, lake.root.uri).read("silver", "job", "name"), [("a",)])
    assert data_files(lake.root) == data_files(table.location)


def test_overwrite_preserves_partition_values_and_removes_stale_partitions(
    spark, table
):
    table.overwrite(make_df(spark, "kind string, id int", [("gone", 0)]), ["kind"])
    rows = [
        (kind, 1)
        for kind in ("01", "1", "movie", "Movie", "\\N", "a/b=c %", " x ", None)
    ]
    table.overwrite(make_df(spark, "kind string, id int", rows), ["kind"])
    assert_rows(table.read(), rows)
    assert len(list(Path(table.location.uri).glob("kind=*"))) == len(rows)


def test_failed_write_leaves_table_unchanged(spark, table):
    table.overwrite(spark.range(2))
    failing_df = spark.range(0, 100, 1, 4).filter(
        F.assert_true(F.col("id") < 90, "lost").isNull()
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df)
    assert_rows(table.read(), [(0,), (1,)])


def test_task_retry_does_not_duplicate_rows_or_inflate_row_count(spark, table):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    df = spark.range(0, 50_000, 1, 2).mapInArrow(fail_once, "id long")
    assert table.overwrite(df) == table.read().count() == 50_000


@pytest.mark.parametrize("format", ["parquet", "orc"])
def test_overwrite_archives_files_from_previous_runs(spark, lake, format):
    for size in (3, 2, 1):
        table = Lake(spark, lake.root.uri, format).table("silver", "job", "name")
        table.overwrite(
            spark.range(0, size, 1, 1).withColumn("run", F.lit(size)), ["id"]
        )
    assert read_with_pyarrow(table, "id", "run") == [(0, 1)]
    assert len(data_files(lake.root / "_replaced")) == 3 + 2


def test_overwrite_archives_own_table_after_another_run_appends(spark, lake, table):
    table.overwrite(spark.range(0, 1, 1, 1))
    Lake(spark, lake.root.uri).table("silver", "job", "name").append(
        spark.range(1, 2, 1, 1)
    )
    table.overwrite(spark.range(2, 3, 1, 1))
    assert len(data_files(lake.root / "_replaced")) == 2


@pytest.mark.alone
def test_batch_is_appended_exactly_once_when_commit_fails_at_any_step(
    spark, lake, table, monkeypatch
):
    def append_batch(batch_id: int) -> None:
        df = spark.range(0, 2, 1, 1).withColumn("batch", F.lit(batch_id))
        Lake(spark, lake.root.uri).table("silver", "job", "name").append(
            df, ["id"], batch_id
        )

    def move_or_crash(source: Location, target: Location) -> None:
        if next(move_counter) == batch_id:
            raise InterruptedError
        original_move(source, target)

    append_batch(0)
    original_move = Location.move_to
    monkeypatch.setattr(Location, "move_to", move_or_crash)
    for batch_id in range(1, 8):
        move_counter = count(1)
        with pytest.raises(InterruptedError):
            append_batch(batch_id)
        if batch_id > 1:
            with pytest.raises(BlockingIOError):
                table.read()
        append_batch(batch_id)
    assert read_with_pyarrow(table, "id", "batch") == [
        (n, b) for n in (0, 1) for b in range(8)
    ]


def test_append_and_upsert_reject_non_table_directory(spark, table):
    spark.range(1).write.parquet(table.location.uri)
    with pytest.raises(ValueError, match="full overwrite"):
        table.append(spark.range(1))
    with pytest.raises(ValueError, match="full overwrite"):
        upsert(table, spark.range(1), ["id"])
    assert read_with_pyarrow(table, "id") == [(0,)]


def test_overwrite_with_schema_enforcement_rejects_new_columns_and_type_changes(
    spark, table
):
    table.overwrite(make_df(spark, "a int, b string, c int", [(1, "x", 1)]))
    with pytest.raises(SchemaMismatch, match="added d; omitted c; retyped b"):
        table.overwrite(
            make_df(spark, "a int, b int, d int", []), allow_schema_change=False
        )
    assert_rows(table.read(), [(1, "x", 1)])
    table.overwrite(make_df(spark, "c int, a int", [(3, 2)]), allow_schema_change=False)
    assert_rows(table.read(), [(2, None, 3)])


def test_append_skips_replayed_batches(spark, table):
    row_counts = [table.append(spark.range(n, n + 1), batch=n) for n in (0, 1, 1)]
    compact(table)
    assert [*row_counts, table.append(spark.range(9), batch=0)] == [1, 1, 0, 0]
    assert len(data_files(table.location)) == 1
    assert_rows(table.read(), [(0,), (1,)])
    with pytest.raises(ValueError, match="do not fit"):
        table.append(make_df(spark, "id string", []))


def test_compaction_is_explicit_and_rewrites_only_fragmented_partitions(spark, table):
    table.append(spark.range(0, 1, 1, 1).withColumn("part", F.lit("tidy")), ["part"])
    untouched_files = data_files(table.location)
    table.append(spark.range(0, 600, 1, 6).withColumn("part", F.lit("a:b %")))
    small_files = data_files(table.location) - untouched_files
    target_bytes = sum(path.stat().st_size for path in small_files) // 2 + 1
    assert len(small_files) == 6 and len(compact(table, target_bytes)) == 1
    assert len(data_files(table.location)) == 3 and untouched_files < data_files(
        table.location
    )
    assert_rows(table.read(), [(0, "tidy"), *((n, "a:b %") for n in range(600))])
    assert len(compact(table)) == 1 and compact(table) == []


@pytest.mark.parametrize("seed", [1, 2])
def test_upsert_is_idempotent_and_independent_of_arrival_order(spark, table, seed):
    initial_rows = [(key, 0, False) for key in (None, *range(20))]
    batches = [
        [(1, 2, True), (None, 1, False)],
        [(1, 1, False), (2, 1, True)],
        [(2, 2, False)],
    ]
    incoming_batches = [*batches, batches[1]]
    random.Random(seed).shuffle(incoming_batches)
    for rows in (initial_rows, *incoming_batches):
        changes_df = make_df(spark, "key int, time int, gone boolean", rows).coalesce(1)
        upsert(table, changes_df, ["key"], ["time DESC"], "gone")
    expected = [(None, 1), (0, 0), (2, 2), *((key, 0) for key in range(3, 20))]
    assert_rows(table.read(), expected)
    assert_rows(spark.read.parquet(table.location.uri)["key", "time"], expected)
    with pytest.raises(ValueError, match="is not kept by"):
        upsert(table, changes_df, ["time"], ["key"], "gone")
    with pytest.raises(ValueError, match="use upsert"):
        table.append(changes_df)


def test_upsert_breaks_ties_by_latest_write_and_rewrites_only_affected_partitions(
    spark, table
):
    def upsert_batch(size: int) -> list[str]:
        df = spark.range(0, size, 1, 1).selectExpr(
            "id", "0 AS time", f"{size} AS write"
        )
        return upsert(table, df, ["id"], ["time DESC"])

    upsert_batch(100)
    files_before = data_files(table.location)
    (partition,) = upsert_batch(1)
    assert {path.parent.name for path in files_before ^ data_files(table.location)} == {
        partition
    }
    for size in (10, 99, 400):
        upsert_batch(size)
        assert read_with_pyarrow(table, "id", "write")[:size] == [
            (n, size) for n in range(size)
        ]


def test_later_write_takes_precedence_over_within_batch_ordering(spark, table):
    for votes in (range(50), range(9)):
        batch_df = make_df(
            spark, "id int, votes int", [(1, num_votes) for num_votes in votes]
        )
        upsert(table, batch_df, ["id"], within_batch=["votes DESC"])
        assert_rows(table.read(), [(1, max(votes))])


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )
