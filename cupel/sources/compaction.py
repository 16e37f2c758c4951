"""Compaction of the small files produced by frequent loads. It never runs automatically."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.sources.files import relative_path
from cupel.sources.lake import Table
from cupel.sources.literals import literal_rows

TARGET_BYTES = 128 << 20


def get_file_stats(table: Table) -> DataFrame:
    """Return the number of data ``files`` and their total ``bytes`` per partition ``folder``."""
    files_df = table.lake.spark.read.load(
        table.location.uri, "binaryFile", recursiveFileLookup=True
    )
    return files_df.groupBy(_relative_folder(table).alias("folder")).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(table: Table, target_bytes: int = TARGET_BYTES) -> list[str]:
    """Compact partitions that have more files than their size requires, and return their paths.

    Rows are unchanged, other partitions are not read, and a failed rewrite leaves the table intact.
    """
    layout = table.recover()
    fragmented_df = get_file_stats(table).filter(
        F.col("files") > F.ceil(F.col("bytes") / target_bytes)
    )
    target_counts = {
        row.folder: math.ceil(row.bytes / target_bytes)
        for row in sorted(fragmented_df.collect())
    }
    if not target_counts:
        return []

    # Use one task per output file, and distribute each partition's rows evenly across its tasks.
    task_ranges_df = literal_rows(
        table.lake.spark,
        (
            {"_folder": folder, "_files": num_files, "_first_task": end - num_files}
            for (folder, num_files), end in zip(
                target_counts.items(), accumulate(target_counts.values())
            )
        ),
        "_folder string, _files int, _first_task int",
    )
    salt = F.hash("_metadata.file_path") + F.monotonically_increasing_id()
    df = layout.read(table.location, target_counts)
    df = df.withColumns({"_folder": _relative_folder(table), "_turn": salt})
    repartitioned_df = df.join(F.broadcast(task_ranges_df), "_folder").repartitionById(
        sum(target_counts.values()),
        (F.col("_first_task") + F.pmod("_turn", "_files")).cast("int"),
    )
    staged = table.stage(
        repartitioned_df.drop("_turn", *task_ranges_df.columns), layout.partition_by
    )
    table.publish(staged, list(target_counts))
    return list(target_counts)


def _relative_folder(table: Table) -> Column:
    return F.regexp_replace(
        relative_path(table.lake.spark, table.location.uri), "/?[^/]*$", ""
    )
