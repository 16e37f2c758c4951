"""Intermediate results materialized in the cluster's shared checkpoint directory.

They survive executor loss and are deleted when the application exits.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cupel.sources.folders import Location, ManagedFolder

NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
"""Writer options that skip ``_SUCCESS``, for output that is only read after the write returns."""


def scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """A new, not yet existing folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.gettempdir()
    return ManagedFolder(_workspace(spark, checkpoint_dir), f"{prefix}-")


@lru_cache(maxsize=8)
def _workspace(spark: SparkSession, shared: str) -> ManagedFolder:
    folder = ManagedFolder(Location(spark, shared), "cupel-")
    folder.remove_at_exit()
    return folder


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame with its row count and storage location."""

    rows: DataFrame
    count: int
    folder: ManagedFolder


def save(rows: DataFrame) -> MaterializedTable:
    """Materialize a DataFrame and truncate its lineage.

    Uses Parquet rather than ``checkpoint()`` because it gives the optimizer accurate size
    statistics, which iterative joins depend on, and enables column pruning and predicate pushdown.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "step")
    observation = Observation()
    observed_df = rows.observe(observation, F.count("*").alias("rows"))
    observed_df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(folder.uri)
    return MaterializedTable(
        spark.read.schema(rows.schema).parquet(folder.uri),
        observation.get["rows"],
        folder,
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame so that it can be reused without recomputation."""
    return save(rows).rows


@contextmanager
def temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on context exit, for long-running streams."""
    materialized = save(rows)
    try:
        yield materialized.rows
    finally:
        materialized.folder.remove()


def split(rows: DataFrame, partition_col: Column) -> list[DataFrame]:
    """Split rows in one pass into a DataFrame per ``partition_col`` value, in string sort order."""
    spark = rows.sparkSession
    folder = scratch_folder(spark, "parts")
    writer = rows.withColumn("_part", partition_col).write.options(
        **NO_SUCCESS_MARKER_OPTIONS
    )
    writer.partitionBy("_part").parquet(folder.uri)
    return [
        spark.read.schema(rows.schema).parquet((folder / name).uri)
        for name in folder.names()
    ]
