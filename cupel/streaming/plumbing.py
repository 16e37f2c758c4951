"""Helpers for streaming files from a landing directory and writing micro-batches to a table."""

from collections.abc import Callable, Mapping
from contextlib import suppress
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cupel.sources.files import configure_reader, parse_leniently
from cupel.sources.lake import Table

BATCH_BYTES = 16 << 30
"""Default ``maxBytesPerTrigger``, used unless the reader options set a per-trigger limit."""


def read_stream(
    spark: SparkSession,
    path: str,
    format: str,
    schema: str,
    options: Mapping[str, Any] | None = None,
    keep_raw: bool = False,
) -> DataFrame:
    """Stream files from a directory or glob, parsing them the same way as ``read_files``.

    Set the ``maxBytesPerTrigger`` or ``maxFilesPerTrigger`` option to control micro-batch size.
    """
    options = dict(options or {})
    if not any(name.lower().endswith("pertrigger") for name in options):
        options["maxBytesPerTrigger"] = BATCH_BYTES
    if keep_raw:
        lines = configure_reader(spark.readStream, "text", options).load(path)
        return parse_leniently(lines, schema, options)
    return configure_reader(spark.readStream, format, options).schema(schema).load(path)


def small_state_session(spark: SparkSession, partitions: int = 4) -> SparkSession:
    """Clone the session with few shuffle partitions, for streams with very little state.

    A streaming aggregation commits one state store per shuffle partition in every micro-batch, and
    AQE never coalesces them. Reads and partial aggregation keep the parallelism of the input.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-level configs cannot be set per session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    return session


def start(
    stream: DataFrame,
    target: Table,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` on each micro-batch.

    The query triggers every ``interval`` if set; otherwise it processes available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_dir = (
        target.lake.root / f"_progress/{target.layer}/{target.job}/{target.name}"
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir.uri)
        .foreachBatch(write_batch)
        .trigger(**trigger)
        .start()
    )
