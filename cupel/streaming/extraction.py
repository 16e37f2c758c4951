"""Selective extraction into Bronze from a source too large to load in one pass."""

from collections.abc import Collection, Mapping
from functools import partial
from time import monotonic
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cupel.operators.joins import hint_merge_join_if_large, skew_join
from cupel.plans.declaration import Job
from cupel.plans.run import Run
from cupel.plans.runner import extract_bronze_rows, run_job
from cupel.sources.extract import SOURCE_FILE, add_lineage
from cupel.sources.files import resolve_path, relative_path
from cupel.sources.lake import Lake, Table
from cupel.sources.scratch import materialize
from cupel.streaming.plumbing import read_stream, start


def extract_by_key(
    stream_df: DataFrame,
    keys: DataFrame,
    bronze_table: Table,
    interval: str | None = None,
) -> StreamingQuery:
    """Append streamed rows whose key is in the single-column DataFrame ``keys``, with lineage."""
    distinct_keys_df = hint_merge_join_if_large(materialize(keys.distinct()))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        matched_df = skew_join(
            batch_df, distinct_keys_df, distinct_keys_df.columns, "left_semi"
        ).select(batch_df["*"])
        bronze_table.append(add_lineage(matched_df, F.col(SOURCE_FILE)), batch=batch_id)

    with_source_df = stream_df.withColumn(SOURCE_FILE, F.col("_metadata.file_path"))
    return start(with_source_df, bronze_table, write_batch, interval)


def stream_source(
    job: Job,
    name: str,
    lake: Lake,
    source_base: str | None = None,
    interval: str | None = None,
    *,
    options: Mapping[str, Any] | None = None,
    run_id: str | None = None,
) -> StreamingQuery:
    """Stream a declared source's files into its Bronze table, replacing the job's Bronze load.

    The source needs a ``schema``, and its ``file`` must be a directory or a glob. A key filter
    rereads its lookup table for each micro-batch. Extra reader ``options`` control batch size, and
    each batch is recorded in the job's load log. Silver and Gold can then be refreshed as usual.
    """
    source = {source.name: source for source in job.sources}[name]
    if source.schema is None:
        raise ValueError(f"source {name!r} needs a schema to be read as a stream")
    spark = lake.spark
    base = source_base or job.source_base
    path = resolve_path(base, source.file)
    bronze_table = lake.table("bronze", job.name, name)
    options = {**source.options, **(options or {})}
    stream_df = read_stream(
        spark, path, source.format, source.schema, options, source.keep_raw
    )
    if source.trace_files:
        stream_df = stream_df.withColumn(SOURCE_FILE, relative_path(spark, base))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = monotonic()
        bronze_df = extract_bronze_rows(
            source, batch_df, partial(lake.read, "bronze", job.name)
        )
        row_count = bronze_table.append(bronze_df, source.slice_by, batch_id)
        with Run(lake, job.name, run_id) as run:
            run.record_load(
                "bronze",
                name,
                row_count,
                monotonic() - start_time,
                note=f"batch {batch_id}",
            )

    return start(stream_df, bronze_table, write_batch, interval)


def run_job_incrementally(
    job: Job,
    incremental_sources: Collection[str],
    lake: Lake,
    *,
    source_base: str | None = None,
    options: Mapping[str, Any] | None = None,
    run_id: str | None = None,
) -> Run:
    """Run a job, loading only the files added since the last run for ``incremental_sources``.

    All other sources are fully reloaded. Sources load in their declared order, and then Silver and
    Gold are refreshed. Every step is logged under the returned run's ID.
    """
    if unknown_sources := set(incremental_sources) - {
        source.name for source in job.sources
    }:
        raise ValueError(
            f"job {job.name!r} has no sources named {sorted(unknown_sources)}"
        )
    run_kwargs = {
        "source_base": source_base,
        "run_id": Run(lake, job.name, run_id).run_id,
    }
    for source in job.sources:
        if source.name in incremental_sources:
            stream_source(
                job, source.name, lake, options=options, **run_kwargs
            ).awaitTermination()
        else:
            run_job(job, lake, layers=["bronze"], tables=[source.name], **run_kwargs)
    return run_job(job, lake, layers=["silver", "gold"], **run_kwargs)
