"""Streaming ingestion of catalog pages into Silver."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from cupel.catalog.collection import merge_records
from cupel.catalog.job import page_file_pattern
from cupel.catalog.works import KINDS, Pages, flatten_records, cast_to_silver_types
from cupel.sources.datasets import SCHEMAS
from cupel.sources.lake import Table
from cupel.streaming.plumbing import read_stream, start


def read_page_streams(
    spark: SparkSession, base: str, options: Mapping[str, Any] | None = None
) -> Pages:
    """Stream each kind's page files under ``base``; reader ``options`` control micro-batch size."""
    paths = {kind: f"{base}/{page_file_pattern(kind)}" for kind in KINDS}
    return {
        kind: read_stream(
            spark, path, "json", SCHEMAS[f"{kind}_pages"], options, keep_raw=True
        )
        for kind, path in paths.items()
    }


def upsert_latest_works(
    pages: Pages, silver_table: Table, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest valid record for each work; older, late-arriving pages never replace it."""
    records_df = cast_to_silver_types(flatten_records(pages))
    return start(
        records_df,
        silver_table,
        lambda batch_df, _: merge_records(silver_table, batch_df),
        interval,
    )
