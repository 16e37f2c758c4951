"""Selective extraction into Bronze: filter, project and add lineage without changing values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.operators.joins import filter_by_keys

INGESTED_AT = "_ingested_at"
SOURCE_FILE = "_source_file"


def extract(
    df: DataFrame,
    *,
    where: str | Column | None = None,
    select: Sequence[str] = (),
    keys: DataFrame | None = None,
) -> DataFrame:
    """Filter, project, and semi-join against the single-column DataFrame ``keys``.

    The filter runs first, so it can use any raw column. Duplicate keys never duplicate rows.
    """
    if where is not None:
        df = df.filter(where)
    if select:
        df = df.selectExpr(*select)
    return df if keys is None else filter_by_keys(df, keys)


def add_lineage(df: DataFrame, source: str | Column) -> DataFrame:
    """Add the ingestion timestamp (constant within a write) and the source name."""
    return df.withColumns(
        {INGESTED_AT: F.current_timestamp(), SOURCE_FILE: F.lit(source)}
    )


def lineage_columns() -> list[Column]:
    """Return the lineage columns, aliased to the names used in reports."""
    return [
        F.col(SOURCE_FILE).alias("source_file"),
        F.col(INGESTED_AT).alias("ingested_at"),
    ]
