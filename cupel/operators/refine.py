"""Cleaning steps that transform a Bronze table into a Silver table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.numbers import lenient_cast
from cupel.functions.text import column_named
from cupel.operators.joins import rebalance_by_key
from cupel.operators.ranking import deduplicate


@dataclass(frozen=True)
class Explode:
    """Settings for exploding ``column`` into ``alias``, with an optional 1-based ``position``."""

    column: str | Column
    alias: str
    position: str | None = None


@dataclass(frozen=True)
class Refinement:
    """Declarative cleaning steps, always applied in field order.

    ``select`` and ``where`` are SQL expressions. Renames chain, and ``casts`` use the new names.
    ``dedup`` keeps one row per key: the first by the SQL sort expressions in ``prefer``, or an
    arbitrary row if none are given. Renaming or dropping a missing column is a no-op.
    """

    explode: Explode | None = None
    select: Sequence[str] = ()
    rename: Mapping[str, str] = field(default_factory=dict)
    casts: Mapping[str, str] = field(default_factory=dict)
    where: str | Column | None = None
    dedup: Sequence[str] = ()
    prefer: Sequence[str] = ()
    drop: Sequence[str] = ()


def refine(df: DataFrame, steps: Refinement) -> DataFrame:
    """Apply the configured cleaning steps. Only deduplication requires a shuffle."""
    if steps.explode:
        df = explode_records(df, steps.explode)
    if steps.select:
        df = df.selectExpr(*steps.select)
    df = cast_columns(df.withColumnsRenamed(dict(steps.rename)), steps.casts)
    if steps.where is not None:
        df = df.filter(steps.where)
    if steps.dedup:
        if not steps.prefer:
            df = rebalance_by_key(df, steps.dedup)
        df = deduplicate(df, steps.dedup, steps.prefer)
    drop_cols = (
        [column for column in steps.drop if column in df.columns] if steps.drop else []
    )
    return df.drop(*drop_cols) if drop_cols else df


def explode_records(df: DataFrame, explode: Explode) -> DataFrame:
    """Explode an array, keeping the parent columns. Null and empty arrays produce no rows."""
    if explode.position is None:
        return df.withColumn(explode.alias, F.explode(explode.column))
    exploded_df = df.select(
        "*", F.posexplode(explode.column).alias("_index", "_element")
    )
    return exploded_df.withColumns(
        {explode.position: F.col("_index") + 1, explode.alias: F.col("_element")}
    ).drop("_index", "_element")


def cast_columns(df: DataFrame, casts: Mapping[str, str]) -> DataFrame:
    """Cast columns in place, in a single projection. Values that cannot be cast become null."""
    if not casts:
        return df
    source_schema = df.select(*map(column_named, casts)).schema
    return df.withColumns(
        {
            name: lenient_cast(column_named(name), source_field.dataType, target_type)
            for (name, target_type), source_field in zip(casts.items(), source_schema)
        }
    )
