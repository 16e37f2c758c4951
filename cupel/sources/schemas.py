"""Schema comparison and enforcement for writes to an existing table."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.functions.text import column_named


class SchemaChange(NamedTuple):
    """A schema diff as sorted column names, matched by name and ignoring order and nullability."""

    added: list[str]
    omitted: list[str]
    retyped: list[str]


class SchemaMismatch(ValueError):
    """Raised when incoming rows do not match a table's schema. ``change`` holds the diff."""

    def __init__(self, change: SchemaChange):
        details = (
            f"{kind} {', '.join(names)}"
            for kind, names in change._asdict().items()
            if names
        )
        super().__init__(f"the rows do not fit the stored table: {'; '.join(details)}")
        self.change = change


def compare_schemas(existing: StructType, incoming: StructType) -> SchemaChange:
    old, new = (
        {c.name: c.dataType.simpleString() for c in schema}
        for schema in (existing, incoming)
    )
    retyped = (name for name in old.keys() & new.keys() if old[name] != new[name])
    return SchemaChange(
        sorted(new.keys() - old), sorted(old.keys() - new), sorted(retyped)
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` to ``schema``, filling missing columns with nulls.

    New columns or type changes raise ``SchemaMismatch``.
    """
    change = compare_schemas(schema, df.schema)
    if change.added or change.retyped:
        raise SchemaMismatch(change)
    null_cols = {
        name: F.lit(None).cast(schema[name].dataType).alias(name)
        for name in change.omitted
    }
    return df.select(
        *(null_cols[n] if n in null_cols else column_named(n) for n in schema.names)
    )
