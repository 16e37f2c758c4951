"""Helpers for passing input columns through operators and streaming rows through Python."""

from collections.abc import Callable, Iterable, Iterator
from sys import getsizeof, maxsize

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from cupel.operators.joins import skew_join

_ROWS_PER_SLICE = 512
_BYTES_PER_BATCH = 4 << 20


def pack_columns(df: DataFrame, **helper_columns: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct and add helper columns without name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(expr.alias(name) for name, expr in helper_columns.items())
    )


def unpack_columns(packed: DataFrame, **result_columns: Column) -> DataFrame:
    """Unpack the ``row`` struct and add result columns, overwriting columns of the same names."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in packed.schema["row"].dataType.names
    }
    columns |= {name.lower(): expr.alias(name) for name, expr in result_columns.items()}
    return packed.select(*columns.values())


def join_to_documents(
    docs: DataFrame, attributes: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow table of per-document attributes to the documents.

    The attributes grow with the corpus, so they are never broadcast and the plan is the same at any
    scale. A shuffle hash join avoids sorting the document text.
    """
    return skew_join(docs, attributes.hint("shuffle_hash"), join_key, how)


def repartition_for_compute(
    df: DataFrame, *keys: str, most_tasks: int = maxsize
) -> DataFrame:
    """Repartition small, compute-heavy rows that Spark would otherwise coalesce into one task."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(min(shuffle_partitions, most_tasks), *keys)


def evaluate_once(expr: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into later filters and functions."""
    return F.explode(F.array(expr))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a join key that sorts by id, nulls last, and distinguishes texts that share an id."""
    return F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("version"),
    )


def null_to_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def sanitize_utf8(column: str) -> Column:
    """Apply :func:`null_to_empty` and replace invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(null_to_empty(column))


def get_column_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows as tuples through ``transform``, which yields output tuples.

    Rows are transferred as Arrow batches, which are converted to Python objects one slice at a time.
    Output is flushed every few megabytes, so memory usage does not grow with partition size.
    """
    struct_type = pa.struct(to_arrow_schema(DataType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batch_rows(transform(_iter_tuples(batches)), _BYTES_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, struct_type))

    return df.mapInArrow(process_partition, schema)


def batch_rows(rows: Iterable[tuple], target_bytes: int) -> Iterator[list[tuple]]:
    """Group rows into batches that use approximately ``target_bytes`` of memory."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(map(getsizeof, row))
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_SLICE):
            yield from zip(
                *map(_to_python_values, batch.slice(start, _ROWS_PER_SLICE).columns)
            )


def _to_python_values(column: pa.Array) -> list:
    """Convert to Python values, with lists as NumPy arrays. NumPy is faster but lacks numeric nulls."""
    if column.null_count and pa.types.is_primitive(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()
