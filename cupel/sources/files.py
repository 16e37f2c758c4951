"""Read raw files by format and glob pattern."""

import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from cupel.functions.text import column_named
from cupel.operators.summaries import union_all
from cupel.sources.folders import Location

# Maps each source format to its Spark data source and default options. Delimited files take column
# names from the header and are read as strings; compression is inferred from the file extension.
FORMATS = {
    "tsv_gz": (
        "csv",
        {"header": "true", "delimiter": "\t", "quote": '"', "escape": '"'},
    ),
    "csv": ("csv", {"header": "true"}),
    "json": ("json", {}),
    "text": ("text", {}),
    "parquet": ("parquet", {}),
}

RAW_LINE = "_raw"

_WILDCARD = re.compile(r"[*?\[{]")
_TYPE_WIDENING_ORDER = (
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "float",
    "double",
    "string",
)


def check_format(name: str) -> None:
    if name not in FORMATS:
        raise ValueError(
            f"unknown source format {name!r}; choose one of {sorted(FORMATS)}"
        )


def configure_reader(reader, format: str, options: Mapping[str, Any] | None = None):
    """Configure a batch or streaming reader for a format; ``options`` override its defaults."""
    check_format(format)
    provider, default_options = FORMATS[format]
    return reader.format(provider).options(**default_options).options(**(options or {}))


def read_files(
    spark: SparkSession,
    base: str,
    pattern: str,
    format: str = "tsv_gz",
    *,
    options: Mapping[str, Any] | None = None,
    schema: str | None = None,
    keep_new_fields: bool = False,
    keep_raw: bool = False,
    required: bool = True,
) -> DataFrame:
    """Read the files or directories matching a glob under ``base`` into one DataFrame.

    An explicit ``schema`` avoids the JSON schema inference pass. With ``keep_new_fields``,
    inference still runs, to add new fields and widen existing types where needed.
    ``keep_raw`` preserves all data in a single pass; see :func:`parse_leniently`. A pattern with
    no matches is an error, unless the source is not ``required`` and has a schema.
    """
    check_format(format)
    if keep_raw:
        lines_df = read_files(
            spark,
            base,
            pattern,
            "text",
            options=options,
            schema="value string",
            required=required,
        )
        return parse_leniently(lines_df, schema, options)
    path, listing_options = _resolve_glob(spark, base, pattern)

    def load(read_schema: str | DataType | None) -> DataFrame:
        reader = configure_reader(
            spark.read, format, {**listing_options, **(options or {})}
        )
        return (reader.schema(read_schema) if read_schema else reader).load(path)

    if path is None:
        if required:
            raise FileNotFoundError(f"nothing matches {pattern!r} under {base!r}")
        return configure_reader(spark.read, format).schema(schema).load([])
    if schema and keep_new_fields:
        try:
            return load(_merge_types(DataType.fromDDL(schema), load(None).schema))
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
    return load(schema)


def read_delimited(
    spark: SparkSession,
    base: str,
    pattern: str,
    format: str,
    columns: Sequence[str],
    options: Mapping[str, Any],
) -> DataFrame:
    """Read the leading fields of delimited files as string ``columns``; empty if no file matches.

    In multiline mode, Spark's reader converts quoted CRLF to LF and treats a whitespace-only line
    as a record. To preserve the original values, records are split on LF only in that mode, and
    the trailing CR is stripped from the last field here.
    """

    def read(names: Sequence[str], **extra_options: str) -> DataFrame:
        read_kwargs = {"options": {**options, **extra_options}, "required": False}
        schema = ", ".join(f"`{name}` string" for name in names)
        return read_files(spark, base, pattern, format, schema=schema, **read_kwargs)

    if str(options.get("multiLine")).lower() != "true":
        return read(columns)
    fields = [*columns, "_surplus"]
    raw_df = read(
        [*fields, "_record"], lineSep="\n", columnNameOfCorruptRecord="_record"
    )

    def strip_trailing_cr(index: int) -> Column:
        value = column_named(fields[index])
        later_fields = map(column_named, fields[index + 1 :])
        stripped = F.left(value, F.length(value) - 1)
        stripped = F.when(~stripped.isin("", options.get("nullValue", "")), stripped)
        return F.when(
            value.endswith("\r") & F.isnull(F.coalesce(*later_fields)), stripped
        ).otherwise(value)

    records_df = raw_df.filter(F.isnull("_record") | F.col("_record").rlike(r"\S"))
    return records_df.select(
        *(strip_trailing_cr(i).alias(name) for i, name in enumerate(columns))
    )


def parse_leniently(
    lines_df: DataFrame, schema: str, options: Mapping[str, Any] | None = None
) -> DataFrame:
    """Parse JSON lines with every leaf field as a string, keeping the original line in ``_raw``.

    Values that do not match their declared type are preserved for a later cast, and fields missing
    from the schema remain available in the raw line.
    """
    string_schema = _to_string_schema(DataType.fromDDL(schema))
    parsed = F.from_json("value", string_schema, dict(options or {}))
    return lines_df.filter(F.col("value").rlike(r"\S")).select(
        F.inline(F.array(parsed)), F.col("value").alias(RAW_LINE)
    )


def resolve_path(base: str, pattern: str) -> str:
    """Join a pattern to its base directory, unless it is absolute or ``base`` is empty."""
    is_absolute = pattern.startswith("/") or "://" in pattern
    return pattern if is_absolute or not base else f"{base.rstrip('/')}/{pattern}"


def relative_path(spark: SparkSession, base: str, uri: Column | None = None) -> Column:
    """Return the path of ``uri`` relative to ``base``, defaulting to each row's source file."""
    uri = F.col("_metadata.file_path") if uri is None else uri
    prefix = re.sub(r"^\w+:/+", "", Location(spark, base).qualified()).rstrip("/")
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.substr(F.regexp_replace(decoded, r"^\w+:/+", ""), F.lit(len(prefix) + 2))


def read_lines(spark: SparkSession, base: str, pattern: str) -> DataFrame:
    """Read the non-blank lines of matching files as ``file_path``, ``size_bytes`` and ``line``."""
    return (
        _read_text_files(spark, base, pattern)
        .filter(F.col("value").rlike(r"\S"))
        .select(
            relative_path(spark, base).alias("file_path"),
            F.col("_metadata.file_size").alias("size_bytes"),
            F.col("value").alias("line"),
        )
    )


def list_files(spark: SparkSession, base: str, pattern: str) -> DataFrame:
    """Return the ``file_path`` of each matching file, including empty files that a scan skips.

    The paths are parallelized from the file listing that Spark builds when planning a scan. No file
    is opened, and the paths pass through neither Python nor the query plan.
    """
    jvm = spark._jvm
    files = _read_text_files(spark, base, pattern)._jdf.inputFiles()
    uri_seq = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(files)
    uri_rdd = spark._jsc.parallelize(
        jvm.scala.jdk.javaapi.CollectionConverters.asJava(uri_seq)
    ).rdd()
    uris = spark._jsparkSession.createDataset(
        uri_rdd, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    uris_df = DataFrame(uris.toDF(), spark).toDF("uri")
    return uris_df.select(relative_path(spark, base, F.col("uri")).alias("file_path"))


def get_line_stats(
    spark: SparkSession, base: str, patterns: Sequence[str]
) -> DataFrame:
    """Return the actual path, non-blank line count and size of each file loaded by each pattern."""
    lines_df = union_all(
        read_lines(spark, base, pattern).withColumn("pattern", F.lit(pattern))
        for pattern in patterns
    )
    return lines_df.groupBy(F.col("file_path").alias("source_file"), "pattern").agg(
        F.count("*").alias("line_count"), F.max("size_bytes").alias("size_bytes")
    )


def _read_text_files(spark: SparkSession, base: str, pattern: str) -> DataFrame:
    return read_files(
        spark, base, pattern, "text", schema="value string", required=False
    )


def _resolve_glob(
    spark: SparkSession, base: str, pattern: str
) -> tuple[str | None, dict[str, str]]:
    """Return the path to load (``None`` if nothing matches) and its file listing options.

    Spark looks up each glob match separately. When the pattern only selects files from one flat
    directory, loading that directory with ``pathGlobFilter`` takes a single listing instead.
    """
    path = resolve_path(base, pattern)
    parent, _, name = path.rpartition("/")
    folder = Location(spark, parent or ".")
    if not folder.holds(name):
        return None, {}
    is_filename_glob = _WILDCARD.search(name) and not _WILDCARD.search(parent)
    if is_filename_glob and not folder.holds(f"{{{name},*=*}}/*"):
        return folder.uri, {"pathGlobFilter": name}
    return path, {}


def _to_string_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_string_schema(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_string_schema(field.dataType))
                for field in data_type
            ]
        )
    return StringType()


def _merge_types(declared: DataType, inferred: DataType | None) -> DataType:
    """Recursively merge the inferred type into the declared one, adding and widening fields."""
    if isinstance(declared, ArrayType) and isinstance(inferred, ArrayType):
        return ArrayType(_merge_types(declared.elementType, inferred.elementType))
    if isinstance(declared, StructType) and isinstance(inferred, StructType):
        inferred_types = {field.name: field.dataType for field in inferred}
        merged_fields = [
            StructField(
                field.name, _merge_types(field.dataType, inferred_types.get(field.name))
            )
            for field in declared
        ]
        return StructType(
            merged_fields
            + [field for field in inferred if field.name not in declared.names]
        )
    if inferred is not None and {declared.simpleString(), inferred.simpleString()} <= {
        *_TYPE_WIDENING_ORDER
    }:
        return max(
            declared,
            inferred,
            key=lambda dtype: _TYPE_WIDENING_ORDER.index(dtype.simpleString()),
        )
    return declared
