"""Corpus-wide deduplication of repeated passages using sliding windows of lines.

Uses only built-in Spark functions. Duplicate detection shuffles only 128-bit window hashes and line
numbers, and windows shared by most documents are partially aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.rows import (
    join_to_documents,
    document_key,
    evaluate_once,
    pack_columns,
    unpack_columns,
)
from cupel.operators.joins import skew_join
from cupel.sources.scratch import materialize

_WHITESPACE = " \t\n\x0b\f\r"
_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def remove_repeated_lines(
    docs: DataFrame,
    window_size: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the first occurrence of each ``window_size``-line window, by id and then position.

    Lines are split on ``\\n`` and trimmed before comparison. Blank lines do not count towards a
    window and are removed only if they fall inside a removed window. If a window overlaps its own
    first occurrence, only the lines after the overlap are removed, so that occurrence stays intact.

    Returns every row with its cleaned text, ``removed_spans`` (merged, zero-based line ranges
    ``[start, stop)`` in the original) and ``removed_lines``, overwriting columns of the same names.
    Texts that are null, empty or shorter than a window are unchanged. Null ids sort last. Rows with
    the same id and text are treated as one document and get the same result; other rows that share
    an id are ordered by text hash.
    """
    return unpack_columns(
        _deduplicate_lines(docs, window_size, id_column, text_column),
        **{text_column: F.col("text")},
        removed_spans=F.col("spans"),
        removed_lines=F.aggregate(
            "spans", F.lit(0), lambda acc, span: acc + span["stop"] - span["start"]
        ),
    )


def drop_repeated_lines(
    docs: DataFrame,
    window_size: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove repeated lines and drop documents that become blank, keeping only the input columns."""
    cleaned = _deduplicate_lines(docs, window_size, id_column, text_column)
    remaining = cleaned.filter(
        (F.size("spans") == 0) | F.col("text").rlike(f"[^{_WHITESPACE}]")
    )
    return unpack_columns(remaining, **{text_column: F.col("text")})


def _deduplicate_lines(
    docs: DataFrame, window_size: int, id_column: str, text_column: str
) -> DataFrame:
    """Return each packed ``row`` with its removed ``spans`` and deduplicated ``text``."""
    if window_size < 1:
        raise ValueError("a window needs at least one line")
    packed = pack_columns(docs, doc=document_key(id_column, text_column))
    text = F.col("row")[text_column]
    windows = materialize(
        _hash_line_windows(packed.withColumn("text", text), window_size)
    )
    with_spans = join_to_documents(
        packed, _merge_spans(_find_duplicate_ranges(windows)), "doc", "left"
    )
    lines = evaluate_once(F.when(F.isnotnull("spans"), F.split(text, "\n")))
    return with_spans.withColumn("lines", lines).select(
        "row",
        F.when(F.isnull("lines"), text)
        .otherwise(_join_remaining_lines())
        .alias("text"),
        F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans"),
    )


def _hash_line_windows(packed: DataFrame, window_size: int) -> DataFrame:
    """Return one row per window with its two 64-bit hash halves, document key and line range."""

    def hash_line(line: Column, line_number: Column) -> Column:
        hash_halves = F.xxhash64(line).alias("high"), F.xxhash64(F.lit(1), line).alias(
            "low"
        )
        return F.when(line != "", F.struct(line_number.alias("number"), *hash_halves))

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE))
    )
    line_hashes = packed.select(
        "doc", F.array_compact(F.transform(trimmed, hash_line)).alias("lines")
    )
    windows = F.transform(
        "lines", lambda _, start: F.slice("lines", start + 1, window_size)
    )
    full_windows = F.filter(windows, lambda window: F.size(window) == window_size)
    return line_hashes.select("doc", F.explode(full_windows).alias("run")).select(
        F.xxhash64("run.high").alias("high"),
        F.xxhash64("run.low").alias("low"),
        "doc",
        F.array_min("run.number").alias("start"),
        (F.array_max("run.number") + 1).alias("stop"),
    )


def _find_duplicate_ranges(windows: DataFrame) -> DataFrame:
    duplicates = (
        windows.groupBy("high", "low")
        .agg(
            F.min(F.struct("doc", "stop")).alias("first"),
            F.count("*").alias("occurrences"),
        )
        .filter("occurrences > 1")
    )
    first_occurrence_stop = F.when(
        F.col("doc") == F.col("first.doc"), F.col("first.stop")
    )
    return (
        skew_join(windows, duplicates, ["high", "low"])
        .select(
            "doc", F.greatest("start", first_occurrence_stop).alias("start"), "stop"
        )
        .filter("start < stop")
    )


def _merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge each document's line ranges into sorted, disjoint ``spans``."""
    lines = F.flatten(F.collect_set(F.sequence("start", F.col("stop") - 1)))
    covered = ranges.groupBy("doc").agg(
        F.sort_array(F.array_distinct(lines)).alias("covered")
    )
    next_lines = F.transform("covered", lambda line: line + 1)
    starts = F.array_except("covered", next_lines).alias("start")
    stops = F.array_except(next_lines, "covered").alias("stop")
    return covered.select("doc", F.arrays_zip(starts, stops).alias("spans"))


def _join_remaining_lines() -> Column:
    """Rebuild the text from the ``lines`` outside the removed ``spans``."""
    starts = F.array_prepend("spans.stop", 0)
    stops = F.array_append("spans.start", F.size("lines"))
    segments = F.zip_with(
        starts, stops, lambda start, stop: F.slice("lines", start + 1, stop - start)
    )
    return F.array_join(F.flatten(segments), "\n")
