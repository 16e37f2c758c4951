"""Read ZIP-packaged web archives (WACZ) without extracting them.

An archive contains WARC files as uncompressed ZIP members, plus CDXJ indexes with each record's
offset. Together, the ZIP directory and the index map every record to a byte range in the archive.
This lets many tasks read one large archive in parallel, and records that are filtered out of the
index are never fetched::

    index = read_index(list_archives(spark, "s3a://crawl/2025"))
    records = read_records(index.where("mime = 'text/html'"))
    pages = records.select("url", decode_payload().alias("html"))
"""

import json
import posixpath
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from io import BufferedReader
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.rows import (
    repartition_for_compute,
    map_rows,
    pack_columns,
    unpack_columns,
)
from cupel.llm.warc_records import WarcRecord, parse_record, scan_record_headers
from cupel.llm.zip_directory import STORED, Member, read_directory, read_lines
from cupel.operators.joins import skew_join
from cupel.operators.ranking import deduplicate

_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_WARC_SUFFIXES = (".warc", ".warc.gz")
# Record types that contain or reference a captured resource.
_CAPTURE_RECORD_TYPES = ("response", "resource", "revisit", "conversion")
_SCAN_BUFFER_BYTES = 4 << 20
_MAX_GAP_BYTES = 64 << 10
"""Byte ranges separated by at most this many bytes are coalesced into one request."""

_INDEX_SCHEMA = "archive string, member string, offset long, length long, url string, captured string"
_RECORD_SCHEMA = """
    archive string, offset long, record_type string, record_id string, refers_to string,
    url string, payload_digest string, warc_headers map<string, string>, http_status int,
    http_headers map<string, string>, payload binary, error string"""
_NO_ENTRY = (None,) * 6
_NO_RECORD = (None,) * len(WarcRecord._fields)


def list_archives(
    spark: SparkSession, directory: str, pattern: str = "*.wacz"
) -> DataFrame:
    """Recursively list the archives in a directory, with their paths in an ``archive`` column."""
    files = spark.read.load(
        directory, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select(F.col("path").alias("archive"))


def read_index(archives: DataFrame, *, strict: bool = True) -> DataFrame:
    """Return one row per indexed record in each ``archive``, with the record's byte range.

    Output columns are ``archive``, ``member``, ``offset``, ``length``, ``url``, ``captured`` and
    ``mime``. Null paths are skipped and duplicate paths are read once. A WARC file that appears in
    no index is fully scanned by the archive's task, so its captures are still listed.

    Records are never dropped silently. If an archive is corrupt or its WARC members are
    ZIP-compressed, the job fails with the archive's path. With ``strict=False``, its entries end
    with a row containing only the path and an ``error`` instead. Storage errors always propagate
    so that Spark retries the task.
    """

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for archive, _ in groupby(rows, itemgetter(0)):
            with _open_archive(archive) as file:
                try:
                    yield from (
                        (archive, *entry, None) for entry in _read_index_entries(file)
                    )
                except ValueError as error:
                    if strict:
                        raise
                    yield archive, *_NO_ENTRY, str(error)

    paths = archives.select("archive").filter(F.isnotnull("archive"))
    partitioned_paths = repartition_for_compute(paths, "archive").sortWithinPartitions(
        "archive"
    )
    return map_rows(
        partitioned_paths, read_partition, f"{_INDEX_SCHEMA}, mime string, error string"
    )


def read_records(
    index: DataFrame, span_bytes: int = 8 << 20, *, strict: bool = True
) -> DataFrame:
    """Fetch and parse the record for each index row, using range reads of about ``span_bytes``.

    Output columns are ``archive``, ``offset``, ``record_type``, ``record_id``, ``refers_to``,
    ``url``, the declared ``payload_digest`` in hex, ``warc_headers``, ``http_status``,
    ``http_headers`` and ``payload``, which is empty for a revisit. Duplicate index rows produce
    duplicate records, and rows without a byte range are skipped. A corrupt record fails the job
    or, with ``strict=False``, produces a row with only ``archive``, ``offset`` and ``error``.
    """

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (archive, _), ranges in groupby(rows, itemgetter(0, 1)):
            with _open_archive(archive) as file:
                for offset, data in _read_ranges(file, (row[2:] for row in ranges)):
                    try:
                        yield archive, offset, *parse_record(data), None
                    except ValueError as error:
                        if strict:
                            raise
                        yield archive, offset, *_NO_RECORD, str(error)

    span = F.floor(F.col("offset") / span_bytes).alias("span")
    ranges = repartition_for_compute(
        index.select("archive", span, "offset", "length").dropna(), "archive", "span"
    )
    return map_rows(
        ranges.sortWithinPartitions("archive", "offset"), read_partition, _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record containing each row's payload.

    A revisit resolves to the record it references, or null if that record is missing. Any other
    record resolves to itself. ``records`` is read more than once and should be materialized.
    """
    original_struct = F.struct(*columns)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = pack_columns(
        records.filter(~is_revisit), key=F.col("record_id"), original=original_struct
    )
    originals = deduplicate(non_revisits.select("key", "original"), ["key"])
    revisits = pack_columns(records.filter(is_revisit), key=F.col("refers_to"))
    resolved = skew_join(revisits, originals, "key", "left")
    return unpack_columns(
        non_revisits.unionByName(resolved), original=F.col("original")
    )


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Spark-style URI."""
    scheme, _, path = (
        uri.partition(":") if not uri.startswith("/") else ("file", "", uri)
    )
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )


@contextmanager
def _open_archive(archive: str) -> Iterator[pa.NativeFile]:
    file_system, path = resolve_file_system(archive)
    with file_system.open_input_file(path) as file:
        try:
            yield file
        except ValueError as error:
            raise ValueError(f"{archive}: {error}") from error


def _read_index_entries(file: pa.NativeFile) -> Iterator[tuple]:
    members = read_directory(file)
    warcs = {
        m.name.removeprefix("archive/"): m
        for m in members
        if m.name.endswith(_WARC_SUFFIXES)
    }
    warcs = {posixpath.basename(name): member for name, member in warcs.items()} | warcs
    unindexed_warcs = {member.name: member for member in warcs.values()}
    for index in (m for m in members if m.name.endswith(_INDEX_SUFFIXES) and m.size):
        for line in read_lines(file, index):
            if line.strip() and not line.startswith(b"!"):
                entry = _parse_index_entry(line, warcs)
                unindexed_warcs.pop(entry[0], None)
                yield entry
    for member in unindexed_warcs.values():
        yield from _scan_warc_entries(file, member)


def _scan_warc_entries(file: pa.NativeFile, member: Member) -> Iterator[tuple]:
    if member.method != STORED:
        raise ValueError(f"{member.name} is not a stored member")
    stream = pa.BufferedInputStream(
        file.get_stream(member.offset, member.size), _SCAN_BUFFER_BYTES
    )
    for offset, length, record in scan_record_headers(BufferedReader(stream)):
        if record.record_type in _CAPTURE_RECORD_TYPES:
            timestamp = re.sub(r"\D", "", record.warc_headers.get("warc-date", ""))[:14]
            yield member.name, member.offset + offset, length, record.url, timestamp, _get_mime_type(
                record
            )


def _get_mime_type(record: WarcRecord) -> str | None:
    """Return the record's MIME type as it would appear in a CDXJ index."""
    if record.record_type == "revisit":
        return "warc/revisit"
    headers = (
        record.warc_headers if record.http_headers is None else record.http_headers
    )
    return headers.get("content-type", "").partition(";")[0].strip().lower() or None


def _parse_index_entry(line: bytes, warcs: dict[str, Member]) -> tuple:
    try:
        _, timestamp, json_block = line.decode().split(" ", 2)
        entry = json.loads(json_block)
        member = warcs.get(entry["filename"])
        offset = int(entry["offset"])
        length = int(entry["length"])
    except (ValueError, KeyError, TypeError) as error:
        raise ValueError(f"the index line {line[:80]} is no CDXJ entry") from error
    if member is None or member.method != STORED:
        raise ValueError(f"{entry['filename']} is not a stored member")
    if not 0 <= offset <= offset + length <= member.size:
        raise ValueError(f"the index points outside {member.name}")
    start = member.offset + offset
    return member.name, start, length, entry.get("url"), timestamp, entry.get("mime")


def _read_ranges(
    file: pa.NativeFile, ranges: Iterable[tuple[int, int]]
) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and bytes of each sorted range, coalescing nearby ranges into one read."""
    batches = []
    for offset, length in ranges:
        if not batches or offset - sum(batches[-1][-1]) > _MAX_GAP_BYTES:
            batches.append([])
        batches[-1].append((offset, length))
    for batch in batches:
        start = batch[0][0]
        data = file.read_at(max(map(sum, batch)) - start, start)
        yield from (
            (pos, data[pos - start : pos - start + length]) for pos, length in batch
        )
