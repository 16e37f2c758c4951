"""Write pages to ZIP-packaged web archives (WACZ) with payload deduplication."""

import base64
import hashlib
import json
import re
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.rows import map_rows, null_to_empty
from cupel.llm.warc_records import format_record
from cupel.llm.web_archives import resolve_file_system
from cupel.operators.joins import skew_join
from cupel.sources.folders import Location
from cupel.sources.scratch import materialize

PAGE_ID_HEADER = "page-id"

_WARC_FILE = "data.warc.gz"
# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_URI_CHARS = re.compile(r"[\s\x00-\x1f<>]")
_HOST_AND_PATH = re.compile(r"\w+://(?:www\.)?([^/?#]*)/?([^#]*)")


class _Page(NamedTuple):
    id: str | None
    url: str | None
    payload: bytes
    is_revisit: bool
    original_id: str | None
    original_url: str | None


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 1000,
    captured: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per row to a new directory; return each ``archive`` and ``records`` count.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    id (then URL) is written as a response record and the others as revisit records that refer to
    it. The id is stored in the ``page-id`` header.

    Null HTML becomes an empty payload and a null or empty URL becomes ``about:blank``; whitespace
    in a URL is percent-encoded. Null ids rank lowest and omit the header. Duplicate rows produce
    duplicate records. Empty input produces no archive. Other columns are not read.

    Each partition is written to a temporary file that is renamed to the final archive name only on
    completion, so a retried task overwrites its earlier attempt.
    """
    target = Location(pages.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(f"{output_dir} exists already")
    uri, captured = target.qualified(), (captured or datetime.now(UTC)).astimezone(UTC)

    payload = null_to_empty(html_column).cast("binary")
    hashed_df = pages.select(
        F.struct(F.col(id_column).alias("id"), F.col(url_column).alias("url")).alias(
            "page"
        ),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    duplicates_df = materialize(
        hashed_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    records_df = skew_join(hashed_df, duplicates_df, "content", "left").select(
        F.col("page.id").cast("string").alias("id"),
        "page.url",
        "payload",
        F.coalesce(F.col("page") != F.col("original"), F.lit(False)).alias(
            "is_revisit"
        ),
        F.col("original.id").cast("string").alias("original_id"),
        F.col("original.url").alias("original_url"),
    )

    def write_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        if (first_row := next(partition, None)) is None:
            return
        fs, path = resolve_file_system(uri)
        name = f"part-{TaskContext.get().partitionId():05d}.wacz"
        temp_path = f"{path}/.{uuid4().hex}"
        fs.create_dir(path)
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
            count = _write_package(
                stream, map(_Page._make, chain([first_row], partition)), captured
            )
        fs.move(temp_path, f"{path}/{name}")
        yield f"{uri}/{name}", count

    return materialize(
        map_rows(records_df, write_partition, "archive string, records long")
    )


def _write_package(stream: BinaryIO, pages: Iterable[_Page], captured: datetime) -> int:
    date = f"{captured:%Y-%m-%dT%H:%M:%SZ}"
    cdx_timestamp = f"{captured:%Y%m%d%H%M%S}"
    entries = []

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            record, entry = _build_record(page, date)
            entries.append(entry | {"offset": offset, "length": len(record)})
            offset += len(record)
            yield record

    with zipfile.ZipFile(stream, "w") as package:
        resources = [_add_member(package, f"archive/{_WARC_FILE}", generate_records())]
        index = sorted(
            f"{_surt_key(e['url'])} {cdx_timestamp} {json.dumps(e)}\n".encode()
            for e in entries
        )
        resources.append(_add_member(package, "indexes/index.cdx", index))
        page_entries = chain(
            [{"format": "json-pages-1.0", "id": "pages", "title": "All pages"}],
            ({"url": entry["url"], "ts": date} for entry in entries),
        )
        lines = (f"{json.dumps(page_entry)}\n".encode() for page_entry in page_entries)
        resources.append(_add_member(package, "pages/pages.jsonl", lines))
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _add_member(package, "datapackage.json", [json.dumps(manifest).encode()])
    return len(entries)


def _add_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Write a ZIP member of any size and return its manifest entry."""
    digest, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            size += member.write(chunk)
            digest.update(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _build_record(page: _Page, date: str) -> tuple[bytes, dict]:
    """Build a page's WARC record and index entry; the caller adds the offset and length."""
    url = _escape_uri(page.url)
    digest = f"sha1:{base64.b32encode(hashlib.sha1(page.payload).digest()).decode()}"
    headers = {
        "WARC-Type": "revisit" if page.is_revisit else "response",
        "WARC-Record-ID": _derive_record_id(page.id, page.url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        PAGE_ID_HEADER: page.id and quote(page.id),
        "Content-Type": "application/http; msgtype=response",
    }
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page.payload)}\r\n\r\n"
    ).encode()
    if page.is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _derive_record_id(
            page.original_id, page.original_url, digest, date
        )
        headers["WARC-Refers-To-Target-URI"] = _escape_uri(page.original_url)
        headers["WARC-Refers-To-Date"] = date
    else:
        block += page.payload
    mime = "warc/revisit" if page.is_revisit else "text/html"
    entry = {
        "url": url,
        "mime": mime,
        "status": 200,
        "digest": digest,
        "filename": _WARC_FILE,
    }
    return format_record(headers, block), entry


def _derive_record_id(*key_parts: str | None) -> str:
    """Derive a deterministic id, so a revisit can refer to a record written by another task."""
    return f"<{uuid5(NAMESPACE_URL, repr(key_parts)).urn}>"


def _escape_uri(url: str | None) -> str:
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def _surt_key(url: str) -> str:
    """Return the URL in SURT form (host reversed), the sort key for web archive indexes."""
    if not (parts := _HOST_AND_PATH.match(url.lower())):
        return quote(url, safe=":/")
    return f"{quote(','.join(reversed(parts[1].split('.'))), safe=',:')})/{parts[2]}"
