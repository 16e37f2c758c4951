"""Tests for ZIP directories, WARC records and WACZ archives, using zipfile as the reference."""

import gzip
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from cupel.llm.archive_writer import PAGE_ID_HEADER, write_archives
from cupel.llm.warc_records import format_record, parse_record, scan_record_headers
from cupel.llm.web_archives import (
    list_archives,
    read_index,
    read_records,
    resolve_revisits,
)
from cupel.llm.zip_directory import read_directory, read_lines
from cupel.sources.scratch import materialize
from tests.support import assert_close, make_df


def make_response_record(url: str, message: bytes) -> bytes:
    header = (
        f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: <{url}>\r\n"
        f"Content-Type: application/http;\r\n msgtype=response\r\nContent-Length: {len(message)}"
    )
    return header.encode() + b"\r\n\r\n" + message + b"\r\n\r\n"


@pytest.mark.alone
@pytest.mark.parametrize("zip64", [False, True])
def test_locates_members_in_zip_and_zip64_directories(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 4)
    stream = io.BytesIO()
    with zipfile.ZipFile(stream, "w") as archive:
        archive.writestr("é/stored", b"stored bytes")
        lines = gzip.compress(b"one\ntw") + gzip.compress(b"o\nthree")
        archive.writestr("lines.gz", lines, zipfile.ZIP_DEFLATED)
        archive.comment = (
            b"a comment that holds PK\x05\x06 and goes on for quite a while"
        )
    data = stream.getvalue()
    assert (b"PK\x06\x06" in data) == zip64

    stored, deflated = read_directory(pa.BufferReader(data))
    assert (stored.name, data[stored.offset :][: stored.size]) == (
        "é/stored",
        b"stored bytes",
    )
    assert list(read_lines(pa.BufferReader(data), deflated)) == [
        b"one",
        b"two",
        b"three",
    ]
    # Intentionally corrupt inputs.
    for corrupt in (b"", data[:-1], data.replace(b"PK\x01\x02", b"????")):
        with pytest.raises(ValueError):
            read_directory(pa.BufferReader(corrupt))


def test_parses_chunked_payloads_and_rejects_corrupt_records():
    message = b"HTTP/1.1 404 No\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1\r\nc\r\n0\r\n\r\n"
    record = parse_record(make_response_record("http://a.example/", message))
    assert (record.url, record.http_status, record.payload) == (
        "http://a.example/",
        404,
        b"abc",
    )
    # Intentionally corrupt inputs.
    for corrupt in (
        b"text",
        make_response_record("u", message)[:-9],
        gzip.compress(b"WARC/1.1")[:-3],
    ):
        with pytest.raises(ValueError):
            parse_record(corrupt)


def test_reads_only_selected_records_from_third_party_archive(spark, tmp_path):
    index_lines = ['!meta 0 {"format": "cdxj-gzip-1.0"}']
    with zipfile.ZipFile(tmp_path / "a crawl.wacz", "w") as archive:
        for name, compress in (("one.warc", bytes), ("two.warc.gz", gzip.compress)):
            # The first entry does not point to a valid record, so reading it would fail.
            parts = {
                "unwanted": b"?" * 70_000,
                name: compress(make_response_record(name, b"HTTP/2 200\n\nbody")),
            }
            archive.writestr(f"archive/{name}", b"".join(parts.values()))
            for offset, (url, part) in zip((0, 70_000), parts.items()):
                entry = {
                    "url": url,
                    "filename": name,
                    "offset": str(offset),
                    "length": len(part),
                }
                index_lines.append(f"key 2025 {json.dumps(entry)}")
        archive.writestr(
            "indexes/index.cdx.gz", gzip.compress("\n".join(index_lines).encode())
        )

    index_df = read_index(list_archives(spark, str(tmp_path)))
    records_df = read_records(index_df.filter("url != 'unwanted'"))["url", "payload"]
    assert sorted(records_df.collect()) == [
        ("one.warc", b"body"),
        ("two.warc.gz", b"body"),
    ]


def test_header_scan_finds_uncompressed_and_gzipped_records_of_any_size():
    bodies = [b"", b"WARC/1.0\r\n\r\n", bytes(range(256)) * 2000]
    raw_records = [
        make_response_record(f"u{n}", b"HTTP/2 200\n\n" + body)
        for n, body in enumerate(bodies)
    ]
    for data in (b"".join(raw_records), b"".join(map(gzip.compress, raw_records))):
        entries = list(scan_record_headers(io.BufferedReader(io.BytesIO(data))))
        assert [record.url for _, _, record in entries] == ["u0", "u1", "u2"]
        assert [
            parse_record(data[offset:][:size]).payload for offset, size, _ in entries
        ] == bodies
        # Intentionally corrupt inputs.
        for corrupt in (
            data[:-9],
            data + b"text",
            gzip.compress(b"".join(raw_records)),
        ):
            with pytest.raises(ValueError):
                list(scan_record_headers(io.BufferedReader(io.BytesIO(corrupt))))


def test_scans_unindexed_files_and_reports_corruption(spark, tmp_path):
    def make_page_record(url: str) -> bytes:
        return gzip.compress(
            make_response_record(
                url, b"HTTP/2 200\nContent-Type: Text/HTML; a=b\n\nbody"
            )
        )

    def make_index_line(**entry) -> str:
        return f"key 2025 {json.dumps(entry)}"

    # The second record of the first archive, and all other archives, are intentionally corrupt.
    with zipfile.ZipFile(tmp_path / "mixed.wacz", "w") as archive:
        archive.writestr(
            "archive/listed.warc.gz", (valid := make_page_record("listed")) + valid[:-9]
        )
        ranges = [(0, len(valid)), (len(valid), len(valid) - 9)]
        lines = (
            make_index_line(filename="listed.warc.gz", offset=start, length=n)
            for start, n in ranges
        )
        archive.writestr("indexes/index.cdxj", "\n".join(lines))
        request = format_record({"WARC-Type": "request"}, b"GET /")
        archive.writestr(
            "archive/unlisted.warc.gz", request + make_page_record("unlisted")
        )
    with zipfile.ZipFile(tmp_path / "no-entry.wacz", "w") as archive:
        archive.writestr("indexes/index.cdxj", make_index_line(url="u"))
    with zipfile.ZipFile(tmp_path / "cut-index.wacz", "w") as archive:
        archive.writestr("indexes/index.cdx.gz", gzip.compress(b"\n" * 100)[:-9])
    (tmp_path / "no-zip.wacz").write_bytes(b"text")

    archives_df = list_archives(spark, str(tmp_path))
    index_df = materialize(read_index(archives_df, strict=False))
    entries = index_df.collect()
    failed = sorted(row.archive.rpartition("/")[2] for row in entries if row.error)
    assert failed == ["cut-index.wacz", "no-entry.wacz", "no-zip.wacz"]
    assert [row.mime for row in entries if row.url == "unlisted"] == ["text/html"]
    records_df = read_records(index_df, strict=False).selectExpr(
        "url", "payload", "error IS NULL"
    )
    expected = [
        ("listed", b"body", True),
        ("unlisted", b"body", True),
        (None, None, False),
    ]
    assert_close([tuple(row) for row in records_df.collect()], expected)
    for strict_df in (read_index(archives_df), read_records(index_df)):
        with pytest.raises(PythonException, match=r"\.wacz: "):
            strict_df.collect()


def test_round_trip_with_revisits_and_edge_cases(spark, tmp_path):
    at_limit = "é" * 500
    below_limit = "x" * 999
    long_html = "WARC/1.1\r\n\r\n" * 200_000
    rows = [
        (1, "a", at_limit),
        (3, "b", at_limit),
        (None, "c", at_limit),
        (1, "a", at_limit),
    ]
    rows += [
        (4, None, below_limit),
        (5, "d\r\ne f", below_limit),
        (6, "g", None),
        (7, "h", ""),
        (8, "i", long_html),
    ]
    schema = "page_id long, url string, html string, payload int"
    pages_df = make_df(spark, schema, rows).coalesce(2)
    archives_df = write_archives(pages_df, str(tmp_path / "out"))
    for path in (tmp_path / "out").iterdir():
        assert zipfile.ZipFile(path).testzip() is None
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path / "out"))

    records_df = materialize(read_records(read_index(archives_df), span_bytes=500))
    actual = [
        (
            row.warc_headers.get(PAGE_ID_HEADER),
            row.record_type,
            len(row.payload),
            *row.original,
        )
        for row in resolve_revisits(records_df, ["url", "payload"]).collect()
    ]
    expected = [
        (page_id, "revisit", 0, "b", at_limit.encode()) for page_id in ("1", "1", None)
    ] + [
        (page_id, "response", len(html.encode()), url, html.encode())
        for page_id, url, html in [
            ("3", "b", at_limit),
            ("4", "about:blank", below_limit),
            ("5", "d%0D%0Ae%20f", below_limit),
            ("6", "g", ""),
            ("7", "h", ""),
            ("8", "i", long_html),
        ]
    ]
    assert_close(actual, expected)

    empty_archives_df = write_archives(
        make_df(spark, schema, []), str(tmp_path / "none")
    )
    assert read_records(read_index(empty_archives_df)).collect() == []
