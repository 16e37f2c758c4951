"""Read and write WARC 1.1 records (ISO 28500), gzipped individually to allow random access."""

import base64
import re
import zlib
from collections.abc import Iterator, Mapping
from io import BufferedReader
from typing import NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEAD_BYTES = 64 << 10
"""Number of leading bytes of a record to scan for its WARC and HTTP headers."""
_BLANK_LINE = re.compile(rb"\r?\n\r?\n|\Z")
_FIELD = re.compile(r"(?m)^([^:\s]+):(.*(?:\n[ \t].*)*)")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")


class WarcRecord(NamedTuple):
    """A parsed WARC record. Header names are lowercase; the HTTP fields may be ``None``."""

    record_type: str | None
    record_id: str | None
    refers_to: str | None
    url: str | None
    payload_digest: str | None
    warc_headers: dict[str, str]
    http_status: int | None
    http_headers: dict[str, str] | None
    payload: bytes


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and gzip a record, omitting headers whose value is ``None``."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header_bytes = f"WARC/1.1\r\n{''.join(lines)}\r\n".encode()
    return zlib.compress(header_bytes + block + b"\r\n\r\n", 3, _GZIP_WBITS)


def parse_record(data: bytes) -> WarcRecord:
    """Parse an uncompressed or gzipped record, raising ``ValueError`` if it is corrupt."""
    if data.startswith(b"\x1f\x8b"):
        try:
            data = zlib.decompress(data, _GZIP_WBITS)
        except zlib.error as error:
            raise ValueError(f"the record cannot be decompressed: {error}") from error
    warc_headers, content_length, remainder = _split_record(data)
    if content_length > len(remainder):
        raise ValueError("the record is cut off")
    return _build_record(warc_headers, remainder[:content_length])


def scan_record_headers(
    stream: BufferedReader,
) -> Iterator[tuple[int, int, WarcRecord]]:
    """Yield the offset, stored length and headers of each WARC record, using bounded memory."""
    offset = 0
    while first_byte := stream.peek(1)[:1]:
        if first_byte in b"\r\n":
            offset += len(stream.read(1))
            continue
        size, warc_headers, block = (
            _scan_gzipped_record if first_byte == b"\x1f" else _scan_plain_record
        )(stream)
        yield offset, size, _build_record(warc_headers, block)._replace(payload=b"")
        offset += size


def _scan_gzipped_record(stream: BufferedReader) -> tuple[int, dict[str, str], bytes]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    head = b""
    compressed_size = 0
    decompressed_size = 0
    while not decompressor.eof:
        if not (data := stream.peek(1)):
            raise ValueError("the record is cut off")
        try:
            decompressed = decompressor.decompress(data)
        except zlib.error as error:
            raise ValueError(f"the record cannot be decompressed: {error}") from error
        head += decompressed[: _HEAD_BYTES - len(head)]
        compressed_size += len(stream.read(len(data) - len(decompressor.unused_data)))
        decompressed_size += len(decompressed)
    warc_headers, content_length, remainder = _split_record(head)
    if decompressed_size > len(head) - len(remainder) + content_length + len(
        b"\r\n\r\n"
    ):
        raise ValueError("the records are not gzipped one by one")
    return compressed_size, warc_headers, remainder[:content_length]


def _scan_plain_record(stream: BufferedReader) -> tuple[int, dict[str, str], bytes]:
    header_bytes = line = stream.readline(_HEAD_BYTES)
    while line.strip(b"\r\n") and len(header_bytes) < _HEAD_BYTES:
        header_bytes += (line := stream.readline(_HEAD_BYTES))
    warc_headers, content_length, _ = _split_record(header_bytes)
    block = stream.read(min(content_length, _HEAD_BYTES))
    remaining_bytes = content_length - len(block)
    while remaining_bytes:
        if not (skipped_bytes := len(stream.read(min(remaining_bytes, _HEAD_BYTES)))):
            raise ValueError("the record is cut off")
        remaining_bytes -= skipped_bytes
    return len(header_bytes) + content_length, warc_headers, block


def _split_record(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """Return the WARC headers, the declared content length and the bytes after the headers."""
    if not data.startswith(b"WARC/"):
        raise ValueError("no WARC record begins here")
    _, warc_headers, remainder = _split_message(data)
    if not (content_length := warc_headers.get("content-length", "")).isdecimal():
        raise ValueError("the record has no length")
    return warc_headers, int(content_length), remainder


def _build_record(warc_headers: dict[str, str], block: bytes) -> WarcRecord:
    status, http_headers, payload = None, None, block
    if payload and warc_headers.get("content-type", "").startswith("application/http"):
        start_line, http_headers, payload = _split_message(payload)
        if status_match := re.match(r"HTTP/\S+ +(\d{3})", start_line):
            status = int(status_match[1])
        if "chunked" in http_headers.get("transfer-encoding", "").lower():
            payload = _decode_chunked_body(payload)
    url = warc_headers.get("warc-target-uri")
    return WarcRecord(
        warc_headers.get("warc-type"),
        warc_headers.get("warc-record-id"),
        warc_headers.get("warc-refers-to"),
        url and url.strip("<>"),
        _to_hex_digest(warc_headers.get("warc-payload-digest")),
        warc_headers,
        status,
        http_headers,
        payload,
    )


def _split_message(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its start line, headers and body, joining repeated headers with commas."""
    separator = _BLANK_LINE.search(data)
    start_line, _, header_text = (
        data[: separator.start()].decode(errors="replace").partition("\n")
    )
    fields = {}
    for name, value in _FIELD.findall(header_text):
        name = name.lower()
        value = " ".join(value.split())
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return start_line, fields, data[separator.end() :]


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding, if present. Some crawlers decode it but keep the header."""
    chunks, position = [], 0
    while chunk_header := _CHUNK_SIZE.match(body, position):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        position = min(chunk_header.end() + size, len(body))
        chunks.append(body[chunk_header.end() : position])
    return body


def _to_hex_digest(digest: str | None) -> str | None:
    """Normalize a base32 SHA-1 or any hex digest to lowercase hex without the algorithm prefix."""
    if digest is None:
        return None
    if base32_match := re.fullmatch(r"(?i)sha-?1:([a-z2-7]{32})", digest):
        return base64.b32decode(base32_match[1], casefold=True).hex()
    return digest.rpartition(":")[2].lower()
