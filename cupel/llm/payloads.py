"""Decompress HTTP response payloads and decode them to text."""

import codecs
import re
import zlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps HTTP Content-Encoding values to Arrow codecs.
_CODECS = {"gzip": "gzip", "x-gzip": "gzip", "br": "brotli", "zstd": "zstd"}
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Maps declared charsets to the supersets that browsers use to decode them.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "euc_kr": "cp949",
    "shift_jis": "cp932",
}
_CHARSET_PATTERN = r"""charset\s*=\s*["']?([\w.:-]+)"""
_IN_HEADER = re.compile(f"(?i){_CHARSET_PATTERN}")
_IN_PAGE = re.compile(f"(?i)<meta[^<>]*?{_CHARSET_PATTERN}")
_CHARSET_SNIFF_BYTES = 1024
"""HTML requires a page to declare its charset within this many bytes."""


def decode_payload(
    payload_column: str = "payload",
    headers_column: str = "http_headers",
    max_bytes: int = 256 << 20,
) -> Column:
    """Decompress a record's payload and decode it to text as a browser would.

    The charset is taken from the byte order mark, the HTTP header or a ``meta`` element, in that
    order, falling back to UTF-8 if the bytes are valid and to Windows-1252 otherwise. Returns null
    if the payload is null, cannot be decompressed or expands beyond ``max_bytes``, which guards
    against decompression bombs.
    """

    @F.arrow_udf("string")
    def decode(
        payloads: pa.Array, content_encodings: pa.Array, content_types: pa.Array
    ) -> pa.Array:
        def decode_body(
            body: bytes | None, content_encoding: str | None, content_type: str | None
        ) -> str | None:
            body = body and decompress(body, content_encoding or "", max_bytes)
            return None if body is None else decode_page(body, content_type or "")

        rows = zip(payloads, content_encodings, content_types)
        return pa.array(
            (decode_body(*(value.as_py() for value in row)) for row in rows),
            pa.string(),
        )

    header_names = map(F.lit, ("content-encoding", "content-type"))
    return decode(
        payload_column,
        *(F.try_element_at(headers_column, name) for name in header_names),
    )


def decompress(body: bytes, content_encoding: str, max_bytes: int) -> bytes | None:
    """Decompress the listed encodings in reverse order, ignoring unknown ones as browsers do."""
    try:
        for encoding in reversed(re.findall(r"[\w-]+", content_encoding.lower())):
            if encoding == "deflate":
                body = _inflate(body, max_bytes + 1)
            elif encoding in _CODECS:
                body = _decompress(body, _CODECS[encoding], max_bytes + 1)
            else:
                continue
            if body is None or len(body) > max_bytes:
                return None
    except (OSError, zlib.error):
        return None
    return body


def decode_page(body: bytes, content_type: str = "") -> str:
    for bom, charset in _BYTE_ORDER_MARKS.items():
        if body.startswith(bom):
            return body.decode(charset, "replace")
    meta_charsets = _IN_PAGE.findall(
        body[:_CHARSET_SNIFF_BYTES].decode("ascii", "replace")
    )
    # Ignore UTF-16 declarations: markup that is readable as ASCII cannot be UTF-16.
    candidate_charsets = [
        label for label in meta_charsets if not label.lower().startswith("utf-16")
    ]
    for label in (*_IN_HEADER.findall(content_type), *candidate_charsets):
        try:
            charset = codecs.lookup(label).name
            text = body.decode(_CHARSET_SUPERSETS.get(charset, charset), "replace")
        except (LookupError, UnicodeError):
            continue
        # Some codecs emit lone surrogates, which cannot be stored in a UTF-8 column.
        return text.encode(errors="replace").decode()
    try:
        return body.decode()
    except UnicodeDecodeError:
        return body.decode("cp1252", "replace")


def _inflate(body: bytes, limit: int) -> bytes | None:
    """Decompress deflate data, which servers send with or without a zlib header."""
    has_header = (
        len(body) > 1 and body[0] & 0x0F == 8 and int.from_bytes(body[:2]) % 31 == 0
    )
    stream = zlib.decompressobj(zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS)
    decompressed = stream.decompress(body, limit)
    return decompressed if stream.eof else None


def _decompress(body: bytes, codec: str, limit: int) -> bytes:
    stream = pa.CompressedInputStream(pa.BufferReader(body), codec)
    decompressed = bytearray()
    while len(decompressed) < limit and (chunk := stream.read(1 << 16)):
        decompressed += chunk
    return bytes(decompressed)
