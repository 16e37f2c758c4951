"""Tests for Content-Encoding and charset handling. Pages and corrupt payloads are synthetic."""

import gzip
import zlib

import pyarrow as pa
import pytest

from cupel.llm.payloads import decode_page, decompress, decode_payload
from tests.support import make_df

PAGE = "<p>“Café” for 3 €</p>"


@pytest.mark.parametrize(
    ("codings", "pack"),
    [
        ("", bytes),
        ("identity", bytes),
        ("GZIP", gzip.compress),
        ("deflate", zlib.compress),
        ("deflate", lambda data: zlib.compress(data, wbits=-15)),
        ("zstd", lambda data: pa.compress(data, "zstd", asbytes=True)),
        (
            "br, gzip",
            lambda data: gzip.compress(pa.compress(data, "brotli", asbytes=True)),
        ),
    ],
)
def test_decompresses_supported_content_encodings(codings, pack):
    uncompressed = PAGE.encode() * 10_000
    assert decompress(pack(uncompressed), codings, len(uncompressed)) == uncompressed
    if pack is not bytes:
        assert decompress(pack(uncompressed), codings, len(uncompressed) - 1) is None
        assert decompress(pack(uncompressed)[:-12], codings, len(uncompressed)) is None


@pytest.mark.parametrize(
    ("text", "charset", "content_type"),
    [
        (PAGE, "utf-8", ""),
        (PAGE, "cp1252", ""),
        (PAGE, "cp1252", "text/html; charset=ISO-8859-1"),
        (PAGE, "utf-8", "text/html; charset=unheard-of"),
        (PAGE, "utf-8", "text/html; charset=base64"),
        (PAGE, "utf-8-sig", "text/html; charset=koi8-r"),
        (PAGE, "utf-16", "text/html; charset=utf-8"),
        ('<meta charset="Shift_JIS">日本語', "cp932", "text/html"),
        ('<meta charset="utf-16">é', "utf-8", ""),
        (
            '<meta content="text/html; charset=utf-8">Привет',
            "koi8-r",
            'a/b; charset="KOI8-R"',
        ),
    ],
)
def test_charset_detection_follows_browser_rules(text, charset, content_type):
    assert decode_page(text.encode(charset), content_type) == text


def test_decodes_record_payloads_to_text(spark):
    gzip_headers = {
        "content-encoding": "gzip",
        "content-type": "text/html; charset=latin1",
    }
    rows = [
        (1, gzip.compress(PAGE.encode("cp1252")), gzip_headers),
        (2, b"not gzip", gzip_headers),
        (3, b"", gzip_headers),
        (4, PAGE.encode(), None),
        (5, None, {}),
    ]
    records_df = make_df(
        spark, "id int, payload binary, http_headers map<string, string>", rows
    )
    texts = dict(records_df.select("id", decode_payload()).collect())
    assert texts == {1: PAGE, 2: None, 3: "", 4: PAGE, 5: None}
