"""Tests for chunked byte-level BPE: parity with tiktoken and round-trip decoding."""

import random
import sys
import unicodedata

import pyarrow as pa
import pytest
import regex
import tiktoken

from cupel.llm.bpe import decode_tokens, encode_texts
from cupel.llm.pieces import SPLIT_PATTERN, PreTokenizer
from cupel.llm.vocabulary import load_vocabulary
from tests.llm.support import reference_encoder
from tests.support import assert_rows, make_df


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def encode():
    return reference_encoder()


@pytest.mark.parametrize(("chunk", "overlap"), [(1, 0), (7, 3), (16, 16), (4096, 64)])
def test_chunked_encoding_matches_single_pass(
    spark, vocabulary, encode, chunk, overlap
):
    rng = random.Random(chunk)
    parts = [
        *"a b'sl1!\n\t",
        "'ll",
        "'re",
        "  ",
        "\r\n",
        "é",
        "日本",
        "😀",
        "\xa0",
        "\x1c",
        "\x00",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(150)]
    texts += [
        None,
        "",
        "<|endoftext|>",
        "x" * 5000 + " " * 300 + "end",
        "word " * 30 * chunk,
    ]
    docs = [*enumerate(texts), (0, texts[0]), (0, texts[1]), (None, texts[2])]
    rows = [(doc_id, text, "clash") for doc_id, text in docs]
    docs_df = make_df(
        spark, "doc_id long, text string, token_ids string", rows
    ).coalesce(1)
    encoded_df = encode_texts(
        docs_df, vocabulary, chunk_chars=chunk, overlap_chars=overlap
    )
    assert_rows(
        encoded_df.withColumn("decoded", decode_tokens("token_ids", vocabulary)),
        [(doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in docs],
    )


def test_pretokenizer_boundaries_match_split_pattern():
    rng = random.Random(0)
    pretokenizer = PreTokenizer()
    texts = ["".join(rng.choices("''  \nstrevmld1!", k=n % 9)) for n in range(20_000)]
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    for text in (*texts, "a".join(assigned), "1".join(assigned), "!".join(assigned)):
        ends = [match.end() for match in regex.finditer(SPLIT_PATTERN, text)]
        assert pretokenizer.bounds(text).tolist() == [0, *ends]


@pytest.mark.parametrize(("pattern", "member"), [(r"\p{L}", "a"), (r"\p{N}", "1")])
def test_code_point_classification_matches_tiktoken(pattern, member):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoder = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    expected = set(encoder.decode(encoder.encode_ordinary("".join(characters))))
    bounds = set(PreTokenizer().bounds(member + member.join(characters)).tolist())
    assert {c for i, c in enumerate(characters) if 2 * i + 1 not in bounds} == expected


def test_encodes_every_vocabulary_token_and_very_long_piece(vocabulary, encode):
    long_piece = "".join(random.Random(0).choices("aeinrst", k=100_000))
    pieces = pa.array([long_piece.encode(), *vocabulary.ranks], pa.large_binary())
    expected = [encode(long_piece), *([rank] for rank in vocabulary.ranks.values())]
    assert vocabulary.encode(pieces).to_pylist() == expected


def test_handles_null_text_and_empty_input(spark, vocabulary):
    null_text_df = make_df(spark, "doc_id long, text string", [(1, None)])
    assert encode_texts(null_text_df, vocabulary).collect() == [(1, [])]
    assert encode_texts(null_text_df.limit(0), vocabulary).collect() == []


def test_decode_preserves_partial_utf8_and_returns_null_for_unknown_ids(
    spark, vocabulary
):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    df = make_df(
        spark, "ids array<int>", zip([[lead_byte_id], [], None, [None], [-1], [10**6]])
    )
    decoded_df = df.coalesce(1).select(decode_tokens("ids", vocabulary))
    assert [row[0] for row in decoded_df.collect()] == [
        b"\xc3",
        b"",
        None,
        None,
        None,
        None,
    ]
