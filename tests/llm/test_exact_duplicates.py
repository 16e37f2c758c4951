"""Tests for block-based exact deduplication against a reference that groups by full text."""

import hashlib
import itertools
import re

from cupel.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from tests.support import assert_close, assert_rows, make_df


def reference_exact_duplicates(docs: list[tuple]) -> list[tuple]:
    groups = {}
    for doc_id, text in docs:
        sort_key = (-len(text or ""), doc_id is None, doc_id)
        groups.setdefault(re.sub("[ \t-\r]", "", text or ""), []).append(sort_key)
    return [
        (
            key[2],
            best[2],
            len(group),
            key == best,
            hashlib.sha256(normalized.encode()).hexdigest(),
        )
        for normalized, group in groups.items()
        for best in [min(group)]
        for key in group
    ]


def test_matches_reference_on_short_texts_with_skewed_blocks_and_edge_cases(spark):
    texts = [
        "".join(t) for size in range(8) for t in itertools.product("ab", repeat=size)
    ]
    docs = list(
        enumerate(texts + [" ".join(text) for text in texts[::3]] + ["abba"] * 400)
    )
    docs += [
        (None, "abba"),
        (None, "x"),
        (None, "y"),
        (2000, None),
        (2001, " \t\n\x0b\f\r"),
    ]
    docs += [(2002, "é日"), (2002, "é日"), (2002, "éa"), (2003, "é\n日")]
    docs += [(2004, "a\xa0b"), (2005, "AB")]
    rows = [(doc_id, text, "clash", 0) for doc_id, text in docs]
    docs_df = make_df(spark, "doc_id long, text string, name string, kept int", rows)
    actual = find_exact_duplicates(docs_df, block_bytes=2).collect()
    assert_close([row[:5] for row in actual], reference_exact_duplicates(docs))
    assert len({row.identity for row in actual}) == len(
        {row.text_sha256 for row in actual}
    )


def test_distinguishes_long_texts_by_last_character(spark):
    text = "0123456789" * 200_000
    docs = [(1, text + "a"), (2, text + "b"), (3, f" {text} a")]
    docs_df = make_df(spark, "doc_id long, text string", docs)
    actual = find_exact_duplicates(docs_df, block_bytes=1 << 20).collect()
    assert_close([row[:5] for row in actual], reference_exact_duplicates(docs))


def test_handles_empty_input(spark):
    assert (
        find_exact_duplicates(make_df(spark, "doc_id long, text string", [])).collect()
        == []
    )


def test_deduplication_keeps_longest_text_and_preserves_columns(spark):
    expected = [
        (2, "a  b", "x"),
        (1, "other text of one id", "y"),
        (None, "alone", None),
        (4, " ", ""),
    ]
    duplicates = [(1, "a b", "z"), (None, "a  b", "z"), (3, None, "z"), (3, None, "z")]
    docs_df = make_df(
        spark, "doc_id long, text string, kept string", expected + duplicates
    )
    assert_rows(drop_exact_duplicates(docs_df), expected)
