"""Tests for the operators on sample tables against SQL, brute force and held-out labels."""

import hashlib
import html
import re
from collections import Counter

import numpy as np
import pytest

from cupel.definitions import load_definitions
from cupel.llm import queries
from tests.llm.support import reference_encoder, sample_rows
from tests.support import assert_matches_sql, assert_rows, data_folder

SCALE = "sf0.001"


def result(spark, query, scale: str = SCALE):
    return query(spark, str(data_folder(scale)))


@pytest.mark.parametrize("name", ["exact_duplicate_groups", "near_duplicate_groups"])
def test_duplicate_groups_match_reference_sql(spark, name):
    assert_matches_sql(
        spark, getattr(queries, name), load_definitions()[name], [data_folder(SCALE)]
    )


def test_nearest_neighbour_recall_is_at_least_90_percent(spark):
    vectors = {
        row["vec_id"]: row["embedding"] for row in sample_rows("embeddings", "sf0.1")
    }
    ids = np.array(list(vectors))
    points = np.array(list(vectors.values()))
    expected = {
        (query_id, vec_id)
        for query_id in ids[ids % 20 == 0]
        for ranked_ids in [ids[np.argsort(-points @ vectors[query_id])]]
        for vec_id in ranked_ids[ranked_ids != query_id][:20]
    }
    actual = result(spark, queries.nearest_neighbours, "sf0.1").collect()
    assert len(actual) == len(expected)
    assert len({(row.query_id, row.vec_id) for row in actual} & expected) >= 0.9 * len(
        expected
    )
    exact_scores = [
        np.dot(vectors[row.query_id], vectors[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(exact_scores, abs=1e-12)


def test_source_totals_match_targets_within_half_max_document_size(spark):
    rows = result(spark, queries.source_mix).collect()
    targets = {row.source: row.target for row in rows}
    totals = Counter()
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    for row in rows:
        assert (
            row.taken in (0, row.size, 2 * row.size)
            and row.target <= 2 * row.source_size
        )
        totals[row.source] += row.taken
    for source, target in targets.items():
        assert (
            abs(totals[source] - target)
            <= max(r.size for r in rows if r.source == source) / 2
        )


def test_page_texts_match_article_content(spark):
    def extract_article(page: str) -> str:
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )

    texts = [
        (p["page_id"], p["url"], extract_article(p["html"]))
        for p in sample_rows("pages", "sf0.1")
    ]
    assert_rows(
        result(spark, queries.page_texts, "sf0.1"), [(*t, len(t[2])) for t in texts]
    )


def test_token_digests_match_tiktoken(spark):
    encode, expected = reference_encoder(), []
    for row in sample_rows("documents"):
        token_ids = encode(row["text"])
        texts = " ".join(map(str, token_ids)), row["text"]
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert_rows(result(spark, queries.token_digests, "sf0.01"), expected)


def test_language_id_accuracy_on_held_out_documents(spark):
    docs = {row["doc_id"]: row for row in sample_rows("documents")}
    rows = result(spark, queries.predicted_languages, "sf0.01").collect()
    for row in rows:
        assert (row.lang_pred == "und") != any(
            map(str.isalpha, docs[row.doc_id]["text"])
        )
    eval_rows = [row for row in rows if row.held_out and row.lang_pred != "und"]
    assert len(eval_rows) > 200
    assert (
        np.mean([row.lang_pred == docs[row.doc_id]["lang"] for row in eval_rows])
        >= 0.97
    )


def test_pseudonymisation_replaces_only_pii(spark):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d+(?:\.\d+){3}|\d{16}|\d{3}\) \d{3}-\d{4}|\w{40}"
    )
    texts = {row["doc_id"]: row["text"] for row in sample_rows("documents")}
    rows = result(spark, queries.pseudonymised_texts, "sf0.01").collect()
    assert len(rows) == len(texts) and any(row.n_entities for row in rows)
    for row in rows:
        entities = pii_pattern.findall(texts[row.doc_id])
        assert row.n_entities == len(entities) and not any(
            value in row.text for value in entities
        )
        assert pii_pattern.split(row.text) == pii_pattern.split(texts[row.doc_id])
