"""Tests for Odd Sketch estimates and near-duplicate groups against an all-pairs comparison."""

import itertools
import random

import numpy as np

from cupel.llm.group_links import build_spanning_forest
from cupel.llm.near_duplicates import find_near_duplicates
from cupel.llm.odd_sketch import SimilarityScheme
from tests.llm.support import random_words
from tests.support import assert_rows, make_df

SCHEME = SimilarityScheme(shingle_words=3, threshold=0.85)


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return set(zip(words, words[1:], words[2:])) or ({tuple(words)} if words else set())


def reference_near_duplicates(docs: list[tuple]) -> list[tuple]:
    shingled = [(doc_id, shingles(text)) for doc_id, text in docs]
    labels = {doc_id: doc_id for doc_id, _ in docs}
    candidates = [
        (doc_id, ngrams) for doc_id, ngrams in shingled if ngrams and doc_id is not None
    ]
    for (id_a, set_a), (id_b, set_b) in itertools.combinations(candidates, 2):
        if labels[id_a] != labels[id_b] and 100 * len(set_a & set_b) >= 85 * len(
            set_a | set_b
        ):
            low, high = sorted((labels[id_a], labels[id_b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(ngrams), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, ngrams in shingled
    ]


def compute_sketch(words: list[str]) -> np.ndarray:
    min_hashes = SCHEME.min_hashes(SCHEME.shingles(" ".join(words).encode()))
    return np.frombuffer(SCHEME.sketch(min_hashes), np.uint64)


def test_sketches_accurately_estimate_high_jaccard_similarity():
    estimates = []
    for seed in range(200):
        words = random_words(202, seed)
        estimates += SCHEME.estimate(
            compute_sketch(words), compute_sketch(words[:172])[None]
        ).tolist()
    assert abs(np.mean(estimates) - 0.85) < 0.005 and np.std(estimates) < 0.022
    assert 0.75 < SCHEME.sketch_cutoff < min(estimates)
    assert (
        SCHEME.estimate(
            compute_sketch(words), compute_sketch(random_words(200, -1))[None]
        )
        < 0.5
    )


def test_spanning_forest_connects_transitive_matches():
    values = np.array([0, 50, 2, 1, 51, 99])
    edges = build_spanning_forest(
        6, lambda node, others: abs(values[others] - values[node]) == 1
    )
    assert sorted(edges) == [(2, 0), (3, 0), (4, 1)]


def test_matches_reference_when_groups_span_many_blocks(spark):
    rng, texts = random.Random(3), []
    base = random_words(120, 1)
    for variant in range(120):
        edited = list(base)
        for position in rng.sample(range(120), rng.randrange(6)):
            edited[position] = f"edit{variant}"
        texts.append(" ".join(edited))
    chain = random_words(400, 2)
    texts += [" ".join(chain[start : start + 102]) for start in range(0, 280, 7)]
    boundary = random_words(102, 3)
    long = random_words(60_000, 4)
    texts += [
        " ".join(words)
        for words in (boundary, boundary[:87], boundary[16:], long, long[500:])
    ]
    texts += [" ".join(base)] * 90 + [
        "Two\tWords",
        "two words ",
        "É",
        "é",
        "",
        " \n",
        None,
        None,
    ]
    rng.shuffle(texts)

    docs = list(enumerate(texts))
    docs += [docs[5], (None, "two words"), (900, "one"), (901, "other")]
    docs += [(902, "one"), (902, "other"), (903, " ".join(base[1:])), (903, None)]
    rows = [(doc_id, text, "clash", 0) for doc_id, text in docs]
    df = make_df(spark, "doc_id long, text string, node string, kept int", rows)
    assert_rows(
        find_near_duplicates(df, SCHEME, block_docs=8), reference_near_duplicates(docs)
    )
