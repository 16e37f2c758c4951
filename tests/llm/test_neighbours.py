"""Tests for sharded HNSW nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from cupel.llm.hnsw import Graph
from cupel.llm.neighbours import build_index, measure_recall, search_index
from tests.support import assert_rows, make_df

VECTOR_SCHEMA = "vec_id long, embedding array<float>, shard string"


@pytest.mark.parametrize("shape", ["even", "uneven norms", "one tight cluster"])
def test_graph_recall_after_flat_array_round_trip(shape):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1600, 24))
    if shape == "uneven norms":
        points *= rng.lognormal(size=(1600, 1))
        points[-1] *= 1e30
    if shape == "one tight cluster":
        points[::3] = points[0] + 0.05 * points[::3]
    queries, points = points[:100], points[100:]
    adjacency, layer_sizes = Graph.build(points, 8, 48).flat()
    assert layer_sizes == [1500, 187, 23, 2] and adjacency.shape == (
        8 * (1500 + sum(layer_sizes)),
    )

    actual = Graph.from_flat(points, adjacency, layer_sizes).search(queries, 64)[:, :10]
    ground_truth = np.argsort(-queries @ points.T)[:, :10]
    assert (
        np.mean([len(set(a) & set(b)) / 10 for a, b in zip(actual, ground_truth)])
        >= 0.9
    )


def test_merges_shards_and_blocks_into_exact_top_k_with_ties_and_invalid_rows(spark):
    rng = np.random.default_rng(1)
    valid_rows = list(enumerate(rng.integers(1, 5, (120, 3)).astype(float).tolist()))
    valid_rows += [(200 + n, [4.0, 4.0, 4.0]) for n in range(60)]
    valid_rows += [
        valid_rows[3],
        (7, [9.0, -9.0, 0.0]),
        (300, [1.0, 2.0]),
        (301, [3.0, 4.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [9.0, None, 9.0],
        [math.nan, 1, 1],
        [math.inf, 1, 1],
    ]
    rows = [*valid_rows, *enumerate(invalid, 400), (None, [9.0, 9.0, 9.0])]
    vectors_df = make_df(spark, VECTOR_SCHEMA, [(*row, "clash") for row in rows])

    scores_by_query = {}
    for query_id, query in valid_rows:
        for vec_id, vector in valid_rows:
            if vec_id != query_id and len(vector) == len(query):
                scores = scores_by_query.setdefault(query_id, {})
                scores[vec_id] = max(
                    scores.get(vec_id, -math.inf), float(np.dot(query, vector))
                )
    expected = [
        (query_id, rank, vec_id, scores[vec_id])
        for query_id, scores in scores_by_query.items()
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda n: (-scores[n], n))[:5], 1
        )
    ]
    index = build_index(vectors_df, shard_rows=70, min_shards=1)
    assert_rows(
        search_index(index, vectors_df, 5, block_rows=100, exclude_own_id=True),
        expected,
    )


def test_measured_recall_matches_brute_force_reference(spark):
    points = (
        np.random.default_rng(2).normal(size=(600, 32)).astype(np.float32).astype(float)
    )
    vectors_df = make_df(spark, VECTOR_SCHEMA, enumerate(points.tolist()))
    sparse_index = build_index(vectors_df, min_shards=2, degree=2, build_width=4)
    ground_truth = np.argsort(-points @ points.T)[:, :5]
    results = search_index(sparse_index, vectors_df, 5, search_width=6).collect()
    expected = (
        sum(row.vec_id in ground_truth[row.query_id] for row in results)
        / ground_truth.size
    )
    assert measure_recall(sparse_index, vectors_df, 5, search_width=6) == pytest.approx(
        expected
    )
    assert expected < 0.95


def test_handles_empty_input(spark):
    empty_df = make_df(spark, VECTOR_SCHEMA, [])
    assert (
        search_index(build_index(empty_df, min_shards=1), empty_df, 5).collect() == []
    )
