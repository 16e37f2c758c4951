"""Tests for the catalog models, using dense NumPy reference solutions and holdout data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cupel.catalog import models, queries
from cupel.catalog.works import read_pages, build_works
from cupel.definitions import load_definitions
from cupel.operators.regression import conjugate_gradients, fit_ridge
from tests.support import assert_close, data_folder, make_df, run_sql, settings, tuples

on_each_folder = pytest.mark.parametrize("tables", ["sf0.01", "odd"])


def load_works(folder) -> dict[tuple, dict]:
    works = run_sql(folder, load_definitions()["works"]).to_pylist()
    return {
        (w["kind"], w["id"]): {**w, "genres": set(w["genres"] or [])} for w in works
    }


def encode_genres(works: list[dict]) -> tuple[list[str], np.ndarray]:
    genres = sorted(set().union(*(work["genres"] for work in works)))
    return genres, np.array(
        [[g in work["genres"] for g in genres] for work in works], float
    )


@on_each_folder
def test_genre_effects_match_ridge_regression_solution(spark, folders, tables):
    folder = folders(tables)
    valid_works = [
        work
        for work in load_works(folder).values()
        if None not in (work["average_score"], work["popularity"])
        and work["popularity"] >= 0
    ]
    expected = []
    for kind in ("anime", "manga"):
        works = [work for work in valid_works if work["kind"] == kind]
        genres, multi_hot = encode_genres(works)
        numeric = [
            [1, np.log1p(w["popularity"]), (w["start_year"] - 2000) / 10] for w in works
        ]
        design = np.hstack([numeric, multi_hot])
        penalties = np.eye(design.shape[1])[1:]
        scores = [work["average_score"] for work in works] + [0] * len(penalties)
        solution = np.linalg.lstsq(np.vstack([design, penalties]), scores)[0].tolist()
        terms = [
            "intercept",
            "log_popularity",
            "decades",
            *(f"genre:{g}" for g in genres),
        ]
        support = [len(works)] * 3 + multi_hot.sum(axis=0).astype(int).tolist()
        expected += [(kind, *term) for term in zip(terms, solution, support)]
    assert_close(
        tuples(queries.genre_score_effects(spark, str(folder))), expected, 1e-7
    )


def test_ridge_matches_dense_solution_for_large_vocabulary_and_untagged_group(spark):
    rows = [
        (group, n % 7, [f"t{n % 89}", f"u{n % 97}"] if group else [], float(n * n % 11))
        for group in ("tagged", None)
        for n in range(6000)
    ]
    train_df = make_df(spark, "kind string, x int, tags array<string>, y double", rows)
    fit_args = (train_df, F.col("y"), {"x": F.col("x")}, F.col("tags"))
    expected = []
    for group in ("tagged", None):
        samples = [
            {"x": x, "genres": tags, "y": y}
            for kind, x, tags, y in rows
            if kind == group
        ]
        tags, multi_hot = encode_genres(samples)
        design = np.hstack([[[1, row["x"]] for row in samples], multi_hot])
        ridge = np.diag([0.0] + [4.0] * (1 + len(tags)))
        solution = np.linalg.solve(
            design.T @ design + ridge, design.T @ [row["y"] for row in samples]
        )
        expected += [
            (group, *term) for term in zip(["intercept", "x", *tags], solution.tolist())
        ]
    coefficients_df = fit_ridge(*fit_args, by=["kind"], penalty=4.0)
    assert_close(
        tuples(coefficients_df.select("kind", "term", "coefficient")), expected, 1e-7
    )


def test_conjugate_gradients_raises_on_non_convergence():
    with pytest.raises(ArithmeticError):
        conjugate_gradients(
            np.array([0]), np.array([0]), np.array([1.0]), np.array([np.nan])
        )


def test_score_model_beats_linear_popularity_baseline_on_holdout(spark, lake):
    folder = data_folder("sf0.01")
    works = load_works(folder)
    predictions_df = queries.missing_score_model(spark, str(folder), lake)
    predictions = predictions_df.collect()
    assert sorted((row.kind, row.id) for row in predictions) == sorted(works)
    assert all(0 <= row.predicted_score <= 100 for row in predictions)

    def get_split_arrays(split: str) -> np.ndarray:
        rows = [row for row in predictions if row.role == split]
        log_popularity = [
            np.log1p(max(works[row.kind, row.id]["popularity"] or 0, 0)) for row in rows
        ]
        return np.array(
            [
                log_popularity,
                *zip(*((row.average_score, row.predicted_score) for row in rows)),
            ]
        )

    baseline = np.polyfit(*get_split_arrays("train")[:2], 1)
    log_popularity, scores, predicted = get_split_arrays("holdout")
    rmse = np.sqrt(np.mean((predicted - scores) ** 2))
    assert rmse < np.sqrt(np.mean((np.polyval(baseline, log_popularity) - scores) ** 2))
    stored_df = lake.read("gold", "scores", "estimates")
    assert_close(tuples(stored_df), tuples(predictions_df.drop("average_score")))
    metrics_df = lake.read("audit", "scores", "holdout_error")
    assert_close(tuples(metrics_df), [(len(scores), float(rmse))])


def test_holdout_scores_do_not_leak_into_predictions(spark, odd_tables):
    works_df = build_works(read_pages(spark, str(odd_tables)))
    altered_df = works_df.withColumn(
        "average_score", F.expr("average_score * if(id % 5 = 0, 0, 1)")
    )
    predictions = [
        models.predict_scores(df).drop("average_score") for df in (altered_df, works_df)
    ]
    assert_close(*map(tuples, predictions))


def test_predictions_are_null_without_training_data(spark, odd_tables):
    works_df = build_works(read_pages(spark, str(odd_tables))).filter("id % 5 = 0")
    actual = {
        (row.role, row.predicted_score)
        for row in models.predict_scores(works_df).collect()
    }
    assert actual == {("holdout", None), ("unscored", None)}


@on_each_folder
def test_works_are_assigned_to_nearest_centroid(spark, folders, tables):
    folder = folders(tables)
    tagged_works = {
        key: work for key, work in load_works(folder).items() if work["genres"]
    }
    assignments = queries.genre_segments(spark, str(folder)).collect()
    assert sorted((row.kind, row.id) for row in assignments) == sorted(tagged_works)
    _, vectors = encode_genres([tagged_works[row.kind, row.id] for row in assignments])
    labels = np.array([row.segment for row in assignments])
    assert set(labels) == set(range(6))
    centroids = np.array([vectors[labels == label].mean(axis=0) for label in range(6)])
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(assignments)), labels]
    assert [row.distance for row in assignments] == pytest.approx(
        assigned_distances.tolist()
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95
    assert assigned_distances.sum() < ((vectors - vectors.mean(axis=0)) ** 2).sum()


@pytest.mark.alone
def test_clusters_do_not_depend_on_partitioning(spark, odd_tables):
    expected = tuples(queries.genre_segments(spark, str(odd_tables)))
    three_partitions = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, three_partitions):
        assert_close(tuples(queries.genre_segments(spark, str(odd_tables))), expected)


@pytest.mark.parametrize(
    "query",
    [queries.genre_score_effects, queries.missing_score_model, queries.genre_segments],
)
def test_empty_catalog_returns_no_rows(spark, empty_tables, query):
    assert query(spark, str(empty_tables)).collect() == []
