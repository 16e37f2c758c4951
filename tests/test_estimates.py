"""Validate sketch estimates against exact counts, and suggested checks against their source data."""

import json
import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from cupel import run_checks
from cupel.definitions import load_definitions
from cupel.operators.refine import cast_columns
from cupel.quality import queries, sketches
from cupel.quality.suggest import as_declaration, suggest_checks
from cupel.sources.datasets import read_dataset
from tests.support import make_df, run_sql

BOUNDS = ("min", "max")

on_each_folder = pytest.mark.parametrize("tables", ["sf0.1", "odd", "empty"])


def query_exact_rows(folder, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(folder, sql).to_pylist()]


@on_each_folder
def test_distinct_keys_are_estimated_within_five_percent(spark, folders, tables):
    folder = folders(tables)
    estimates = queries.approx_key_counts(spark, str(folder)).collect()
    assert len(estimates) == 6
    for table, key, row_count, estimate in estimates:
        [(exact_rows, exact_keys)] = query_exact_rows(
            folder, f"SELECT count(*), count(DISTINCT [{key}]) FROM {table}"
        )
        assert row_count == exact_rows
        assert abs(estimate - exact_keys) <= 0.05 * exact_keys


@on_each_folder
def test_reports_all_frequent_keys_and_no_rare_keys(spark, folders, tables):
    folder = folders(tables)
    estimates = queries.approx_frequent_keys(spark, str(folder)).collect()
    for table, column in queries.SKEW_PRONE_KEYS.items():
        sql = f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY 1"
        counts = dict(query_exact_rows(folder, sql))
        total = sum(counts.values())
        estimates_by_key = {
            row.key_value: row for row in estimates if row.table_name == table
        }
        assert {key for key, count in counts.items() if count >= total / 100} <= set(
            estimates_by_key
        )
        for key, row in estimates_by_key.items():
            assert counts[key] >= total / 200
            assert abs(row.approx_rows - counts[key]) <= total / 400
            assert row.total_rows == total


def test_detects_hot_key_at_frequency_threshold(spark):
    key = F.when(F.col("id") % 100 == 0, "hot").otherwise(F.col("id").cast("string"))
    df = spark.range(0, 300_000, 1, 6).select(key.alias("key"))
    [estimate] = sketches.frequent_values(df, "key").collect()
    assert estimate.key_value == "hot" and abs(estimate.approx_rows - 3000) <= 300


@on_each_folder
def test_vote_quantiles_are_input_values_within_rank_tolerance(spark, folders, tables):
    folder = folders(tables)
    sql = f"""
        SELECT title_type, list(votes ORDER BY votes) FROM ({load_definitions()["typed_ratings"]})
        LEFT JOIN (SELECT tconst, min(title_type) AS title_type FROM title_basics GROUP BY tconst)
        USING (tconst) WHERE votes IS NOT NULL GROUP BY title_type"""
    votes_by_type = dict(query_exact_rows(folder, sql))
    estimates = queries.approx_vote_quantiles(spark, str(folder)).collect()
    assert {row.title_type for row in estimates} == set(votes_by_type)
    for row in estimates:
        votes = votes_by_type[row.title_type]
        assert (row.titles, row.min_votes, row.max_votes) == (
            len(votes),
            votes[0],
            votes[-1],
        )
        for percentile in (50, 90, 99):
            value = row[f"p{percentile}"]
            rank = math.ceil(percentile * len(votes) / 100)
            tolerance = len(votes) / 1000
            assert value in votes
            assert (
                bisect_left(votes, value) - tolerance
                < rank
                <= bisect_right(votes, value) + tolerance
            )


@on_each_folder
def test_suggested_checks_pass_after_suggested_casts(spark, folders, tables):
    folder = folders(tables)
    table_configs = as_declaration(queries.suggest_quality_checks(spark, str(folder)))
    assert len(table_configs) == (
        3 if query_exact_rows(folder, "SELECT 1 FROM title_basics LIMIT 1") else 0
    )
    for table, config in table_configs.items():
        typed_df = cast_columns(
            read_dataset(spark, str(folder), table), config["casts"]
        )
        assert config["checks"]
        assert (
            run_checks(typed_df, config["checks"]).filter("NOT passed").collect() == []
        )


def test_suggestions_distinguish_key_numeric_and_text_columns(spark):
    rows = [
        (
            f"id{n}",
            "\\N" if n % 10 == 0 else str(1990 + n % 20),
            f"{n % 9}.5",
            f"name {n}",
        )
        for n in range(100)
    ]
    source_df = make_df(
        spark, "id string, year string, score string, name string", rows
    )
    suggestions = {
        (row.column_name, row.suggestion): json.loads(row.declaration)
        for row in suggest_checks({"source": source_df}).collect()
    }
    casts = {
        column: config["to"]
        for (column, kind), config in suggestions.items()
        if kind == "cast"
    }
    assert casts == {"year": "int", "score": "double"}
    assert [column for column, kind in suggestions if kind == "unique"] == ["id"]
    assert 0.1 < suggestions["year", "max_null_fraction"]["limit"] < 0.25
    assert 1980 <= suggestions["year", "range"]["min"] < 1991
    assert 2009 < suggestions["year", "range"]["max"] < 2020


def test_outliers_do_not_widen_suggested_range(spark):
    rows = [(str(1990 + n % 20), str(2 ** (n % 12))) for n in range(300)] + [
        ("-2", "-2")
    ]
    source_df = make_df(spark, "year string, votes string", [*rows, ("9999", "1")])
    ranges = (
        suggest_checks({"source": source_df})
        .filter("suggestion LIKE '%range'")
        .collect()
    )
    actual = {
        (r.column_name, r.holds, *map(json.loads(r.declaration).get, BOUNDS))
        for r in ranges
    }
    assert actual == {
        ("year", False, 1988, 2011),
        ("year", True, -2, 9999),
        ("votes", False, 0, None),
        ("votes", True, -2, None),
    }
