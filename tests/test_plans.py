"""Tests for the physical plan and file layout properties that the jobs rely on at scale."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cupel.catalog import marts
from cupel.catalog import queries as catalog
from cupel.catalog.works import read_pages, build_works
from cupel.operators.joins import skew_join
from cupel.operators.refine import Refinement, refine
from cupel.plans.runner import query_tables
from cupel.quality import queries as quality
from cupel.ratings.feed import rating_history
from cupel.sources.datasets import read_dataset
from cupel.sources.extract import extract
from cupel.sources.scratch import materialize
from cupel.titles import people
from cupel.titles import queries as titles
from cupel.titles.job import EPISODE_STEPS, RATING_STEPS, credits_job
from cupel.titles.marts import episode_ratings, season_summary
from tests.support import (
    assert_rows,
    data_files,
    data_folder,
    final_plan,
    make_df,
    settings,
)


@pytest.fixture
def tables() -> str:
    return str(data_folder("sf0.001"))


def test_extract_applies_predicate_pushdown_and_column_pruning(spark, tables):
    basics_df = read_dataset(spark, tables, "title_basics")
    keys_df = read_dataset(spark, tables, "title_ratings").select("tconst")
    plan = final_plan(
        extract(basics_df, where="is_adult = '0'", select=["tconst"], keys=keys_df)
    )
    assert "EqualTo(is_adult,0)" in plan and "LeftSemi" in plan
    assert "ReadSchema: struct<tconst:string,is_adult:string>" in plan


@pytest.mark.parametrize("count, broadcast", [(1_000, True), (600_000, False)])
def test_large_key_sets_are_not_broadcast_despite_small_file_size(
    spark, count, broadcast
):
    keys_df = materialize(spark.range(count).selectExpr("concat('t', id) AS tconst"))
    expected = [("t0",), ("t0",), (f"t{count - 1}",)]
    matched_df = extract(
        make_df(spark, "tconst string", [*expected, (f"t{count}",), (None,)]),
        keys=keys_df,
    )
    assert ("BroadcastExchange" in final_plan(matched_df)) == broadcast
    assert_rows(matched_df, expected)


def episodes_and_ratings(spark):
    episodes = [("s", "a", 1, 1), ("s", "b", 1, 2), ("s", "unrated", 2, 1)]
    ratings = [("a", 7.0, 10), ("b", 9.0, 30), ("film", 1.0, 5)]
    return (
        make_df(
            spark,
            "series_id string, episode_id string, season int, episode int",
            episodes,
        ),
        make_df(spark, "tconst string, average_rating double, num_votes int", ratings),
    )


def test_season_summary_avoids_broadcast_join(spark):
    summary_df = season_summary(*episodes_and_ratings(spark))
    assert "BroadcastExchange" not in final_plan(summary_df)
    assert_rows(summary_df, [("s", 1, 2, 8.0, 7.0, 40)])


def test_episode_ratings_joins_titles_without_broadcast(spark):
    basics_df = make_df(
        spark, "title_id string, primary_title string", [("a", "Pilot")]
    )
    rated_df = episode_ratings(*episodes_and_ratings(spark), basics_df)
    assert "BroadcastExchange" not in final_plan(rated_df)
    assert_rows(
        rated_df, [("s", "a", 1, 1, "Pilot", 7.0, 10), ("s", "b", 1, 2, None, 9.0, 30)]
    )


def test_credit_counts_avoid_expand_sort_merge_join_and_broadcast(spark):
    roles = [("t1", "p1", "actor"), ("t2", "p1", "actor"), ("t1", "p2", "actor")]
    roles += [("t1", "p3", "actor"), ("t1", "p1", None), ("t2", "p1", None)]
    roles += [("t1", "undated", "actor"), ("t1", "unknown", "actor")]
    birth_years = [
        ("p1", 1971),
        ("p2", 1979),
        ("p3", 1980),
        ("undated", None),
        ("uncredited", 1990),
    ]
    silver_tables = {
        "credits": make_df(
            spark, "tconst string, nconst string, category string", roles
        ),
        "people": make_df(spark, "nconst string, birth_year int", birth_years),
    }
    counts_df = query_tables(silver_tables, credits_job().marts[0].query)
    assert not re.search(
        "Expand|SortMergeJoin|BroadcastExchange", final_plan(counts_df)
    )
    actors = [
        ("actor", 1970, 3, 2, 2),
        ("actor", 1980, 1, 1, 1),
        ("actor", None, 2, 2, 1),
    ]
    assert_rows(counts_df, [*actors, (None, 1970, 2, 1, 2)])


@pytest.mark.alone
def test_credit_deduplication_splits_skewed_partitions(spark):
    small_partitions = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    credits_df = spark.range(0, 60_000, 1, 6).selectExpr(
        "concat('t', if(id % 100 = 0, id, 0)) AS tconst",
        "'p' AS nconst",
        "if(id % 2 = 0, 'actor', NULL) AS category",
    )
    expected = [(f"t{number}", "p", "actor") for number in range(0, 60_000, 100)]
    with settings(spark, small_partitions):
        silver_df = refine(credits_df, credits_job().sources[0].silver)
        plan = final_plan(silver_df)
        assert_rows(silver_df, [*expected, ("t0", "p", None)])
    pre_shuffle_plan = plan.rpartition("Exchange")[2]
    assert "Aggregate" not in pre_shuffle_plan and "AQEShuffleRead skewed" in plan


def test_deduplication_supports_dots_in_key_names(spark):
    df = make_df(spark, "`a.b` string", [("x",), ("x",), (None,), (None,)])
    assert_rows(refine(df, Refinement(dedup=["a.b"])), [("x",), (None,)])


@pytest.mark.alone
def test_works_scan_prunes_unused_nested_fields(spark, tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        schemas = re.findall(
            "ReadSchema: (.*)", final_plan(catalog.catalog_rollup(spark, tables))
        )
    assert len(schemas) == 2
    assert all(
        "average_score" in schema and not re.search("title|month", schema)
        for schema in schemas
    )


def test_deduplication_and_ranking_apply_window_group_limit_before_shuffle(
    spark, tables
):
    plan = final_plan(catalog.top_works_per_genre(spark, tables))
    assert sorted(re.findall(r"WindowGroupLimit .*, (\d+), Partial", plan)) == [
        "1",
        "10",
    ]


def test_quality_checks_share_one_scan_without_python_udfs(spark, tables):
    plan = final_plan(quality.check_null_fraction(spark, tables))
    assert plan.count("FileScan") == 1 and "Python" not in plan


@pytest.mark.alone
def test_rating_history_shuffles_changes_once_then_only_aggregates(spark, tables):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = final_plan(rating_history(read_dataset(spark, tables, "rating_changes")))
    assert (plan.count("FileScan"), len(re.findall(r"- Exchange ", plan))) == (1, 3)


@pytest.mark.alone
def test_director_stats_joins_names_without_extra_shuffle(spark, tables):
    datasets = ("title_episode", "title_crew", "title_ratings", "name_basics")
    episodes_df, crew_df, ratings_df, names_df = (
        read_dataset(spark, tables, name) for name in datasets
    )
    inputs = (
        refine(episodes_df, EPISODE_STEPS),
        crew_df,
        refine(ratings_df, RATING_STEPS),
        names_df,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = final_plan(people.director_stats(*inputs))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(director_id#\d+, \d+\)", plan)) == 2
    )


def test_genre_pair_medians_avoid_per_pair_sketches(spark, tables):
    plan = final_plan(
        marts.genre_pair_stats(build_works(read_pages(spark, tables), "average_score"))
    )
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan


@pytest.mark.alone
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_with_aggregated_lookup(spark, how):
    small_partitions = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    facts_df = spark.range(0, 60_000, 1, 6).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "hash(id)"
    )
    lookup_df = spark.range(100).groupBy(F.col("id").alias("key")).count()
    with settings(spark, small_partitions):
        joined_df = skew_join(facts_df, lookup_df, "key", how)
        assert "skew=true" in final_plan(joined_df.groupBy("key").max())


BUCKETS = ["1", "2-12", "13-24", "25-52", "53+", "sem_info"]


def nulls_first(*columns: str):
    return lambda row: [(row[column] is not None, row[column]) for column in columns]


@pytest.mark.alone
@pytest.mark.parametrize(
    "job, query, order",
    [
        (
            "titles",
            titles.episode_ratings,
            nulls_first("series_id", "season", "episode"),
        ),
        ("titles", titles.season_summary, nulls_first("series_id", "season")),
        ("catalog", catalog.genre_pair_stats, lambda row: (row["kind"], -row["items"])),
        (
            "catalog",
            catalog.episode_bucket_stats,
            lambda row: BUCKETS.index(row["bucket"]),
        ),
    ],
)
def test_marts_are_written_in_sort_order(spark, lake, odd_tables, job, query, order):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        query(spark, str(odd_tables), lake)
    files = sorted(data_files(lake.table("gold", job, query.__name__).location))
    rows = [row for path in files for row in pq.ParquetFile(path).read().to_pylist()]
    assert len(files) > 1
    assert list(map(order, rows)) == sorted(map(order, rows))
