"""Tests for Bronze extraction, Silver transformations and their previews."""

from dataclasses import replace

import pytest

from cupel import Explode, Refinement
from cupel.operators.refine import refine
from cupel.plans.preview import preview_refresh, reconcile_row_counts
from cupel.sources.datasets import read_dataset
from cupel.sources.extract import extract
from cupel.titles.queries import dedup_by_key
from tests.support import assert_rows, make_df, tuples

STEPS = Refinement(
    drop=["place", "absent"],
    dedup=["id"],
    prefer=["page DESC", "place DESC"],
    where="size > 0",
    casts={"size": "int"},
    rename={"key": "code", "code": "id", "absent": "other"},
    select=["page", "place", "item.key AS key", "item.size AS size"],
    explode=Explode("items", "item", "place"),
)


@pytest.fixture
def pages(spark):
    def make_items(*pairs):
        return [pair and {"key": pair[0], "size": pair[1]} for pair in pairs]

    rows = [
        (1, make_items(("a", "1"), ("b", "2"), ("b", " 3.9 "), None)),
        (2, make_items(("a", "8"), ("b", "broken"))),
        (3, []),
        (4, None),
    ]
    return make_df(
        spark, "page int, items array<struct<key: string, size: string>>", rows
    )


def test_refine_applies_steps_in_fixed_order(pages):
    silver_df = refine(pages, STEPS)
    assert silver_df.dtypes == [("page", "int"), ("id", "string"), ("size", "int")]
    assert_rows(silver_df, [(2, "a", 8), (1, "b", 3)])


def test_cast_supports_dots_in_column_names(spark):
    df = make_df(spark, "`a.b` string", [("1",)])
    assert_rows(refine(df, Refinement(casts={"a.b": "long"})), [(1,)])


def test_deduplication_without_ordering_keeps_one_intact_row_per_key(spark, odd_tables):
    credits = set(tuples(read_dataset(spark, str(odd_tables), "title_principals")))
    deduped = tuples(dedup_by_key(spark, str(odd_tables)))
    assert set(deduped) <= credits
    assert (
        len(deduped)
        == len({row[:2] for row in deduped})
        == len({row[:2] for row in credits})
    )


def test_extract_filters_before_projection_and_ignores_duplicate_keys(spark):
    df = make_df(
        spark, "name string, id int, kept boolean", [("a", 1, True), ("b", 1, None)]
    )
    df = df.union(
        make_df(spark, df.schema.toDDL(), [("c", 2, True), ("d", None, True)])
    )
    keys_df = make_df(spark, "id int", [(1,), (1,), (None,)])
    assert_rows(
        extract(df, where="kept", select=["name", "id"], keys=keys_df), [("a", 1)]
    )


def test_row_count_reconciliation_accounts_for_every_record(pages):
    assert_rows(reconcile_row_counts(pages, STEPS), [(4, 6, 2, 2, 2)])
    assert_rows(reconcile_row_counts(pages, Refinement()), [(4, 4, 0, 0, 4)])


def test_preview_reports_rows_and_columns_that_would_change(pages):
    silver_df = refine(pages, STEPS)
    stricter_steps = replace(STEPS, where="size = 1")
    expected = [("a", "update", "page,size"), ("b", "delete", None)]
    assert_rows(preview_refresh(pages, silver_df, stricter_steps), expected)
    assert_rows(
        preview_refresh(pages, silver_df.filter("id = 'a'"), STEPS),
        [("b", "insert", None)],
    )
    with pytest.raises(ValueError, match="deduplication key"):
        preview_refresh(pages, silver_df, replace(STEPS, dedup=[]))
