"""Tests for data quality check results and metrics."""

import math
from datetime import date
from decimal import Decimal

import pytest

from cupel.quality.checks import (
    in_range,
    mark_violations,
    max_null_fraction,
    not_empty,
    not_null,
    run_checks,
    unique,
)
from tests.support import assert_rows, make_df

SUITE = [
    not_empty(),
    not_null("value"),
    unique("value"),
    in_range("value", 0, 10),
    max_null_fraction("value", 0.5),
]


def results(df, checks) -> list:
    return sorted(run_checks(df, checks).collect(), key=lambda result: result.position)


@pytest.mark.parametrize(
    "values, failing",
    [
        ([], {"not_empty", "range", "max_null_fraction"}),
        ([0, 10], set()),
        ([1, None], {"not_null"}),
        ([None, None], {"not_null", "unique", "range", "max_null_fraction"}),
        ([11, 11], {"unique", "range"}),
        ([1, math.nan], {"range"}),
    ],
)
def test_suite_reports_expected_failures(spark, values, failing):
    actual = results(
        make_df(spark, "value double", [(value,) for value in values]), SUITE
    )
    assert [result.rule for result in actual] == [check["type"] for check in SUITE]
    assert {result.rule for result in actual if result.passed is not True} == failing


def test_reports_metrics_and_compares_unrounded_fractions(spark):
    df = make_df(spark, "value int", [(3,), (3,), (None,)])
    count_result, null_result, unique_result, range_result, fraction_result = results(
        df, [*SUITE[:4], max_null_fraction("value", 0.333333)]
    )
    assert (
        count_result.row_count,
        null_result.nulls,
        unique_result.row_count,
        unique_result.distinct_keys,
    ) == (3, 1, 3, 2)
    assert (range_result.observed_min, range_result.observed_max) == (3.0, 3.0)
    assert (fraction_result.null_fraction, fraction_result.passed) == (0.333333, False)


def test_range_check_is_exact_for_orderable_types(spark):
    schema = "day date, price decimal(5, 2), name string, big long, odd double, box struct<n: int>"
    row = (date(2025, 3, 1), Decimal("0.30"), "m", 2**62 + 1, math.nan, {"n": 4})
    cases = [
        (in_range("day", low="2025-03-01"), True),
        (in_range("day", high=date(2025, 2, 28)), False),
        (in_range("price", 0.3, 0.3), True),
        (in_range("name", "a", "l"), False),
        (in_range("big", high=2**62), False),
        (in_range("odd", low=0), False),
        (in_range("box.n", 4, 4), True),
    ]
    actual = results(make_df(spark, schema, [row]), [check for check, _ in cases])
    assert [(result.passed, result.error) for result in actual] == [
        (passed, None) for _, passed in cases
    ]


def test_composite_keys_with_nulls_in_different_columns_are_distinct(spark):
    df = make_df(
        spark, "a string, b string", [("x", None), (None, "x"), ("", "x"), (None, None)]
    )
    assert [r.passed for r in results(df, [unique("a", "b"), unique("b")])] == [
        True,
        False,
    ]


def test_invalid_checks_fail_without_affecting_valid_checks(spark):
    invalid_checks = [
        {"type": "is_sorted"},
        {"column": "value"},
        "not_empty",
        not_null("absent"),
        not_null("value.inner"),
        unique(),
        unique("documents"),
        in_range("value", low="none"),
        in_range("tags", 0, 1),
        {"type": "range", "column": "value", "maximum": 3},
        {"type": "max_null_fraction", "column": "value"},
    ]
    df = make_df(spark, "value int, tags array<int>", [(1, [])])
    df = df.selectExpr("*", "array(parse_json('1')) AS documents")
    *failures, valid_result = results(df, [*invalid_checks, not_empty()])
    assert [(result.passed, bool(result.error)) for result in failures] == [
        (False, True)
    ] * 11
    assert (valid_result.passed, valid_result.error) == (True, None)


def test_empty_suite_returns_no_results(spark):
    assert results(make_df(spark, "value int", [(1,)]), []) == []


def test_mark_violations_lists_failed_checks_per_row(spark):
    values = [1.0, None, None, 11.0, math.nan]
    df = make_df(spark, "place int, value double", enumerate(values))
    null_violations = ["not_null(value)", "unique(value)"]
    expected = [
        [],
        null_violations,
        null_violations,
        ["range(value)"],
        ["range(value)"],
    ]
    assert_rows(mark_violations(df, SUITE).drop("value"), enumerate(expected))
    assert_rows(mark_violations(df.limit(1), [not_empty()]).select("breaks"), [([],)])
    with pytest.raises(ValueError, match="cannot run"):
        mark_violations(df, [not_null("absent")])
