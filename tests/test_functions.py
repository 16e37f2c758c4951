"""Edge-case tests for column expressions."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampNTZType
from cupel.functions.labels import floor_bin, label_sort_key, range_label
from cupel.functions.numbers import epoch_seconds, lenient_cast, to_integer, to_real
from cupel.functions.tags import has_any_tag, has_null_tag
from cupel.functions.text import id_list, match_key
from cupel.operators.summaries import mean, median, nan_safe_median
from tests.support import assert_rows, make_df, settings


def assert_maps(spark, input_type: str, transform, cases) -> None:
    """Assert that ``transform`` produces the expected value for each (input, expected) pair."""
    inputs, expected = zip(*cases)
    df = make_df(spark, f"place int, value {input_type}", enumerate(inputs))
    assert_rows(df.select("place", transform(F.col("value"))), enumerate(expected))


@pytest.mark.alone
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_integer_trims_truncates_and_returns_null_for_invalid_input(spark, ansi):
    valid = {
        " 7 ": 7,
        "\t8\n": 8,
        "+4": 4,
        "07": 7,
        "1.9": 1,
        "-2.5": -2,
        ".5": 0,
        "5.": 5,
    }
    valid |= {"2147483647.9": 2**31 - 1, "-2147483648": -(2**31), "0" * 30 + "1": 1}
    invalid = [None, "", " ", ".", "-", "\\N", "1e3", "12a", "1,204", "1.2.3"]
    invalid += ["2147483648", "٣"]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(
            spark, "string", to_integer, (valid | dict.fromkeys(invalid)).items()
        )


@pytest.mark.alone
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_real_trims_and_returns_null_for_invalid_input(spark, ansi):
    valid = {" 6.4 ": 6.4, ".5": 0.5, "1e3": 1000.0, "-1": -1.0, "NaN": math.nan}
    invalid = [None, "", "\\N", "7,5", "7d", "0x1p3"]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(spark, "string", to_real, (valid | dict.fromkeys(invalid)).items())


def test_lenient_cast_returns_null_on_malformed_input_or_overflow(spark):
    date_cases = [("2025-03-01", date(2025, 3, 1)), ("soon", None)]
    assert_maps(
        spark, "string", lambda v: lenient_cast(v, StringType(), "date"), date_cases
    )
    int_cases = [(5, 5), (2**40, None)]
    assert_maps(
        spark, "bigint", lambda v: lenient_cast(v, LongType(), "int"), int_cases
    )


@pytest.mark.alone
def test_epoch_seconds_treats_timestamp_ntz_as_utc_in_any_session_time_zone(spark):
    cases = [(datetime(1970, 1, 2, 0, 0, 1, 500_000), 86_401.5)]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_maps(
            spark,
            "timestamp_ntz",
            lambda v: epoch_seconds(v, TimestampNTZType()),
            cases,
        )


def test_floor_bin_rounds_down_positive_and_negative_values(spark):
    cases = [(1999, 1990), (2000, 2000), (-5, -10), (None, None)]
    assert_maps(spark, "int", lambda value: floor_bin(value, 10), cases)


def test_range_label_uses_inclusive_bounds_and_first_match(spark):
    def to_label(value):
        return range_label(
            value, {"few": (1, 3), "some": (3, 9)}, missing="?", otherwise="many"
        )

    cases = [
        (None, "?"),
        (0, "many"),
        (1, "few"),
        (3, "few"),
        (9, "some"),
        (10, "many"),
    ]
    assert_maps(spark, "int", to_label, cases)


def test_unlisted_labels_sort_last(spark):
    cases = [("b", 0), ("a", 1), ("z", 2), (None, 2)]
    assert_maps(spark, "string", lambda value: label_sort_key(value, ["b", "a"]), cases)


def test_tag_predicates_never_return_null(spark):
    tags = ["x", "it's \\"]
    predicates = [
        has_any_tag("value", tags),
        has_any_tag("value", []),
        has_null_tag("value"),
    ]
    cases = [
        (None, [False, False, False]),
        ([], [False, False, False]),
        (["a", "x"], [True, False, False]),
        (["it's \\"], [True, False, False]),
        (["X", None], [False, False, True]),
        ([None, "x"], [True, False, True]),
    ]
    assert_maps(
        spark, "array<string>", lambda _: F.array(*map(F.expr, predicates)), cases
    )


def test_id_list_removes_duplicates_and_empty_elements(spark):
    cases = [("a,b,a,", ["a", "b"]), ("\\N", []), ("a, a", ["a", " a"]), (None, None)]
    assert_maps(spark, "string", id_list, cases)


def test_match_key_lowercases_and_trims(spark):
    assert_maps(
        spark, "string", match_key, [(" Épico ", "épico"), ("  ", None), (None, None)]
    )


def test_mean_rounds_half_up_and_median_does_not_interpolate(spark):
    df = make_df(spark, "value int", [(v,) for v in (1, 1, 1, 1, 2, 2, 2, 3, None)])
    assert_rows(df.agg(mean("value", 2), median("value")), [(1.63, 1)])


def test_nan_safe_median_ranks_nan_highest(spark):
    groups = {
        "half": [math.nan, 7.0],
        "most": [math.nan, 1.0, math.nan],
        "none": [None],
    }
    df = make_df(
        spark, "name string, value double", [(k, v) for k in groups for v in groups[k]]
    )
    medians_df = df.groupBy("name").agg(nan_safe_median("value"))
    assert_rows(medians_df, [("half", 7.0), ("most", math.nan), ("none", None)])
