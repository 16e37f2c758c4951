"""Suggest initial casts and quality checks for a new source by profiling its data."""

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.numbers import has_fraction, to_integer, to_real
from cupel.functions.text import is_known
from cupel.quality.profile import COLUMN_KEYS, count_rows_where, value_counts

_MIN_CASTABLE_FRACTION = 0.95
"""Fraction of a column's non-missing values that must cast to a type for it to be suggested."""

_MIN_KEY_UNIQUENESS = 0.9
"""Minimum ratio of distinct values to rows for an ID-like column to be treated as a key."""

_RANGE_QUANTILES = (0.01, 0.5, 0.99)
"""The lower, median and upper quantiles that describe a column's typical range."""

_LONG_TAIL_RATIO = 20
"""Ratio of p99 to median above which a column is treated as a growing count with no upper bound."""


def suggest_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Suggest a cast and null, uniqueness and range checks for each raw string column.

    Returns ``table_name``, ``column_name``, ``suggestion``, its ``declaration`` as JSON, whether it
    passes after the suggested casts (``holds``), and the ``evidence``. Thresholds allow for normal
    variation. A key with a few duplicates or a range with a few outliers is suggested even though
    the check fails, because those rows are more likely to be errors than valid data. Until they
    are cleaned, an ``observed_range`` that includes the outliers can be used instead.
    """
    name = F.col("column_name")
    row_count = F.col("rows")
    null_count = F.col("nulls")
    min_value = F.col("lowest")
    max_value = F.col("highest")
    is_numeric = F.col("type").isNotNull()
    low, high = F.col("low"), F.col("high")
    is_measure = is_numeric & ~F.col("is_key") & (max_value - min_value < math.inf)
    in_bounds = (min_value >= low) & F.coalesce(max_value <= high, F.lit(True))
    range_evidence = F.format_string("values run from %s to %s", min_value, max_value)

    # Allow three standard errors plus 10% for drift, rounded up to three decimal places.
    null_rate = null_count / row_count
    threshold = (
        F.ceil(
            1000
            * (1.1 * null_rate + 3 * F.sqrt(null_rate * (1 - null_rate) / row_count))
        )
        / 1000
    )

    suggestions = F.array(
        _build_suggestion(
            "cast",
            is_numeric,
            {"column": name, "to": F.col("type")},
            F.format_string("%d of %d known values read as numbers", "typed", "known"),
        ),
        _build_suggestion(
            "not_null",
            null_count == 0,
            {"column": name},
            F.format_string("no null in %d rows", row_count),
        ),
        _build_suggestion(
            "max_null_fraction",
            (null_count > 0) & (threshold < 1),
            {"column": name, "limit": threshold},
            F.format_string("%d of %d rows are null", null_count, row_count),
        ),
        _build_suggestion(
            "unique",
            F.col("is_key"),
            {"columns": F.array(name)},
            F.format_string("%d distinct values in %d rows", "keys", row_count),
            holds=F.col("keys") == row_count,
        ),
        _build_suggestion(
            "range",
            is_measure,
            {"column": name, "min": low, "max": high},
            range_evidence,
            in_bounds,
        ),
        _build_suggestion(
            "observed_range",
            is_measure & ~in_bounds,
            {
                "type": F.lit("range"),
                "column": name,
                "min": F.least(low, min_value),
                "max": F.when(high.isNotNull(), F.greatest(high, max_value)),
            },
            range_evidence,
        ),
    )
    column_stats = _with_plausible_range(_compute_column_stats(tables))
    return column_stats.select(*COLUMN_KEYS, F.inline(F.array_compact(suggestions)))


def as_declaration(suggestions: DataFrame) -> dict[str, dict]:
    """Convert the passing suggestions to a job config of ``casts`` and ``checks`` per table."""
    config: dict[str, dict] = {}
    for row in (
        suggestions.filter("holds").orderBy(*COLUMN_KEYS, "suggestion").collect()
    ):
        table_config = config.setdefault(row.table_name, {"casts": {}, "checks": []})
        arguments = json.loads(row.declaration)
        if row.suggestion == "cast":
            table_config["casts"][row.column_name] = arguments["to"]
        else:
            table_config["checks"].append(arguments)
    return config


def _compute_column_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's null count, distinct count, range and narrowest numeric ``type``.

    ``type`` is null for non-numeric columns. Columns of empty tables are omitted.
    """
    value = F.col("value")
    candidate_casts = {
        "int": to_integer(value),
        "bigint": to_integer(value, "bigint"),
        "double": to_real(value),
    }
    type_stats = []
    for dtype in candidate_casts:
        number = F.col(dtype).cast("double")
        is_castable = number.isNotNull()
        fits_type = (
            is_castable if dtype == "double" else is_castable & ~has_fraction(value)
        )
        type_stats.append(
            F.struct(
                F.lit(dtype).alias("type"),
                count_rows_where(fits_type).alias("fitting"),
                count_rows_where(is_castable).alias("typed"),
                F.count(number).alias("numbers"),
                F.min(number).alias("lowest"),
                F.max(number).alias("highest"),
                F.try_divide(
                    F.sum(number * F.col("n")), count_rows_where(is_castable)
                ).alias("mean"),
                # Distinct strings imply distinct numbers only if all are in canonical form.
                F.bool_and(F.col(dtype).cast("string") == value).alias("plain"),
            )
        )
    # Round to four significant digits to limit the distinct values the exact percentile buffers.
    rounded = F.when(
        F.abs("double") < 1e30, F.format_string("%.3e", "double").cast("double")
    )
    column_stats = (
        value_counts(tables)
        .withColumns(candidate_casts)
        .groupBy(*COLUMN_KEYS)
        .agg(
            F.sum("n").alias("rows"),
            count_rows_where(is_known(value)).alias("known"),
            count_rows_where(value.isNotNull()).alias("filled"),
            F.count(value).alias("texts"),
            F.bool_or(F.trim(value).contains(" ")).alias("has_spaces"),
            F.percentile(rounded, list(_RANGE_QUANTILES), F.col("n")).alias("bulk"),
            F.array(*type_stats).alias("readings"),
        )
        .filter("rows > 0")
    )

    min_castable_rows = F.greatest(_MIN_CASTABLE_FRACTION * F.col("known"), F.lit(1.0))
    best_type_stats = F.get(
        F.filter("readings", lambda x: x.fitting >= min_castable_rows), 0
    )
    null_count = F.col("rows") - F.coalesce("typed", "filled")
    distinct_count = F.coalesce("numbers", "texts") + (null_count > 0).cast("int")
    is_id_like = F.coalesce(
        F.col("plain") & (F.col("type") != "double"), ~F.col("has_spaces")
    )
    is_key = F.coalesce(
        is_id_like & (distinct_count >= _MIN_KEY_UNIQUENESS * F.col("rows")),
        F.lit(False),
    )
    return (
        column_stats.withColumn("best", best_type_stats)
        .select("*", "best.*")
        .withColumns({"nulls": null_count, "keys": distinct_count, "is_key": is_key})
    )


def _with_plausible_range(column_stats: DataFrame) -> DataFrame:
    """Add ``low`` and ``high`` bounds that pad the observed range by 10%, excluding outliers.

    The min or max is an outlier if it lies outside the p01-p99 range by more than that range's
    width, or is negative when p01 is not. It is then replaced by p01 or p99. Scales usually end
    at 1, 10 or 100, so the margin never extends past those values.
    """
    p01, median, p99 = (F.col("bulk")[i] for i in range(len(_RANGE_QUANTILES)))
    min_value = F.col("lowest")
    max_value = F.col("highest")
    width = p99 - p01
    zero_floor = F.when(p01 >= 0, 0.0)
    trimmed_stats = column_stats.withColumns(
        {
            "low": F.when(
                min_value < F.greatest(p01 - width, zero_floor), p01
            ).otherwise(min_value),
            "high": F.when(max_value > p99 + width, p99).otherwise(max_value),
        }
    )
    margin = (F.col("high") - F.col("low")) / 10
    scale_max = F.coalesce(
        *(F.when(F.col("high") <= cap, cap) for cap in (1.0, 10.0, 100.0))
    )
    is_bounded = (median <= 0) | (p99 <= _LONG_TAIL_RATIO * median)
    return trimmed_stats.withColumns(
        {
            "low": F.greatest(_round_outward(F.col("low") - margin, -1), zero_floor),
            "high": F.when(
                is_bounded,
                F.least(_round_outward(F.col("high") + margin, 1), scale_max),
            ),
        }
    )


def _round_outward(bound: Column, direction: int) -> Column:
    """Round down (``direction`` -1) or up (1) to a whole number, as a double to avoid overflow."""
    rounded = F.rint(bound)
    return F.when((rounded - bound) * direction < 0, rounded + direction).otherwise(
        rounded
    )


def _build_suggestion(
    suggestion_type: str,
    condition: Column,
    arguments: Mapping[str, Column],
    evidence: Column,
    holds: Column | bool = True,
) -> Column:
    config = {"type": F.lit(suggestion_type), **arguments}
    return F.when(
        condition,
        F.struct(
            F.lit(suggestion_type).alias("suggestion"),
            F.to_json(F.struct(*(v.alias(k) for k, v in config.items()))).alias(
                "declaration"
            ),
            F.lit(holds).alias("holds"),
            evidence.alias("evidence"),
        ),
    )
