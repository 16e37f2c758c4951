"""Binning and labelling expressions for grouping and sorting reports."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_bin(value: Column, width: int) -> Column:
    """Return the lower bound of a value's bin: at width 10, 1999 maps to 1990 and -5 to -10."""
    return (F.floor(value / width) * width).try_cast("int")


def range_label(
    value: Column,
    ranges: Mapping[str, tuple[float, float]],
    *,
    missing: str,
    otherwise: str
) -> Column:
    """Return the label of the first inclusive range that contains the value."""
    label = F.when(value.isNull(), missing)
    for name, (low, high) in ranges.items():
        label = label.when(value.between(low, high), name)
    return label.otherwise(otherwise)


def map_values(
    value: Column, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map discrete values, returning ``default`` for null and unmapped values."""
    result = F.when(value.isNull(), F.lit(default))
    for old, new in mapping.items():
        result = result.when(value == old, F.lit(new))
    return result.otherwise(F.lit(default))


def label_sort_key(label: Column, order: Sequence[str]) -> Column:
    """Return a sort key that follows the given label order, with unlisted labels last."""
    return map_values(
        label, {name: index for index, name in enumerate(order)}, len(order)
    )
