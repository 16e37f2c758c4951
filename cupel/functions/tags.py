"""Expressions over arrays of tags, such as genres."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.functions.text import sql_string


def tag_set(tags: Column) -> Column:
    """Return the distinct tags in ascending order, or an empty array for null input."""
    return F.sort_array(F.array_distinct(F.coalesce(tags, F.array())))


def has_any_tag(tags: str, target_tags: Sequence[str]) -> str:
    """Build a non-nullable SQL predicate that checks if the array contains any target tag."""
    return f"(arrays_overlap({tags}, array({', '.join(map(sql_string, target_tags))})) IS TRUE)"


def has_null_tag(tags: str) -> str:
    """Build a non-nullable SQL predicate that checks if the array contains a null element."""
    return f"(exists({tags}, tag -> tag IS NULL) IS TRUE)"
