"""Quoting of names and texts, and the text conventions of raw dumps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_MARKER = "\\N"
"""The two characters that the dumps write for a missing value."""


def column_named(name: str) -> Column:
    """The top-level column with exactly this name, even if it holds dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sql_string(text: str) -> str:
    """The SQL literal of a text, for declarations that are made before any session exists."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_known(value: Column) -> Column:
    """Whether a value is neither null nor the missing-value mark."""
    return value.isNotNull() & (value != MISSING_MARKER)


def id_list(text: Column) -> Column:
    """The distinct ids of a comma-separated list, without empty or missing pieces."""
    return F.array_except(F.split(text, ","), F.array(F.lit(""), F.lit(MISSING_MARKER)))


def match_key(name: Column) -> Column:
    """A name in lower case without outer spaces, for matching; null if nothing is left."""
    return F.nullif(F.lower(F.trim(name)), F.lit(""))
