"""Top-k selection per group and deduplication.

Spark applies a ``row_number() <= k`` limit both before and after the shuffle, so each input
partition sends at most ``k`` rows per key and a hot key costs no more than any other.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SORT_TERM = re.compile(r"(?is)(.+?)(?:\s+(asc|desc))?(?:\s+nulls\s+(first|last))?")


def sort_order(term: str | Column) -> Column:
    """Parse a SQL sort expression, such as ``"votes DESC NULLS LAST"``, into a Column."""
    if isinstance(term, Column):
        return term
    expression, direction, null_order = _SORT_TERM.fullmatch(term.strip()).groups()
    method = (direction or "asc") + (f"_nulls_{null_order}" if null_order else "")
    return getattr(F.expr(expression), method.lower())()


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``rank_col``."""
    window = Window.partitionBy(*keys).orderBy(*map(sort_order, order))
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= limit
    )


def deduplicate(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = ()
) -> DataFrame:
    """Keep one complete row per key: the first by ``order``, or an arbitrary row if it is empty.

    Null is treated like any other key value.
    """
    if not order:
        return df.dropDuplicates(list(keys))
    return top_per_group(df, keys, order, 1, "_place").drop("_place")
