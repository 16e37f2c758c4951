"""Tag co-occurrence within each row's tag array. Tags are never paired across rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.operators.joins import skew_join
from cupel.operators.summaries import union_all
from cupel.sources.scratch import save


def explode_pairs(
    df: DataFrame, tags_col: str, left_col: str, right_col: str
) -> DataFrame:
    """Explode an array into one row per pair with ``left_col < right_col``, without a shuffle.

    Duplicate elements produce duplicate pairs, and null elements are ignored.
    """
    sorted_df = df.filter(F.array_size(tags_col) >= 2).withColumn(
        tags_col, F.sort_array(tags_col)
    )
    exploded_df = sorted_df.select(
        "*", F.posexplode(tags_col).alias("_index", left_col)
    )
    pairs_df = exploded_df.withColumn(
        right_col, F.explode(_drop_first(tags_col, F.col("_index") + 1))
    )
    return pairs_df.filter(F.col(left_col) < F.col(right_col)).drop(tags_col, "_index")


def aggregate_by_tags(
    df: DataFrame, group_cols: Sequence[str], tags_col: str, measures: Sequence[str]
) -> DataFrame:
    """Sum measures overall, per tag and per tag pair in a single aggregation.

    ``tags_col`` must hold sorted arrays of distinct tags. In the result, ``tag_a`` and ``tag_b``
    are both null for the total and equal for a single tag. Pre-aggregate to one row per distinct
    tag set so that each set is exploded only once.
    """
    null_tag = F.array(F.lit(None).cast("string"))
    exploded_df = df.select(
        "*", F.posexplode(F.concat(null_tag, tags_col)).alias("_index", "tag_a")
    )
    paired_tags = F.when(F.col("_index") == 0, null_tag).otherwise(
        _drop_first(tags_col, F.col("_index") - 1)
    )
    return (
        exploded_df.withColumn("tag_b", F.explode(paired_tags))
        .groupBy(*group_cols, "tag_a", "tag_b")
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
    )


def find_frequent_itemsets(
    df: DataFrame,
    group_cols: Sequence[str],
    tags_col: str,
    weight_col: str,
    min_support_col: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Find tag sets of any size whose weighted support meets their group's ``min_support_col``.

    ``tags_col`` must hold sorted arrays of distinct tags, and ``group_cols`` must be non-null.
    Returns ``group_cols``, ``tags_col`` and the totals of ``weight_col`` and ``sum_cols``.
    Only frequent itemsets are extended, one tag at a time (Apriori; Agrawal and Srikant, 1994),
    so a long array is expanded only along combinations that many rows share.
    """
    group_keys = [*group_cols, min_support_col]
    measures = [weight_col, *sum_cols]
    sum_exprs = [F.sum(measure).alias(measure) for measure in measures]
    prefixes_df = df.select(
        *group_keys,
        *measures,
        F.col(tags_col).alias("_rest"),
        F.slice(tags_col, 1, 0).alias(tags_col)
    )
    frequent_dfs = []
    while True:
        extended_df = (
            prefixes_df.select("*", F.posexplode("_rest").alias("_index", "_tag"))
            .withColumn(tags_col, F.array_append(tags_col, F.col("_tag")))
            .withColumn("_rest", _drop_first("_rest", F.col("_index") + 1))
        )
        candidates = save(
            extended_df.groupBy(*group_keys, tags_col, "_rest").agg(*sum_exprs)
        )
        frequent_df = candidates.rows.groupBy(*group_keys, tags_col).agg(*sum_exprs)
        frequent_df = frequent_df.filter(F.col(weight_col) >= F.col(min_support_col))
        frequent_dfs.append(frequent_df.select(*group_cols, tags_col, *measures))
        if candidates.count == 0:
            return union_all(frequent_dfs)
        prefixes_df = skew_join(
            candidates.rows.filter(F.array_size("_rest") > 0),
            frequent_df.select(*group_cols, tags_col),
            [*group_cols, tags_col],
            "left_semi",
        )


def _drop_first(array_col: str, n: Column) -> Column:
    """Return the array without its first ``n`` elements."""
    return F.slice(array_col, n + 1, F.array_size(array_col))
