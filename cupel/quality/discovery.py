"""Data discovery on raw tables: foreign key inference, spelling variants and distribution shift."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.text import is_known
from cupel.operators.joins import skew_join
from cupel.operators.ranking import deduplicate
from cupel.quality.profile import COLUMN_KEYS, count_rows_where, value_counts
from cupel.sources.scratch import materialize


def infer_foreign_keys(
    tables: Mapping[str, DataFrame],
    min_containment: float = 0.8,
    min_uniqueness: float = 0.9,
) -> DataFrame:
    """Infer candidate foreign keys for use in joins and key filters.

    A key is a column whose non-missing values are nearly unique. A ``referring`` column is one
    whose distinct values mostly occur in the ``referenced`` key. A single aggregation collects the
    columns containing each value, which avoids pairwise table joins. If two keys reference each
    other, the direction with the higher containment is marked ``preferred``.
    """
    counts = materialize(
        _known_value_counts(tables).select(
            F.concat_ws(".", *COLUMN_KEYS).alias("referring"), "value", "n"
        )
    )
    column_stats = counts.groupBy("referring").agg(
        F.count("*").alias("distinct_values"), F.sum("n").alias("rows")
    )
    keys = column_stats.filter(
        F.col("distinct_values") / F.col("rows") >= min_uniqueness
    )
    column_sets = counts.groupBy("value").agg(
        F.sort_array(F.collect_set("referring")).alias("columns")
    )
    overlaps = (
        column_sets.groupBy("columns")
        .count()
        .withColumn("referring", F.explode("columns"))
        .withColumn("referenced", F.explode("columns"))
        .filter("referring != referenced")
        .groupBy("referring", "referenced")
        .agg(F.sum("count").alias("matched_values"))
    )
    pair_window = Window.partitionBy(F.sort_array(F.array("referring", "referenced")))
    return (
        overlaps.join(
            keys.selectExpr("referring AS referenced"), "referenced", "left_semi"
        )
        .join(column_stats, "referring")
        .select("referring", "referenced", "distinct_values", "matched_values")
        .withColumn("containment", F.col("matched_values") / F.col("distinct_values"))
        .filter(F.col("containment") >= min_containment)
        .withColumn(
            "preferred",
            F.rank().over(pair_window.orderBy(F.desc("containment"), "referring")) == 1,
        )
    )


def find_spelling_variants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find labels that differ from a more frequent one only in case, accents or separators.

    Returns each ``variant`` with its most frequent (``usual``) spelling and both row counts.
    Grouping by exact value treats variants as distinct, so each one splits a group in a mart.
    """
    normalized = F.collate(
        F.regexp_replace("value", r"[\s\p{Z}_-]+", ""), "UNICODE_CI_AI"
    )
    labels = _known_value_counts(tables).withColumn("letters", normalized)
    join_keys = [*COLUMN_KEYS, "letters"]
    canonical = deduplicate(labels, join_keys, ["n DESC", "value"]).withColumnsRenamed(
        {"value": "usual", "n": "usual_rows"}
    )
    return (
        skew_join(labels, canonical, join_keys)
        .filter("value != usual")
        .selectExpr(
            *COLUMN_KEYS, "value AS variant", "n AS variant_rows", "usual", "usual_rows"
        )
    )


def distribution_shift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Measure each column's distribution shift between two snapshots, including nulls.

    ``shift`` is the total variation distance: the fraction of rows that would have to change value
    for the distributions to match. It is null if either input is empty. Bin continuous columns
    first.
    """
    sides = {"baseline": baseline, "current": current}
    counts = (
        value_counts(sides)
        .groupBy("column_name", "value")
        .agg(
            *(
                count_rows_where(F.col("table_name") == side).alias(side)
                for side in sides
            )
        )
    )
    totals = counts.groupBy("column_name").agg(
        *(F.sum(s).alias(f"{s}_rows") for s in sides)
    )
    baseline_fraction, current_fraction = (
        F.try_divide(side, f"{side}_rows") for side in sides
    )
    return (
        skew_join(counts, totals, "column_name")
        .groupBy(*totals.columns)
        .agg(
            F.expr("count_if(baseline = 0 AND current > 0) AS new_values"),
            F.expr("count_if(baseline > 0 AND current = 0) AS lost_values"),
            (F.sum(F.abs(current_fraction - baseline_fraction)) / 2).alias("shift"),
        )
    )


def _known_value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    return value_counts(tables).filter(is_known(F.col("value")))
