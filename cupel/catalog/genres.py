"""Genre co-occurrence and score analysis. Each genre is counted once per work.

Works are pre-aggregated by distinct genre set or label, so the input size of the window functions
depends on genre cardinality rather than catalogue size.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cupel.catalog.works import MIN_TRUSTED_POPULARITY, decade
from cupel.functions.tags import tag_set
from cupel.operators.joins import skew_join
from cupel.operators.ranking import top_per_group
from cupel.operators.tags import find_frequent_itemsets, aggregate_by_tags
from cupel.sources.scratch import materialize


def compute_pair_lift(works: DataFrame) -> DataFrame:
    """Compute the lift of each genre pair, with mean scores for the pair and for each genre."""
    totals_df = aggregate_by_tags(
        _aggregate_by_genre_set(works),
        ["kind"],
        "genres",
        ["items", "scored", "points"],
    )
    totals_df = materialize(totals_df.withColumn("score", _mean_score()))
    kind_counts_df = totals_df.filter("tag_a IS NULL").selectExpr(
        "kind", "items AS works"
    )
    pairs_df = skew_join(totals_df.filter("tag_a < tag_b"), kind_counts_df, "kind")
    for side in "ab":
        join_keys = ["kind", f"tag_{side}"]
        genre_stats = F.struct("items", "score").alias(side)
        pairs_df = skew_join(
            pairs_df,
            totals_df.filter("tag_a = tag_b").select(*join_keys, genre_stats),
            join_keys,
        )
    return pairs_df.selectExpr(
        "kind",
        "tag_a AS genre_a",
        "tag_b AS genre_b",
        "items",
        "double(items) * works / (double(a.items) * b.items) AS lift",
        "score AS pair_score",
        "a.score AS score_a",
        "b.score AS score_b",
    )


def compute_share_by_decade(works: DataFrame) -> DataFrame:
    """Compute each genre's share and rank per kind and decade, plus its previous-decade share."""
    # Append a null genre as a sentinel to count each decade's works in the same pass.
    genres = F.array_append(tag_set(F.col("genres")), F.lit(None).cast("string"))
    counts_df = (
        works.select("kind", decade(), F.explode(genres).alias("genre"))
        .groupBy("kind", "decade", "genre")
        .agg(F.count("*").alias("items"))
    )

    def prev_decade_window(*partition_cols: str) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.col("decade").cast("long")
        )
        return window.rangeBetween(-10, -10)

    decade_window = Window.partitionBy("kind", "decade")
    shares_df = (
        counts_df.withColumn(
            "follows", F.count("*").over(prev_decade_window("kind")) > 0
        )
        .withColumn("share", F.col("items") / F.max("items").over(decade_window))
        .filter(F.col("genre").isNotNull())
    )
    prev_share = F.coalesce(
        F.max("share").over(prev_decade_window("kind", "genre")), F.lit(0.0)
    )
    return shares_df.withColumns(
        {
            "genre_rank": F.rank().over(decade_window.orderBy(F.desc("items"))),
            "previous_share": F.when(F.col("follows"), prev_share),
        }
    ).drop("follows")


def get_top_works(works: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top-scoring works per kind and genre that meet the popularity threshold."""
    eligible_df = works.filter(
        F.col("average_score").isNotNull()
        & (F.col("popularity") >= MIN_TRUSTED_POPULARITY)
    ).withColumn("genre", F.explode(F.array_distinct("genres")))
    order_by = ["average_score DESC", "popularity DESC", "id"]
    return top_per_group(eligible_df, ["kind", "genre"], order_by, limit).selectExpr(
        "kind",
        "genre",
        "place",
        "id",
        "title_romaji AS title",
        "average_score",
        "popularity",
    )


def find_frequent_combinations(
    works: DataFrame, min_works: int = 5, min_percent: int = 1
) -> DataFrame:
    """Find the genre itemsets that meet minimum support per kind, with their mean scores."""
    genre_sets_df = materialize(_aggregate_by_genre_set(works))
    min_support = F.greatest(
        F.expr(f"(sum(items) * {min_percent:d} + 99) div 100"), F.lit(min_works)
    )
    with_threshold_df = skew_join(
        genre_sets_df,
        genre_sets_df.groupBy("kind").agg(min_support.alias("needed")),
        "kind",
    )
    itemsets_df = find_frequent_itemsets(
        with_threshold_df, ["kind"], "genres", "items", "needed", ["scored", "points"]
    )
    return itemsets_df.select(
        "kind", "genres", "items", _mean_score().alias("avg_score")
    )


def _aggregate_by_genre_set(works: DataFrame) -> DataFrame:
    """Compute the work count, non-null score count and score sum per kind and genre set."""
    return works.groupBy("kind", tag_set(F.col("genres")).alias("genres")).agg(
        F.count("*").alias("items"),
        F.count("average_score").alias("scored"),
        F.sum("average_score").alias("points"),
    )


def _mean_score() -> Column:
    return F.try_divide("points", "scored")
