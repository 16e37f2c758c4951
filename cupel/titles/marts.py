"""Gold tables of the title job, built from its Silver tables. Duplicate join keys fan out rows.

The inputs grow with the dumps, but compress so well that Spark would auto-broadcast millions of
rows. Sort-merge joins are hinted instead, as they need neither side to fit in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.joins import skew_join
from cupel.operators.summaries import mean, nan_safe_median


def episode_ratings(
    episode: DataFrame, ratings: DataFrame, basics: DataFrame
) -> DataFrame:
    """Return rated episodes in viewing order, with numbering, rating, votes and title if any."""
    titles = basics.selectExpr("title_id AS episode_id", "primary_title AS title")
    return (
        skew_join(
            _join_ratings(episode, ratings), titles.hint("merge"), "episode_id", "left"
        )
        .select(
            "series_id", "episode_id", "season", "episode", "title", "rating", "votes"
        )
        .orderBy("series_id", "season", "episode", "episode_id")
    )


def season_summary(episode: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate rated episodes by series and season: count, mean and median rating, total votes."""
    return (
        _join_ratings(episode, ratings)
        .groupBy("series_id", "season")
        .agg(
            F.count("*").alias("episodes"),
            # Round twice so that floating-point summation order cannot affect halfway cases.
            F.round(mean("rating", 9), 3).alias("avg_rating"),
            F.round(nan_safe_median("rating"), 3).alias("median_rating"),
            F.sum("votes").alias("total_votes"),
        )
        .orderBy("series_id", "season")
    )


def _join_ratings(episode: DataFrame, ratings: DataFrame) -> DataFrame:
    renamed_ratings = ratings.selectExpr(
        "tconst AS episode_id", "average_rating AS rating", "num_votes AS votes"
    )
    return skew_join(episode, renamed_ratings.hint("merge"), "episode_id")
