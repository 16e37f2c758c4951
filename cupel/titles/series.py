"""Series rating analytics over the Silver title tables. Duplicate rows do not affect results.

The data can be heavily skewed towards one series, so no window runs over a series' raw rows. Rows
are first aggregated by season or rating, limited before the shuffle, or scanned in blocks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.text import is_known
from cupel.operators.joins import skew_join
from cupel.operators.ranking import top_per_group
from cupel.operators.sequences import find_sequence_gaps, add_running_totals_and_lags
from cupel.sources.scratch import materialize
from cupel.titles.lookups import (
    EPISODE_KEYS,
    most_voted_ratings,
    highest_ratings,
    numbered_episodes,
    series_episodes,
    with_label,
)


def top_episodes(
    episode: DataFrame, ratings: DataFrame, basics: DataFrame, limit: int = 3
) -> DataFrame:
    """Return each series' highest-rated episodes, breaking ties by most votes, then lowest id."""
    rated = skew_join(
        series_episodes(episode), most_voted_ratings(ratings), "episode_id"
    )
    top_n = top_per_group(
        rated, ["series_id"], ["rating DESC", "votes DESC", "episode_id"], limit
    )
    titles = basics.selectExpr("title_id", "primary_title AS title")
    return with_label(top_n, "episode_id", titles).select(
        "series_id", "place", "episode_id", "title", "rating", "votes"
    )


def audience_ranking(episode: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rank series by total votes and compute their vote-weighted rating. Ties share a rank."""
    rated = skew_join(
        series_episodes(episode), most_voted_ratings(ratings), "episode_id"
    )
    series_stats = rated.groupBy("series_id").agg(
        F.count("*").alias("rated_episodes"),
        F.sum("votes").alias("total_votes"),
        F.expr("sum(rating * votes) / sum(votes) AS weighted_rating"),
    )
    order_by = ["total_votes DESC", "series_id"]
    numbered = add_running_totals_and_lags(
        series_stats, [], order_by, totals={"place": F.lit(1)}
    )
    ranks = numbered.groupBy("total_votes").agg(F.min("place").alias("audience_rank"))
    return skew_join(numbered, ranks, "total_votes").select(
        *series_stats.columns, "audience_rank"
    )


def season_trend(episode: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each season's mean rating with the previous season's and the series' running mean."""
    seasons = (
        _join_numbered_episode_ratings(episode, ratings)
        .groupBy("series_id", "season")
        .agg(F.count("*").alias("episodes"), F.sum("rating").alias("points"))
        .withColumn("avg_rating", F.col("points") / F.col("episodes"))
    )
    window = Window.partitionBy("series_id").orderBy("season")
    return seasons.select(
        "series_id",
        "season",
        "episodes",
        "avg_rating",
        F.lag("season").over(window).alias("previous_season"),
        F.lag("avg_rating").over(window).alias("previous_avg_rating"),
        (F.sum("points").over(window) / F.sum("episodes").over(window)).alias(
            "running_avg_rating"
        ),
    )


def rating_curve(
    episode: DataFrame, ratings: DataFrame, window_size: int = 5
) -> DataFrame:
    """Number each series' episodes in viewing order and add a moving average rating.

    The average covers the last ``window_size`` episodes, including the current one.
    """
    with_lags = add_running_totals_and_lags(
        _join_numbered_episode_ratings(episode, ratings),
        ["series_id"],
        ["season", "episode", "episode_id"],
        totals={"sequence_no": F.lit(1)},
        previous={"earlier": ("rating", window_size - 1)},
    )
    moving_avg = F.aggregate("earlier", "rating", lambda acc, x: acc + x) / (
        F.array_size("earlier") + 1
    )
    return with_lags.select(
        *EPISODE_KEYS,
        "season",
        "episode",
        "rating",
        "sequence_no",
        moving_avg.alias("moving_rating")
    )


def rating_outliers(
    episode: DataFrame,
    ratings: DataFrame,
    min_deviation: float = 2.0,
    min_episodes: int = 5,
) -> DataFrame:
    """Return episodes rated at least ``min_deviation`` away from their series' exact median."""
    rated = materialize(
        skew_join(series_episodes(episode), highest_ratings(ratings), "episode_id")
    )
    series_window = Window.partitionBy("series_id")
    medians = (
        rated.groupBy("series_id", "rating")
        .count()
        .withColumn("up_to", F.sum("count").over(series_window.orderBy("rating")))
        .withColumn("episodes", F.sum("count").over(series_window))
        .filter((F.col("episodes") >= min_episodes) & F.expr("2 * up_to >= episodes"))
        .groupBy("series_id")
        .agg(F.min("rating").alias("series_median"))
    )
    return (
        skew_join(rated, medians, "series_id")
        .withColumn("deviation", F.round(F.col("rating") - F.col("series_median"), 3))
        .filter(F.abs("deviation") >= min_deviation)
        .select(*EPISODE_KEYS, "rating", "series_median", "deviation")
    )


def numbering_gaps(episode: DataFrame) -> DataFrame:
    """Find contiguous ranges of missing episode numbers between 1 and each season's maximum."""
    numbered = episode.filter(
        is_known(F.col("series_id")) & F.expr("season >= 1 AND episode >= 1")
    )
    gaps = find_sequence_gaps(numbered, ["series_id", "season"], "episode")
    return gaps.withColumn("missing_episodes", F.col("gap_to") - F.col("gap_from") + 1)


def _join_numbered_episode_ratings(episode: DataFrame, ratings: DataFrame) -> DataFrame:
    return skew_join(numbered_episodes(episode), highest_ratings(ratings), "episode_id")
