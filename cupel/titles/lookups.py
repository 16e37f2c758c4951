"""Deduplicated lookup tables for episodes, titles and people."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.text import is_known
from cupel.operators.joins import skew_join
from cupel.titles.job import RATING_RANGE

EPISODE_KEYS = ["series_id", "episode_id"]


def series_episodes(episode: DataFrame) -> DataFrame:
    """Return the distinct ``(series_id, episode_id)`` pairs where neither id is missing."""
    return _filter_known_ids(episode).select(*EPISODE_KEYS).distinct()


def numbered_episodes(episode: DataFrame) -> DataFrame:
    """Return the lowest ``(season, episode)`` per episode key, ignoring rows missing either."""
    numbered = _filter_known_ids(episode).filter(
        "season IS NOT NULL AND episode IS NOT NULL"
    )
    min_numbering = F.min(F.struct("season", "episode")).alias("first")
    return (
        numbered.groupBy(*EPISODE_KEYS)
        .agg(min_numbering)
        .select(*EPISODE_KEYS, "first.*")
    )


def highest_ratings(ratings: DataFrame, key: str = "episode_id") -> DataFrame:
    """Return the highest valid ``rating`` per title, with the title id aliased to ``key``."""
    max_rating = F.max("average_rating").alias("rating")
    return (
        _filter_valid_ratings(ratings)
        .groupBy(F.col("tconst").alias(key))
        .agg(max_rating)
    )


def most_voted_ratings(ratings: DataFrame) -> DataFrame:
    """Return ``votes`` and ``rating`` from the most-voted valid row for each ``episode_id``.

    Rows with no votes are excluded.
    """
    return (
        _filter_valid_ratings(ratings)
        .filter("num_votes > 0")
        .groupBy(F.col("tconst").alias("episode_id"))
        .agg(
            F.expr("max(struct(num_votes AS votes, average_rating AS rating)) AS best")
        )
        .select("episode_id", "best.*")
    )


def min_label_per_key(labels: DataFrame, key: str) -> DataFrame:
    """Return the minimum non-missing label per id, with the id column renamed to ``key``.

    ``labels`` must have exactly two columns: the id, then the label.
    """
    label_col = labels.columns[1]
    valid_labels = labels.toDF(key, label_col).filter(is_known(F.col(label_col)))
    return valid_labels.groupBy(key).agg(F.min(label_col).alias(label_col))


def with_label(df: DataFrame, key: str, labels: DataFrame) -> DataFrame:
    """Left join each key's minimum non-missing label onto ``df``, handling skewed join keys."""
    return skew_join(df, min_label_per_key(labels, key), key, "left")


def _filter_known_ids(episode: DataFrame) -> DataFrame:
    return episode.filter(is_known(F.col("series_id")) & is_known(F.col("episode_id")))


def _filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.filter(F.col("average_rating").between(*RATING_RANGE))
