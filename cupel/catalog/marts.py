"""Gold tables for the catalogue job, aggregated from works of all kinds.

A work is counted once per element of its genre array. Means and medians ignore nulls.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.catalog.works import MIN_TRUSTED_POPULARITY, decade
from cupel.functions.labels import label_sort_key, range_label
from cupel.operators.summaries import count_and_median, mean, median
from cupel.operators.tags import explode_pairs

# Episode count buckets, plus the labels for out-of-range and null counts.
EPISODE_BUCKETS = {"1": (1, 1), "2-12": (2, 12), "13-24": (13, 24), "25-52": (25, 52)}
OTHER_LENGTH, UNKNOWN_LENGTH = "53+", "sem_info"


def genre_stats(works: DataFrame) -> DataFrame:
    """Aggregate total and popular work counts, scores and popularity by kind and genre."""
    popular_count = F.count_if(F.col("popularity") >= MIN_TRUSTED_POPULARITY).alias(
        "popular_items"
    )
    return (
        works.withColumn("genre", F.explode("genres"))
        .groupBy("kind", "genre")
        .agg(*_score_aggregates(), _median_popularity(), popular_count)
        .orderBy("kind", F.desc("items"), "genre")
    )


def genre_pair_stats(works: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and median score by kind and genre pair."""
    pairs_df = explode_pairs(works, "genres", "genre_a", "genre_b")
    return (
        count_and_median(pairs_df, ["kind", "genre_a", "genre_b"], "average_score")
        .withColumnsRenamed({"count": "items", "median": "median_score"})
        .orderBy("kind", F.desc("items"), "genre_a", "genre_b")
    )


def decade_stats(works: DataFrame) -> DataFrame:
    """Aggregate work counts, scores and popularity by kind and start decade."""
    stats_df = works.groupBy("kind", decade()).agg(
        *_score_aggregates(), _median_popularity()
    )
    return stats_df.orderBy("kind", "decade")


def format_stats(works: DataFrame) -> DataFrame:
    """Aggregate work counts and scores by kind and release format, including null formats."""
    stats_df = works.groupBy("kind", "format").agg(*_score_aggregates())
    return stats_df.orderBy("kind", F.desc("items"), "format")


def episode_bucket_stats(works: DataFrame) -> DataFrame:
    """Aggregate anime counts and scores by episode count bucket, shortest first."""
    bucket = range_label(
        F.col("episodes"),
        EPISODE_BUCKETS,
        missing=UNKNOWN_LENGTH,
        otherwise=OTHER_LENGTH,
    )
    return (
        works.filter(F.col("kind") == "anime")
        .groupBy(bucket.alias("bucket"))
        .agg(*_score_aggregates())
        .orderBy(label_sort_key(F.col("bucket"), [*EPISODE_BUCKETS, OTHER_LENGTH]))
    )


def _score_aggregates() -> list[Column]:
    return [
        F.count("*").alias("items"),
        mean("average_score", 2).alias("avg_score"),
        median("average_score").alias("median_score"),
    ]


def _median_popularity() -> Column:
    return median("popularity").alias("median_popularity")
