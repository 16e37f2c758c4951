"""Predefined rating jobs over a directory of raw Parquet tables.

Jobs that write tables take an optional ``lake`` and default to a temporary one.
"""

from pyspark.sql import DataFrame, SparkSession

from cupel.operators.refine import refine
from cupel.ratings import deliveries, feed
from cupel.sources.datasets import read_dataset
from cupel.sources.lake import Lake
from cupel.sources.literals import literal_rows
from cupel.titles.job import EPISODE_STEPS
from cupel.titles.lookups import series_episodes


def quality_gate_publish(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Submit two loads to the quality gate and return the published ratings.

    The first is the ratings snapshot. The second is the change feed, simulating an accidental load.
    """
    lake = lake or Lake.temporary(spark)
    for delivery_number, name in enumerate(("title_ratings", "rating_changes"), 1):
        deliveries.publish_if_valid(
            lake, read_dataset(spark, data_dir, name), delivery_number
        )
    return deliveries.read_published_ratings(lake)


def ratings_upsert(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the ratings snapshot and merge the change feed into it in monthly batches."""
    table = (lake or Lake.temporary(spark)).table("silver", "ratings", "current")
    feed.load_ratings(table, read_dataset(spark, data_dir, "title_ratings"))
    for batch in feed.monthly_batches(read_dataset(spark, data_dir, "rating_changes")):
        feed.merge_changes(table, batch)
    return table.read().select("tconst", "rating", "votes", "changed_at")


def ratings_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build and store the SCD Type 2 history of every title's rating."""
    history = feed.rating_history(read_dataset(spark, data_dir, "rating_changes"))
    return (lake or Lake.temporary(spark)).store(
        "silver", "ratings", "history", history
    )


def ratings_restatement(
    spark: SparkSession, data_dir: str, moment: str = "2025-04-01 00:00:00"
) -> DataFrame:
    """Return month-end ratings as originally reported and as restated by late-arriving changes."""
    return feed.ratings_as_of(read_dataset(spark, data_dir, "rating_changes"), moment)


def series_summary_incremental(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Incrementally update the per-series rating summary from monthly change feed batches."""
    lake = lake or Lake.temporary(spark)
    cleaned_episodes = refine(
        read_dataset(spark, data_dir, "title_episode"), EPISODE_STEPS
    )
    episodes = lake.store(
        "silver", "live_series", "episodes", series_episodes(cleaned_episodes)
    )
    ratings = lake.table("silver", "live_series", "ratings")
    summary = lake.table("gold", "live_series", "summary")
    for batch in feed.monthly_batches(read_dataset(spark, data_dir, "rating_changes")):
        feed.update_series_summary(summary, ratings, episodes, batch)
    if summary.exists():
        return summary.read()
    return literal_rows(
        spark,
        [],
        "series_id string, live_episodes bigint, avg_rating double, total_votes bigint",
    )
