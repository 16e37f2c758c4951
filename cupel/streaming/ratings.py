"""Streaming jobs for the rating change feed. None uses a watermark, so late data is kept."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cupel.functions.numbers import to_real
from cupel.operators.joins import filter_by_keys, skew_join
from cupel.ratings.feed import is_valid_change, merge_changes
from cupel.sources.lake import Table
from cupel.sources.merges import upsert
from cupel.sources.scratch import temporarily
from cupel.streaming.ledger import append_new_rows, get_day_partitions
from cupel.streaming.plumbing import start
from cupel.titles.job import RATING_RANGE

LATENESS_THRESHOLD = "1 HOUR"
MAX_UNRATED_PERCENT = 1


def upsert_latest_ratings(
    feed: DataFrame, target: Table, interval: str | None = None
) -> StreamingQuery:
    """Merge the latest valid rating change for each title into ``target``."""
    return start(feed, target, lambda batch, _: merge_changes(target, batch), interval)


def ingest_changes(
    feed: DataFrame, accepted: Table, quarantine: Table, interval: str | None = None
) -> StreamingQuery:
    """Append valid changes to ``accepted`` and invalid ones to ``quarantine``.

    Changes are deduplicated by ``change_id``, and late arrivals are flagged with ``is_late``.
    """

    def write_batch(batch: DataFrame, _: int) -> None:
        day_partitions = get_day_partitions(batch)
        for table, condition in (
            (accepted, is_valid_change()),
            (quarantine, ~is_valid_change()),
        ):
            append_new_rows(
                table, batch.filter(condition), ["change_id"], day_partitions
            )

    is_late = F.expr(f"published_at - changed_at > INTERVAL {LATENESS_THRESHOLD}")
    flagged_changes = feed.withColumns(
        {"is_late": is_late, "day": F.to_date("published_at")}
    )
    return start(flagged_changes, accepted, write_batch, interval)


def check_daily(
    feed: DataFrame, target: Table, interval: str | None = None
) -> StreamingQuery:
    """Maintain a data quality result per publication day for upsert events, including duplicates.

    The state is one row of counters per day, so read the feed from a
    :func:`cupel.streaming.plumbing.small_state_session`.
    """
    rating = F.col("rating")
    daily_counts = (
        feed.filter("op = 'upsert'")
        .withColumn("rating", to_real(F.col("average_rating")))
        .groupBy(F.to_date("published_at").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("tconst")).alias("null_ids"),
            F.count_if(rating.isNull()).alias("null_ratings"),
            F.count_if(~rating.between(*RATING_RANGE)).alias("out_of_range"),
        )
    )
    passed = F.expr(
        f"null_ids + out_of_range = 0 AND 100 * null_ratings <= {MAX_UNRATED_PERCENT} * row_count"
    )

    def write_batch(batch: DataFrame, _: int) -> None:
        upsert(target, batch, ["day"], ["row_count DESC"])

    return start(
        daily_counts.withColumn("passed", passed),
        target,
        write_batch,
        interval,
        "update",
    )


def count_series_activity(
    feed: DataFrame,
    episodes: DataFrame,
    change_log: Table,
    target: Table,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain counts of upserts, deletes and distinct changed episodes per series and event date.

    Each change is appended to ``change_log`` once per series. Counts are recomputed from that table
    only for the series and days in the current micro-batch. ``episodes`` must contain distinct
    ``(series_id, episode_id)`` pairs.
    """

    def write_batch(batch: DataFrame, _: int) -> None:
        with temporarily(skew_join(batch, episodes, "episode_id")) as joined:
            day_partitions = get_day_partitions(joined)
            append_new_rows(
                change_log, joined, ["change_id", "series_id"], day_partitions
            )
            counts = (
                filter_by_keys(
                    change_log.read(day_partitions), joined.select("series_id", "day")
                )
                .groupBy("series_id", "day")
                .agg(
                    F.count_if(F.col("op") == "upsert").alias("upserts"),
                    F.count_if(F.col("op") == "delete").alias("deletes"),
                    F.count_distinct("episode_id").alias("episodes_touched"),
                )
            )
            upsert(target, counts, ["series_id", "day"], bucket_by=["day"])

    changes = feed.filter(is_valid_change()).selectExpr(
        "change_id", "tconst AS episode_id", "op", "to_date(changed_at) AS day"
    )
    return start(changes, target, write_batch, interval)
