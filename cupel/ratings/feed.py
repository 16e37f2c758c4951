"""Process the rating change feed, which contains duplicates, late-arriving changes and deletes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.numbers import to_integer, to_real
from cupel.operators.changes import build_scd2_history
from cupel.operators.joins import filter_by_keys, skew_join
from cupel.operators.summaries import union_all
from cupel.sources.lake import Table
from cupel.sources.merges import upsert
from cupel.sources.scratch import split, temporarily
from cupel.titles.job import RATING_RANGE

LATEST_FIRST = ("changed_at DESC NULLS LAST", "change_id DESC")


def is_valid_change() -> Column:
    """Return whether a change has a title ID, a timestamp and a supported operation. Never null."""
    return F.expr(
        "tconst IS NOT NULL AND changed_at IS NOT NULL "
        "AND op IS NOT NULL AND op IN ('upsert', 'delete')"
    )


def parse_changes(feed: DataFrame) -> DataFrame:
    """Filter to valid changes and cast their measures. Out-of-range ratings become null."""
    is_deleted = (F.col("op") == "delete").alias("deleted")
    return feed.filter(is_valid_change()).select(
        "tconst", "change_id", "changed_at", *_parse_measures(), is_deleted
    )


def monthly_batches(feed: DataFrame) -> list[DataFrame]:
    """Split the feed into one batch per publication month."""
    return split(feed, F.trunc(F.to_date("published_at"), "month"))


def load_ratings(table: Table, ratings: DataFrame) -> None:
    """Upsert a full snapshot, overriding earlier snapshots but never changes from the feed.

    Duplicate titles within the snapshot are resolved by keeping the row with the most votes.
    """
    parsed = ratings.filter(F.col("tconst").isNotNull()).select(
        "tconst", *_parse_measures()
    )
    snapshot = parsed.selectExpr(
        "*", "bigint(NULL) AS change_id", "CAST(NULL AS timestamp_ntz) AS changed_at"
    )
    dedup_order = ["votes DESC NULLS LAST", "rating DESC NULLS LAST"]
    upsert(table, snapshot, ["tconst"], LATEST_FIRST, within_batch=dedup_order)


def merge_changes(table: Table, batch: DataFrame) -> None:
    """Merge a batch of the feed into the current ratings, keeping the latest change per title."""
    upsert(table, parse_changes(batch), ["tconst"], LATEST_FIRST, "deleted")


def update_series_summary(
    summary: Table, ratings: Table, episodes: DataFrame, batch: DataFrame
) -> None:
    """Merge a batch into the episode ratings and update the summary of each affected series.

    Both tables are bucketed by series, so only the buckets of affected series are read. Their
    summaries are recomputed rather than adjusted by deltas, so it is safe to replay a batch or to
    retry after a failure between the two writes. ``episodes`` must contain distinct
    ``series_id``, ``episode_id`` pairs.
    """
    changes = parse_changes(batch).withColumnRenamed("tconst", "episode_id")
    with temporarily(skew_join(changes, episodes, "episode_id")) as episode_changes:
        keys = ["series_id", "episode_id"]
        buckets = upsert(
            ratings,
            episode_changes,
            keys,
            LATEST_FIRST,
            "deleted",
            bucket_by=["series_id"],
        )
        summary_updates = _summarise_series(
            ratings.read(buckets), episode_changes.select("series_id").distinct()
        )
        upsert(summary, summary_updates, ["series_id"], deleted="deleted")


def _summarise_series(ratings: DataFrame, affected_series: DataFrame) -> DataFrame:
    """Aggregate episode ratings for each affected series.

    The union retains series with no active episodes so that they can be marked as deleted.
    """
    return (
        union_all([filter_by_keys(ratings, affected_series), affected_series])
        .groupBy("series_id")
        .agg(
            F.count("change_id").alias("live_episodes"),
            F.avg("rating").alias("avg_rating"),
            F.sum("votes").alias("total_votes"),
            (F.count("change_id") == 0).alias("deleted"),
        )
    )


def rating_history(feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each title's rating, with validity intervals."""
    return build_scd2_history(
        parse_changes(feed),
        ["tconst"],
        "changed_at",
        ["rating"],
        "deleted",
        period="24 * unix_date(date(changed_at)) + hour(changed_at)",
        prefer=["change_id DESC"],
    )


def ratings_as_of(feed: DataFrame, as_of: str) -> DataFrame:
    """Return each title's point-in-time rating, both as known at ``as_of`` and as it actually was.

    Late-arriving changes can make the two differ, in which case the title is marked ``restated``.
    Titles that were active in neither view are excluded.
    """
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    rating, _ = _parse_measures()
    change = F.struct(
        "changed_at", "change_id", (F.col("op") == "upsert").alias("live"), rating
    )
    latest_changes = (
        feed.filter(is_valid_change() & (F.col("changed_at") <= cutoff))
        .groupBy("tconst")
        .agg(
            F.max(F.when(F.col("published_at") <= cutoff, change)).alias("known"),
            F.max(change).alias("actual"),
        )
    )
    comparison = latest_changes.filter("known.live OR actual.live").selectExpr(
        "tconst",
        "known.live IS TRUE AS known_live",
        "if(known.live, known.rating, NULL) AS known_rating",
        "actual.live AS actual_live",
        "if(actual.live, actual.rating, NULL) AS actual_rating",
    )
    is_unchanged = F.expr("known_live = actual_live AND known_rating <=> actual_rating")
    return comparison.withColumn("restated", ~is_unchanged)


def _parse_measures() -> list[Column]:
    rating = to_real(F.col("average_rating"))
    return [
        F.when(rating.between(*RATING_RANGE), rating).alias("rating"),
        to_integer(F.col("num_votes")).alias("votes"),
    ]
