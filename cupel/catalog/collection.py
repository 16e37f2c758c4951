"""Ingestion audits and change data capture: page gaps, duplicates, rejected records and drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.catalog.works import (
    NEWEST_FIRST,
    EXPLODE_RECORDS,
    WORK_KEY,
    Pages,
    filter_valid_records,
    flatten_records,
    rejection_reason_sql,
    build_works,
)
from cupel.functions.labels import floor_bin
from cupel.operators.changes import diff_snapshots
from cupel.operators.joins import filter_by_keys, skew_join
from cupel.operators.refine import explode_records
from cupel.operators.summaries import union_tagged
from cupel.quality.discovery import distribution_shift
from cupel.sources.lake import Table
from cupel.sources.merges import upsert
from cupel.sources.scratch import materialize

TRACKED_COLUMNS = ("average_score", "popularity", "genres")
"""Columns compared to detect changes between two versions of a work."""


def split_pages_by_date(pages: Pages, cutoff_date: str) -> tuple[Pages, Pages]:
    """Split pages into those collected before an ISO date (or undated) and those on or after it."""
    collected_at = F.col("coletado_utc")
    return (
        {
            kind: df.filter(collected_at.isNull() | (collected_at < cutoff_date))
            for kind, df in pages.items()
        },
        {kind: df.filter(collected_at >= cutoff_date) for kind, df in pages.items()},
    )


def find_page_gaps(pages: Pages) -> DataFrame:
    """Count expected, missing, duplicate and empty pages per collector run and year slice."""
    page_metadata = {
        kind: df.filter("pagina >= 1").selectExpr(
            "fonte",
            "ano_fatiamento",
            "pagina",
            "greatest(pagina, page_info.last_page) AS expected",
            "coalesce(array_size(data.id), 0) = 0 AS empty",
        )
        for kind, df in pages.items()
    }
    group_cols = ["kind", "fonte", "ano_fatiamento"]
    # Also emit the next page number for each page, so the first gap appears as a row with no files.
    page_counts_df = (
        union_tagged(page_metadata, "kind")
        .withColumn("step", F.explode(F.lit([0, 1])))
        .groupBy(*group_cols, F.expr("bigint(pagina) + step AS number"))
        .agg(
            F.expr("count_if(step = 0) AS files"),
            F.expr("count_if(step = 0 AND empty) AS empty"),
            F.max("expected").alias("expected"),
        )
    )
    file_count = F.sum("files")
    page_count = F.expr("count_if(files > 0)")
    expected_pages = F.max("expected")
    first_missing = F.expr(
        "if(min(number) > 1, 1, min(number) FILTER (WHERE files = 0))"
    )
    return page_counts_df.groupBy(*group_cols).agg(
        file_count.alias("files"),
        expected_pages.alias("expected_pages"),
        (expected_pages - page_count).alias("missing_pages"),
        F.when(first_missing <= expected_pages, first_missing)
        .try_cast("int")
        .alias("first_missing"),
        (file_count - page_count).alias("repeated_files"),
        F.sum("empty").alias("empty_files"),
    )


def find_duplicate_conflicts(pages: Pages) -> DataFrame:
    """Works collected more than once, and whether their copies disagree."""
    records_df = flatten_records(pages, *TRACKED_COLUMNS).filter(
        F.col("id").isNotNull()
    )
    # Most works have one record, so prefilter with a key-only count before the two distinct counts.
    duplicate_keys_df = (
        records_df.groupBy(*WORK_KEY).count().filter("count > 1").select(*WORK_KEY)
    )
    return (
        skew_join(records_df, duplicate_keys_df, WORK_KEY, "left_semi")
        .groupBy(*WORK_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("file_path").alias("files"),
            F.count_distinct(F.struct(*TRACKED_COLUMNS)).alias("versions"),
            (F.max("average_score").cast("long") - F.min("average_score")).alias(
                "score_spread"
            ),
            F.min("coletado_utc").alias("first_collected"),
            F.max("coletado_utc").alias("last_collected"),
        )
    )


def get_rejected_records(pages: Pages) -> DataFrame:
    """Return each rejected record with its source location, ``reason`` and full payload."""
    record_key = ["kind", "file_path", "position"]
    records_by_kind = {
        kind: explode_records(df, EXPLODE_RECORDS).selectExpr(
            "file_path",
            "position",
            "record.id AS id",
            "record.start_date.year AS start_year",
            "record.genres AS genres",
            "record",
        )
        for kind, df in pages.items()
    }
    accepted_keys_df = build_works(pages, "id").select(*record_key)
    return (
        union_tagged(records_by_kind, "kind")
        .join(accepted_keys_df, record_key, "left_anti")
        .selectExpr(
            *record_key,
            "id",
            f"coalesce({rejection_reason_sql()}, 'duplicate') AS reason",
            "record",
        )
    )


def capture_changes(old_pages: Pages, new_pages: Pages) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots.

    The new snapshot may cover only some year slices, so a work counts as deleted only if its slice
    was re-ingested.
    """
    old_df, new_df = (
        build_works(pages, *TRACKED_COLUMNS, page_columns=["ano_fatiamento"]).select(
            *WORK_KEY, *TRACKED_COLUMNS, "ano_fatiamento"
        )
        for pages in (old_pages, new_pages)
    )
    changes_df = diff_snapshots(old_df, new_df, WORK_KEY, TRACKED_COLUMNS)
    reingested_slices_df = _get_year_slices(new_pages).withColumn(
        "revisited", F.lit(True)
    )
    changes_with_slice_df = changes_df.withColumn(
        "ano_fatiamento", F.col("old.ano_fatiamento")
    )
    return (
        skew_join(
            changes_with_slice_df,
            reingested_slices_df,
            ["kind", "ano_fatiamento"],
            "left",
        )
        .filter("change_type != 'delete' OR revisited")
        .selectExpr(
            *WORK_KEY,
            "change_type",
            "old.average_score AS old_score",
            "new.average_score AS new_score",
            "old.popularity AS old_popularity",
            "new.popularity AS new_popularity",
        )
    )


def measure_field_drift(old_pages: Pages, new_pages: Pages) -> DataFrame:
    """Measure distribution drift in record fields within the re-ingested year slices."""
    categorical_cols = ("format", "status", "source", "country")
    reingested_slices_df = _get_year_slices(new_pages)

    def extract_features(pages: Pages) -> DataFrame:
        records_df = flatten_records(
            pages, *categorical_cols, "average_score", page_columns=["ano_fatiamento"]
        )
        return filter_by_keys(records_df, reingested_slices_df).select(
            "kind",
            *categorical_cols,
            floor_bin(F.col("average_score"), 10).alias("score_band"),
            F.array_size("genres").alias("genre_count"),
        )

    return distribution_shift(extract_features(old_pages), extract_features(new_pages))


def merge_records(table: Table, records_df: DataFrame) -> None:
    """Upsert flattened records into a works table, keeping the latest valid record per key."""
    upsert(table, filter_valid_records(records_df), WORK_KEY, NEWEST_FIRST)


def label_merge_actions(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Add an ``action`` column showing whether the merge inserted, replaced or kept each work."""
    lineage = F.struct("file_path", "position")
    prev_lineage = F.col("earlier")
    action = (
        F.when(prev_lineage.isNull(), "inserted")
        .when(prev_lineage == lineage, "kept")
        .otherwise("replaced")
    )
    joined_df = after_df.join(
        before_df.select(*WORK_KEY, lineage.alias("earlier")), WORK_KEY, "left"
    )
    return joined_df.withColumn("action", action).drop("earlier")


def _get_year_slices(pages: Pages) -> DataFrame:
    """Materialize distinct year slices so Spark knows their size and can avoid a shuffle join."""
    slices_by_kind = {kind: df.select("ano_fatiamento") for kind, df in pages.items()}
    return materialize(union_tagged(slices_by_kind, "kind").distinct())
