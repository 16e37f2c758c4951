"""Predefined catalogue jobs and reports over a directory of raw Parquet tables.

Functions that write tables take a ``lake`` and default to a temporary one.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.catalog import collection, genres, insights, marts, models
from cupel.catalog.job import catalog_job
from cupel.catalog.works import (
    BLOCKED_GENRES,
    WORK_KEY,
    YEAR_SLICE_COLUMN,
    read_pages,
    flatten_records,
    build_silver_steps,
    build_works,
)
from cupel.operators.joins import skew_join
from cupel.operators.refine import refine
from cupel.operators.summaries import union_tagged
from cupel.plans.declaration import Mart
from cupel.plans.preview import preview_refresh, reconcile_row_counts
from cupel.plans.run import check_results, load_log
from cupel.plans.runner import check_job, run_job
from cupel.sources.lake import Lake
from cupel.sources.scratch import materialize

SECOND_COLLECTION_DATE = "2025-06-01"
"""The date on which the collector began re-fetching some year slices."""

ORIGIN_STATS_SQL = """
WITH works AS (
  SELECT 'anime' AS kind, country, source, average_score, favourites FROM anime
  UNION ALL
  SELECT 'manga' AS kind, country, source, average_score, favourites FROM manga
)
SELECT kind, country, source,
       count(*) AS items,
       round(avg(average_score), 2) AS avg_score,
       sum(favourites) AS total_favourites,
       count(*) / sum(count(*)) OVER (PARTITION BY kind) AS share_of_kind
FROM works
GROUP BY kind, country, source
"""


def anime_silver_refine(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest the anime pages and transform them into a Silver table of works."""
    return _build_silver_table(spark, data_dir, lake, "anime")


def manga_silver_refine(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest the manga pages and transform them into a Silver table of works."""
    return _build_silver_table(spark, data_dir, lake, "manga")


def silver_gold_refresh(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Run the full job, then add Horror to the blocklist and rebuild Silver and Gold from Bronze."""
    lake = lake or Lake.temporary(spark)
    job = catalog_job(marts=["decade_stats"], strict=False)
    run_job(job, lake, inputs=read_pages(spark, data_dir))
    job = catalog_job(
        marts=["decade_stats"], blocked=[*BLOCKED_GENRES, "Horror"], strict=False
    )
    run_job(job, lake, layers=["gold", "silver"])
    decades_df = lake.read("gold", job.name, "decade_stats")
    return decades_df.select("kind", "decade", "items", "avg_score")


def silver_rule_preview(
    spark: SparkSession, data_dir: str, genre: str = "Horror"
) -> DataFrame:
    """Return the works that blocking ``genre`` would remove or revert to an older version."""
    changes = {}
    for kind, pages in read_pages(spark, data_dir).items():
        current = build_silver_steps(kind)
        proposed = build_silver_steps(kind, [*BLOCKED_GENRES, genre])
        changes[kind] = preview_refresh(pages, refine(pages, current), proposed)
    return union_tagged(changes, "kind")


def silver_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per kind: pages, exploded records and rows dropped by each step."""
    pages = read_pages(spark, data_dir)
    funnels = {
        kind: reconcile_row_counts(df, build_silver_steps(kind))
        for kind, df in pages.items()
    }
    return union_tagged(funnels, "kind")


def gold_sql_refresh(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load Silver, then add a SQL mart by country and source and build only the Gold layer."""
    lake = lake or Lake.temporary(spark)
    job = catalog_job(marts=[], strict=False)
    run_job(job, lake, inputs=read_pages(spark, data_dir))
    run_job(
        replace(job, marts=[Mart("origin_stats", ORIGIN_STATS_SQL)]),
        lake,
        layers=["gold"],
    )
    return lake.read("gold", job.name, "origin_stats")


def load_audit(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return the audit log of table writes after a full run and a next-day Gold refresh."""
    lake = lake or Lake.temporary(spark)
    job = catalog_job(marts=["decade_stats", "format_stats"], strict=False)
    run_job(job, lake, inputs=read_pages(spark, data_dir), run_id="20250701T000000Z")
    run_job(job, lake, layers=["gold"], run_id="20250702T000000Z")
    return load_log(lake, job.name).drop("note", "added", "omitted", "retyped")


def catalog_quality_audit(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Record the result and metrics of each data quality check in the catalogue job."""
    lake = lake or Lake.temporary(spark)
    return check_results(
        check_job(catalog_job(), lake, inputs=read_pages(spark, data_dir))
    )


def genre_stats(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write work counts, scores and popularity per kind and genre."""
    works = _read_works(spark, data_dir, "average_score", "popularity")
    return _store_gold_table(lake, "genre_stats", marts.genre_stats(works))


def genre_pair_stats(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write work counts and median scores per kind and genre pair."""
    works = _read_works(spark, data_dir, "average_score")
    return _store_gold_table(lake, "genre_pair_stats", marts.genre_pair_stats(works))


def decade_stats(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write work counts, scores and popularity per kind and start decade."""
    works = _read_works(spark, data_dir, "average_score", "popularity")
    return _store_gold_table(lake, "decade_stats", marts.decade_stats(works))


def format_stats(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write work counts and scores per kind and release format."""
    works = _read_works(spark, data_dir, "format", "average_score")
    return _store_gold_table(lake, "format_stats", marts.format_stats(works))


def episode_bucket_stats(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write anime counts and scores per episode-count bucket."""
    works = build_works(
        read_pages(spark, data_dir, ["anime"]), "episodes", "average_score"
    )
    return _store_gold_table(
        lake, "episode_bucket_stats", marts.episode_bucket_stats(works)
    )


def genre_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the co-occurrence lift of each genre pair and whether the pair scores higher."""
    return genres.compute_pair_lift(_read_works(spark, data_dir, "average_score"))


def genre_share_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's share of works by decade."""
    return genres.compute_share_by_decade(_read_works(spark, data_dir, "genres"))


def top_works_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring popular works per kind and genre."""
    return genres.get_top_works(
        _read_works(spark, data_dir, "title_romaji", "average_score", "popularity")
    )


def frequent_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genre itemsets of any size with a support of at least five works and 1% of the kind."""
    return genres.find_frequent_combinations(
        _read_works(spark, data_dir, "average_score")
    )


def catalog_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the catalogue by kind, decade and format, with subtotals and a grand total."""
    return insights.rollup(
        _read_works(spark, data_dir, "format", "average_score", "popularity")
    )


def score_popularity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between score and popularity per kind and decade."""
    return insights.compute_popularity_correlation(
        _read_works(spark, data_dir, "average_score", "popularity")
    )


def adaptation_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each anime adapted from a manga to its likely source work."""
    columns = ("source", "title_romaji", "average_score", "popularity")
    return insights.match_adaptations(_read_works(spark, data_dir, *columns))


def franchise_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster anime and manga into franchises: connected components linked by shared titles."""
    return insights.cluster_franchises(
        _read_works(spark, data_dir, *insights.TITLE_COLUMNS)
    )


def genre_score_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each genre's individual effect on score, to show if niche genres score higher."""
    return models.estimate_genre_effects(
        _read_works(spark, data_dir, "average_score", "popularity")
    )


def missing_score_model(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write per-work predictions and the holdout RMSE, and return predicted and actual scores."""
    lake = lake or Lake.temporary(spark)
    model_columns = ["format", "start_year", "popularity", "genres", "average_score"]
    works = _read_works(spark, data_dir, *model_columns).select(
        *WORK_KEY, *model_columns
    )
    works = lake.store("silver", "scores", "works", works)
    predictions_df = materialize(models.predict_scores(works))
    lake.table("gold", "scores", "estimates").overwrite(
        predictions_df.drop("average_score")
    )
    lake.table("audit", "scores", "holdout_error").append(
        models.holdout_error(predictions_df)
    )
    return predictions_df


def genre_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster works into six segments by genre similarity."""
    return models.cluster_by_genres(_read_works(spark, data_dir, "genres"))


def page_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate and empty pages per collector run and year slice."""
    return collection.find_page_gaps(read_pages(spark, data_dir))


def dedup_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report works whose duplicate records have conflicting values."""
    return collection.find_duplicate_conflicts(read_pages(spark, data_dir))


def silver_reject_reasons(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Quarantine every record dropped from Silver and return its lineage and rejection reason."""
    rejected_df = collection.get_rejected_records(read_pages(spark, data_dir))
    lake = lake or Lake.temporary(spark)
    return lake.store("quarantine", "catalog", "records", rejected_df).drop("record")


def catalog_change_capture(
    spark: SparkSession, data_dir: str, day: str = SECOND_COLLECTION_DATE
) -> DataFrame:
    """Return the inserts, updates and deletes between data collected before and since ``day``."""
    return collection.capture_changes(
        *collection.split_pages_by_date(read_pages(spark, data_dir), day)
    )


def collection_shift_report(
    spark: SparkSession, data_dir: str, day: str = SECOND_COLLECTION_DATE
) -> DataFrame:
    """Measure per-field drift between data collected before and since ``day``."""
    return collection.measure_field_drift(
        *collection.split_pages_by_date(read_pages(spark, data_dir), day)
    )


def catalog_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    day: str = SECOND_COLLECTION_DATE,
) -> DataFrame:
    """Write the works collected before ``day``, then merge the later pages into that table."""
    table = (lake or Lake.temporary(spark)).table("silver", "catalog", "works")
    earlier_pages, later_pages = collection.split_pages_by_date(
        read_pages(spark, data_dir), day
    )
    collection.merge_records(table, flatten_records(earlier_pages))
    pre_merge_df = materialize(table.read().select(*WORK_KEY, "file_path", "position"))
    collection.merge_records(table, flatten_records(later_pages))
    return collection.label_merge_actions(pre_merge_df, table.read()).select(
        *WORK_KEY,
        "start_year",
        "average_score",
        "popularity",
        "genres",
        "coletado_utc",
        "action"
    )


def catalog_slice_backfill(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    day: str = SECOND_COLLECTION_DATE,
) -> DataFrame:
    """Load the pages collected before ``day``, then backfill only the re-collected year slices.

    Return the resulting works, each with its source page and the page count of that page's slice.
    """
    lake = lake or Lake.temporary(spark)
    job = catalog_job(marts=[], strict=False, by_year_slice=True, traced=True)
    earlier_pages, later_pages = collection.split_pages_by_date(
        read_pages(spark, data_dir), day
    )
    run_job(job, lake, inputs=earlier_pages)
    run_job(job, lake, inputs=later_pages, backfill=True)

    def read_layer(layer: str, *columns: str) -> DataFrame:
        tables = {
            k: lake.read(layer, job.name, k).select(*columns) for k in later_pages
        }
        return union_tagged(tables, "kind").withColumn(
            "slice", F.struct("kind", YEAR_SLICE_COLUMN)
        )

    silver_columns = (
        "id",
        "start_year",
        "average_score",
        "popularity",
        YEAR_SLICE_COLUMN,
        "file_path",
    )
    page_counts_df = (
        read_layer("bronze", YEAR_SLICE_COLUMN)
        .groupBy("slice")
        .agg(F.count("*").alias("slice_pages"))
    )
    return skew_join(
        read_layer("silver", *silver_columns), page_counts_df, "slice"
    ).drop("slice")


def _build_silver_table(
    spark: SparkSession, data_dir: str, lake: Lake | None, kind: str
) -> DataFrame:
    lake = lake or Lake.temporary(spark)
    job = catalog_job(kinds=[kind], marts=[], strict=False)
    run_job(job, lake, inputs=read_pages(spark, data_dir, [kind]))
    return lake.read("silver", job.name, kind)


def _read_works(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return build_works(read_pages(spark, data_dir), *columns)


def _store_gold_table(lake: Lake | None, name: str, rows: DataFrame) -> DataFrame:
    return (lake or Lake.temporary(rows.sparkSession)).store(
        "gold", "catalog", name, rows
    )
