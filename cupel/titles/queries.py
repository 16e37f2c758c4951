"""Predefined title jobs and reports over a directory of raw Parquet tables.

Queries that write tables accept a ``lake`` and default to a temporary one.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.ranking import deduplicate
from cupel.operators.refine import Refinement, refine
from cupel.plans.declaration import Job, KeyFilter, Mart, Source
from cupel.plans.run import GateFailure, check_results
from cupel.plans.runner import check_job, run_job
from cupel.quality.checks import mark_violations, not_empty
from cupel.sources.datasets import read_dataset
from cupel.sources.extract import INGESTED_AT, SOURCE_FILE, lineage_columns
from cupel.sources.lake import Lake
from cupel.sources.literals import literal_rows
from cupel.titles import marts, people, series
from cupel.titles.job import (
    BASICS_STEPS,
    EPISODE_CHECKS,
    EPISODE_NUMBER_RANGE,
    EPISODE_STEPS,
    FEATURED_SERIES,
    RATING_STEPS,
    SEASON_RANGE,
    make_title_source,
    title_job,
)

DEFAULT_PERSON_ID = "px0000001"

SEASON_LENGTHS_SQL = """
SELECT series_id, season, count(*) AS episodes, max(episode) AS last_episode
FROM episode
GROUP BY series_id, season
"""


def series_silver_refine(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Run the Bronze and Silver layers for all series and return the Silver episode table."""
    lake = lake or Lake.temporary(spark)
    job = title_job(strict=False)
    run_job(
        job, lake, layers=["bronze", "silver"], inputs=_read_dumps(spark, data_dir, job)
    )
    return lake.read("silver", job.name, "episode").withColumnRenamed(
        INGESTED_AT, "ingested_at"
    )


def series_quality_audit(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Run the title job's quality checks on all series and record their results and metrics."""
    lake = lake or Lake.temporary(spark)
    job = title_job()
    return check_results(check_job(job, lake, inputs=_read_dumps(spark, data_dir, job)))


def episode_gate_violations(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Quarantine episode rows that fail the Silver quality gate, with one row per failed check."""
    (episode,) = _build_silver_tables(spark, data_dir, "episode")
    flagged = mark_violations(episode, EPISODE_CHECKS)
    violations = flagged.withColumn("broken_check", F.explode("breaks")).drop("breaks")
    return (lake or Lake.temporary(spark)).store(
        "quarantine", "titles", "episode", violations
    )


def restart_after_gate_stop(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load episodes in strict mode, then rerun from Bronze, dropping invalid and duplicate rows.

    Returns episode counts per series and season, and whether the first run failed the Silver
    quality gate.
    """
    lake = lake or Lake.temporary(spark)
    source = make_title_source(
        "episode", silver=EPISODE_STEPS, silver_checks=[not_empty(), *EPISODE_CHECKS]
    )
    job = Job("episodes", [source], [Mart("season_lengths", SEASON_LENGTHS_SQL)])
    first_run_status = "completed"
    try:
        run_job(job, lake, inputs=_read_dumps(spark, data_dir, job))
    except GateFailure:
        first_run_status = "stopped"

    cleaning_steps = replace(
        EPISODE_STEPS,
        where=F.col("episode_id").isNotNull()
        & F.col("season").between(*SEASON_RANGE)
        & F.col("episode").between(*EPISODE_NUMBER_RANGE),
        dedup=["episode_id"],
        prefer=["season", "episode", "series_id NULLS FIRST"],
    )
    job = replace(job, sources=[replace(source, silver=cleaning_steps)])
    try:
        run_job(job, lake, layers=["silver", "gold"])
        seasons = lake.read("gold", job.name, "season_lengths")
    except GateFailure:
        schema = "series_id string, season int, episodes bigint, last_episode int"
        seasons = literal_rows(spark, [], schema)
    return seasons.withColumn("first_run", F.lit(first_run_status))


def extract_filter_select(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Extract four columns of the non-adult films and series into Bronze, values unchanged."""
    source = make_title_source(
        "basics",
        where="title_type IN ('movie', 'tvSeries') AND is_adult = '0'",
        select=["tconst", "primary_title AS title", "start_year", "genres"],
    )
    lake = lake or Lake.temporary(spark)
    job = Job("features", [source])
    run_job(job, lake, inputs=_read_dumps(spark, data_dir, job))
    return lake.read("bronze", job.name, source.name).select(
        "tconst", "title", "start_year", "genres", *lineage_columns()
    )


def key_filter_chain(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Extract one series' cast and crew by chaining key filters: episodes, credits, then people."""
    sources = [
        make_title_source("episode", where=F.col("parent_tconst") == FEATURED_SERIES),
        make_title_source("principals", key_filter=KeyFilter("episode", "tconst")),
        Source(
            "people", "name.basics.tsv.gz", key_filter=KeyFilter("principals", "nconst")
        ),
    ]
    tables = {
        "episode": "title_episode",
        "principals": "title_principals",
        "people": "name_basics",
    }
    inputs = {
        name: read_dataset(spark, data_dir, table) for name, table in tables.items()
    }
    lake = lake or Lake.temporary(spark)
    job = Job("series_people", sources)
    run_job(job, lake, inputs=inputs)
    return lake.read("bronze", job.name, "people").select(
        "nconst", "primary_name", "birth_year", "primary_profession"
    )


def titles_silver_refine(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the Silver title master: one typed row per non-adult title, with genres as an array."""
    tiebreak_columns = (
        "title",
        "title_type",
        "start_year",
        "runtime_minutes",
        "genre_text",
    )
    steps = Refinement(
        select=[
            *(
                "tconst",
                "title_type",
                "primary_title",
                "is_adult",
                "start_year",
                "runtime_minutes",
            ),
            r"split(nullif(genres, r'\N'), ',') AS genres",
            "genres AS genre_text",
        ],
        rename={"tconst": "id", "id": "title_id", "primary_title": "title"},
        casts={"is_adult": "int", "start_year": "int", "runtime_minutes": "int"},
        where="title_id IS NOT NULL AND is_adult = 0",
        dedup=["title_id"],
        prefer=[f"{column} NULLS LAST" for column in tiebreak_columns],
        drop=["is_adult", "genre_text", SOURCE_FILE],
    )
    master = refine(read_dataset(spark, data_dir, "title_basics"), steps)
    return (lake or Lake.temporary(spark)).store("silver", "titles", "master", master)


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate credits by title and billing position, keeping an arbitrary row per key."""
    return deduplicate(
        read_dataset(spark, data_dir, "title_principals"), ["tconst", "ordering"]
    )


def episode_ratings(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the rated episodes of all series to Gold, with their titles, in viewing order."""
    tables = _build_silver_tables(spark, data_dir, "episode", "ratings", "basics")
    return _store_gold(lake, "episode_ratings", marts.episode_ratings(*tables))


def season_summary(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the rating summary for each series and season to Gold."""
    tables = _build_silver_tables(spark, data_dir, "episode", "ratings")
    return _store_gold(lake, "season_summary", marts.season_summary(*tables))


def top_episodes_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-rated episodes of each series."""
    return series.top_episodes(
        *_build_silver_tables(spark, data_dir, "episode", "ratings", "basics")
    )


def series_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all series by total votes."""
    return series.audience_ranking(
        *_build_silver_tables(spark, data_dir, "episode", "ratings")
    )


def season_over_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season-over-season trend in mean rating for each series."""
    return series.season_trend(
        *_build_silver_tables(spark, data_dir, "episode", "ratings")
    )


def episode_rating_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' five-episode moving average rating in viewing order."""
    return series.rating_curve(
        *_build_silver_tables(spark, data_dir, "episode", "ratings")
    )


def episode_rating_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes rated two or more points away from their series' median."""
    return series.rating_outliers(
        *_build_silver_tables(spark, data_dir, "episode", "ratings")
    )


def episode_numbering_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each season's numbering, which indicate episodes missing from the dump."""
    return series.numbering_gaps(*_build_silver_tables(spark, data_dir, "episode"))


def director_stats(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write each episode director's name, episode and series counts, and rating stats to Gold."""
    episode, ratings = _build_silver_tables(spark, data_dir, "episode", "ratings")
    crew, names = (
        read_dataset(spark, data_dir, name) for name in ("title_crew", "name_basics")
    )
    return _store_gold(
        lake, "director_stats", people.director_stats(episode, crew, ratings, names)
    )


def series_cast(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write each series' top ten performers by episode count to Gold."""
    (episode,) = _build_silver_tables(spark, data_dir, "episode")
    credits = read_dataset(spark, data_dir, "title_principals")
    names = read_dataset(spark, data_dir, "name_basics")
    return _store_gold(lake, "series_cast", people.series_cast(episode, credits, names))


def director_writer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return director-writer pairs who worked together on two or more titles."""
    crew = read_dataset(spark, data_dir, "title_crew")
    return people.recurring_partnerships(
        crew, *_build_silver_tables(spark, data_dir, "ratings")
    )


def crew_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for directors and writers in the collaboration graph."""
    return people.crew_influence(read_dataset(spark, data_dir, "title_crew"))


def collaboration_distance(
    spark: SparkSession, data_dir: str, person_id: str = DEFAULT_PERSON_ID
) -> DataFrame:
    """Compute each credited person's degrees of separation from ``person_id``."""
    credits = read_dataset(spark, data_dir, "title_principals")
    return people.degrees_of_separation(credits, person_id)


def _read_dumps(spark: SparkSession, data_dir: str, job: Job) -> dict[str, DataFrame]:
    return {
        s.name: read_dataset(spark, data_dir, f"title_{s.name}") for s in job.sources
    }


def _build_silver_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Apply the title job's Silver transformations to the named dumps without writing them."""
    steps = {"episode": EPISODE_STEPS, "ratings": RATING_STEPS, "basics": BASICS_STEPS}
    return [
        refine(read_dataset(spark, data_dir, f"title_{name}"), steps[name])
        for name in names
    ]


def _store_gold(lake: Lake | None, name: str, rows: DataFrame) -> DataFrame:
    return (lake or Lake.temporary(rows.sparkSession)).store(
        "gold", "titles", name, rows
    )
