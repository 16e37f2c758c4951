"""Raw datasets read by the bundled jobs, and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession


def _string_schema(*columns: str) -> str:
    return ", ".join(f"{column} string" for column in columns)


def _page_schema(extra_fields: str) -> str:
    return f"""
        file_path string, fonte string, tipo string, ano_fatiamento int, pagina int,
        coletado_utc string,
        page_info struct<current_page: int, last_page: int, has_next_page: boolean, per_page: int>,
        data array<struct<
            id: bigint, id_mal: bigint,
            format: string, status: string, source: string, country_of_origin: string,
            title: struct<romaji: string, english: string, native: string>,
            start_date: struct<year: int, month: int>, end_date: struct<year: int>,
            genres: array<string>, {extra_fields},
            average_score: int, popularity: int, favourites: int>>"""


SCHEMAS = {
    "title_episode": _string_schema(
        "tconst", "parent_tconst", "season_number", "episode_number"
    ),
    "title_ratings": _string_schema("tconst", "average_rating", "num_votes"),
    "title_basics": _string_schema(
        "tconst",
        "title_type",
        "primary_title",
        "original_title",
        "is_adult",
        "start_year",
        "end_year",
        "runtime_minutes",
        "genres",
    ),
    "title_crew": _string_schema("tconst", "directors", "writers"),
    "title_principals": _string_schema(
        "tconst", "ordering", "nconst", "category", "job", "characters"
    ),
    "name_basics": _string_schema(
        "nconst",
        "primary_name",
        "birth_year",
        "death_year",
        "primary_profession",
        "known_for_titles",
    ),
    "rating_changes": """
        change_id bigint, tconst string, op string, average_rating string, num_votes string,
        changed_at timestamp_ntz, published_at timestamp_ntz""",
    "anime_pages": _page_schema(
        "season: string, season_year: int, episodes: int, duration: int"
    ),
    "manga_pages": _page_schema("chapters: int, volumes: int"),
    "run_reports": """
        file_path string, job_name string, run_id string,
        run_events array<struct<
            event: string, layer: string, table_name: string,
            row_count: bigint, seconds: double, status: string, note: string,
            checks: array<struct<rule: string, passed: boolean, detail: string>>>>""",
}


def read_dataset(
    spark: SparkSession, data_dir: str, name: str, schema=None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema or a narrower one."""
    return spark.read.schema(schema or SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )
