"""Transform collected pages into works: the latest valid record per id, flattened and typed."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.labels import floor_bin
from cupel.functions.tags import has_any_tag, has_null_tag
from cupel.operators.ranking import deduplicate
from cupel.operators.refine import Explode, Refinement, cast_columns, explode_records
from cupel.operators.summaries import union_tagged
from cupel.sources.datasets import read_dataset

Pages = Mapping[str, DataFrame]
"""Page DataFrames keyed by kind."""

KINDS = ("anime", "manga")
WORK_KEY = ["kind", "id"]

BLOCKED_GENRES = ("Hentai",)
"""The genre label that marks adult works."""

MIN_TRUSTED_POPULARITY = 1000
"""Minimum follower count for a work's score to be considered reliable."""

EXPLODE_RECORDS = Explode("data", "record", "position")
LINEAGE_COLUMNS = ("coletado_utc", "file_path", "position")
YEAR_SLICE_COLUMN = "ano_fatiamento"
NEWEST_FIRST = tuple(f"{column} DESC NULLS LAST" for column in LINEAGE_COLUMNS)

# Silver columns in schema order: (name, source field, type, kind or None if shared by all kinds).
_COLUMNS = (
    ("id", "id", "bigint", None),
    ("id_mal", "id_mal", "bigint", None),
    ("format", "format", "string", None),
    ("status", "status", "string", None),
    ("source", "source", "string", None),
    ("country", "country_of_origin", "string", None),
    ("season", "season", "string", "anime"),
    ("season_year", "season_year", "int", "anime"),
    ("title_romaji", "title.romaji", "string", None),
    ("title_english", "title.english", "string", None),
    ("title_native", "title.native", "string", None),
    ("start_year", "start_date.year", "int", None),
    ("start_month", "start_date.month", "int", None),
    ("end_year", "end_date.year", "int", None),
    ("episodes", "episodes", "int", "anime"),
    ("duration", "duration", "bigint", "anime"),
    ("chapters", "chapters", "int", "manga"),
    ("volumes", "volumes", "int", "manga"),
    ("average_score", "average_score", "int", None),
    ("popularity", "popularity", "int", None),
    ("favourites", "favourites", "int", None),
    ("genres", "genres", "array<string>", None),
)
_VALIDATION_COLUMNS = ("id", "start_year", "genres")


def read_pages(
    spark: SparkSession, data_dir: str, kinds: Sequence[str] = KINDS
) -> Pages:
    return {kind: read_dataset(spark, data_dir, f"{kind}_pages") for kind in kinds}


def decade() -> Column:
    return floor_bin(F.col("start_year"), 10).alias("decade")


def rejection_reason_sql(blocked_genres: Sequence[str] = BLOCKED_GENRES) -> str:
    """Return SQL for a flattened record's rejection reason, which is null for valid records.

    Records with a null genre are rejected because the missing value could be a blocked genre.
    """
    return f"""
        CASE WHEN id IS NULL THEN 'no_id'
             WHEN start_year IS NULL THEN 'no_start_year'
             WHEN {has_any_tag("genres", blocked_genres)} THEN 'blocked_genre'
             WHEN {has_null_tag("genres")} THEN 'null_genre' END"""


def build_silver_steps(
    kind: str,
    blocked_genres: Sequence[str] = BLOCKED_GENRES,
    keep_lineage: bool = False,
) -> Refinement:
    """Build the steps that transform a kind's Bronze pages into its Silver table.

    With ``keep_lineage``, each work retains its source file, year slice and array position.
    """
    specs = _get_column_specs(kind)
    lineage_casts = {YEAR_SLICE_COLUMN: "int"} if keep_lineage else {}
    return Refinement(
        explode=EXPLODE_RECORDS,
        select=[
            *(f"record.{path} AS {name}" for name, path, _ in specs),
            *LINEAGE_COLUMNS,
            *lineage_casts,
        ],
        casts=_integer_casts(specs) | lineage_casts,
        where=f"{rejection_reason_sql(blocked_genres)} IS NULL",
        dedup=["id"],
        prefer=NEWEST_FIRST,
        drop=[] if keep_lineage else ["file_path", "position"],
    )


def flatten_records(
    pages: Pages, *columns: str, page_columns: Sequence[str] = ()
) -> DataFrame:
    """Flatten pages into records with ``kind``, lineage and the given Silver columns (default all).

    The id, start year and genres are always included. Spark cannot prune multiple nested fields
    through an explode, so the required fields are projected first and only those are read.
    """
    records_by_kind = {}
    for kind, df in pages.items():
        specs = _get_column_specs(
            kind, (*_VALIDATION_COLUMNS, *columns) if columns else None
        )
        projection = F.arrays_zip(
            *(F.col(f"data.{path}").alias(name) for name, path, _ in specs)
        )
        records = explode_records(df, replace(EXPLODE_RECORDS, column=projection))
        records_by_kind[kind] = records.selectExpr(
            "record.*", *LINEAGE_COLUMNS, *page_columns
        )
    return union_tagged(records_by_kind, "kind")


def cast_to_silver_types(records: DataFrame) -> DataFrame:
    """Cast the numeric columns of flattened records, which may be strings, to their Silver types."""
    return cast_columns(
        records, _integer_casts([c for c in _COLUMNS if c[0] in records.columns])
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    return records.filter(f"{rejection_reason_sql()} IS NULL")


def build_works(
    pages: Pages, *columns: str, page_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the latest valid record per work for all kinds, without writing a table.

    The schema matches that of :func:`flatten_records`.
    """
    records = flatten_records(pages, *columns, page_columns=page_columns)
    # Sorting is fastest with the high-cardinality key first.
    return deduplicate(filter_valid_records(records), ["id", "kind"], NEWEST_FIRST)


def _integer_casts(specs: Sequence[tuple]) -> dict[str, str]:
    return {name: dtype for name, _, dtype, *_ in specs if dtype.endswith("int")}


def _get_column_specs(
    kind: str, columns: Sequence[str] | None = None
) -> list[tuple[str, str, str]]:
    return [
        (name, path, dtype)
        for name, path, dtype, column_kind in _COLUMNS
        if column_kind in (None, kind) and (columns is None or name in columns)
    ]
