"""Entry points that run the catalogue job on a directory of source page files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.catalog.job import catalog_job
from cupel.catalog.works import EXPLODE_RECORDS
from cupel.functions.numbers import to_integer, to_real
from cupel.operators.refine import explode_records
from cupel.operators.summaries import union_tagged
from cupel.plans.run import GateFailure
from cupel.plans.runner import run_job
from cupel.sources.extract import lineage_columns
from cupel.sources.lake import Lake
from cupel.sources.literals import literal_rows

# SQL expressions for each mart's kind and its one or two labels.
_MART_LABEL_COLUMNS = {
    "genre_stats": ("kind", "genre", "NULL"),
    "genre_pair_stats": ("kind", "genre_a", "genre_b"),
    "decade_stats": ("kind", "decade", "NULL"),
    "format_stats": ("kind", "format", "NULL"),
    "episode_bucket_stats": ("'anime'", "bucket", "NULL"),
}


def build_marts(lake: Lake, source_base: str) -> DataFrame:
    """Run the full job and return every mart's group counts, or no rows if a quality gate fails."""
    job = catalog_job()
    try:
        run_job(job, lake, source_base=source_base)
    except GateFailure:
        schema = "mart string, kind string, label string, label_b string, items bigint"
        return literal_rows(lake.spark, [], schema)
    counts_by_mart = {
        name: lake.read("gold", job.name, name).selectExpr(
            f"{kind} AS kind",
            f"string({label}) AS label",
            f"string({label_b}) AS label_b",
            "items",
        )
        for name, (kind, label, label_b) in _MART_LABEL_COLUMNS.items()
    }
    return union_tagged(counts_by_mart, "mart")


def land_pages(lake: Lake, source_base: str) -> DataFrame:
    """Load only Bronze and return the stored pages with their record ids and lineage."""
    job = catalog_job(strict=False)
    run_job(job, lake, layers=["bronze"], source_base=source_base)
    pages_by_kind = {
        source.name: lake.read("bronze", job.name, source.name).select(
            "file_path",
            "fonte",
            *(
                to_integer(F.col(name)).alias(name)
                for name in ("ano_fatiamento", "pagina")
            ),
            "coletado_utc",
            F.transform("data.id", lambda raw_id: to_integer(raw_id, "bigint")).alias(
                "record_ids"
            ),
            *lineage_columns(),
        )
        for source in job.sources
    }
    return union_tagged(pages_by_kind, "kind")


def trace_type_casts(lake: Lake, source_base: str) -> DataFrame:
    """Load Bronze and Silver, and join each work's typed metrics to their Bronze source values."""
    job = catalog_job(marts=[], strict=False, traced=True)
    join_keys = ["file_path", "position"]
    run_job(job, lake, source_base=source_base)
    works_by_kind = {}
    for kind in (source.name for source in job.sources):
        bronze_df = explode_records(
            lake.read("bronze", job.name, kind), EXPLODE_RECORDS
        ).select(
            *join_keys,
            to_real(F.col("record.average_score")).alias("bronze_score"),
            F.col("record.popularity").alias("bronze_popularity"),
            to_integer(F.col("record.favourites"), "bigint").alias("bronze_favourites"),
        )
        silver_df = lake.read("silver", job.name, kind).select(
            *join_keys, "id", "start_year", "average_score", "popularity", "favourites"
        )
        works_by_kind[kind] = silver_df.join(bronze_df, join_keys).drop(*join_keys)
    return union_tagged(works_by_kind, "kind")


def reload_kind(lake: Lake, kind: str, source_base: str) -> DataFrame:
    """Overwrite one kind's Bronze and Silver tables, and return its works and page count."""
    job = catalog_job(kinds=[kind], marts=[], strict=False)
    run = run_job(job, lake, source_base=source_base)
    page_count = next(
        load["row_count"] for load in run.loads if load["layer"] == "bronze"
    )
    return lake.read("silver", job.name, kind).select(
        *("id", "start_year", "average_score", "popularity", "coletado_utc"),
        F.lit(page_count).cast("long").alias("bronze_rows"),
    )
