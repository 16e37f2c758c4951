"""Catalogue job: load paginated JSON into one works table per kind and build five marts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cupel.catalog import marts
from cupel.catalog.works import (
    BLOCKED_GENRES,
    KINDS,
    YEAR_SLICE_COLUMN,
    build_silver_steps,
)
from cupel.operators.summaries import union_tagged
from cupel.plans.declaration import Job, Mart, Source
from cupel.quality.checks import in_range, not_empty, not_null, unique
from cupel.sources.datasets import SCHEMAS

MARTS = {
    "genre_stats": marts.genre_stats,
    "genre_pair_stats": marts.genre_pair_stats,
    "decade_stats": marts.decade_stats,
    "format_stats": marts.format_stats,
    "episode_bucket_stats": marts.episode_bucket_stats,
}
_NON_EMPTY_MARTS = ("genre_stats", "decade_stats")

WORK_CHECKS = (
    not_null("id"),
    unique("id"),
    in_range("average_score", 0, 100),
    in_range("start_year", 1900, 2030),
    in_range("popularity", 0, 10_000_000),
)


def page_file_pattern(kind: str) -> str:
    """Return the glob pattern for a kind's page files, excluding the collector's sidecar files."""
    return f"{kind}/year_*.json"


def catalog_job(
    *,
    kinds: Sequence[str] = KINDS,
    marts: Sequence[str] = tuple(MARTS),
    blocked: Sequence[str] = BLOCKED_GENRES,
    strict: bool = True,
    by_year_slice: bool = False,
    traced: bool = False,
) -> Job:
    """Build the job for the given kinds and marts, excluding works with a ``blocked`` genre.

    Bronze stores the declared fields as strings alongside each raw page, so no data is lost when
    the API adds a field or changes a type; Silver casts the types. ``by_year_slice`` partitions
    Bronze by year slice to support backfills, and ``traced`` adds source record lineage to works.
    """
    sources = [
        Source(
            kind,
            page_file_pattern(kind),
            "json",
            schema=SCHEMAS[f"{kind}_pages"],
            keep_raw=True,
            slice_by=[YEAR_SLICE_COLUMN] if by_year_slice else [],
            bronze_checks=[not_empty()],
            silver=build_silver_steps(kind, blocked, traced),
            silver_checks=WORK_CHECKS,
        )
        for kind in kinds
    ]
    return Job(
        name="catalog",
        description="Anime and manga by genre, decade, format and length",
        strict=strict,
        sources=sources,
        marts=[_define_mart(name, MARTS[name]) for name in marts],
    )


def _define_mart(name: str, aggregate_fn: Callable[[DataFrame], DataFrame]) -> Mart:
    checks = [not_empty()] if name in _NON_EMPTY_MARTS else []
    return Mart(name, lambda silver: aggregate_fn(union_tagged(silver, "kind")), checks)
