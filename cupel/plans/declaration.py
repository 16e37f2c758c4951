"""Job definitions, validated on construction before any data is read or written."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame

from cupel.operators.refine import Refinement
from cupel.quality.checks import Check
from cupel.sources.files import check_format

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class KeyFilter:
    """A semi-join filter: keep rows whose ``column`` matches that of an earlier source."""

    table: str
    column: str


@dataclass(frozen=True)
class Source:
    """A raw input with its Bronze table and, if it has ``silver`` steps, its Silver table.

    ``file`` is a file, directory or glob under the job's source base. ``options``, ``schema``,
    ``keep_new_fields`` and ``keep_raw`` are passed to :func:`cupel.sources.files.read_files`.
    ``where``, ``select`` and ``key_filter`` are applied in that order during extraction. Bronze
    lineage records ``file``, or each row's input file if ``trace_files`` is set. ``slice_by``
    defines the Bronze partitions that a backfill overwrites, and ``partition_by`` partitions the
    Silver table.
    """

    name: str
    file: str
    format: str = "tsv_gz"
    options: Mapping[str, Any] = field(default_factory=dict)
    schema: str | None = None
    keep_new_fields: bool = False
    where: str | Column | None = None
    select: Sequence[str] = ()
    key_filter: KeyFilter | None = None
    trace_files: bool = False
    silver: Refinement | None = None
    partition_by: Sequence[str] = ()
    bronze_checks: Sequence[Check] = ()
    silver_checks: Sequence[Check] = ()
    keep_raw: bool = False
    slice_by: Sequence[str] = ()

    def __post_init__(self):
        _check_name(self.name)
        check_format(self.format)
        if self.keep_raw and (self.format != "json" or self.schema is None):
            raise ValueError(
                f"source {self.name!r} can keep raw lines only of JSON with a schema"
            )
        if self.silver is None and (self.silver_checks or self.partition_by):
            raise ValueError(
                f"source {self.name!r} has no Silver table to check or partition"
            )


@dataclass(frozen=True)
class Mart:
    """A Gold table, built by SQL over the Silver tables or by a function given them by name."""

    name: str
    query: str | Callable[[Mapping[str, DataFrame]], DataFrame]
    checks: Sequence[Check] = ()
    partition_by: Sequence[str] = ()

    def __post_init__(self):
        _check_name(self.name)


@dataclass(frozen=True)
class Job:
    """A named set of sources and marts.

    Failed checks abort a ``strict`` job; otherwise they are only recorded. ``spark`` holds the
    configuration for the caller that creates the session, such as the CLI. Unless
    ``allow_schema_change`` is set, a run that would add a column or change its type is rejected.
    """

    name: str
    sources: Sequence[Source] = ()
    marts: Sequence[Mart] = ()
    source_base: str = ""
    strict: bool = True
    description: str = ""
    spark: Mapping[str, Any] = field(default_factory=dict)
    allow_schema_change: bool = True

    def __post_init__(self):
        _check_name(self.name)
        for tables in (self.sources, self.marts):
            names = [table.name.lower() for table in tables]
            if duplicates := sorted({name for name in names if names.count(name) > 1}):
                raise ValueError(
                    f"job {self.name!r} declares {duplicates} more than once"
                )
        if self.marts and all(source.silver is None for source in self.sources):
            raise ValueError(
                f"job {self.name!r} has marts but no Silver table to build them from"
            )
        for index, source in enumerate(self.sources):
            preceding_names = {other.name for other in self.sources[:index]}
            if source.key_filter and source.key_filter.table not in preceding_names:
                raise ValueError(
                    f"source {source.name!r} takes its keys from {source.key_filter.table!r}, "
                    "which is not declared before it"
                )


def _check_name(name: str) -> None:
    if not re.fullmatch(r"[^\W_][\w.-]*", name):
        raise ValueError(
            f"{name!r} cannot name a job or table: use letters, digits, _, . and -"
        )
