"""A single job run: write-audit-publish for its tables, plus audit logging."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from time import monotonic
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.quality.checks import RESULT_SCHEMA, Check, Suite, format_error
from cupel.sources.lake import Lake, StagedWrite
from cupel.sources.literals import literal_rows
from cupel.sources.schemas import (
    SchemaChange,
    SchemaMismatch,
    compare_schemas,
    conform_to_schema,
)
from cupel.threads import MAX_CONCURRENT_ACTIONS, run_concurrently, submit

_TABLE_ID_SCHEMA = "job_name string, run_id string, layer string, table_name string"
LOAD_SCHEMA = f"""{_TABLE_ID_SCHEMA}, row_count bigint, status string, seconds double, note string,
    added array<string>, omitted array<string>, retyped array<string>"""
CHECK_SCHEMA = f"{_TABLE_ID_SCHEMA}, {RESULT_SCHEMA}"


@dataclass(frozen=True)
class Write:
    """A table to publish. ``build`` receives a reader for earlier tables in the same layer.

    A ``partial`` write overwrites only the partitions in its data and keeps the existing schema.
    """

    name: str
    build: Callable[[Callable[[str], DataFrame]], DataFrame]
    checks: Sequence[Check] = ()
    partition_by: Sequence[str] = ()
    allow_schema_change: bool = True
    partial: bool = False


@dataclass(frozen=True)
class _Candidate:
    staged: StagedWrite
    results: list[dict]
    seconds: float
    change: SchemaChange
    replacing: list[str] | None


class GateFailure(Exception):
    """A layer failed its quality gate and was not published. ``run`` holds all check results."""

    def __init__(self, run: "Run", failed_checks: Sequence[dict]):
        super().__init__(
            "quality gate failed: " + "; ".join(map(describe, failed_checks))
        )
        self.run = run
        self.failed = failed_checks


class Run:
    """Context manager that appends ``loads`` and ``checks`` to the audit tables, even on error."""

    def __init__(self, lake: Lake, job_name: str, run_id: str | None = None):
        self.lake = lake
        self.job_name = job_name
        self.run_id = (
            run_id
            or f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%fZ}-{uuid4().hex[:4]}"
        )
        self.loads: list[dict] = []
        self.checks: list[dict] = []

    def __enter__(self) -> "Run":
        return self

    def __exit__(self, *_) -> None:
        logs = [
            ("loads", self.loads, LOAD_SCHEMA),
            ("checks", self.checks, CHECK_SCHEMA),
        ]
        run_concurrently(
            self.lake.spark, [partial(self._append_log, *log) for log in logs]
        )

    @property
    def failed_checks(self) -> list[dict]:
        return [result for result in self.checks if not result["passed"]]

    def record_checks(
        self, layer: str, table: str, results: Sequence[dict]
    ) -> list[dict]:
        entries = [self._entry(layer, table, **result) for result in results]
        self.checks += entries
        return entries

    def record_load(
        self, layer: str, table: str, row_count: int, seconds: float, **extra
    ) -> None:
        load = {
            "row_count": row_count,
            "status": "ok",
            "seconds": round(seconds, 2),
            **extra,
        }
        self.loads.append(self._entry(layer, table, **load))

    def publish(self, layer: str, writes: Sequence[Write], strict: bool = True) -> None:
        """Stage and validate the tables concurrently, then publish all of them or none.

        In ``strict`` mode a failed check raises :class:`GateFailure`; a failed write re-raises its
        own error. In both cases the published tables are left unchanged.
        """
        futures: dict[str, Future] = {}

        def read_dependency(name: str) -> DataFrame:
            if name not in futures:
                return self.lake.read(layer, self.job_name, name)
            return futures[name].result().staged.read()

        with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
            for write in writes:
                task = partial(self._stage, layer, write, read_dependency)
                futures[write.name] = submit(self.lake.spark, pool, task)

        errors = {
            name: error
            for name, future in futures.items()
            if (error := future.exception())
        }
        candidates = {
            name: future.result()
            for name, future in futures.items()
            if name not in errors
        }
        failed_checks = [
            result
            for name, candidate in candidates.items()
            for result in self.record_checks(layer, name, candidate.results)
            if not result["passed"]
        ]
        is_rejected = bool(errors or (strict and failed_checks))

        for name, candidate in candidates.items():
            if is_rejected:
                candidate.staged.discard()
            else:
                table = self.lake.table(layer, self.job_name, name)
                table.publish(candidate.staged, candidate.replacing)
            table_failures = [
                describe(result)
                for result in failed_checks
                if result["table_name"] == name
            ]
            self.record_load(
                layer,
                name,
                candidate.staged.row_count,
                candidate.seconds,
                status="rejected" if is_rejected else "ok",
                note="failed: " + "; ".join(table_failures) if table_failures else None,
                **candidate.change._asdict(),
            )
        for name, error in errors.items():
            schema_change = (
                error.change._asdict() if isinstance(error, SchemaMismatch) else {}
            )
            load = {
                "status": "rejected" if schema_change else "failed",
                "note": format_error(error),
            }
            self.loads.append(self._entry(layer, name, **load, **schema_change))

        if errors:
            raise next(iter(errors.values()))
        if is_rejected:
            raise GateFailure(self, failed_checks)

    def _stage(
        self, layer: str, write: Write, read_dependency: Callable[[str], DataFrame]
    ) -> _Candidate:
        df = write.build(read_dependency)
        start_time = monotonic()
        table = self.lake.table(layer, self.job_name, write.name)
        target_schema = current.schema if (current := table.recover()) else df.schema
        schema_change = compare_schemas(target_schema, df.schema)
        if write.partial or not write.allow_schema_change:
            df = conform_to_schema(df, target_schema)
        suite = Suite(write.checks, df)
        staged = table.stage(df, write.partition_by, suite.aggregates)
        seconds = monotonic() - start_time
        try:
            results = suite.results(staged.observed, staged.read)
            partitions_to_overwrite = staged.partitions() if write.partial else None
            return _Candidate(
                staged, results, seconds, schema_change, partitions_to_overwrite
            )
        except Exception:
            staged.discard()
            raise

    def _append_log(self, name: str, entries: Sequence[dict], schema: str) -> None:
        if entries:
            df = literal_rows(self.lake.spark, entries, schema)
            self.lake.table("audit", self.job_name, name).append(df)

    def _entry(self, layer: str, table: str, **values) -> dict:
        run_fields = {"job_name": self.job_name, "run_id": self.run_id}
        return {**run_fields, "layer": layer, "table_name": table, **values}


def describe(result: dict) -> str:
    """Format a check result's table, rule, column and any error as a short summary."""
    column = f"({result['column_name']})" if result.get("column_name") else ""
    error = f" [{result['error']}]" if result.get("error") else ""
    return (
        f"{result['layer']}.{result['table_name']} {result.get('rule')}{column}{error}"
    )


def load_log(lake: Lake, job_name: str) -> DataFrame:
    """Return the table loads from all runs of a job, as rows of ``LOAD_SCHEMA``."""
    return _read_audit_table(lake, job_name, "loads", LOAD_SCHEMA)


def check_log(lake: Lake, job_name: str) -> DataFrame:
    """Return the check results from all runs of a job, as rows of ``CHECK_SCHEMA``."""
    return _read_audit_table(lake, job_name, "checks", CHECK_SCHEMA)


def check_results(run: Run) -> DataFrame:
    """Return the logged pass/fail status and main metrics for each check in a run."""
    results_df = check_log(run.lake, run.job_name).filter(F.col("run_id") == run.run_id)
    return results_df.select(
        *("layer", "table_name", "rule", "column_name", "passed"),
        *("row_count", "nulls", "distinct_keys", "observed_min", "observed_max"),
    )


def _read_audit_table(lake: Lake, job_name: str, name: str, schema: str) -> DataFrame:
    table = lake.table("audit", job_name, name)
    return table.read() if table.exists() else literal_rows(lake.spark, [], schema)
