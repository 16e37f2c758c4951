"""Flatten nested run reports (one per run, with an array of events) into queryable rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.json_text import parse_object
from cupel.operators.refine import Explode, explode_records
from cupel.sources.lake import Lake, Table

EVENT_ORDER = ("run_id", "file_path", "event_no")
_EVENT_COLUMNS = ["file_path", "event_no", "job_name", "run_id", "layer", "table_name"]


def report_writes(reports: DataFrame) -> DataFrame:
    """Return one row per table write."""
    return _extract_events(reports, "layer").select(
        *_EVENT_COLUMNS, "row_count", "seconds", "status", "note"
    )


def extract_gate_results(reports: DataFrame) -> DataFrame:
    """Return one row per quality gate, marked ``failed`` if ``passed`` is false for any check."""
    failed = F.coalesce(F.array_contains("checks.passed", False), F.lit(False))
    return _extract_events(reports, "quality").select(
        *_EVENT_COLUMNS, failed.alias("failed")
    )


def report_checks(reports: DataFrame) -> DataFrame:
    """Return one row per check, with the column name and error parsed from its ``detail``."""
    checks = explode_records(
        _extract_events(reports, "quality"), Explode("checks", "check", "check_no")
    )
    detail = parse_object(F.col("check.detail"), "column string, error string")
    return checks.withColumn("parsed", detail).select(
        *_EVENT_COLUMNS,
        "check_no",
        "check.rule",
        "check.passed",
        "check.detail",
        F.col("parsed.column").alias("column_name"),
        "parsed.error",
    )


def import_reports(reports: DataFrame, lake: Lake) -> tuple[Table, Table]:
    """Append the reports' writes and checks to two audit tables, skipping already imported files.

    Each table is checked for imported files separately, so a partial import is safe to retry.
    """
    writes, checks = (
        lake.table("audit", "imported", name) for name in ("loads", "checks")
    )
    for table, flatten in ((writes, report_writes), (checks, report_checks)):
        new_reports = reports
        if table.exists():
            imported_files = table.read().select("file_path").distinct()
            new_reports = reports.join(imported_files, "file_path", "left_anti")
        table.append(flatten(new_reports))
    return writes, checks


def _extract_events(reports: DataFrame, event_type: str) -> DataFrame:
    events = explode_records(reports, Explode("run_events", "entry", "event_no"))
    return events.filter(F.col("entry.event") == event_type).select(
        "file_path", "event_no", "job_name", "run_id", "entry.*"
    )
