"""Cupel: declarative Bronze, Silver and Gold pipelines with quality gates, on Apache Spark."""

from cupel.operators.refine import Explode, Refinement
from cupel.plans.declaration import Job, KeyFilter, Mart, Source
from cupel.plans.job_files import job_from_mapping, load_job
from cupel.plans.run import GateFailure, Run, check_log, load_log
from cupel.plans.runner import check_job, run_job
from cupel.quality.checks import evaluate_checks, run_checks
from cupel.sources.compaction import compact
from cupel.sources.lake import Lake
from cupel.sources.merges import upsert
from cupel.sources.schemas import SchemaMismatch

__all__ = [
    "Explode",
    "GateFailure",
    "Job",
    "KeyFilter",
    "Lake",
    "Mart",
    "Refinement",
    "Run",
    "SchemaMismatch",
    "Source",
    "check_job",
    "check_log",
    "compact",
    "evaluate_checks",
    "job_from_mapping",
    "load_job",
    "load_log",
    "run_checks",
    "run_job",
    "upsert",
]
