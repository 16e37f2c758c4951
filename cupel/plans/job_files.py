"""Load job definitions from TOML, YAML or JSON. See the README for the config keys."""

import json
import tomllib
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import fields
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import Any

from cupel.operators.refine import Explode, Refinement
from cupel.plans.declaration import Job, KeyFilter, Mart, Source
from cupel.quality.checks import Check

# Job file section -> (required keys, optional keys).
_SECTIONS = {
    "job": (
        ["pipeline"],
        ["description", "source_base", "spark", "quality", "tables", "gold", "checks"],
    ),
    "quality": ([], ["abort_on_fail", "allow_schema_change"]),
    "tables": (
        ["name", "file"],
        ["format", "options", "schema", "keep_new_fields", "keep_raw", "trace_files"]
        + ["filter", "select", "join_filter", "slice_by", "silver", "partition_by"],
    ),
    "join_filter": (["table", "column"], []),
    "silver": ([], [step.name for step in fields(Refinement)]),
    "explode": (["column", "alias"], ["position"]),
    "gold": (["name", "sql"], ["partition_by"]),
    "checks": (["layer", "table", "checks"], []),
}


def load_job(path: str | Traversable) -> Job:
    """Load a job from a config file. The job name defaults to the file's stem."""
    path = Path(path) if isinstance(path, str) else path
    name, _, extension = path.name.rpartition(".")
    parsers = {
        "toml": tomllib.loads,
        "json": json.loads,
        "yaml": _parse_yaml,
        "yml": _parse_yaml,
    }
    if extension not in parsers:
        raise ValueError(f"{path} is not a .toml, .yaml or .json file")
    config = parsers[extension](path.read_text(encoding="utf-8-sig"))
    return job_from_mapping({"pipeline": name, **config})


def job_from_mapping(config: Mapping[str, Any]) -> Job:
    """Build a job from a config mapping, rejecting unknown keys and checks on undeclared tables."""
    job_config = _parse_section("job", config)
    checks_by_table: dict[tuple[str, str], list[Check]] = defaultdict(list)
    for block in job_config.get("checks", ()):
        block = _parse_section("checks", block)
        checks_by_table[block["layer"], block["table"]] += block["checks"]

    sources = [
        _parse_source(table, checks_by_table) for table in job_config.get("tables", ())
    ]
    marts = []
    for mart_config in job_config.get("gold", ()):
        mart_config = _parse_section("gold", mart_config)
        checks = checks_by_table.pop(("gold", mart_config["name"]), ())
        marts.append(Mart(query=mart_config.pop("sql"), checks=checks, **mart_config))
    if checks_by_table:
        raise ValueError(
            f"checks name tables that the job does not declare: {sorted(checks_by_table)}"
        )

    quality_config = _parse_section("quality", job_config.get("quality", {}))
    return Job(
        name=job_config["pipeline"],
        sources=sources,
        marts=marts,
        source_base=job_config.get("source_base", ""),
        strict=quality_config.get("abort_on_fail", True),
        allow_schema_change=quality_config.get("allow_schema_change", True),
        description=job_config.get("description", ""),
        spark=job_config.get("spark", {}),
    )


def _parse_source(
    config: Mapping[str, Any], checks_by_table: dict[tuple[str, str], Sequence[Check]]
) -> Source:
    table_config = _parse_section("tables", config)
    key_filter = table_config.pop("join_filter", None)
    steps = table_config.pop("silver", None)
    return Source(
        where=table_config.pop("filter", None),
        key_filter=(
            KeyFilter(**_parse_section("join_filter", key_filter))
            if key_filter
            else None
        ),
        silver=_parse_refinement(steps) if steps else None,
        bronze_checks=checks_by_table.pop(("bronze", table_config["name"]), ()),
        silver_checks=checks_by_table.pop(("silver", table_config["name"]), ()),
        **table_config,
    )


def _parse_refinement(config: Mapping[str, Any]) -> Refinement:
    steps = _parse_section("silver", config)
    if explode := steps.pop("explode", None):
        steps["explode"] = Explode(**_parse_section("explode", explode))
    return Refinement(**steps)


def _parse_section(name: str, config: Mapping[str, Any]) -> dict:
    """Validate a section's keys and return its non-null entries."""
    required, optional = _SECTIONS[name]
    if unknown := sorted(set(config) - {*required, *optional}):
        raise ValueError(f"unknown keys in {name}: {unknown}")
    entries = {key: value for key, value in config.items() if value is not None}
    if missing := [key for key in required if key not in entries]:
        raise ValueError(f"{name} needs {missing}")
    return entries


def _parse_yaml(text: str) -> dict:
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "YAML job files need PyYAML; TOML and JSON need nothing"
        ) from error
    return yaml.safe_load(text) or {}
