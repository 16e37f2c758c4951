"""Reference DuckDB SQL that defines the expected output of the jobs and reports.

Each package keeps these definitions in its ``sql`` directory. They are written for clarity rather
than scale, and the tests compare the Spark results against them. A definition can include another
with ``${name}``, or with ``${name(argument)}`` to substitute ``$argument`` in the included SQL.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?:\((.*?)\))?\}")
_COMMENT_PATTERN = re.compile(r"(?m)^--.*\n")


def load_definitions(*extra_roots: Path) -> dict[str, str]:
    """Load and expand the SQL definitions in the library and in packages under ``extra_roots``."""
    templates = {
        path.stem: _COMMENT_PATTERN.sub("", path.read_text(encoding="utf-8")).strip()
        for root in (Path(__file__).parent, *extra_roots)
        for path in root.glob("*/sql/*.sql")
    }

    def expand_includes(name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: expand_includes(match[1]).replace(
                "$argument", match[2] or ""
            ),
            templates[name],
        )

    return {name: expand_includes(name) for name in sorted(templates)}
