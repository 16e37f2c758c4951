"""Declared data-quality checks.

A check is a mapping with a ``type`` and its arguments, so that suites can be kept in job files.
All checks of a table share one pass over it, apart from ``unique``, which groups its own key.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone
from functools import partial
from numbers import Number
from operator import itemgetter
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from cupel.functions.numbers import epoch_seconds
from cupel.operators.joins import skew_join
from cupel.operators.summaries import union_all
from cupel.sources.literals import literal_rows
from cupel.threads import run_concurrently

Check = Mapping[str, Any]

RESULT_SCHEMA = """
    position int, rule string, column_name string, passed boolean,
    row_count bigint, nulls bigint, distinct_keys bigint, null_fraction double, max_fraction double,
    observed_min double, observed_max double, lowest string, highest string,
    declaration string, error string"""

# Per rule: its required arguments and its optional ones.
_RULE_ARGUMENTS = {
    "not_empty": (set(), set()),
    "not_null": ({"column"}, set()),
    "unique": ({"columns"}, set()),
    "range": ({"column"}, {"min", "max"}),
    "max_null_fraction": ({"column", "limit"}, set()),
}
_TIME_TYPES = {"date", "timestamp", "timestamp_ntz"}


def not_empty() -> Check:
    """Passes with at least one row."""
    return {"type": "not_empty"}


def not_null(column: str) -> Check:
    """Passes without nulls in the column, and so on an empty table."""
    return {"type": "not_null", "column": column}


def unique(*columns: str) -> Check:
    """Passes if no two rows agree in all the columns. Null is a value: two null keys fail."""
    return {"type": "unique", "columns": list(columns)}


def in_range(column: str, low: Any = None, high: Any = None) -> Check:
    """Passes if the column has values and all lie within the inclusive bounds. NaN fails."""
    bounds = {
        side: bound
        for side, bound in (("min", low), ("max", high))
        if bound is not None
    }
    return {"type": "range", "column": column, **bounds}


def max_null_fraction(column: str, limit: float) -> Check:
    """Passes if at most this share of the column is null. An empty table counts as all null."""
    return {"type": "max_null_fraction", "column": column, "limit": limit}


def run_checks(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One row of ``RESULT_SCHEMA`` per check. A faulty check fails alone, with an ``error``."""
    suite = Suite(checks, rows)
    verdicts = suite.key_verdicts(rows)
    if suite.aggregates:
        measured = rows.agg(F.array(*suite.aggregates).alias("results"))
        verdicts.append(measured.select(F.explode("results").alias("result")))
    parsed = F.inline(F.array(F.from_json("result", RESULT_SCHEMA)))
    results = [union_all(verdicts).select(parsed)] if verdicts else []
    if suite.faults or not results:
        results.append(literal_rows(rows.sparkSession, suite.faults, RESULT_SCHEMA))
    return union_all(results)


def evaluate_checks(rows: DataFrame, checks: Sequence[Check]) -> list[dict]:
    """Run the checks now and give their results in order, even if the rows raise errors.

    Computing a column can fail on its data, which sinks the pass that all checks share. They are
    then run one by one, each reading only its own columns, so that only those affected fail.
    """

    def attempt(chosen: Sequence[Check], first: int = 1) -> list[dict]:
        found = sorted(run_checks(rows, chosen).collect(), key=itemgetter("position"))
        return [
            {**row.asDict(), "position": place}
            for place, row in enumerate(found, first)
        ]

    def alone(position: int, check: Check) -> dict:
        try:
            return attempt([check], position)[0]
        except (PySparkException, Py4JJavaError) as error:
            return _failure_result(_describe_check(position, check), error)

    try:
        return attempt(checks)
    except (PySparkException, Py4JJavaError):
        return run_concurrently(
            rows.sparkSession, [partial(alone, *c) for c in enumerate(checks, 1)]
        )


def format_error(error: BaseException) -> str:
    """What went wrong, without a stack trace."""
    text = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return text.strip().split("\n")[0] or type(error).__name__


def mark_violations(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add to each row the list of the checks that it ``breaks``, written like ``range(season)``.

    All rows that share a key break ``unique``. No single row breaks a check of the whole table,
    such as ``not_empty``. A faulty check is refused here, since it could hide bad rows.
    """
    for fault in Suite(checks, rows).faults:
        raise ValueError(f"check {fault['position']} cannot run: {fault['error']}")
    marked, broken, helpers = rows, [], []
    for position, check in enumerate(checks, 1):
        if check["type"] == "unique":
            key = F.struct(*_as_list(check["columns"]))
            repeat = f"_repeat{position}"
            repeats = (
                rows.groupBy(key.alias(repeat))
                .count()
                .filter("count > 1")
                .select(repeat)
            )
            marked = skew_join(marked, repeats, key == F.col(repeat), "left")
            breaks = F.col(repeat).isNotNull()
            helpers.append(repeat)
        elif check["type"] == "not_null":
            breaks = F.isnull(check["column"])
        elif check["type"] == "range":
            value = F.col(check["column"])
            kind = rows.select(check["column"]).schema[0].dataType
            breaks = (
                value.isNotNull() & ~_range_metrics(value, value, kind, check)["passed"]
            )
        else:
            continue
        broken.append(
            F.when(
                breaks,
                "{rule}({column_name})".format(**_describe_check(position, check)),
            )
        )
    listed = F.array_compact(F.array(*broken).cast("array<string>"))
    return marked.withColumn("breaks", listed).drop(*helpers)


class Suite:
    """Checks resolved against a table's schema, before any data is read.

    ``faults`` holds the results of the checks that cannot run. ``aggregates`` holds one aggregate
    per single-pass check, giving its result as JSON; they can be observed while the table is
    being written, at no extra scan.
    """

    def __init__(self, checks: Sequence[Check], table: DataFrame):
        self.faults: list[dict] = []
        self.aggregates: list[Column] = []
        self._keys: list[tuple[Sequence[str], dict]] = []
        self._table = table
        for position, check in enumerate(checks, 1):
            heading = _describe_check(position, check)
            try:
                self._resolve(check, heading)
            except (ValueError, AnalysisException) as fault:
                self.faults.append(_failure_result(heading, fault))

    def key_verdicts(self, rows: DataFrame) -> list[DataFrame]:
        """A one-row table per uniqueness check, with its ``result`` as JSON."""
        verdicts = []
        for columns, heading in self._keys:
            total = F.coalesce(F.sum("count"), F.lit(0))
            distinct = F.count("*")
            result = _as_json(
                heading,
                passed=total == distinct,
                row_count=total,
                distinct_keys=distinct,
            )
            verdicts.append(
                _count_rows_per_key(rows, columns).agg(result.alias("result"))
            )
        return verdicts

    def results(
        self, observed: Sequence[str], read_back: Callable[[], DataFrame]
    ) -> list[dict]:
        """All results in declared order, given the ``aggregates`` observed during a write."""
        texts = list(observed)
        if self._keys:
            texts += [
                row.result
                for row in union_all(self.key_verdicts(read_back())).collect()
            ]
        return sorted(
            [*self.faults, *map(json.loads, texts)], key=itemgetter("position")
        )

    def _resolve(self, check: Check, heading: dict) -> None:
        rule = heading["rule"]
        if rule not in _RULE_ARGUMENTS:
            raise ValueError(
                f"unknown rule {rule!r}; choose one of {sorted(_RULE_ARGUMENTS)}"
            )
        required, optional = _RULE_ARGUMENTS[rule]
        if absent := {
            name for name in required if check.get(name) in (None, "", [], ())
        }:
            raise ValueError(f"{rule} needs {', '.join(sorted(absent))}")
        if surplus := set(check) - required - optional - {"type"}:
            raise ValueError(f"{rule} does not take {', '.join(sorted(surplus))}")

        if rule == "unique":
            columns = _as_list(check["columns"])
            for column in columns:
                self._type_of(column)
            # Analysis refuses the types whose values cannot be compared.
            _count_rows_per_key(self._table, columns)
            self._keys.append((columns, heading))
            return
        rows = F.count("*")
        if rule == "not_empty":
            self.aggregates.append(_as_json(heading, passed=rows > 0, row_count=rows))
            return
        kind = self._type_of(check["column"])
        value = F.col(check["column"])
        if rule == "range":
            measures = _range_metrics(F.min(value), F.max(value), kind, check)
        elif rule == "not_null":
            nulls = rows - F.count(value)
            measures = {"passed": nulls == 0, "nulls": nulls}
        else:
            measures = _null_fraction_metrics(
                rows - F.count(value), rows, _to_numeric_bound(check["limit"])
            )
        self.aggregates.append(_as_json(heading, **measures))

    def _type_of(self, column: Any) -> DataType:
        if not isinstance(column, str):
            raise ValueError(f"{column!r} is not a column name")
        if "." in column or "`" in column:
            return self._table.select(column).schema[0].dataType
        for candidate in self._table.schema:
            if candidate.name.lower() == column.lower():
                return candidate.dataType
        raise ValueError(f"the table has no column {column!r}")


def _count_rows_per_key(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    keys = (F.col(column).alias(f"key{place}") for place, column in enumerate(columns))
    return rows.groupBy(*keys).count()


def _null_fraction_metrics(
    nulls: Column, rows: Column, limit: float
) -> dict[str, Column]:
    fraction = F.coalesce(F.try_divide(nulls, rows), F.lit(1.0))
    return {
        "passed": fraction <= limit,
        "row_count": rows,
        "nulls": nulls,
        "null_fraction": F.round(fraction, 6),
        "max_fraction": F.lit(float(limit)),
    }


def _range_metrics(
    least: Column, most: Column, kind: DataType, check: Check
) -> dict[str, Column]:
    low, high = check.get("min"), check.get("max")
    measures = {"lowest": least.cast("string"), "highest": most.cast("string")}
    if isinstance(kind, StringType):
        as_bound = _to_text_bound
        passed = most.isNotNull()
    else:
        if kind.typeName() in _TIME_TYPES:
            as_bound = _to_epoch_seconds
            least = epoch_seconds(least, kind)
            most = epoch_seconds(most, kind)
        elif isinstance(kind, NumericType):
            as_bound = _to_numeric_bound
        else:
            raise ValueError(
                f"range does not apply to a column of type {kind.simpleString()}"
            )
        measures.update(
            observed_min=least.cast("double"), observed_max=most.cast("double")
        )
        passed = most.isNotNull() & ~F.isnan(measures["observed_max"])
    if low is not None:
        passed &= least >= as_bound(low)
    if high is not None:
        passed &= most <= as_bound(high)
    return {"passed": passed, **measures}


def _to_numeric_bound(bound: Any) -> Number:
    if isinstance(bound, bool) or not isinstance(bound, Number):
        raise ValueError(f"{bound!r} is not a number")
    return float(bound) if isinstance(bound, int) and abs(bound) >= 2**63 else bound


def _to_text_bound(bound: Any) -> str:
    if not isinstance(bound, str):
        raise ValueError(f"{bound!r} cannot bound a text column; cast the column first")
    return bound


def _to_epoch_seconds(bound: Any) -> float:
    if not isinstance(bound, (str, date)):
        raise ValueError(f"{bound!r} is not a date or time")
    moment = datetime.fromisoformat(str(bound))
    return (
        moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
    ).timestamp()


def _as_list(columns: Any) -> list:
    return list(columns) if isinstance(columns, (list, tuple)) else [columns]


def _describe_check(position: int, check: Any) -> dict:
    declared = check if isinstance(check, Mapping) else {}
    rule = declared.get("type")
    columns = declared.get("columns") or declared.get("column") or []
    return {
        "position": position,
        "rule": None if rule is None else str(rule),
        "column_name": ",".join(map(str, _as_list(columns))) or None,
        "declaration": json.dumps(check, default=str),
    }


def _failure_result(heading: dict, error: BaseException) -> dict:
    return {**heading, "passed": False, "error": format_error(error)}


def _as_json(heading: dict, **measures: Column) -> Column:
    fields = {
        name: F.lit(value) for name, value in heading.items() if value is not None
    } | measures
    return F.to_json(F.struct(*(value.alias(name) for name, value in fields.items())))
