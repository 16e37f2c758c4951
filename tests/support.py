"""Helpers for comparing results and inspecting query plans."""

import gzip
import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from cupel.sources.folders import Location


def data_folder(name: str) -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / name


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    struct_type = DataType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_files(base_dir: Path, files: dict[str, str]) -> str:
    """Write text files under ``base_dir``, compressing ``.gz`` files, and return its path."""
    for name, text in files.items():
        path, content = base_dir / name, text.encode()
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
    return str(base_dir)


def data_files(folder: Location) -> set[Path]:
    return set(Path(folder.uri).rglob("part-*"))


def tuples(rows: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a canonical order."""
    return sort_rows(tuple(row) for row in rows.collect())


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, ignoring order."""
    assert_close(map(tuple, actual.collect()), expected)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by string and integer values first, so floating-point error cannot reorder rows."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is not None, value) for value in row if isinstance(value, (str, int))
        ]
        return repr(exact_values), repr(
            [f"{v:.6f}" if isinstance(v, float) else v for v in row]
        )

    return sorted(rows, key=sort_key)


def run_sql(folder: Path, sql: str) -> pa.Table:
    """Run DuckDB SQL against the raw tables in a folder."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for path in folder.glob("*.parquet"):
            if path.stem in sql:
                parquet_path = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{parquet_path}')"
                )
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(
    spark: SparkSession, query: Callable, sql: str, folders: Sequence[Path]
) -> None:
    """Assert that a query matches the SQL on each folder, comparing only the SQL's columns."""
    for folder in folders:
        try:
            expected = run_sql(folder, sql)
            assert_same_rows(
                query(spark, str(folder)).select(*expected.column_names), expected
            )
        except Exception as error:
            error.add_note(f"on the tables in {folder}")
            raise


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual_table = actual.toArrow()
    actual_schema, expected_schema = (
        [(f.name, _normalize_type(f.type)) for f in t.schema]
        for t in (actual_table, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_close(
        *(
            [tuple(row.values()) for row in t.to_pylist()]
            for t in (actual_table, expected)
        )
    )


def assert_close(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance=1e-9
) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"{actual_row} != {expected_row}"


def final_plan(rows: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _normalize_type(dtype: pa.DataType) -> str:
    return (
        f"list<{_normalize_type(dtype.value_type)}>"
        if pa.types.is_list(dtype)
        else str(dtype)
    )


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            a != a and b != b
        )
    return a == b
