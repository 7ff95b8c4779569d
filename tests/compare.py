"""Helpers for comparing Spark results with DuckDB results on the same source data."""

import csv
import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pytest

from tillhouse.sources.schemas import TABLES

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def collect_tuples(df) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def get_physical_plan(df) -> str:
    """Return a DataFrame's physical plan as text."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def csv_rows(folder: Path) -> list[dict]:
    """Read the records of a CSV dataset without Spark."""
    rows = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def run_reference_sql(
    source_dir, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its schema (using Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(source_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, allowing a small relative tolerance for doubles."""

    def sort_key(row):
        return repr([None if isinstance(value, float) else value for value in row])

    def to_approx(row):
        return tuple(
            pytest.approx(v, rel=1e-12) if isinstance(v, float) else v for v in row
        )

    assert sorted(actual, key=sort_key) == list(
        map(to_approx, sorted(expected, key=sort_key))
    )
