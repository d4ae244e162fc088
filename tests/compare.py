"""Helpers for comparing results, ignoring row order and floating-point rounding."""

import csv
import math
from pathlib import Path

import duckdb


def run_sql(sql, folder):
    """Run a DuckDB query over the Parquet tables in a folder and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{pattern}'")
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def read_csv_rows(folder):
    """Read the rows of all CSV files under a folder without using Spark."""
    rows = []
    for path in sorted(folder.rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def collect_dicts(result):
    """Collect a DataFrame's rows as dictionaries. Lists are returned unchanged."""
    return result if isinstance(result, list) else result.toArrow().to_pylist()


def _close(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _close(left[k], right[k], tolerance) for k in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _close(*pair, tolerance) for pair in zip(left, right)
        )
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both results have the same rows in any order. Non-float columns must identify each row."""
    actual, expected = collect_dicts(actual), collect_dicts(expected)
    assert len(actual) == len(expected)
    float_columns = {
        k
        for row in actual + expected
        for k, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row):
        return [str(row[name]) for name in sorted(row) if name not in float_columns]

    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert _close(left, right, tolerance), f"{left} != {right}"
