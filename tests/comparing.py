"""Helpers for comparing Spark results with DuckDB reference results and with each other."""

import importlib
import math
from pathlib import Path

import duckdb

from tallyline.plans.registry import PLANS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def load_reference_sql(plan_name):
    """Return a plan's DuckDB reference query, or None if it has no exact SQL equivalent."""
    module = f"{PLANS[plan_name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), plan_name.upper(), None)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def _sort_key(row):
    """Sort by non-float values first, so floating-point error only reorders near-identical rows."""
    exact = tuple(str(value) for value in row if not isinstance(value, float))
    return exact, tuple(
        round(value * math.pi, 5) for value in row if isinstance(value, float)
    )


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(result, statement, data_dir):
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types)), (
            result.dtypes,
            types,
        )
        assert_same_rows(result.collect(), expected.fetchall())
