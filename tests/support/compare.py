"""Compare results, ignoring row order, JSON formatting and floating-point rounding error."""

import json
import math
from pathlib import Path

import duckdb

from tests.support.tables import TABLES

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert all(_values_equal(a, b) for a, b in zip(left, right, strict=True)), (
            left,
            right,
        )
    assert len(actual) == len(expected)


def assert_matches_sql(actual_df, sql, folder, tables=TABLES):
    """Assert that a DataFrame's schema and rows match a DuckDB query over the folder's tables."""
    expected = query(sql, folder, tables)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    json_mask = [name == "doc" or name.endswith("_json") for name in actual_df.columns]

    def normalize_rows(rows):
        return [
            [
                _normalize_json(value) if is_json else value
                for value, is_json in zip(row, json_mask)
            ]
            for row in rows
        ]

    assert_same_rows(
        normalize_rows(actual_df.collect()), normalize_rows(expected.fetchall())
    )


def query(sql, folder, tables=TABLES):
    """Run SQL in DuckDB with the folder's tables registered as views."""
    connection = duckdb.connect()
    for name in tables:
        path = Path(folder) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection.sql(sql)


def _normalize_json(text):
    return json.dumps(json.loads(text), sort_keys=True)


def _values_equal(left, right):
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]
