"""Compare Spark results with DuckDB's and with one another, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

from starwake.plain_sql import load_sql
from starwake.sources.schemas import INPUT_TABLES

DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir, f"{table.name}.parquet")
        if path.exists():
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT {', '.join(table.columns)} FROM '{files}'"
            )
    return connection


def fetch_sql_rows(data_dir, query_name: str) -> list[dict]:
    """Run the named SQL query on the tables in `data_dir` and return its rows as dicts."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(load_sql(query_name))
        return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def _sort_key(row):
    non_float_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert equal multisets of rows. Each argument is a DataFrame or a list of tuples or dicts."""
    actual, expected = (
        sorted(
            (
                tuple(row.values() if isinstance(row, dict) else row)
                for row in (dataset if isinstance(dataset, list) else dataset.collect())
            ),
            key=_sort_key,
        )
        for dataset in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df, data_dir, query_name: str) -> None:
    """Assert that `result_df` has the same columns, types and rows as the named SQL query."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(load_sql(query_name))
        spark_types = [
            DUCKDB_TO_SPARK_TYPES[str(duckdb_type)] for duckdb_type in relation.types
        ]
        assert result_df.dtypes == list(zip(relation.columns, spark_types))
        assert_same_rows(result_df, relation.fetchall())
