"""Test helpers for comparing Spark results with DuckDB queries over the same files."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each table in the data directory registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(conn.sql(sql))


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def row_counts(table: pa.Table) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(_to_hashable, table.to_pylist()))


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that columns and rows match the DuckDB query, including duplicates, and return the row count."""
    actual = result.toArrow()
    expected = run_duckdb_query(data_dir, sql)
    assert actual.column_names == expected.column_names
    actual_counts = row_counts(actual)
    expected_counts = row_counts(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} surplus rows like {unexpected[:2]}; {len(missing)} missing like {missing[:2]}"
        )
    return actual.num_rows
