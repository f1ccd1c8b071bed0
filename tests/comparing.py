"""Assertion helpers for comparing job output with expected rows or a reference SQL query."""

from collections import Counter
from pathlib import Path

import duckdb


def as_multiset(rows):
    """Return rows as a multiset, rounding floats to ignore floating-point summation error."""
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def assert_rows_equal(result_df, expected_rows, may_be_empty=False):
    """Assert that a DataFrame has exactly these rows, and is non-empty unless `may_be_empty`."""
    actual = as_multiset(result_df.collect())
    expected = as_multiset(expected_rows)
    assert expected or may_be_empty
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}, missing: {missing[:3]}"


def run_sql(data_dir, sql):
    """Run a DuckDB query on the Parquet tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result_df, data_dir, sql):
    """Assert that a DataFrame has the same columns and rows as the SQL query result."""
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert result_df.columns == expected_columns
    assert_rows_equal(result_df, expected_rows)
