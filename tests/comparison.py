"""Helpers for comparing Spark results with DuckDB reference queries or explicit expected rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from tillstream.plans.sql import build_statement

TABLES = (
    "phone_catalog",
    "checkouts",
    "txn_messages",
    "txn_archive",
    "totals_messages",
    "totals_starts",
    "output_commits",
)


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(sql).arrow())


def to_normalized_table(result):
    """Convert a DataFrame or Arrow table to Arrow with naive UTC timestamps and nullable fields."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def sort_rows(rows):
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def collect_sorted_rows(result):
    """Collect a DataFrame or Arrow table as sorted tuples with naive UTC timestamps."""
    table = to_normalized_table(result)
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def assert_rows_equal(result, expected):
    """Assert that rows match regardless of order, comparing floats with a tolerance of 1e-9."""
    actual = collect_sorted_rows(result)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        matches = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert matches, f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result, data_dir, query):
    """Assert that the result has the same schema and rows as the query's SQL run in DuckDB."""
    actual = to_normalized_table(result)
    expected = to_normalized_table(run_sql(data_dir, build_statement(query)))
    assert (
        actual.schema == expected.schema
    ), f"found {actual.schema}, expected {expected.schema}"
    assert_rows_equal(actual, collect_sorted_rows(expected))


def _values_match(found, wanted):
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
