"""Helpers for comparing Spark results with each other and with DuckDB SQL, ignoring row order."""

import io
import math
import os
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def get_sample_folder(size: str) -> str:
    """Return the directory of sample tables of the given size."""
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, sorted with nulls first."""
    table = df.select(*(columns or df.columns)).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def run_sql(raw_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``raw_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(raw_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, raw_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    assert_same_rows(actual, run_sql(raw_dir, sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, within a floating-point tolerance."""
    actual_table, expected_table = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    assert actual_table.num_rows == expected_table.num_rows
    for row, expected_row in zip(
        _to_sorted_rows(actual_table), _to_sorted_rows(expected_table), strict=True
    ):
        mismatches = {
            name: (v, expected_row[name])
            for name, v in row.items()
            if not _values_match(v, expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
