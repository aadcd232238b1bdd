"""Helpers to compare Spark results with expected rows and with DuckDB."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadflow.sources.archive import TABLE_SCHEMAS

Rows = DataFrame | pa.Table


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return conn.sql(query).to_arrow_table()


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if ``df`` has been executed."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_rows(table: Rows) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-13)
    return type(actual) is type(expected) and actual == expected


def assert_rows_equal(actual: Rows, expected: Rows | Iterable[tuple]) -> None:
    """Assert that both inputs contain the same rows, ignoring order."""
    expected = collect_rows(expected) if isinstance(expected, Rows) else expected
    actual = sorted(collect_rows(actual), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        differences = [
            (a, b) for a, b in zip(actual_row, expected_row) if not _values_equal(a, b)
        ]
        assert (
            not differences
        ), f"{differences} in {actual_row}; {len(actual)} and {len(expected)} rows"
    assert len(actual) == len(expected)


def assert_matches_sql(actual: Rows, data_dir: str | Path, query: str) -> None:
    """Assert that column names, numeric types and rows match the result of a DuckDB query."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        if pa.types.is_integer(expected_field.type) or pa.types.is_floating(
            expected_field.type
        ):
            assert (
                actual_field.type == expected_field.type
            ), f"{actual_field.name} is {actual_field.type}, not {expected_field.type}"
    assert_rows_equal(actual, expected)
