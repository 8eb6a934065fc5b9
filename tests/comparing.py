"""Helpers that compare Spark and DuckDB results by column names, column types and row multisets."""

import os
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def get_dataset_dir(scale: str) -> str:
    """Return the directory of the shared test dataset for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(dataset_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with each table in ``dataset_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(dataset_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def to_multiset(table: pa.Table | DataFrame) -> Counter:
    """Return a table's rows as a multiset, with floats rounded to ten significant digits."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return Counter(zip(*map(_to_python_values, table.columns)))


def assert_same_table(actual_df: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that both tables have the same schema and rows, reporting a few mismatched rows on failure."""
    actual = actual_df.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra_rows = actual_rows - expected_rows
    missing_rows = expected_rows - actual_rows
    if extra_rows or missing_rows:
        examples = [sorted(rows, key=repr)[:3] for rows in (extra_rows, missing_rows)]
        raise AssertionError(
            f"{extra_rows.total()} surplus rows {examples[0]}; {missing_rows.total()} lacking {examples[1]}"
        )


def _to_python_values(column: pa.ChunkedArray) -> list:
    if pa.types.is_floating(column.type):
        return [
            None if value is None else f"{value:.10g}" for value in column.to_pylist()
        ]
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us")).cast(pa.string()).to_pylist()
    return column.to_pylist()


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_timestamp(data_type):
            return "instant" if data_type.tz else "clock"
        return str(data_type).removeprefix("large_")

    return [(field.name, normalize_type(field.type)) for field in table.schema]
