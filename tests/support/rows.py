"""Helpers for building small test DataFrames and comparing results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgermatch.sources.tables import create_literal_df


def table(
    spark: SparkSession, schema: StructType, columns: str, *rows: tuple
) -> DataFrame:
    """Create a DataFrame with `schema`, filling the space-separated `columns` and leaving the rest null.

    Amounts, dates and timestamps may be given as strings.
    """
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return create_literal_df(
        spark,
        [[record.get(name) for name in schema.names] for record in records],
        schema,
    )


def collect_tuples(data: DataFrame | pa.Table, columns: str = "") -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only the space-separated `columns`."""
    arrow_table = data.toArrow() if isinstance(data, DataFrame) else data
    return sort_rows(
        zip(
            *(
                arrow_table[name].to_pylist()
                for name in columns.split() or arrow_table.column_names
            )
        )
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, using float values only to break ties."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match: floats to nine significant digits, all other values exactly."""

    def values_match(left: object, right: object) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if both_floats
            else left == right
        )

    assert len(actual) == len(expected)
    assert [
        (left, right)
        for left, right in zip(actual, expected)
        if not all(map(values_match, left, right))
    ] == []


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(query))


def get_executed_plan(df: DataFrame) -> str:
    """Return the last executed physical plan, without the initial AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def concat_part_files(directory: Path | str) -> str:
    """Return the contents of a directory's part files, concatenated in file name order."""
    return b"".join(
        part.read_bytes() for part in sorted(Path(directory).glob("part-*"))
    ).decode()
