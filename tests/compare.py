"""Helpers for comparing Spark results with each other and with DuckDB on the same staging data."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ringvault.session import map_concurrently
from ringvault.storage.warehouse import Table, Warehouse

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def run_sql(sql: str, input_dir: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in DuckDB with each Parquet file in ``input_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.execute(sql)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def collect_tables(
    warehouse: Warehouse, tables: Iterable[Table]
) -> dict[str, list[tuple]]:
    """Collect the rows of each table, keyed by table name."""

    def collect_table(table: Table) -> tuple[str, list[tuple]]:
        return table.name, collect_rows(warehouse.read(table))

    return dict(map_concurrently(warehouse.spark, collect_table, tables))


def list_data_files(warehouse: Warehouse, partition_glob: str = "*") -> set[Path]:
    """List the data files in matching partitions. Rewriting a partition creates new files."""
    return set(Path(warehouse.root).glob(f"[!_]*/{partition_glob}/*.parquet"))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, ignoring floats because their last digits may differ."""
    return sorted(
        rows,
        key=lambda row: [(value is not None, value) for value in map(_mask_float, row)],
    )


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str) -> int:
    """Assert that column names, order, types and all rows match DuckDB; return the row count."""
    cursor = run_sql(sql, input_dir)
    duckdb_types = (
        (name, str(dtype).lower()) for name, dtype, *_ in cursor.description
    )
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in duckdb_types
    ]

    expected = sort_rows(cursor.fetchall())
    found = collect_rows(df)
    for found_row, expected_row in zip(found, expected, strict=False):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"{found_row} is not {expected_row}"
    assert len(found) == len(expected)
    return len(found)


def _mask_float(value: object) -> object:
    return None if isinstance(value, float) else value


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected
