"""Test helpers for reading and comparing results."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tallyhouse.functions.dates import as_utc
from tallyhouse.sources.tables import WAREHOUSE_TABLES, Table
from tallyhouse.sources.warehouse import Warehouse


def to_records(rows: DataFrame | pa.Table) -> list[dict]:
    """Convert rows to dictionaries, with timestamps in UTC regardless of the system time zone."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return [
        {
            name: as_utc(v) if isinstance(v, datetime) else v
            for name, v in record.items()
        }
        for record in table.to_pylist()
    ]


def to_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, preserving row order."""
    return [tuple(record.values()) for record in to_records(df.select(*columns or "*"))]


def to_multiset(rows: DataFrame | list[dict], *columns: str) -> Counter:
    """Return the rows as an unordered multiset, with floats rounded to 12 significant digits."""
    records = to_records(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(_normalize_value(record[name]) for name in columns or sorted(record))
        for record in records
    )


def read_input_rows(folder: str, table: Table) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return to_records(pq.read_table(f"{folder}/{table.name}.parquet"))


def read_warehouse_contents(warehouse: Warehouse) -> dict[str, Counter]:
    """Reopen the warehouse at its latest version and return the contents of every table."""
    latest = Warehouse(warehouse.spark, warehouse.root.location)
    return {
        table.name: to_multiset(latest.read(table))
        for table in WAREHOUSE_TABLES
        if latest.has(table)
    }


def to_local_path(location: str) -> Path:
    """Convert a ``file:`` location to a local path."""
    return Path(location.removeprefix("file:"))


def get_file_mtimes(warehouse: Warehouse) -> dict[Path, int]:
    """Return the modification time of every file in the warehouse."""
    paths = to_local_path(warehouse.root.location).rglob("*")
    return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}


def corrupt_partitions(warehouse: Warehouse, table: Table, partition_glob: str) -> None:
    """Overwrite the files in partitions matching ``partition_glob`` so that reading them fails."""
    files = list(
        to_local_path(warehouse.root / table.name).glob(
            f"*={partition_glob}/*/*.parquet"
        )
    )
    assert files
    for file in files:
        file.write_text("corrupted on purpose by the test")


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_same_result(
    result_df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``result_df`` has the same columns, types and rows as the result of ``sql``."""
    actual = result_df.toArrow()
    expected = pa.table(connection.sql(sql))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = to_multiset(to_records(actual))
    expected_rows = to_multiset(to_records(expected))
    assert (
        actual_rows == expected_rows
    ), f"extra {list(actual_rows - expected_rows)[:3]}, missing {list(expected_rows - actual_rows)[:3]}"


def get_selected_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the distinct ``name`` parameters of the selected tests that use the current fixture.

    Small Spark jobs leave most cores idle, so such a fixture runs its tests' jobs concurrently.
    """
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return list(dict.fromkeys(item.callspec.params["name"] for item in dependent_tests))


def _normalize_value(value: object) -> object:
    return float(f"{value:.12g}") if isinstance(value, float) else value
