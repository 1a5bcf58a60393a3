"""Test helpers for writing small input tables, querying them with DuckDB, and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from showsift.sources.schemas import SCHEMAS


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write the source tables as Parquet and return the directory. Omitted tables are written empty."""
    for table in SCHEMAS:
        append_to_table(data_dir, table, tables.get(table, []))
    return str(data_dir)


def append_to_table(data_dir: Path | str, table: str, rows: Sequence[tuple]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(SCHEMAS[table])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def show(
    show_id,
    name="A Show",
    popularity=1.0,
    seasons=1,
    episodes=10,
    run_time=30,
    adult=0,
    overview=None,
) -> tuple:
    """Build a ``shows`` row."""
    return (
        show_id,
        name,
        popularity,
        seasons,
        episodes,
        run_time,
        adult,
        1,
        1,
        overview,
    )


def make_request(
    request_id,
    tab,
    title=None,
    genre=None,
    decade=None,
    note_min=None,
    votes_min=None,
    seasons=None,
) -> tuple:
    """Build an ``app_requests`` row with a fixed timestamp."""
    filters = (genre, decade, note_min, votes_min, *(seasons or (None, None)))
    return (request_id, datetime(2025, 3, 1), tab, title, *filters)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert actual.columns == columns
    assert_same_rows(actual, expected)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs hold the same rows in any order, within floating-point tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping(store: type, method: str, table: str) -> Iterator[None]:
    """Patch ``method`` on ``store`` to raise ``SimulatedJobFailure`` just before it writes to ``table``."""
    original_write = getattr(store, method)

    def write_or_fail(self, *args, **kwargs):
        if self.location.endswith(f"/{table}"):
            raise SimulatedJobFailure(table)
        return original_write(self, *args, **kwargs)

    with mock.patch.object(store, method, write_or_fail):
        yield


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6f}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
