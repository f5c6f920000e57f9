"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from importlib import import_module
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetwright.sources import schemas
from fleetwright.sources.databases import Database
from fleetwright.sources.landing import literal_table

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(text: str) -> datetime:
    """Parse ``HH:MM`` as a time on 19 August 2023, or ``MM-DD HH:MM`` as a timestamp in 2023."""
    return datetime.fromisoformat(
        f"2023-{text}" if " " in text else f"2023-08-19 {text}"
    )


def make_landed_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping], **defaults
) -> DataFrame:
    """Build a DataFrame with a landing table's schema; omitted columns use ``defaults`` or null."""
    columns = StructType.fromDDL(schemas.TABLE_SCHEMAS[name]).names
    records = [defaults | dict(row) for row in rows]
    assert all(record.keys() <= set(columns) for record in records)
    values = [[record.get(column) for column in columns] for record in records]
    return literal_table(spark, values, schemas.TABLE_SCHEMAS[name])


def collect_rows(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = table.select(*columns) if columns else table
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def collect_values(table: DataFrame, column: str) -> list:
    """Collect one column as a sorted list."""
    return [row[0] for row in collect_rows(table, column)]


def get_physical_plan(table: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(StringIO()) as output:
        table.explain("formatted")
    return output.getvalue()


def without_aqe(spark: SparkSession) -> SparkSession:
    """Return a new session with AQE disabled, so :func:`rows_scanned` can see the scan nodes."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def rows_scanned(table: DataFrame) -> int:
    """Execute the query and sum the ``numOutputRows`` metrics of its scan nodes."""
    fresh_df = table.select("*")
    fresh_df.collect()
    scans = fresh_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def create_test_database(spark: SparkSession) -> Database:
    """Create an empty in-memory Derby database in the Spark JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", max_connections=3
    )


@contextmanager
def stopping(
    owner: object, method: str, after_calls: int = 0, match: str = "on purpose"
) -> Iterator[None]:
    """Patch ``method`` to raise after ``after_calls`` calls, and assert that the job fails."""
    original = getattr(owner, method)
    call_counter = count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise InterruptedError("stopped on purpose")
        return original(*args, **kwargs)

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match=match
    ):
        yield


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict[object, Future]]:
    """Run ``check`` concurrently on each selected test's ``case`` and yield the futures by case.

    Only tests that use the requesting fixture are included. Queries on small tables leave most
    cores idle, so running several at once saves minutes.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = [item.callspec.params["case"] for item in test_items]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(check, case) for case in cases}
    pool.shutdown(cancel_futures=True)


def get_reference_sql(query: Callable) -> str | None:
    """Return the query's reference SQL from its package's ``sql`` module, if defined."""
    package = query.__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.sql"), query.__name__.upper(), None)


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that ``result`` matches the output of ``sql`` in DuckDB, and return the row count.

    Compares column names, non-array types and rows. The free-text ``message`` column is ignored.
    """
    with open_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        columns, types, expected = relation.columns, relation.types, relation.fetchall()
    result = result.drop("message")
    assert result.columns == columns
    for (name, spark_type), duckdb_type in zip(
        result.dtypes, map(str, types), strict=True
    ):
        if not spark_type.startswith("array"):
            assert spark_type == _SPARK_TYPES.get(
                duckdb_type, duckdb_type.lower()
            ), name

    actual = sorted(map(_plain, result.collect()), key=_sort_key)
    expected = sorted(map(_plain, expected), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    return len(actual)


def _plain(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    return tuple(map(_plain, value)) if isinstance(value, list | tuple) else value


def _sort_key(value):
    if isinstance(value, list | tuple):
        return True, tuple(map(_sort_key, value))
    return value is not None, value


def _close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
