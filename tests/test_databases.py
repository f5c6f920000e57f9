"""Tests for JDBC reads and writes, using an embedded Derby database in the Spark JVM."""

from __future__ import annotations

import re
from contextlib import closing
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetwright.functions.times import MINUTE
from fleetwright.plans.mirroring.control import SyncEntry
from fleetwright.plans.mirroring.delta import (
    extract_delta,
    extract_first_page,
    list_page,
)
from fleetwright.sources.databases import Database, read_from_servers
from fleetwright.sources.landing import literal_table
from tests.support import (
    at,
    create_test_database,
    get_physical_plan,
    collect_rows,
    rows_scanned,
    stopping,
    collect_values,
)

SCHEMA = "id bigint, note string, amount decimal(18,2), changed timestamp_ntz"
ROWS = [
    (-(2**40), "", Decimal("9999999999999999.99"), at("10:00:00.000001")),
    (1, None, None, None),
    (2, "残高 " * 20_000, Decimal("-0.01"), at("10:00")),
    (2**53 + 1, "x", Decimal("1.00"), at("09:00")),
]


def count_rows_per_partition(df) -> list[int]:
    return collect_values(df.groupBy(F.spark_partition_id()).count(), "count")


@pytest.fixture
def database(spark) -> Database:
    db = create_test_database(spark)
    db.create(literal_table(spark, ROWS, SCHEMA), "bookings")
    return db


@pytest.mark.parametrize("connections", [1, 3, 7])
def test_partitioned_read_returns_each_row_exactly_once(database, connections):
    df = replace(database, max_connections=connections).read("bookings", key="id")
    assert collect_rows(df) == ROWS
    assert f"numPartitions={min(connections, len(ROWS))}" in get_physical_plan(df)
    assert max(count_rows_per_partition(df)) == -(-len(ROWS) // connections)


def test_partitions_are_balanced_for_skewed_numeric_string_and_timestamp_keys(database):
    database.execute(
        'CREATE TABLE skewed ("n" BIGINT, "name" VARCHAR(9), "at" TIMESTAMP, "same" INT)',
        *[
            f"INSERT INTO skewed VALUES ({n}, 'it''s\\{n}', '{at('10:00') + MINUTE * n}', 1)"
            for n in range(29)
        ],
        f"INSERT INTO skewed VALUES ({2**62}, 'é', '9999-01-01 00:00:00', 1)",
        "INSERT INTO skewed VALUES (NULL, NULL, NULL, NULL)",
    )
    for key in ("n", "NAME", "at"):
        assert count_rows_per_partition(database.read("skewed", key)) == [10, 10, 11]
    assert count_rows_per_partition(database.read("skewed", "same")) == [31]
    delta_df = extract_delta(
        database.table("skewed"), SyncEntry(key_column="n", key_mark=23)
    )
    assert count_rows_per_partition(delta_df) == [2, 2, 2]


@pytest.mark.parametrize(("cap", "more_pending"), [(3, True), (7, False)])
def test_pagination_is_pushed_down_to_database(spark, database, cap, more_pending):
    rows = [
        (key * 7 % 20, "", None, at("10:00") + MINUTE * (key % 8)) for key in range(20)
    ]
    source = database.table("Odd name", "order")
    df = literal_table(spark, rows, SCHEMA)
    source.create(df)
    entry = SyncEntry(change_column="changed", key_mark=14, time_mark=at("10:06"))

    page_df = list_page(source, entry, cap)

    plan = page_df._jdf.queryExecution().executedPlan().toString()
    assert "PushedTopN: ORDER BY [id ASC NULLS FIRST] LIMIT" in plan
    assert collect_rows(page_df) == collect_rows(list_page(df, entry, cap))
    assert set(collect_values(page_df, "more_pending")) == {more_pending}
    assert rows_scanned(extract_first_page(source, entry, cap)) == cap
    assert not any(database.url in value for value in spark.conf.getAll.values())


def test_delta_filter_and_projection_are_pushed_down(database):
    entry = SyncEntry(change_column="changed", key_mark=2, time_mark=at("10:00"))
    delta_df = extract_delta(database.read("bookings", key="id"), entry).select("id")
    assert collect_values(delta_df, "id") == [-(2**40), 2**53 + 1]
    assert "*Or(GreaterThan(id,2),GreaterThan(changed," in get_physical_plan(delta_df)
    assert "ReadSchema: struct<id:bigint>" in get_physical_plan(delta_df)


def test_append_matches_columns_by_name_and_skips_existing_keys(spark, database):
    df = literal_table(
        spark, [(1, "ignored", None, None), (5, "new", None, at("11:00"))], SCHEMA
    )
    for _ in range(2):
        replace(database, batch_size=1).append(
            df, "bookings", ["changed", "NOTE", "id"], "id"
        )
    expected = sorted([*ROWS, (5, "new", None, at("11:00"))])
    assert collect_rows(database.read("bookings")) == expected


def test_append_fails_before_writing_when_target_column_is_missing(spark, database):
    df = spark.range(10, 12).withColumn("unknown", F.lit(1))
    with pytest.raises(ValueError, match="unknown"):
        database.append(df, "bookings", df.columns)
    assert database.read("bookings").count() == len(ROWS)


def test_duplicate_task_execution_leaves_table_unchanged(spark, database, monkeypatch):
    original_write = Database._write
    monkeypatch.setattr(
        Database,
        "_write",
        lambda self, df, *args: original_write(self, df.union(df), *args),
    )
    with pytest.raises(RuntimeError, match="loaded 4 of 2 rows"):
        database.upsert(spark.range(2), "bookings", "id")
    with pytest.raises(RuntimeError, match="loaded 4 of 2 rows"):
        database.create(spark.range(2), "doubled")
    assert collect_rows(database.read("bookings")) == ROWS
    user_tables_df = database.read("SYS.SYSTABLES").filter("TABLETYPE = 'T'")
    assert collect_values(user_tables_df, "TABLENAME") == ["BOOKINGS"]


def test_upsert_rolls_back_deletes_when_insert_fails(spark, database):
    database.create(spark.range(2).withColumn("required", F.lit(1)), "strict")
    with pytest.raises(Exception, match="cannot accept a NULL"):
        database.upsert(spark.range(2), "strict", "id")
    assert collect_rows(database.read("strict")) == [(0, 1), (1, 1)]


def test_unreachable_server_is_skipped(spark, database, caplog):
    servers = {"up": database, "down": Database(spark, "jdbc:derby:memory:nowhere")}
    assert list(read_from_servers(servers, "bookings").tables) == ["up"]
    assert "cannot read bookings on down" in caplog.text
    with pytest.raises(Exception, match="(?i)misspelt"):
        read_from_servers(servers, "misspelt")


def test_large_upsert_is_committed_in_key_ranges(spark, database):
    df = literal_table(spark, [(key, "new", None, None) for key in range(1, 7)], SCHEMA)
    batched_db = replace(database, transaction_rows=2)
    with stopping(Database, "execute", after_calls=2):
        batched_db.upsert(df, "bookings", "id")
    assert collect_rows(database.read("bookings")) == [
        ROWS[0],
        *collect_rows(df)[:2],
        ROWS[3],
    ]
    batched_db.upsert(df, "bookings", "id")
    assert collect_rows(database.read("bookings")) == [
        ROWS[0],
        *collect_rows(df),
        ROWS[3],
    ]


def test_repr_hides_credentials(spark):
    # Dummy password used only in this test.
    assert "swordfish" not in repr(
        Database(spark, "jdbc:x://h?password=swordfish", {"password": "swordfish"})
    )


def test_rejects_jdbc_scheme_with_incorrect_identifier_quoting(spark):
    dialects = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects
    assert dialects.get("jdbc:mysql://host").quoteIdentifier("id") == "`id`"
    assert dialects.get("jdbc:mariadb://host").quoteIdentifier("id") == '"id"'
    with pytest.raises(ValueError, match="jdbc:mysql"):
        Database(spark, "jdbc:mariadb://host")
