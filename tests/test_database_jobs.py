"""Tests for onboarding, slice transfers and the CLI, using embedded Derby in the Spark JVM."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest

from fleetwright import cli
from fleetwright.plans.connected import load_collection
from fleetwright.sources.connections import Connections
from fleetwright.sources.databases import Database
from fleetwright.sources.tables import AppendTable
from tests.support import (
    at,
    create_test_database,
    collect_rows,
    rows_scanned,
    collect_values,
)

COLUMNS_DDL = """(
    "note" VARCHAR(20), "id" INT NOT NULL PRIMARY KEY, "amount" DECIMAL(9,3), "changed" TIMESTAMP
)"""
ORDERS = [
    (-1, "", Decimal("0.125"), at("10:05:00.000001")),
    (2, None, None, None),
    (3, "é", Decimal("7.000"), at("10:10")),
    (9, "x", None, at("09:59")),
]


@pytest.fixture
def shop(spark) -> Database:
    database = create_test_database(spark)
    database.execute(
        f"CREATE TABLE shop.orders {COLUMNS_DDL}",
        """INSERT INTO shop.orders VALUES
           ('x', 9, NULL, '2023-08-19 09:59:00'), ('', -1, 0.125, '2023-08-19 10:05:00.000001'),
           (NULL, 2, NULL, NULL), ('é', 3, 7, '2023-08-19 10:10:00')""",
    )
    return database


def test_key_range_is_partitioned_evenly_with_predicate_pushdown(shop):
    range_df = shop.table("shop", "orders").covering("id", 0, 9)
    assert collect_values(
        range_df.selectExpr("spark_partition_id() AS task"), "task"
    ) == [0, 1, 2]
    assert rows_scanned(range_df) == 3


@pytest.mark.parametrize("writer", ["json", "orc"])
def test_overlapping_collection_loads_do_not_duplicate_rows(
    spark, shop, tmp_path, writer
):
    config_file = tmp_path / "connections.toml"
    output_dir = f"{tmp_path}/orders"
    config_file.write_text(f'[main]\nurl = "{shop.url}"')

    def load(**options) -> list[tuple]:
        options = {"source": "main:shop.orders", "step": 5, "writer": writer} | options
        return collect_rows(load_collection(spark, str(config_file), **options))

    assert load(folder=output_dir, lowest=2, highest=3) == [(0, 2, 2, 3)]
    assert load(folder=output_dir) == [(-1, 1, -1, -1), (0, 2, 2, 3), (1, 1, 9, 9)]
    assert (
        collect_rows(
            AppendTable(spark, output_dir).read(), "_id", "note", "amount", "changed"
        )
        == ORDERS
    )
    with pytest.raises(ValueError, match="need a folder"):
        load()


def test_connections_file_resolves_secrets_from_environment(
    spark, tmp_path, monkeypatch
):
    # Dummy password used only in this test.
    monkeypatch.setenv("SHOP_PASSWORD", "swordfish")
    config_file = tmp_path / "connections.toml"
    config_file.write_text(
        '[shop]\nurl = "jdbc:x:y"\npassword = "${SHOP_PASSWORD}"\nmax_connections = 2'
    )
    connections = Connections.load(spark, str(config_file))
    assert connections["shop"] == Database(
        spark, "jdbc:x:y", {"password": "swordfish"}, 2
    )
    with pytest.raises(KeyError, match="only"):
        connections.table("other:orders")


def test_cli_runs_onboarding_sync_transfer_and_catalog_jobs(
    spark, shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    mirror = create_test_database(spark)
    config_file = tmp_path / "connections.toml"
    config_file.write_text(
        f'[main]\nurl = "{shop.url}"\n[mirror]\nurl = "{mirror.url}"'
    )

    def run(job: str, options: str):
        cli.main(
            [job, str(config_file), *options.split(), "--output", f"{tmp_path}/{job}"]
        )
        return spark.read.parquet(f"{tmp_path}/{job}")

    time_args = "--run-time 2023-08-19T12:00"
    routing_args = "--control mirror:state --routes shop.orders=main"
    common_args = f"{time_args} --work-dir {tmp_path}"
    run(
        "onboard_tables",
        f"--tables main:shop.orders:changed --control mirror:state {common_args}",
    )
    shop.execute(
        """UPDATE shop.orders SET "changed" = '2023-08-19 11:00:00' WHERE "id" = 2"""
    )
    assert collect_values(run("next_pages", routing_args), "row_id") == [2]
    state_df = run(
        "sync_databases", f"--tables shop.orders {routing_args} {common_args}"
    )
    assert collect_rows(state_df, "key_mark", "time_mark") == [(9, at("11:00"))]
    assert collect_rows(mirror.read("shop.orders"))[:2] == [
        ORDERS[0],
        (2, None, None, at("11:00")),
    ]

    mirror.execute(f"CREATE TABLE hourly {COLUMNS_DDL}")
    transfer_args = "--source main:shop.orders --destination mirror:hourly"
    assert collect_values(
        run("transfer_slices", f"{transfer_args} --time changed {time_args}"),
        "added_rows",
    ) == [4]
    loaded_df = run(
        "load_collection", f"--source mirror:hourly --folder {tmp_path}/docs --lowest 0"
    )
    assert collect_rows(loaded_df) == [(0, 3, 2, 9)]
    assert run("harvest_catalog", f"--server main {common_args}").count() == 4

    config_file.write_text('[down]\nurl = "jdbc:derby:memory:nowhere"')
    assert collect_rows(run("poll_sessions", common_args), "server", "reached") == [
        ("down", False)
    ]
