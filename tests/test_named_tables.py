from __future__ import annotations

import uuid
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fleetwright.plans.movement import queries, steps
from fleetwright.sources.named_tables import CatalogTable
from fleetwright.sources.tables import SnapshotTable
from tests.awkward import write_tables
from tests.support import at, collect_rows, stopping, collect_values


@pytest.fixture
def table(spark, tmp_path) -> CatalogTable:
    catalog_table = CatalogTable(
        spark, f"report_{uuid.uuid4().hex}", str(tmp_path / "it's here")
    )
    catalog_table.replace(spark.range(2))
    return catalog_table


def test_table_name_resolves_to_latest_version(spark, table):
    table.replace(table.read().withColumn("id", F.col("id") + 10))
    assert collect_values(
        spark.newSession().sql(f"SELECT id FROM {table.name}"), "id"
    ) == [10, 11]
    table.replace(table.read().selectExpr("string(id) AS label"))
    assert collect_rows(spark.table(table.name)) == [("10",), ("11",)]
    superseded_df = spark.read.parquet(*table.superseded())
    assert collect_values(superseded_df, "id") == [0, 1, 10, 11]


def test_failed_replace_keeps_previous_version(spark, table, monkeypatch):
    failing_expr = F.when(F.col("id") < 90, F.col("id")).otherwise(
        F.raise_error("on purpose")
    )
    with pytest.raises(Exception, match="on purpose"):
        table.replace(spark.range(100).select(failing_expr.alias("id")))
    with stopping(SparkSession, "sql", after_calls=1):
        table.replace(spark.range(5))

    original_register = CatalogTable._register

    def fail_on_schema_change(self, location, schema):
        if schema.names != ["id"]:
            raise InterruptedError("stopped on purpose")
        original_register(self, location, schema)

    monkeypatch.setattr(CatalogTable, "_register", fail_on_schema_change)
    with pytest.raises(InterruptedError):
        table.replace(spark.range(5).toDF("other"))
    assert collect_rows(spark.table(table.name)) == [(0,), (1,)]


def test_adding_column_preserves_catalog_entry_and_properties(spark, table):
    spark.sql(f"ALTER TABLE {table.name} SET TBLPROPERTIES ('team' = 'billing')")
    evolved_df = spark.range(5, 6).withColumn("a note", F.lit("new"))
    with stopping(SparkSession, "sql", after_calls=2):
        table.replace(evolved_df)
    assert collect_rows(spark.table(table.name)) == [(0, None), (1, None)]

    table.replace(evolved_df)
    assert collect_rows(spark.table(table.name)) == [(5, "new")]
    assert ("team", "billing") in collect_rows(
        spark.sql(f"SHOW TBLPROPERTIES {table.name}")
    )


def test_replace_rejects_table_created_by_another_writer(spark, tmp_path):
    spark.range(1).write.saveAsTable("foreign_table")
    with pytest.raises(ValueError, match="not replaced"):
        CatalogTable(spark, "foreign_table", str(tmp_path)).replace(spark.range(3))
    assert spark.table("foreign_table").count() == 1


def test_paid_ledger_entries_are_published_under_given_table_name(spark, tmp_path):
    ledger_entries = [
        {"id": n, "payment_id": n, "trn_date": at("10:00")} for n in (1, 2)
    ]
    data_dir = write_tables(
        {"ledger": ledger_entries, "payments": [{"id": 2}]}, tmp_path
    )
    steps.replace_table_as(spark, data_dir, table="paid_so_far")
    assert collect_values(spark.table("paid_so_far"), "payment_id") == [2]


def test_subscriber_balance_table_computes_balances_and_records_lineage(
    spark, tmp_path
):
    columns = (
        "id",
        "subscriber_id",
        "date_created",
        "debit_credit",
        "amount",
        "end_balance",
    )
    ledger_entries = [
        (-5, 1, at("08-18 10:00"), "C", 10, 10),
        (3, 1, at("08-19 09:00"), "D", 4, 6),
        (2**21, 1, at("08-18 08:00"), "C", -1, 7),
        (2**43, 1, at("08-19 10:00"), "c", 1, 8),
        (2**43 + 1, 1, at("08-19 08:00"), "D", 2, None),
        (2**43 + 2, 1, None, "D", None, 1),
        (4, 2, at("08-19 10:00"), "C", 3, 9),
        (5, None, at("08-19 10:00"), "C", 3, 9),
    ]
    rows = [dict(zip(columns, entry)) for entry in ledger_entries]
    for row in rows:
        row.update(
            {
                name: row[name] and Decimal(row[name])
                for name in ("amount", "end_balance")
            }
        )
    data_dir = write_tables({"ledger": rows}, tmp_path / "data")

    queries.subscriber_balance_table(
        spark, data_dir, table="balances", work_dir=str(tmp_path)
    )

    assert collect_rows(spark.table("balances")) == [
        (1, None, 1, 0, 0, 1, 0, 1),
        (1, date(2023, 8, 18), 2, 9, 0, 7, 1, 1),
        (1, date(2023, 8, 19), 3, 0, 6, None, 0, 2),
        (2, date(2023, 8, 19), 1, 3, 0, 9, 0, 1),
    ]
    ((_, upstream, downstream),) = collect_rows(
        SnapshotTable(spark, f"{tmp_path}/lineage_edges").read()
    )
    assert "billing.ledger" in upstream and "default.balances" in downstream
