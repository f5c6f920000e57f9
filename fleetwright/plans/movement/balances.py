"""Daily subscriber balances and running balance reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.operators.ordered import order_by_key, with_lag
from fleetwright.plans.metadata.lineage import JobLineage, publish_with_lineage
from fleetwright.sources.named_tables import CatalogTable

BALANCE_TABLE_LINEAGE = JobLineage("subscriber_balance_table", ("billing.ledger",))


def flag_balance_breaks(ledger_df: DataFrame) -> DataFrame:
    """Flag bookings that do not reconcile with the previous balance; ``is_break`` is null if unknown.

    Each subscriber has one running balance, ordered by id. The lag is computed in blocks of ids,
    so a subscriber with a large share of all bookings does not cause task skew.
    """
    bookings_df = ledger_df.filter(F.isnotnull("subscriber_id")).select(
        "id", "subscriber_id", "date_created", "debit_credit", "amount", "end_balance"
    )
    lagged_df = with_lag(
        bookings_df, ["subscriber_id"], order_by_key("id"), "end_balance", "before"
    )
    expected_balance = F.col("before") + F.coalesce(
        _amount_for_side("C"), -_amount_for_side("D")
    )
    return lagged_df.withColumn(
        "is_break", F.col("end_balance") != expected_balance
    ).drop("before")


def compute_daily_balances(ledger_df: DataFrame) -> DataFrame:
    """Aggregate totals, closing balance and break counts per subscriber and creation date."""

    def sum_amounts(side: str) -> Column:
        return F.zeroifnull(F.sum(_amount_for_side(side))).cast("decimal(28,2)")

    return (
        flag_balance_breaks(ledger_df)
        .groupBy(
            "subscriber_id", F.col("date_created").cast("date").alias("created_on")
        )
        .agg(
            F.count("*").alias("bookings"),
            sum_amounts("C").alias("credits"),
            sum_amounts("D").alias("debits"),
            F.max_by("end_balance", "id").alias("closing_balance"),
            F.count_if("is_break").alias("breaks"),
            F.count_if(F.isnull("is_break")).alias("unchecked"),
        )
    )


def publish_balances(
    ledger_df: DataFrame,
    table: CatalogTable,
    edges_path: str,
    lineage: JobLineage = BALANCE_TABLE_LINEAGE,
) -> DataFrame:
    """Overwrite ``table`` with :func:`compute_daily_balances`, record lineage, and read it back."""
    return publish_with_lineage(
        compute_daily_balances(ledger_df), table, lineage, edges_path
    )


def _amount_for_side(side: str) -> Column:
    return F.when(F.col("debit_credit") == side, F.col("amount"))
