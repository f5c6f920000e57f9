"""Tables derived from the ledger: bookings joined to payments, and voucher revenue."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.text import fill_placeholder
from fleetwright.functions.times import DAY
from fleetwright.operators.joins import salted_join
from fleetwright.plans.metadata.lineage import JobLineage, publish_with_lineage
from fleetwright.sources.named_tables import CatalogTable
from fleetwright.sources.slices import Source, read_time_range
from fleetwright.sources.tables import SnapshotTable, by_day

REVENUE_DAY_OFFSET = -5

PAYMENT_TABLE_LINEAGE = JobLineage(
    "ledger_payment_table",
    ("billing.ledger", "shop.payments"),
    "billing.ledger_payments",
)


def filter_bookings_between(
    ledger: Source, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Select the identifying columns of the bookings from ``start`` to ``end``, inclusive."""
    return read_time_range(ledger, "trn_date", start, end, closed="both").select(
        "subscriber_id", "trn_no", "trn_date", "payment_id"
    )


def with_payments(bookings_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Left join bookings to payments, adding a ``matched`` flag and the ``payment_date``.

    Most bookings have no payment and share one join key, so the join is salted to mitigate skew.
    """
    lookup_df = payments_df.select(
        F.col("id").alias("payment_id"), F.lit(True).alias("matched"), "payment_date"
    )
    return salted_join(bookings_df, lookup_df, ["payment_id"], "left").select(
        *bookings_df.columns, F.isnotnull("matched").alias("matched"), "payment_date"
    )


def paid_bookings(
    ledger: Source, payments_df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return the bookings in a date range with their payment's date and ``id``; null if unmatched."""
    joined_df = with_payments(filter_bookings_between(ledger, start, end), payments_df)
    return joined_df.withColumn(
        "id", F.when(F.col("matched"), F.col("payment_id"))
    ).drop("matched")


def build_payment_table(
    ledger: Source,
    payments_df: DataFrame,
    start: datetime,
    end: datetime,
    table: CatalogTable,
    edges_path: str,
    lineage: JobLineage = PAYMENT_TABLE_LINEAGE,
) -> DataFrame:
    """Overwrite ``table`` with :func:`paid_bookings`, record lineage, and read it back."""
    bookings_df = paid_bookings(ledger, payments_df, start, end)
    return publish_with_lineage(bookings_df, table, lineage, edges_path)


def summarize_payment_gaps(ledger_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Count bookings per day by payment status: no reference, dangling, undated or matched."""
    reference_counts_df = ledger_df.groupBy(
        F.to_date("trn_date").alias("trn_day"), "payment_id"
    ).count()
    match_status = (
        F.when(F.zeroifnull("payment_id") == 0, "no_reference")
        .when(F.isnull("id"), "dangling")
        .when(F.isnull("payment_date"), "undated")
        .otherwise("matched")
    )
    return (
        reference_counts_df.join(
            payments_df, F.col("payment_id") == F.col("id"), "left"
        )
        .groupBy("trn_day")
        .agg(
            F.sum("count").alias("bookings"),
            *[
                F.sum(
                    F.when(match_status == status, F.col("count")).otherwise(0)
                ).alias(status)
                for status in ("no_reference", "dangling", "undated", "matched")
            ],
            F.count_if(match_status == "dangling").alias("dangling_ids"),
        )
    )


def revenue_date(run_time: datetime, day_offset: int = REVENUE_DAY_OFFSET) -> date:
    """Return a run's reporting date, which lags the run to allow for late-arriving bookings."""
    return run_time.date() + timedelta(days=day_offset)


def get_voucher_sales(ledger: Source, day: date) -> DataFrame:
    """Return the voucher sales booked on the given date."""
    day_start = datetime.combine(day, time())
    bookings_df = read_time_range(ledger, "trn_date", day_start, day_start + DAY)
    return bookings_df.filter(F.isnotnull("voucher_id")).select(
        F.to_date("trn_date").alias("revenue_date"),
        "id",
        "voucher_id",
        "subscriber_id",
        "site_id",
        "trn_date",
        "amount",
        "currency",
    )


def extract_voucher_revenue(
    ledger: Source,
    run_time: datetime,
    table_path: str,
    day_offset: int = REVENUE_DAY_OFFSET,
) -> DataFrame:
    """Overwrite the revenue date's partition with that day's voucher sales and read it back."""
    day = revenue_date(run_time, day_offset)
    sales_df = get_voucher_sales(ledger, day)
    table = SnapshotTable(sales_df.sparkSession, table_path, by_day("revenue_date"))
    table.replace_partitions(sales_df, [day.isoformat()])
    return table.read([day.isoformat()])


def rollup_voucher_revenue(ledger_df: DataFrame) -> DataFrame:
    """Roll up voucher revenue per currency: by site and date, by date, and in total."""
    sales_df = ledger_df.filter(
        F.isnotnull("voucher_id") & F.isnotnull("trn_date")
    ).select(
        fill_placeholder(F.upper(F.trim("currency"))).alias("currency"),
        F.to_date("trn_date").alias("revenue_date"),
        "site_id",
        "voucher_id",
        "amount",
    )
    group_keys = ["currency", "revenue_date", "site_id"]
    level = (
        F.when(F.grouping("revenue_date") == 1, "total")
        .when(F.grouping("site_id") == 1, "day")
        .otherwise("site")
    )
    return (
        sales_df.groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            level.alias("level"),
            F.count("*").alias("bookings"),
            F.count_distinct("voucher_id").alias("vouchers"),
            F.zeroifnull(F.sum("amount")).alias("revenue"),
        )
        .select("level", *group_keys, "bookings", "vouchers", "revenue")
    )
