"""Data movement queries over the landed ledger, payments, access log and feed responses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.times import DAY, WEEK, floor_to_period
from fleetwright.operators.keyed import union_with_origin
from fleetwright.plans.defaults import RUN_TIME, resolve_output_table, resolve_work_dir
from fleetwright.plans.movement import balances, exports, feeds, ledger, traffic
from fleetwright.sources.landing import LandedTable, read_polls, read_table
from fleetwright.sources.locations import Location
from fleetwright.sources.tables import SnapshotTable, by_day

# Default booking date range for the payment table.
PAYMENT_TABLE_START = datetime(2023, 8, 1)
PAYMENT_TABLE_END = datetime(2023, 8, 10)


def day_folder_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "ledger",
    time_columns: Sequence[str] = ("date_modified",),
    work_dir: str | None = None,
) -> DataFrame:
    """Rewrite a table partitioned by day to enable partition pruning, and count rows per day."""
    landed_table = LandedTable(
        spark, f"{resolve_work_dir(spark, work_dir)}/landed", table
    )
    if not Location(spark, f"{landed_table.path}/_SUCCESS").exists():
        landed_table = landed_table.land(
            read_table(spark, data_dir, table), time_columns
        )
    day_columns = [
        F.col(name).cast("date").alias(f"{name}_day") for name in time_columns
    ]
    return (
        landed_table.read().groupBy(*day_columns).agg(F.count("*").alias("row_count"))
    )


def access_log_hourly_export(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Export the access log to one CSV output per local hour, and read the exports back."""
    path = f"{resolve_work_dir(spark, work_dir)}/access_log_exports"
    access_log = LandedTable(spark, data_dir, "access_log")
    return exports.read_hourly_exports(
        exports.export_hourly_csv(access_log, "date_created", start, end, path)
    )


def ledger_document_load(
    spark: SparkSession,
    data_dir: str,
    *,
    min_key: int | None = None,
    max_key: int | None = None,
    step: int = exports.DEFAULT_KEY_STEP,
    work_dir: str | None = None,
) -> DataFrame:
    """Load the ledger into a collection of JSON documents by key range, and read it back."""
    path = f"{resolve_work_dir(spark, work_dir)}/ledger_documents"
    ledger_df = read_table(spark, data_dir, "ledger")
    collection = exports.load_documents(ledger_df, "id", min_key, max_key, path, step)
    return exports.with_key_range(exports.read_documents(collection, "id"), "id", step)


def ledger_payment_table(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = PAYMENT_TABLE_START,
    end: datetime = PAYMENT_TABLE_END,
    table: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Create or replace the table of bookings joined to payments, and record its lineage."""
    return ledger.build_payment_table(
        LandedTable(spark, data_dir, "ledger"),
        read_table(spark, data_dir, "payments"),
        start,
        end,
        resolve_output_table(spark, table, "ledger_payments", work_dir),
        f"{resolve_work_dir(spark, work_dir)}/lineage_edges",
    )


def subscriber_balance_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish a table of daily totals, closing balance and reconciliation breaks per subscriber."""
    return balances.publish_balances(
        read_table(spark, data_dir, "ledger"),
        resolve_output_table(spark, table, "subscriber_balances", work_dir),
        f"{resolve_work_dir(spark, work_dir)}/lineage_edges",
    )


def ledger_payment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger rows with and without a matching payment per booking day."""
    return ledger.summarize_payment_gaps(
        read_table(spark, data_dir, "ledger"), read_table(spark, data_dir, "payments")
    )


def voucher_revenue_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    day_offset: int = ledger.REVENUE_DAY_OFFSET,
    run_time: datetime = RUN_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Extract the voucher sales for the run's revenue date into a date-partitioned table."""
    path = f"{resolve_work_dir(spark, work_dir)}/voucher_revenue"
    bookings = LandedTable(spark, data_dir, "ledger")
    return ledger.extract_voucher_revenue(bookings, run_time, path, day_offset)


def voucher_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up voucher revenue per currency at the site, day and grand total levels."""
    return ledger.rollup_voucher_revenue(read_table(spark, data_dir, "ledger"))


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving access log rows (written after their hour closed) per hour."""
    return traffic.late_rows(read_table(spark, data_dir, "access_log"))


def access_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, subscribers and IP addresses per day and trailing week."""
    return traffic.estimate_distinct_visitors(read_table(spark, data_dir, "access_log"))


def access_volume_forecast(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compare the last week's hourly access volume with a forecast based on earlier weeks."""
    forecast_start = floor_to_period(run_time, DAY) - WEEK
    return traffic.forecast_volume(
        read_table(spark, data_dir, "access_log"), forecast_start
    )


def feed_produce(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime | None = None,
    run_time: datetime = RUN_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Append one sentence per landed JSON response to both text feeds, and return their lines."""
    return _produce_feeds(spark, data_dir, since, run_time, work_dir).lines()


def feed_consume(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime | None = None,
    run_time: datetime = RUN_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Update both text feeds and concatenate their lines, starting with the info feed."""
    return _produce_feeds(spark, data_dir, since, run_time, work_dir).consume()


def _produce_feeds(
    spark: SparkSession,
    data_dir: str,
    since: datetime | None,
    run_time: datetime,
    work_dir: str | None,
) -> feeds.FeedStore:
    feed_store = feeds.FeedStore(spark, f"{resolve_work_dir(spark, work_dir)}/feeds")
    feed_store.produce(read_polls(spark, data_dir, "collector_lines", since), run_time)
    return feed_store
