"""Individual steps of the data movement jobs, and variants of the jobs for other landed tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.plans.defaults import (
    RUN_TIME,
    resolve_output_table,
    parse_settings,
    resolve_work_dir,
)
from fleetwright.plans.movement import copies, exports, feeds, ledger, queries
from fleetwright.sources.formats import FOLDER_FORMATS, make_file_format
from fleetwright.sources.landing import LandedTable, read_table


def interval_closed(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = queries.PAYMENT_TABLE_START,
    end: datetime = queries.PAYMENT_TABLE_END,
) -> DataFrame:
    """Return the bookings between ``start`` and ``end``, inclusive."""
    return ledger.filter_bookings_between(
        LandedTable(spark, data_dir, "ledger"), start, end
    )


def interval_lagged(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return each modified ledger row with the lagged copy run it is assigned to."""
    source = LandedTable(spark, data_dir, "ledger")
    slices_df = copies.lagged_slices(source, "date_modified", start, run_time)
    return slices_df.select("id", "date_modified", "run_start")


def relative_date_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    day_offset: int = ledger.REVENUE_DAY_OFFSET,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return the voucher sales for the run's revenue date without writing them."""
    revenue_date = ledger.revenue_date(run_time, day_offset)
    return ledger.get_voucher_sales(
        LandedTable(spark, data_dir, "ledger"), revenue_date
    )


def ledger_payment_join(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Left join bookings that have a transaction date to payments, without writing the result."""
    payments_df = read_table(spark, data_dir, "payments")
    return ledger.paid_bookings(
        LandedTable(spark, data_dir, "ledger"), payments_df, start, end
    )


def replace_table_as(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Create or replace the table of bookings with a transaction date and a matching payment."""
    output_table = resolve_output_table(spark, table, "paid_bookings", work_dir)
    output_table.replace(ledger_payment_join(spark, data_dir).filter(F.isnotnull("id")))
    return output_table.read()


def key_range_load(
    spark: SparkSession,
    data_dir: str,
    *,
    min_id: int | None = None,
    max_id: int | None = None,
    step: int = exports.DEFAULT_KEY_STEP,
    work_dir: str | None = None,
) -> DataFrame:
    """Load the payments with IDs in ``[min_id, max_id)``, and summarize each key range."""
    path = f"{resolve_work_dir(spark, work_dir)}/payment_documents"
    payments_df = read_table(spark, data_dir, "payments")
    max_id_inclusive = None if max_id is None else max_id - 1
    collection = exports.load_documents(
        payments_df, "id", min_id, max_id_inclusive, path, step
    )
    return exports.summarize_key_ranges(collection, step, origin=min_id or 0)


def document_export(
    spark: SparkSession,
    data_dir: str,
    *,
    writer: str = "json",
    writer_options: Sequence[str] = (),
    work_dir: str | None = None,
) -> DataFrame:
    """Export job runs as documents using a file format or connector, and read them back."""
    path = (
        f"{resolve_work_dir(spark, work_dir)}/run_documents"
        if writer in FOLDER_FORMATS
        else None
    )
    output_format = make_file_format(writer, parse_settings(writer_options))
    job_runs_df = read_table(spark, data_dir, "job_runs")
    collection = exports.load_documents(
        job_runs_df, "id", None, None, path, writer=output_format
    )
    return exports.read_documents(collection, "id")


def interval_csv_export(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Export the payments to one CSV output per local hour, and read the exports back."""
    path = f"{resolve_work_dir(spark, work_dir)}/payment_exports"
    payments = LandedTable(spark, data_dir, "payments")
    exported = exports.export_hourly_csv(
        payments, "payment_date", start, end, path, repeats_by=None
    )
    return exports.read_hourly_exports(exported)


def lagged_table_copy(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    run_time: datetime = RUN_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Append payments to a target table in 10-minute slices with a one-week lag, and return it."""
    path = f"{resolve_work_dir(spark, work_dir)}/payments_lagged"
    source = LandedTable(spark, data_dir, "payments")
    columns = source.read().columns
    return copies.copy_lagged(
        source, columns, "payment_date", start, run_time, path
    ).read()


def interval_replicate(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    run_time: datetime = RUN_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Replicate ledger rows created in completed hours to a target table, and return it."""
    path = f"{resolve_work_dir(spark, work_dir)}/ledger_replica"
    source = LandedTable(spark, data_dir, "ledger")
    return copies.replicate_hours(
        source, "id", "date_created", start, run_time, path, may_repeat=False
    ).read()


def json_first_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first item's fields from each landed JSON response, or nulls if it has none."""
    responses_df = feeds.first_items(read_table(spark, data_dir, "collector_lines"))
    return responses_df.select(*feeds.RESPONSE_KEY, "item.*")


def text_append(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Append new sentences to both feeds, and return each feed's line and character counts."""
    return (
        queries.feed_produce(spark, data_dir, run_time=run_time, work_dir=work_dir)
        .groupBy("feed")
        .agg(
            F.count("*").alias("lines"), F.sum(F.length("sentence")).alias("characters")
        )
    )


def text_concat(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Return each feed's first and last position and last sentence in the concatenated output."""
    return (
        queries.feed_consume(spark, data_dir, work_dir=work_dir)
        .groupBy("feed")
        .agg(
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
            F.max_by("sentence", "position").alias("last_sentence"),
        )
    )
