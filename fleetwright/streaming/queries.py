"""Entry points that run the streaming jobs on the landing tables.

Each query processes all available files and returns the stored result. Rerunning with the same
``work_dir`` resumes from the last checkpoint.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetwright.functions.times import DAY, HOUR
from fleetwright.plans.defaults import resolve_work_dir
from fleetwright.sources.landing import read_stream, read_table
from fleetwright.sources.tables import (
    KEY_FOLDERS,
    KEYS_PER_RANGE,
    partition_by_key_range,
)
from fleetwright.streaming import monitoring, movement
from fleetwright.streaming.inbox import FileInbox


def stream_mirror(
    spark: SparkSession,
    data_dir: str,
    *,
    keys_per_range: int = KEYS_PER_RANGE,
    key_folders: int = KEY_FOLDERS,
    work_dir: str | None = None,
) -> DataFrame:
    """Maintain a keyed mirror from row versions that may be out of order or duplicated."""
    job_dir = f"{resolve_work_dir(spark, work_dir)}/stream_mirror"
    streams = {
        name: FileInbox.of(spark, data_dir, name)
        for name in ("ledger_mirror", "ledger")
    }
    partitioning = partition_by_key_range("id", keys_per_range, key_folders)
    return movement.mirror_latest_versions(
        streams, "id", "date_modified", job_dir, partitioning
    ).drain()


def stream_interval_export(
    spark: SparkSession,
    data_dir: str,
    *,
    length: timedelta = HOUR,
    work_dir: str | None = None,
) -> DataFrame:
    """Export access-log rows, including late ones, as CSV partitioned by event time (hourly by default)."""
    job_dir = f"{resolve_work_dir(spark, work_dir)}/stream_interval_export"
    access_log = read_stream(spark, data_dir, "access_log")
    return movement.export_slices(access_log, "date_created", job_dir, length).drain()


def stream_ledger_payment_join(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Incrementally join the stream of bookings to the stream of payments."""
    job_dir = f"{resolve_work_dir(spark, work_dir)}/stream_ledger_payment_join"
    ledger, payments = (
        FileInbox.of(spark, data_dir, name) for name in ("ledger", "payments")
    )
    return movement.join_payments(ledger, payments, job_dir).drain()


def stream_session_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    lateness: timedelta | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Raise busy-user alerts as snapshots arrive; ``lateness`` sets a watermark to bound state."""
    job_dir = f"{resolve_work_dir(spark, work_dir)}/stream_session_alerts"
    if lateness is None:
        return monitoring.busy_user_alerts(
            FileInbox.of(spark, data_dir, "db_sessions"), job_dir
        ).drain()
    sessions = read_stream(spark, data_dir, "db_sessions", max_file_age=lateness + DAY)
    return monitoring.watermarked_busy_user_alerts(
        sessions, f"{job_dir}_punctual", lateness
    ).drain()


def stream_long_query_alerts(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Maintain one alert per long-running query, deduplicated across snapshots."""
    job_dir = f"{resolve_work_dir(spark, work_dir)}/stream_long_query_alerts"
    return monitoring.long_query_alerts(
        FileInbox.of(spark, data_dir, "db_sessions"), job_dir
    ).drain()


def stream_server_status(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Maintain the current status of every database server from the stream of probes."""
    job_dir = f"{resolve_work_dir(spark, work_dir)}/stream_server_status"
    return monitoring.status_board(
        FileInbox.of(spark, data_dir, "db_probes"), job_dir
    ).drain()


def stream_unstable_servers(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Flag servers with repeated probe failures within a one-hour sliding window."""
    job_dir = f"{resolve_work_dir(spark, work_dir)}/stream_unstable_servers"
    return monitoring.unstable_servers(
        FileInbox.of(spark, data_dir, "db_probes"), job_dir
    ).drain()


def stream_disk_alerts(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Aggregate a stream of raw disk listings into one alert per host, mount and local day."""
    job_dir = f"{resolve_work_dir(spark, work_dir)}/stream_disk_alerts"
    collector_lines = FileInbox.of(spark, data_dir, "collector_lines")
    return monitoring.daily_disk_alerts(collector_lines, job_dir).drain()


def stream_feeds_complete(
    spark: SparkSession,
    data_dir: str,
    *,
    lateness: timedelta | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Emit the hours in which all of a consumer's feeds were updated.

    ``lateness`` sets a watermark, so that each hour is finalized once the watermark passes it.
    """
    job_dir = f"{resolve_work_dir(spark, work_dir)}/stream_feeds_complete"
    job_defs = read_table(spark, data_dir, "job_defs")
    if lateness is None:
        job_runs = FileInbox.of(spark, data_dir, "job_runs")
        return monitoring.complete_hours(job_runs, job_defs, job_dir).drain()
    job_runs = read_stream(spark, data_dir, "job_runs", max_file_age=lateness + DAY)
    return monitoring.watermarked_complete_hours(
        job_runs, job_defs, f"{job_dir}_punctual", lateness
    ).drain()
