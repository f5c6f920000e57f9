"""Individual session monitoring steps, for inspecting what triggers an alert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.times import duration_text
from fleetwright.plans.defaults import resolve_work_dir
from fleetwright.plans.sessions import monitor, snapshots
from fleetwright.sources.landing import read_table


def active_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct active (non-idle) sessions."""
    return (
        read_table(spark, data_dir, "db_sessions")
        .filter(snapshots.is_active())
        .distinct()
    )


def long_running_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    long_seconds: int = snapshots.LONG_QUERY_SECONDS,
) -> DataFrame:
    """Return the distinct sessions whose query has run for longer than ``long_seconds``."""
    sessions_df = read_table(spark, data_dir, "db_sessions")
    return sessions_df.filter(snapshots.is_long_running(long_seconds)).distinct()


def busy_users(
    spark: SparkSession,
    data_dir: str,
    *,
    busy_sessions: int = snapshots.BUSY_USER_SESSIONS,
) -> DataFrame:
    """Return the users with at least ``busy_sessions`` active sessions in one snapshot."""
    return monitor.busy_users(read_table(spark, data_dir, "db_sessions"), busy_sessions)


def format_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each session's duration as days, hours, minutes and seconds."""
    sessions_df = snapshots.deduplicate_sessions(
        read_table(spark, data_dir, "db_sessions"), "time_s"
    )
    return sessions_df.withColumn("duration", duration_text(F.col("time_s")))


def csv_write(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write the long-query summary as semicolon-delimited CSV, and read it back."""
    summary_df = monitor.summarise_long_queries(
        read_table(spark, data_dir, "db_sessions")
    )
    path = f"{resolve_work_dir(spark, work_dir)}/long_query_summary"
    return monitor.write_summary(summary_df, path).read()
