"""Availability monitoring queries over the connection probe landing table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetwright.plans.availability import outages, risk, status
from fleetwright.plans.defaults import RUN_TIME, resolve_work_dir
from fleetwright.sources.landing import read_polls, read_table


def database_status_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    low_priority: Sequence[str] = status.LOW_PRIORITY_PREFIXES,
    mentions: Sequence[str] = (),
    since: datetime | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Classify probes, append them to the status history, write alerts and return the history."""
    output_dir = resolve_work_dir(spark, work_dir)
    return status.monitor_status(
        _read_probes(spark, data_dir, since),
        f"{output_dir}/status_history",
        f"{output_dir}/outage_alerts",
        low_priority,
        mentions,
    ).read()


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate probes into outages, each with its start time, recovery time and first error."""
    return outages.find_outages(_read_probes(spark, data_dir))


def availability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each server's availability per local day and over the trailing week."""
    return outages.compute_daily_availability(_read_probes(spark, data_dir))


def probe_gaps(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Find gaps in each server's probes, so that missing data is not mistaken for uptime."""
    return outages.find_gaps(_read_probes(spark, data_dir), run_time)


def outage_session_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the server's session activity in the last snapshot before each outage."""
    sessions = read_table(spark, data_dir, "db_sessions")
    return outages.get_pre_outage_context(_read_probes(spark, data_dir), sessions)


def outage_risk_scores(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Train on earlier snapshots, and score how likely each later one is to precede an outage."""
    output_dir = resolve_work_dir(spark, work_dir)
    return risk.train_and_score(
        read_table(spark, data_dir, "db_sessions"),
        _read_probes(spark, data_dir),
        f"{output_dir}/outage_risk_model",
        f"{output_dir}/outage_risk_quality",
    )


def _read_probes(
    spark: SparkSession, data_dir: str, since: datetime | None = None
) -> DataFrame:
    return read_polls(spark, data_dir, "db_probes", since)
