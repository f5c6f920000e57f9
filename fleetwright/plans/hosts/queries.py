"""Host, cluster and backup monitoring queries over command output in the landing zone."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetwright.plans.defaults import RUN_TIME, resolve_work_dir
from fleetwright.plans.hosts import backups, captures, clusters, disks, memory
from fleetwright.sources.landing import read_polls


def disk_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Parse all disk listings into a typed table of readings, quarantining malformed lines."""
    output_dir = resolve_work_dir(spark, work_dir)
    return disks.store_readings(
        _read_collector_lines(spark, data_dir, since),
        f"{output_dir}/disk_readings",
        f"{output_dir}/disk_quarantine",
    ).read()


def disk_usage_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = disks.CURRENT_RULE.threshold,
    host_thresholds: Sequence[str] = (),
    more_mounts: Sequence[str] = (),
    mentions: Sequence[str] = (),
    since: datetime | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Alert on monitored mounts at or above their host's threshold, and return the alert table.

    Host thresholds use the format PREFIX=PERCENT.
    """
    path = f"{resolve_work_dir(spark, work_dir)}/disk_alerts"
    default_rule = disks.CURRENT_RULE
    overrides = (setting.rpartition("=") for setting in host_thresholds)
    rule = replace(
        default_rule,
        watches=[*default_rule.watches, *map(disks.MountSelector, more_mounts)],
        threshold=threshold,
        host_thresholds={
            **default_rule.host_thresholds,
            **{prefix: int(pct) for prefix, _, pct in overrides},
        },
    )
    return disks.monitor_disks(
        _read_collector_lines(spark, data_dir, since), path, rule, mentions
    ).read()


def disk_monitor_encoded(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Check root disk usage in base64-encoded command output against the 70 percent threshold."""
    path = f"{resolve_work_dir(spark, work_dir)}/encoded_disk_alerts"
    return disks.monitor_encoded(_read_collector_lines(spark, data_dir, since), path)


def disk_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the four versions of the disk rule and compare how often each fires per host."""
    return disks.compare_rules(_read_disk_readings(spark, data_dir))


def disk_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated hourly disk alerts into one episode per breach."""
    return disks.find_breach_episodes(_read_disk_readings(spark, data_dir))


def disk_fill_forecast(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Fit each mount's growth since its last cleanup and forecast the days until it is full."""
    return disks.forecast_fill(_read_disk_readings(spark, data_dir), run_time)


def top_memory_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three processes by memory usage in each process listing."""
    return memory.get_top_processes(
        memory.parse_processes(_read_collector_lines(spark, data_dir))
    )


def memory_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = memory.MemoryRule.threshold,
    earliest: time = memory.MemoryRule.earliest,
    latest: time = memory.MemoryRule.latest,
    since: datetime | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Report a host's top processes when one reaches the memory threshold in the time window."""
    path = f"{resolve_work_dir(spark, work_dir)}/memory_alerts"
    rule = memory.MemoryRule(threshold, earliest, latest)
    return memory.monitor_memory(
        _read_collector_lines(spark, data_dir, since), path, rule
    )


def cluster_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    least_members: int = clusters.MIN_MEMBERS,
    since: datetime | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Alert when a replication cluster has too few members, and return the degraded readings."""
    output_dir = resolve_work_dir(spark, work_dir)
    return clusters.monitor_clusters(
        _read_collector_lines(spark, data_dir, since),
        f"{output_dir}/cluster_alerts",
        f"{output_dir}/unreadable_clusters",
        least_members,
    ).degraded


def cluster_member_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members that left or joined each cluster between consecutive readings."""
    return clusters.detect_member_changes(
        clusters.parse_members(_read_collector_lines(spark, data_dir))
    )


def backup_offload(
    spark: SparkSession,
    data_dir: str,
    *,
    least_age: timedelta = backups.MIN_ARCHIVE_AGE,
    since: datetime | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Determine for each capture whether the day's archive is ready, copied and safe to delete."""
    output_dir = resolve_work_dir(spark, work_dir)
    return backups.offload_backups(
        _read_collector_lines(spark, data_dir, since),
        f"{output_dir}/backups_to_copy",
        f"{output_dir}/backups_to_delete",
        f"{output_dir}/backup_alerts",
        least_age,
    ).decisions


def backup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backup status and the age of the last successful backup, per host and day."""
    return backups.compute_daily_coverage(_read_collector_lines(spark, data_dir))


def collector_gaps(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Find gaps in scheduled captures, so that missing data is not mistaken for a healthy host."""
    return captures.find_gaps(_read_collector_lines(spark, data_dir), run_time)


def _read_collector_lines(
    spark: SparkSession, data_dir: str, since: datetime | None = None
) -> DataFrame:
    return read_polls(spark, data_dir, "collector_lines", since)


def _read_disk_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return disks.parse_readings(_read_collector_lines(spark, data_dir))
