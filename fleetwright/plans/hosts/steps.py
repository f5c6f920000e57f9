"""Individual host monitoring steps, from raw collector lines to alerts. All are read-only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.plans.hosts import backups, clusters, disks, memory
from fleetwright.plans.hosts.captures import LINE_KEY, host_label
from fleetwright.sources.landing import read_table


def parse_disk_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``df`` output into device, mount point and usage percentage."""
    return disks.parse_readings(_read_collector_lines(spark, data_dir)).select(
        *LINE_KEY, "device", "mount", "use_pct"
    )


def host_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hosts polled for disk usage, with the label used in their alerts."""
    hosts = (
        _read_collector_lines(spark, data_dir)
        .filter(F.col("kind") == "df")
        .select("conn_id", "address")
    )
    return hosts.distinct().withColumn("host_label", host_label())


def watched_mounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the readings for mounts monitored by the current disk rule."""
    return parse_disk_usage(spark, data_dir).filter(disks.CURRENT_RULE.selects())


def disk_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the monitored readings that meet or exceed their host's threshold."""
    return disks.breaches(disks.parse_readings(_read_collector_lines(spark, data_dir)))


def disk_alert_running_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a cumulative message per breach, including earlier breaches in the same capture."""
    alerts = disks.build_cumulative_alerts(disk_threshold_alerts(spark, data_dir))
    return alerts.select(*LINE_KEY, "breaches", "message")


def parse_cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each cluster's status output into its list of members."""
    return clusters.parse_members(_read_collector_lines(spark, data_dir))


def degraded_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the cluster readings that list fewer than three members."""
    return clusters.degraded(parse_cluster_members(spark, data_dir))


def parse_process_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the process listings into typed rows."""
    return memory.parse_processes(_read_collector_lines(spark, data_dir))


def memory_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render one alert per early-morning capture whose top process reaches the memory threshold."""
    return memory.memory_alerts(
        memory.find_memory_breaches(parse_process_table(spark, data_dir))
    )


def parse_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archive listings into name, size and age."""
    return backups.parse_entries(_read_collector_lines(spark, data_dir))


def backups_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the backup checks whose daily archive is complete and ready to copy."""
    decisions = backups.decide_offload(_read_collector_lines(spark, data_dir))
    return backups.filter_ready_archives(decisions).drop("action", "base_dir")


def backup_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each daily archive has a complete copy at its destination."""
    return backups.reconcile_daily_archives(parse_file_listing(spark, data_dir))


def _read_collector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "collector_lines")
