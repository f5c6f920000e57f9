"""Session monitoring queries over the process-list snapshots in the landing zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetwright.plans.defaults import resolve_work_dir
from fleetwright.plans.sessions import load, snapshots
from fleetwright.sources.landing import read_polls
from fleetwright.sources.staging import stage
from fleetwright.sources.tables import SnapshotTable


def session_csv_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    delimiter: str = "^",
    work_dir: str | None = None,
) -> DataFrame:
    """Write the snapshots as CSV partitioned by server and read them back as one typed table."""
    path = f"{resolve_work_dir(spark, work_dir)}/session_text"
    snapshots.write_sessions_csv(_read_sessions(spark, data_dir), path, delimiter)
    return snapshots.read_sessions_csv(spark, path, delimiter)


def session_load_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the snapshots into hourly load metrics per server, for capacity planning."""
    return load.compute_hourly_load(_read_sessions(spark, data_dir))


def session_load_anomalies(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Compute and store each server's baseline load, and flag snapshots far above it."""
    load_df = stage(load.compute_snapshot_load(_read_sessions(spark, data_dir))).rows
    baselines_table = SnapshotTable(
        spark, f"{resolve_work_dir(spark, work_dir)}/session_baselines"
    )
    baselines_table.replace(load.compute_baselines(load_df))
    return load.score_load(load_df, baselines_table.read())


def session_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate session time percentiles per server and command to tune the long-query threshold."""
    return load.estimate_time_percentiles(_read_sessions(spark, data_dir))


def heavy_client_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the client hosts that account for at least 1% of all observed sessions."""
    return load.find_heavy_hitter_clients(_read_sessions(spark, data_dir))


def account_workload_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster database accounts by connection usage, to set alert thresholds per workload."""
    return load.cluster_accounts_by_workload(_read_sessions(spark, data_dir))


def _read_sessions(
    spark: SparkSession, data_dir: str, since: datetime | None = None
) -> DataFrame:
    return read_polls(spark, data_dir, "db_sessions", since)
