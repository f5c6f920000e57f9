"""Fleet-wide alerting queries over the probe, snapshot and command output landing tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetwright.plans.alerting import fleet, incidents
from fleetwright.plans.alerting.alerts import write_alerts
from fleetwright.plans.defaults import resolve_work_dir
from fleetwright.sources.landing import read_polls, read_table


def fleet_alert_table(
    spark: SparkSession,
    data_dir: str,
    *,
    mentions: Sequence[str] = (),
    since: datetime | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Write outage, cluster and memory findings to one alert table, ready for delivery."""
    alerts = fleet.fleet_alerts(
        read_polls(spark, data_dir, "db_probes", since),
        read_polls(spark, data_dir, "collector_lines", since),
        mentions,
    )
    return write_alerts(
        alerts, f"{resolve_work_dir(spark, work_dir)}/fleet_alerts"
    ).read()


def incident_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group server, host and cluster alerts into incidents, and rank the causes."""
    alerts = incidents.build_all_alerts(
        read_table(spark, data_dir, "db_probes"),
        read_table(spark, data_dir, "db_sessions"),
        read_table(spark, data_dir, "collector_lines"),
    )
    return incidents.group_incidents(
        alerts, read_table(spark, data_dir, "server_topology")
    )
