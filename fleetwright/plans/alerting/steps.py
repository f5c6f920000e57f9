"""The message rendering step of the alert pipeline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetwright.plans.alerting import fleet
from fleetwright.sources.landing import read_table


def alert_messages(
    spark: SparkSession, data_dir: str, *, mentions: Sequence[str] = ()
) -> DataFrame:
    """Preview the messages of all outage, cluster and memory alerts, without storing them."""
    alerts = fleet.fleet_alerts(
        read_table(spark, data_dir, "db_probes"),
        read_table(spark, data_dir, "collector_lines"),
        mentions,
    )
    return alerts.select("kind", "subject", "alert_ts", "message")
