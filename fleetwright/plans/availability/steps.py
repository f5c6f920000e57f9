"""Individual steps of the status monitor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.times import local_columns
from fleetwright.plans.availability import status
from fleetwright.plans.defaults import resolve_work_dir
from fleetwright.sources.landing import read_table


def classify_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each probe's status and alert flags, without storing anything."""
    return status.classify(read_table(spark, data_dir, "db_probes"))


def outage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the alerts for failed probes, without storing them."""
    return status.outage_alerts(classify_probes(spark, data_dir))


def status_history_append(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Backfill the status history without raising alerts, and return it."""
    path = f"{resolve_work_dir(spark, work_dir)}/status_history"
    history = status.append_history(classify_probes(spark, data_dir), path)
    return history.read().select("server", "probe_ts", "status", "valid")


def local_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each probe's timestamp in the operators' local time."""
    probes = (
        read_table(spark, data_dir, "db_probes").select("server", "probe_ts").distinct()
    )
    return probes.withColumns(local_columns(F.col("probe_ts")))
