"""Individual steps of the scheduler reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwright.plans.scheduler import runs
from fleetwright.sources.landing import read_table


def run_status_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the status notice for every finished run without writing it."""
    notices_df = runs.build_status_notices(
        read_table(spark, data_dir, "job_runs"), read_table(spark, data_dir, "job_defs")
    )
    return notices_df.select("id", "local_time", "message")


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct run ID with its parsed UTC timestamp, to spot unparseable formats."""
    run_ids_df = read_table(spark, data_dir, "job_runs").select("run_id").distinct()
    return run_ids_df.withColumn("utc_ts", runs.parse_run_id_timestamp())
