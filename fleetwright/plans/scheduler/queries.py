"""Scheduler reports over the job definitions and run history in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwright.plans.defaults import resolve_work_dir
from fleetwright.plans.scheduler import runs, signals
from fleetwright.sources.landing import read_table


def run_status_notices(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write a success or failure notice for every finished run, and return the notice table."""
    path = f"{resolve_work_dir(spark, work_dir)}/run_notices"
    return runs.write_notices(*_read_runs_and_jobs(spark, data_dir), path).read()


def normalize_run_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the mixed-format timestamps in run IDs into UTC, week-lagged and local-time columns."""
    return runs.normalize_run_id_timestamps(read_table(spark, data_dir, "job_runs"))


def job_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each job's failures, failure streaks and median duration."""
    return runs.compute_reliability_metrics(read_table(spark, data_dir, "job_runs"))


def missed_schedule_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the schedule intervals that jobs missed, for use in backfills."""
    return runs.find_missed_intervals(*_read_runs_and_jobs(spark, data_dir))


def signal_trigger_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay signal events to find when each consumer job's dependencies were all satisfied."""
    return signals.replay_triggers(*_read_runs_and_jobs(spark, data_dir))


def _read_runs_and_jobs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "job_runs"), read_table(
        spark, data_dir, "job_defs"
    )
