"""Individual retention steps for previewing a purge or cleanup without deleting anything."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetwright.plans.defaults import RUN_TIME
from fleetwright.plans.retention import files, history, rows
from fleetwright.sources.landing import read_table


def latest_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each job's latest scheduled run time, which is protected from expiry."""
    policy = history.PURGE_POLICIES["runs"]
    job_runs = read_table(spark, data_dir, "job_runs")
    return rows.get_latest_timestamps(job_runs, policy.age_column, policy.keep_last)


def retention_purge(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """List the tasks that a purge would delete based on age."""
    return _get_expired_rows(spark, data_dir, run_time, "tasks")


def retention_keep_last(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """List the runs that a purge would delete: those past the cutoff and not kept by keep-last."""
    return _get_expired_rows(spark, data_dir, run_time, "runs")


def retention_cascade(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """List the tags that a purge would cascade-delete with their parent jobs."""
    return _get_expired_rows(spark, data_dir, run_time, "tags", "jobs")


def retention_report(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count the rows in each table that the two-day purge would delete."""
    expiry_dfs = rows.add_expiry_timestamps(
        history.read_history(spark, data_dir), history.PURGE_POLICIES
    )
    return rows.count_expired(expiry_dfs, rows.Cutoff.days_before(run_time))


def retention_multi_table(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count the rows in each table that the 41-hour cleanup would delete."""
    expiry_dfs = rows.add_expiry_timestamps(
        history.read_history(spark, data_dir), history.CLEAN_POLICIES
    )
    return rows.count_expired(
        expiry_dfs, rows.Cutoff(run_time - history.CLEAN_MAX_AGE, inclusive=False)
    )


def expired_files(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """List the log files that the next cleanup would remove."""
    return files.expired_files(read_table(spark, data_dir, "log_files"), run_time)


def empty_directories(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """List the directories that the next cleanup would find empty and remove."""
    return files.find_emptied_directories(
        read_table(spark, data_dir, "log_files"), run_time
    )


def _get_expired_rows(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime,
    table_name: str,
    *parent_tables: str,
) -> DataFrame:
    policies = {
        name: history.PURGE_POLICIES[name] for name in (table_name, *parent_tables)
    }
    expiry_df = rows.add_expiry_timestamps(
        history.read_history(spark, data_dir), policies
    )[table_name]
    return expiry_df.filter(rows.Cutoff.days_before(run_time).expires()).drop(
        "aged_since"
    )
