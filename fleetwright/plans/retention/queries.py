"""Retention queries over the landed scheduler history and log inventory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.concurrency import run_concurrently
from fleetwright.functions.times import timestamp
from fleetwright.operators.keyed import union_all, union_with_origin
from fleetwright.plans.defaults import RUN_TIME, resolve_work_dir
from fleetwright.plans.retention import files, history, rows
from fleetwright.sources.landing import read_table
from fleetwright.sources.tables import SnapshotTable, by_day

_COMPARED_RETENTION_DAYS = (2, 7, 30)


def metadata_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    max_age_days: int = rows.DEFAULT_MAX_AGE_DAYS,
    dry_run: bool = False,
    run_time: datetime = RUN_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Purge expired history and return the remaining rows.

    The latest scheduled runs are retained, and job deletions cascade to tags.
    """
    tables = _create_history_tables(spark, data_dir, work_dir)
    history.purge_history(tables, run_time, max_age_days, dry_run)
    return _union_history_tables({name: table.read() for name, table in tables.items()})


def metadata_clean_per_job(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = tuple(history.CLEAN_POLICIES),
    max_age: timedelta = history.CLEAN_MAX_AGE,
    run_time: datetime = RUN_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Delete history older than ``max_age``, and count retained and deleted rows per table and job.

    ``max_age`` defaults to 41 hours. Each job's latest scheduled run is retained.
    """
    history_tables = _create_history_tables(spark, data_dir, work_dir)
    expired_dfs = history.clean_history(
        history_tables, run_time, tables, max_age
    ).expired
    retained_dfs = {name: table.read() for name, table in history_tables.items()}
    flagged_dfs = {
        name: retained_df.select("job_id", F.lit(True).alias("kept")).union(
            expired_dfs.get(name, retained_df.limit(0)).select("job_id", F.lit(False))
        )
        for name, retained_df in retained_dfs.items()
    }
    return (
        union_with_origin(flagged_dfs, "table_name")
        .groupBy("table_name", "job_id")
        .agg(
            F.count_if("kept").alias("kept_rows"),
            F.count_if(~F.col("kept")).alias("deleted_rows"),
        )
    )


def retention_dry_run(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count the rows and files that retention periods of 2, 7 and 30 days would delete."""
    return history.compare_retention_periods(
        history.read_history(spark, data_dir),
        _read_log_inventory(spark, data_dir),
        run_time,
        _COMPARED_RETENTION_DAYS,
    )


def log_cleanup(
    spark: SparkSession,
    data_dir: str,
    *,
    max_age_days: int = rows.DEFAULT_MAX_AGE_DAYS,
    run_time: datetime = RUN_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Write the deletion manifest for expired log files and the resulting empty directories."""
    path = f"{resolve_work_dir(spark, work_dir)}/log_deletions"
    report = files.plan_cleanup(
        _read_log_inventory(spark, data_dir), run_time, path, max_age_days
    )
    return report.manifest.read()


def empty_directories_until_stable(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """List every log directory left empty after file expiry, with a safe deletion order."""
    return files.find_removable_directories(
        _read_log_inventory(spark, data_dir), run_time
    )


def log_usage_by_directory(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report disk usage per log directory and how much the next cleanup would free."""
    return files.compute_directory_usage(_read_log_inventory(spark, data_dir), run_time)


def orphan_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the task logs whose run is no longer in the scheduler's history."""
    return files.find_orphaned_logs(
        _read_log_inventory(spark, data_dir),
        read_table(spark, data_dir, "job_runs"),
        read_table(spark, data_dir, "job_defs"),
    )


def _read_log_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_files")


def _create_history_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> dict[str, SnapshotTable]:
    base_dir = resolve_work_dir(spark, work_dir)
    source_dfs = history.read_history(spark, data_dir)
    age_columns = {name: history.PURGE_POLICIES[name].age_column for name in source_dfs}
    tables = {
        name: SnapshotTable(
            spark, f"{base_dir}/history/{name}", age_column and by_day(age_column)
        )
        for name, age_column in age_columns.items()
    }
    run_concurrently(
        spark, [partial(tables[name].create, source_dfs[name]) for name in source_dfs]
    )
    return tables


def _union_history_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four history tables into a common schema: table name, owner, position and age."""
    owner_columns = {"runs": "id", "tasks": "run", "jobs": "job_id", "tags": "job_id"}

    def to_common_schema(name: str, df: DataFrame) -> DataFrame:
        age_column = history.PURGE_POLICIES[name].age_column
        return df.select(
            F.lit(name).alias("table_name"),
            F.col(owner_columns[name]).cast("string").alias("owner"),
            (F.col("position") if "position" in df.columns else F.lit(0)).alias(
                "position"
            ),
            (F.col(age_column) if age_column else timestamp(None)).alias("age_ts"),
        )

    return union_all(to_common_schema(name, df) for name, df in tables.items())
