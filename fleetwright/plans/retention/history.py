"""Retention for the scheduler history tables: runs, tasks, jobs and tags."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.times import HOUR
from fleetwright.operators.keyed import union_with_origin
from fleetwright.plans.retention.files import is_expired_file
from fleetwright.plans.retention.rows import (
    Cutoff,
    KeepLast,
    ParentRelation,
    RetentionPolicy,
    PurgeReport,
    resolve_policies,
    purge,
    add_expiry_timestamps,
)
from fleetwright.sources.landing import read_table
from fleetwright.sources.tables import SnapshotTable

_IS_SCHEDULED = "NOT external_trigger"

# Retain each job's latest scheduled run, which the scheduler needs to compute the next one.
PURGE_POLICIES = {
    "runs": RetentionPolicy(
        "execution_date", KeepLast("job_id", _IS_SCHEDULED, scope="table")
    ),
    "tasks": RetentionPolicy("start_date"),
    "jobs": RetentionPolicy("last_seen"),
    "tags": RetentionPolicy(parent=ParentRelation("jobs", "job_id", "job_id")),
}

CLEAN_POLICIES = PURGE_POLICIES | {
    "runs": RetentionPolicy(
        "execution_date", KeepLast("job_id", _IS_SCHEDULED, scope="group")
    ),
    "tasks": RetentionPolicy("start_date", parent=ParentRelation("runs", "id", "run")),
}
CLEAN_MAX_AGE = 41 * HOUR


def flatten_history(
    job_runs_df: DataFrame, job_defs_df: DataFrame
) -> dict[str, DataFrame]:
    """Flatten the history into four tables; ``position`` is the 1-based index of a task or tag."""
    tasks_df = job_runs_df.select(
        F.col("id").alias("run"), "job_id", F.posexplode("tasks")
    )
    tags_df = job_defs_df.select("job_id", F.posexplode("tags"))
    position = (F.col("pos") + 1).alias("position")
    return {
        "runs": job_runs_df.drop("tasks"),
        "tasks": tasks_df.select("run", "job_id", position, "col.*"),
        "jobs": job_defs_df.drop("tags"),
        "tags": tags_df.select("job_id", position, F.col("col").alias("tag")),
    }


def read_history(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the landed scheduler history from ``data_dir`` as four flat tables."""
    return flatten_history(
        read_table(spark, data_dir, "job_runs"), read_table(spark, data_dir, "job_defs")
    )


def purge_history(
    tables: Mapping[str, SnapshotTable],
    run_time: datetime,
    max_age_days: int | None = None,
    dry_run: bool = False,
) -> PurgeReport:
    """Purge history that is at least ``max_age_days`` old.

    A run is retained if its execution date matches the latest scheduled run of any job.
    """
    return purge(
        tables, PURGE_POLICIES, Cutoff.days_before(run_time, max_age_days), dry_run
    )


def clean_history(
    tables: Mapping[str, SnapshotTable],
    run_time: datetime,
    table_names: Collection[str] = tuple(CLEAN_POLICIES),
    max_age: timedelta = CLEAN_MAX_AGE,
) -> PurgeReport:
    """Delete rows older than ``max_age`` from the named tables.

    Each job's latest scheduled run is retained.
    """
    cutoff = Cutoff(run_time - max_age, inclusive=False)
    return purge(tables, resolve_policies(table_names, CLEAN_POLICIES), cutoff)


def compare_retention_periods(
    tables: Mapping[str, DataFrame],
    log_files_df: DataFrame,
    run_time: datetime,
    retention_days: Sequence[int],
) -> DataFrame:
    """Count the rows and log files each retention period would expire, in one pass per target."""

    def count_expired(df: DataFrame, conditions: Mapping[int, Column]) -> DataFrame:
        counts = [
            F.struct(
                F.lit(days).alias("max_age_days"),
                F.count("*").alias("total_rows"),
                F.count_if(condition).alias("expired_rows"),
            )
            for days, condition in conditions.items()
        ]
        return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))

    row_conditions = {
        days: Cutoff.days_before(run_time, days).expires() for days in retention_days
    }
    file_conditions = {days: is_expired_file(run_time, days) for days in retention_days}
    tables_with_expiry = add_expiry_timestamps(tables, PURGE_POLICIES)
    counts_by_target = {
        name: count_expired(df, row_conditions)
        for name, df in tables_with_expiry.items()
    }
    counts_by_target["files"] = count_expired(
        log_files_df.filter(~F.col("is_dir")), file_conditions
    )
    return union_with_origin(counts_by_target, "target").select(
        "target", "max_age_days", "total_rows", "expired_rows"
    )
