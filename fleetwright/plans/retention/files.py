"""Log retention based on an inventory of each worker's log directory.

This module produces manifests for the workers to apply; it never modifies or deletes log files.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.paths import depth, parent, with_ancestors
from fleetwright.functions.times import DAY, timestamp
from fleetwright.operators.joins import salted_join
from fleetwright.plans.retention.rows import DEFAULT_MAX_AGE_DAYS
from fleetwright.sources.tables import SnapshotTable

log = logging.getLogger(__name__)

ENTRY_KEY = ["worker", "path"]


@dataclass(frozen=True)
class CleanupReport:
    """The deletion manifest and its entry count per cleanup pass."""

    manifest: SnapshotTable
    entries_per_pass: dict[int, int]


def is_expired_file(
    run_time: datetime, max_age_days: int = DEFAULT_MAX_AGE_DAYS
) -> Column:
    """Return a predicate for files below the top level older than ``max_age_days`` whole days."""
    exceeds_max_age = F.col("mtime") <= timestamp(run_time - (max_age_days + 1) * DAY)
    return (
        ~F.col("is_dir")
        & F.col("path").contains("/")
        & F.isnotnull("mtime")
        & exceeds_max_age
    )


def expired_files(
    inventory_df: DataFrame,
    run_time: datetime,
    max_age_days: int = DEFAULT_MAX_AGE_DAYS,
) -> DataFrame:
    """Return the expired files to delete in cleanup pass 1."""
    expired_df = inventory_df.filter(is_expired_file(run_time, max_age_days))
    return expired_df.select(
        *ENTRY_KEY, "is_dir", "size_bytes", F.lit(1).alias("pass_no")
    )


def find_emptied_directories(
    inventory_df: DataFrame,
    run_time: datetime,
    max_age_days: int = DEFAULT_MAX_AGE_DAYS,
) -> DataFrame:
    """Return the empty directories to delete in passes 2 (below top level) and 3 (any level)."""
    directories_df = inventory_df.filter("is_dir")
    after_pass_1_df = inventory_df.filter(~is_expired_file(run_time, max_age_days))
    deleted_in_pass_2 = ~F.col("occupied") & F.col("path").contains("/")
    flagged_df = _with_non_empty_flag(directories_df, after_pass_1_df).withColumn(
        "goes_second", deleted_in_pass_2
    )

    retained_files_df = after_pass_1_df.filter(~F.col("is_dir")).select(*ENTRY_KEY)
    after_pass_2_df = (
        flagged_df.filter(~F.col("goes_second"))
        .select(*ENTRY_KEY)
        .union(retained_files_df)
    )
    pass_no = F.when(F.col("goes_second"), 2).otherwise(3)
    return (
        _with_non_empty_flag(flagged_df.drop("occupied"), after_pass_2_df)
        .filter(~F.col("occupied"))
        .select(*ENTRY_KEY, "is_dir", "size_bytes", pass_no.alias("pass_no"))
    )


def plan_cleanup(
    inventory_df: DataFrame,
    run_time: datetime,
    manifest_path: str,
    max_age_days: int = DEFAULT_MAX_AGE_DAYS,
) -> CleanupReport:
    """Overwrite the deletion manifest with the entries from all three cleanup passes."""
    manifest = SnapshotTable(inventory_df.sparkSession, manifest_path)
    expired_df = expired_files(inventory_df, run_time, max_age_days)
    manifest.replace(
        expired_df.unionByName(
            find_emptied_directories(inventory_df, run_time, max_age_days)
        )
    )
    counts = {1: 0, 2: 0, 3: 0} | dict(
        manifest.read().groupBy("pass_no").count().collect()
    )
    log.info("entries to delete per pass: %s", counts)
    return CleanupReport(manifest, counts)


def find_removable_directories(
    inventory_df: DataFrame,
    run_time: datetime,
    max_age_days: int = DEFAULT_MAX_AGE_DAYS,
) -> DataFrame:
    """Return the directories that repeatedly deleting empty directories would remove.

    No iteration is needed: a directory is removable if its subtree has no retained files, and its
    deletion round (``round_no``) is the height of that subtree. A subtree is truncated wherever
    an intermediate directory is missing from the inventory.
    """
    directories_df = inventory_df.filter("is_dir").select(*ENTRY_KEY)
    retained_files_df = inventory_df.filter(
        ~F.col("is_dir") & ~is_expired_file(run_time, max_age_days)
    )
    ancestor = F.explode(with_ancestors(F.col("path"))).alias("ancestor")

    missing_parents_df = _get_parent_directories(directories_df).join(
        directories_df, ENTRY_KEY, "left_anti"
    )
    gap_depths_df = (
        salted_join(
            directories_df.select(*ENTRY_KEY, ancestor),
            missing_parents_df.withColumnRenamed("path", "ancestor"),
            ["worker", "ancestor"],
            "left_semi",
        )
        .groupBy(*ENTRY_KEY)
        .agg(F.max(depth(F.col("ancestor"))).alias("gap_depth"))
    )
    return (
        _with_non_empty_flag(directories_df, retained_files_df)
        .join(gap_depths_df, ENTRY_KEY, "left")
        .select("*", ancestor)
        .filter(depth(F.col("ancestor")) > F.zeroifnull("gap_depth"))
        .groupBy("worker", "ancestor")
        .agg(
            F.bool_or("occupied").alias("occupied"),
            F.max(depth(F.col("path")) - depth(F.col("ancestor")) + 1).alias(
                "round_no"
            ),
        )
        .filter(~F.col("occupied"))
        .select("worker", F.col("ancestor").alias("path"), "round_no")
    )


def compute_directory_usage(
    inventory_df: DataFrame,
    run_time: datetime,
    max_age_days: int = DEFAULT_MAX_AGE_DAYS,
) -> DataFrame:
    """Compute total and expired file counts and bytes per directory, including subdirectories."""
    is_expired = is_expired_file(run_time, max_age_days)
    size = F.zeroifnull("size_bytes")
    measures = {
        "files": F.lit(1),
        "total_bytes": size,
        "expired_files": is_expired.cast("int"),
        "expired_bytes": F.when(is_expired, size).otherwise(0),
    }
    agg_exprs = [
        *[F.sum(name).alias(name) for name in measures],
        F.max("mtime").alias("mtime"),
    ]
    # Pre-aggregate by parent directory so that only the subtotals are exploded to each ancestor.
    totals_df = (
        inventory_df.filter(~F.col("is_dir"))
        .withColumns(measures)
        .groupBy("worker", parent(F.col("path")).alias("folder"))
        .agg(*agg_exprs)
        .withColumn("path", F.explode(with_ancestors(F.col("folder"))))
        .groupBy(*ENTRY_KEY)
        .agg(*agg_exprs)
    )
    return (
        inventory_df.filter("is_dir")
        .select(*ENTRY_KEY)
        .join(totals_df, ENTRY_KEY, "left")
        .select(
            *ENTRY_KEY,
            depth(F.col("path")).alias("depth"),
            *[F.zeroifnull(name).alias(name) for name in measures],
            F.col("mtime").alias("newest_mtime"),
        )
    )


def find_orphaned_logs(
    inventory_df: DataFrame, job_runs_df: DataFrame, job_defs_df: DataFrame
) -> DataFrame:
    """Summarize task logs (``job_id/run_id/task_id/file``) for runs missing from the history."""
    path_parts = F.split("path", "/")
    task_logs_df = inventory_df.filter(
        ~F.col("is_dir") & (F.size(path_parts) == 4)
    ).select(
        F.get(path_parts, 0).alias("job_id"),
        F.get(path_parts, 1).alias("run_id"),
        "worker",
        "size_bytes",
        "mtime",
    )
    known_jobs_df = job_defs_df.select("job_id", F.lit(True).alias("job_known"))
    return (
        salted_join(task_logs_df, known_jobs_df, ["job_id"], "left")
        .groupBy("job_id", "run_id")
        .agg(
            F.count("*").alias("files"),
            F.count_distinct("worker").alias("workers"),
            F.sum(F.zeroifnull("size_bytes")).alias("total_bytes"),
            F.max("mtime").alias("newest_mtime"),
            (F.count("job_known") > 0).alias("job_known"),
        )
        .join(
            job_runs_df.select("job_id", "run_id").distinct(),
            ["job_id", "run_id"],
            "left_anti",
        )
    )


def _get_parent_directories(entries_df: DataFrame) -> DataFrame:
    return (
        entries_df.select("worker", parent(F.col("path")).alias("path"))
        .dropna()
        .distinct()
    )


def _with_non_empty_flag(directories_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Add an ``occupied`` column that is true if the directory is the parent of any entry."""
    parents_df = _get_parent_directories(entries_df).withColumn("occupied", F.lit(True))
    return directories_df.join(parents_df, ENTRY_KEY, "left").fillna(
        {"occupied": False}
    )
