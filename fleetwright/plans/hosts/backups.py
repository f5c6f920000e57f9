"""Backup archive monitoring based on ``ls -alh`` listings of each host and its backup destination.

These jobs write manifests of the archives to copy or delete; they never modify an archive.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.concurrency import run_concurrently
from fleetwright.functions.text import html, tokens
from fleetwright.functions.times import MICROSECOND, MINUTE, micros_between, to_local
from fleetwright.plans.alerting.alerts import build_alerts, write_alerts
from fleetwright.plans.hosts.captures import CAPTURE_KEY, LINE_KEY, select_lines_by_kind
from fleetwright.sources.staging import stage
from fleetwright.sources.tables import AppendTable, append_by_day

MIN_ARCHIVE_AGE = 10 * MINUTE

# Even with no archiver running, the process search matches its own shell and grep.
_IDLE_LINE_COUNT = 2

_CLOCK_TIME_PATTERN = r"\A(?:[01]\d|2[0-3]):[0-5]\d\z"


@dataclass(frozen=True)
class OffloadReport:
    """Offload decisions for each capture, and the resulting manifest and alert tables."""

    decisions: DataFrame
    to_copy: AppendTable
    to_delete: AppendTable
    alerts: AppendTable


def parse_entries(collector_lines: DataFrame) -> DataFrame:
    """Parse ``name``, ``size`` and ``age_minutes`` from the source and destination listings.

    The age assumes that the entry's local modification time falls on the capture date. It is null
    for entries that show a year instead of a time.
    """
    fields = F.col("tokens")
    time_field = F.get(fields, 7)
    modified_at = F.when(
        time_field.rlike(_CLOCK_TIME_PATTERN),
        F.concat_ws(" ", _capture_date_string(), time_field),
    )
    age_micros = micros_between(
        modified_at.try_cast("timestamp_ntz"), to_local(F.col("captured_at"))
    )
    return (
        select_lines_by_kind(collector_lines, "ls_source", "ls_dest")
        .withColumn("tokens", tokens(F.col("line")))
        .filter(F.size(fields) >= 9)
        .select(
            *LINE_KEY,
            "kind",
            F.get(fields, 8).alias("name"),
            F.get(fields, 4).alias("size"),
            (age_micros / (MINUTE // MICROSECOND)).alias("age_minutes"),
        )
    )


def reconcile_daily_archives(entries: DataFrame) -> DataFrame:
    """Return the source entries whose name contains the capture date, with a ``stored`` flag.

    An entry is stored if the destination lists the same name and size, which excludes truncated
    copies.
    """
    daily_entries = entries.filter(F.col("name").contains(_capture_date_string()))
    join_keys = [*CAPTURE_KEY, "name", "size"]
    copies = (
        daily_entries.filter(F.col("kind") == "ls_dest").groupBy(*join_keys).count()
    )
    return (
        daily_entries.filter(F.col("kind") == "ls_source")
        .join(copies, join_keys, "left")
        .select(*LINE_KEY, "name", "age_minutes", F.isnotnull("count").alias("stored"))
    )


def decide_offload(
    collector_lines: DataFrame, least_age: timedelta = MIN_ARCHIVE_AGE
) -> DataFrame:
    """Return the day's first listed archive and its offload ``action`` for each capture."""
    first_archive = F.min(F.struct("line_no", "name", "age_minutes", "stored"))
    archives = (
        reconcile_daily_archives(parse_entries(collector_lines))
        .groupBy(*CAPTURE_KEY)
        .agg(first_archive.alias("first"))
    )
    process_counts = (
        select_lines_by_kind(collector_lines, "ps_archiver")
        .groupBy(*CAPTURE_KEY)
        .count()
    )
    is_old_enough = F.coalesce(
        F.col("first.age_minutes") > least_age / MINUTE, F.lit(False)
    )
    action = (
        F.when(F.isnull("first"), "no_archive")
        .when(~F.col("count").eqNullSafe(_IDLE_LINE_COUNT), "busy")
        .when(~is_old_enough, "too_fresh")
        .when(F.col("first.stored"), "delete_source")
        .otherwise("copy_failed")
    )
    base_dir = F.when(
        action == "delete_source", F.concat(F.lit("base/"), _capture_date_string())
    )
    return (
        _get_source_captures(collector_lines)
        .join(archives, CAPTURE_KEY, "left")
        .join(process_counts, CAPTURE_KEY, "left")
        .select(
            *CAPTURE_KEY,
            F.col("first.name").alias("archive"),
            "first.age_minutes",
            action.alias("action"),
            base_dir.alias("base_dir"),
        )
    )


def filter_ready_archives(decisions: DataFrame) -> DataFrame:
    """Return the decisions whose archive is complete and old enough to copy."""
    return decisions.filter(F.col("action").isin("delete_source", "copy_failed"))


def offload_backups(
    collector_lines: DataFrame,
    copy_manifest_path: str,
    delete_manifest_path: str,
    alerts_path: str,
    least_age: timedelta = MIN_ARCHIVE_AGE,
) -> OffloadReport:
    """Write the copy manifest, the delete manifest of verified archives, and failed-copy alerts."""
    decisions = stage(decide_offload(collector_lines, least_age)).rows
    to_copy = filter_ready_archives(decisions).select(*CAPTURE_KEY, "archive")
    verified = decisions.filter(F.col("action") == "delete_source")
    to_delete = verified.select(*CAPTURE_KEY, "archive", "base_dir")
    alerts = build_alerts(
        decisions.filter(F.col("action") == "copy_failed"),
        kind="backup",
        subject="conn_id",
        time="captured_at",
        measure="age_minutes",
        message=html(
            "<b>[%s]</b> %s did not reach its destination",
            F.col("conn_id"),
            F.col("archive"),
        ),
    )
    tables = run_concurrently(
        collector_lines.sparkSession,
        [
            lambda: append_by_day(
                to_copy, copy_manifest_path, "captured_at", ["conn_id"]
            ),
            lambda: append_by_day(
                to_delete, delete_manifest_path, "captured_at", ["conn_id"]
            ),
            lambda: write_alerts(alerts, alerts_path),
        ],
    )
    return OffloadReport(decisions, *tables)


def compute_daily_coverage(collector_lines: DataFrame) -> DataFrame:
    """Return the backup status and days since the last stored backup, per host and day."""
    backup_date = F.to_date("captured_at").alias("backup_date")
    daily_archives = (
        reconcile_daily_archives(parse_entries(collector_lines))
        .groupBy("conn_id", backup_date)
        .agg(
            F.count("*").alias("archives"),
            F.min(F.when(F.col("stored"), F.col("captured_at"))).alias("stored_at"),
        )
    )
    status = (
        F.when(F.isnotnull("stored_at"), "stored")
        .when(F.isnotnull("archives"), "not_copied")
        .otherwise("no_archive")
    )
    last_stored_at = F.max("stored_at").over(
        Window.partitionBy("conn_id").orderBy("backup_date")
    )
    return (
        _get_source_captures(collector_lines)
        .select("conn_id", backup_date)
        .distinct()
        .join(daily_archives, ["conn_id", "backup_date"], "left")
        .select(
            "conn_id",
            "backup_date",
            status.alias("status"),
            "stored_at",
            F.datediff("backup_date", F.to_date(last_stored_at)).alias(
                "days_since_stored"
            ),
        )
    )


def _get_source_captures(collector_lines: DataFrame) -> DataFrame:
    return (
        collector_lines.filter(F.col("kind") == "ls_source")
        .select(*CAPTURE_KEY)
        .distinct()
    )


def _capture_date_string() -> Column:
    return F.to_date("captured_at").cast("string")
