"""Replication cluster monitoring. Line 2 of the status output holds a name, a tab and members."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.concurrency import run_concurrently
from fleetwright.functions.text import html
from fleetwright.operators.ordered import order_by_time, with_lag
from fleetwright.plans.alerting.alerts import build_alerts, write_alerts
from fleetwright.plans.hosts.captures import CAPTURE_KEY, select_lines_by_kind
from fleetwright.sources.tables import AppendTable, append_by_day

MIN_MEMBERS = 3

_IS_STATUS_LINE = r"line_no = 2 AND contains(line, '\t')"


@dataclass(frozen=True)
class ClusterReport:
    """Degraded cluster readings and the table of malformed captures."""

    degraded: DataFrame
    unreadable: AppendTable


def parse_members(collector_lines: DataFrame) -> DataFrame:
    """Parse the ``members`` of each valid capture, keeping empty and duplicate entries."""
    members_csv = F.replace(F.split_part("line", F.lit("\t"), F.lit(2)), F.lit("\n"))
    members = F.split(members_csv, ",")
    return (
        select_lines_by_kind(collector_lines, "cluster")
        .filter(_IS_STATUS_LINE)
        .select(
            F.col("conn_id").alias("cluster_name"),
            "captured_at",
            F.size(members).alias("member_count"),
            members.alias("members"),
        )
    )


def find_malformed_captures(collector_lines: DataFrame) -> DataFrame:
    """Return the cluster captures that have no valid status line."""
    return (
        collector_lines.filter(F.col("kind") == "cluster")
        .groupBy(*CAPTURE_KEY)
        .agg(F.count_if(F.expr(_IS_STATUS_LINE)).alias("readable"))
        .filter(F.col("readable") == 0)
        .drop("readable")
    )


def degraded(readings: DataFrame, least_members: int = MIN_MEMBERS) -> DataFrame:
    """Return the readings with fewer than ``least_members`` members."""
    return readings.filter(F.col("member_count") < least_members)


def with_alert_message(readings: DataFrame) -> DataFrame:
    """Add an alert ``message`` that names the cluster and its members."""
    message = html(
        "<b>[%s]</b> The cluster lists only %s member(s): %s",
        F.col("cluster_name"),
        F.col("member_count"),
        F.array_join("members", ", "),
    )
    return readings.withColumn("message", message)


def cluster_alerts(degraded_readings: DataFrame) -> DataFrame:
    """Convert degraded readings to alert table rows."""
    return build_alerts(
        with_alert_message(degraded_readings),
        kind="cluster",
        subject="cluster_name",
        time="captured_at",
        measure="member_count",
        message=F.col("message"),
    )


def monitor_clusters(
    collector_lines: DataFrame,
    alerts_path: str,
    malformed_path: str,
    least_members: int = MIN_MEMBERS,
) -> ClusterReport:
    """Append an alert for each new degraded reading, and record malformed captures."""
    degraded_readings = degraded(parse_members(collector_lines), least_members)
    malformed_captures = find_malformed_captures(collector_lines)
    _, malformed_table = run_concurrently(
        collector_lines.sparkSession,
        [
            lambda: write_alerts(cluster_alerts(degraded_readings), alerts_path),
            lambda: append_by_day(
                malformed_captures, malformed_path, "captured_at", ["conn_id"]
            ),
        ],
    )
    return ClusterReport(with_alert_message(degraded_readings), malformed_table)


def detect_member_changes(readings: DataFrame) -> DataFrame:
    """Return one row per member that ``joined`` or ``left`` between consecutive readings."""
    current = F.col("members")
    previous = F.col("before")
    normalized = readings.withColumn(
        "members", F.array_remove(F.array_distinct(current), "")
    )
    changed_members = F.concat(
        F.array_except(current, previous), F.array_except(previous, current)
    )
    return (
        with_lag(
            normalized,
            ["cluster_name"],
            order_by_time("captured_at"),
            "members",
            "before",
        )
        .withColumn("member", F.explode(changed_members))
        .select(
            "cluster_name",
            "captured_at",
            "member",
            F.when(F.array_contains(current, F.col("member")), "joined")
            .otherwise("left")
            .alias("change"),
            F.size(current).alias("members_after"),
        )
    )
