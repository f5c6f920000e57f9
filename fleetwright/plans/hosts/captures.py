"""Helpers for captures. A capture is the output of one command on one host at one time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    period_index,
    timestamp,
)
from fleetwright.operators.ordered import order_by_time, least, with_running_aggregates

CAPTURE_KEY = ["conn_id", "captured_at"]
LINE_KEY = [*CAPTURE_KEY, "line_no"]

# Polling schedule per capture kind: (clock-aligned period, offsets from the start of the period).
SCHEDULES = {
    ("ps", "cluster", "feed"): (5 * MINUTE, [0 * HOUR]),
    ("df", "df_base64"): (HOUR, [0 * HOUR]),
    ("ls_source", "ls_dest", "ps_archiver"): (
        DAY,
        [hour * HOUR for hour in (4, 5, 6, 7)],
    ),
}


def select_lines_by_kind(collector_lines: DataFrame, *kinds: str) -> DataFrame:
    """Return the deduplicated lines for the given command kinds."""
    return collector_lines.filter(F.col("kind").isin(*kinds)).distinct()


def host_label() -> Column:
    """Build the alert label: uppercase host name (no ``ssh-``, max 16 characters) and address."""
    return F.concat_ws(" - ", F.upper(F.substring("conn_id", 5, 16)), "address")


def find_gaps(collector_lines: DataFrame, run_time: datetime) -> DataFrame:
    """Find intervals after a capture with missed polls. Open gaps end at ``run_time``."""

    def count_scheduled_polls(as_of: Column) -> Column:
        counts = [
            F.when(
                F.col("kind").isin(*kinds),
                sum(period_index(as_of - F.lit(offset), period) for offset in offsets),
            )
            for kinds, (period, offsets) in SCHEDULES.items()
        ]
        return F.coalesce(*counts)

    partition_keys = ["conn_id", "kind"]
    gap_start = F.col("captured_at")
    scheduled_lines = collector_lines.filter(F.col("kind").isin(*sum(SCHEDULES, ())))
    captures = scheduled_lines.select(*partition_keys, gap_start).distinct()
    descending_order = order_by_time("captured_at").backwards()
    gap_end = F.coalesce("next_capture", timestamp(run_time))
    return (
        with_running_aggregates(
            captures, partition_keys, descending_order, next_capture=least(gap_start)
        )
        .select(
            *partition_keys,
            gap_start.alias("gap_start"),
            gap_end.alias("gap_end"),
            (
                count_scheduled_polls(gap_end - F.lit(MICROSECOND))
                - count_scheduled_polls(gap_start)
            ).alias("missed_polls"),
            F.isnull("next_capture").alias("still_open"),
        )
        .filter(F.col("missed_polls") > 0)
    )
