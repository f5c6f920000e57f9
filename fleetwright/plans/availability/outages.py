"""Derive outages, availability and monitoring gaps from the probe history."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.functions.text import is_non_empty
from fleetwright.functions.times import (
    MICROSECOND,
    MINUTE,
    WEEK,
    period_index,
    seconds_between,
    timestamp,
    to_local,
)
from fleetwright.operators.joins import with_nearest_time
from fleetwright.operators.ordered import (
    order_by_time,
    least,
    with_running_aggregates,
    with_episode,
)
from fleetwright.plans.availability.status import has_failed, get_probe_outcomes
from fleetwright.plans.sessions.snapshots import (
    SNAPSHOT_KEY,
    is_active,
    deduplicate_sessions,
)
from fleetwright.sources.staging import stage

POLL_INTERVAL = 5 * MINUTE


def find_outages(probes: DataFrame) -> DataFrame:
    """Return each run of consecutive failed probes, with its first error and any recovery time."""
    failed_at = F.when(has_failed(), F.col("probe_ts"))
    return (
        with_episode(
            get_probe_outcomes(probes),
            ["server"],
            order_by_time("probe_ts"),
            has_failed(),
        )
        .groupBy("server", "episode")
        .agg(
            F.min(failed_at).alias("started_at"),
            F.max(failed_at).alias("last_failed_at"),
            F.count(failed_at).alias("failed_probes"),
            F.min_by("errno", "probe_ts").alias("first_errno"),
            F.max(F.when(~has_failed(), F.col("probe_ts"))).alias("recovered_at"),
        )
        .withColumn(
            "duration_s", seconds_between(F.col("started_at"), F.col("recovered_at"))
        )
        .drop("episode")
    )


def compute_daily_availability(probes: DataFrame) -> DataFrame:
    """Compute each server's probe success rate per local day and over the trailing week."""
    daily_counts = (
        get_probe_outcomes(probes)
        .groupBy("server", F.to_date(to_local(F.col("probe_ts"))).alias("local_date"))
        .agg(F.count("*").alias("probes"), F.count("errno").alias("failures"))
    )
    # The window input is one row per server and day, regardless of probe volume.
    date_window = Window.partitionBy("server").orderBy(F.unix_date("local_date"))
    week_window = date_window.rangeBetween(1 - WEEK.days, 0)
    successes = F.col("probes") - F.col("failures")
    return daily_counts.withColumns(
        {
            "availability": successes / F.col("probes"),
            "availability_7d": F.sum(successes).over(week_window)
            / F.sum("probes").over(week_window),
        }
    )


def find_gaps(
    probes: DataFrame, run_time: datetime, poll_interval: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Find the intervals after a probe in which scheduled polls were missed, up to ``run_time``."""
    probes_with_next = with_running_aggregates(
        get_probe_outcomes(probes),
        ["server"],
        order_by_time("probe_ts").backwards(),
        next_probe=least(F.col("probe_ts")),
    )
    gap_end = F.coalesce("next_probe", timestamp(run_time))
    missed_polls = period_index(
        gap_end - F.lit(MICROSECOND), poll_interval
    ) - period_index(F.col("probe_ts"), poll_interval)
    return probes_with_next.select(
        "server",
        F.col("probe_ts").alias("gap_start"),
        gap_end.alias("gap_end"),
        missed_polls.alias("missed_polls"),
        F.isnull("next_probe").alias("still_open"),
        has_failed().alias("was_down"),
    ).filter(F.col("missed_polls") > 0)


def get_pre_outage_context(
    probes: DataFrame, sessions: DataFrame, lookback: timedelta = 30 * MINUTE
) -> DataFrame:
    """Enrich each outage with the load and most active user of its server's preceding snapshot."""
    outage_starts = find_outages(probes).select(
        "server", "started_at", F.col("first_errno").alias("errno")
    )
    with stage(outage_starts) as staged_starts:
        outages = stage(
            with_nearest_time(
                staged_starts.rows,
                "started_at",
                sessions,
                "snapshot_ts",
                ["server"],
                "before",
                lookback,
            )
        ).rows

    pre_outage_sessions = sessions.join(outages, SNAPSHOT_KEY, "left_semi")
    user_counts = (
        deduplicate_sessions(
            pre_outage_sessions, "user_name", is_active().alias("active")
        )
        .groupBy(*SNAPSHOT_KEY, "user_name")
        .agg(F.count("*").alias("sessions"), F.count_if("active").alias("active"))
    )
    is_eligible = is_non_empty(F.col("user_name")) & (F.col("active") > 0)
    top_user = F.min(F.when(is_eligible, F.struct(-F.col("active"), "user_name")))
    snapshot_stats = user_counts.groupBy(*SNAPSHOT_KEY).agg(
        F.sum("sessions").alias("sessions"),
        F.sum("active").alias("active_sessions"),
        top_user["user_name"].alias("top_user"),
    )
    return outages.join(snapshot_stats, SNAPSHOT_KEY, "left").select(
        *outages.columns, "sessions", "active_sessions", "top_user"
    )
