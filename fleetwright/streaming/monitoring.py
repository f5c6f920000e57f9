"""Streaming jobs that raise alerts and maintain status tables."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.functions.times import (
    HOUR,
    MINUTE,
    epoch_micros,
    period_start,
    to_local,
)
from fleetwright.operators.joins import salted_join
from fleetwright.plans.availability.status import has_failed
from fleetwright.plans.hosts import disks
from fleetwright.plans.scheduler import signals
from fleetwright.plans.sessions.monitor import QUERY, attributable, users_with_many
from fleetwright.plans.sessions.snapshots import (
    BUSY_USER_SESSIONS,
    LONG_QUERY_SECONDS,
    SNAPSHOT_KEY,
    is_active,
    is_long_running,
)
from fleetwright.sources.staging import stage
from fleetwright.sources.tables import SnapshotTable, by_day, partition_by_key_range
from fleetwright.streaming.inbox import StreamSource, get_source_session
from fleetwright.streaming.jobs import (
    PeriodSummary,
    StreamJob,
    create_foreach_batch_job,
    keep_greatest,
    create_period_summary_job,
    add_event_time_watermark,
)

_PROBE_KEY = ["server", "probe_ts", "errno"]


def busy_user_alerts(
    sessions: StreamSource, job_dir: str, min_sessions: int = BUSY_USER_SESSIONS
) -> StreamJob:
    """Alert on users with at least ``min_sessions`` active sessions in a snapshot, which may span batches."""
    period = period_start(F.col("snapshot_ts"), HOUR).alias("period")

    def extract_facts(batch_df: DataFrame) -> DataFrame:
        return (
            attributable(batch_df)
            .filter(is_active())
            .select(*SNAPSHOT_KEY, "id", "user_name", period)
        )

    def aggregate_facts(facts: DataFrame) -> DataFrame:
        return users_with_many(facts, min_sessions, "active_sessions").select(
            "*", period
        )

    return create_period_summary_job(sessions, extract_facts, aggregate_facts, job_dir)


def watermarked_busy_user_alerts(
    sessions: DataFrame,
    job_dir: str,
    watermark_delay: timedelta,
    min_sessions: int = BUSY_USER_SESSIONS,
) -> StreamJob:
    """Watermarked :func:`busy_user_alerts` for rows that arrive at most ``watermark_delay`` late.

    Rows behind the watermark may be dropped, but Spark's state store only retains sessions within
    the delay. Alerts are still emitted immediately, and their counts are updated as more rows of
    the snapshot arrive.
    """
    keys = [*SNAPSHOT_KEY, "user_name"]
    session_count = F.col("active_sessions")
    alerts_table = SnapshotTable(
        sessions.sparkSession, f"{job_dir}/alerts", by_day("snapshot_ts")
    )
    active_df = attributable(sessions).filter(is_active()).select(*keys, "id")
    busy_users_df = (
        add_event_time_watermark(active_df, "snapshot_ts", watermark_delay)
        .dropDuplicates(["server", "id", "event_time"])
        .groupBy(*keys, "event_time")
        .agg(F.count("*").alias("active_sessions"))
        .filter(session_count >= min_sessions)
        .drop("event_time")
    )
    process_batch = partial(keep_greatest, alerts_table, keys=keys, rank=session_count)
    return create_foreach_batch_job(
        busy_users_df, process_batch, alerts_table, job_dir, mode="update"
    )


def long_query_alerts(
    sessions: StreamSource, job_dir: str, threshold_s: int = LONG_QUERY_SECONDS
) -> StreamJob:
    """Maintain one alert per long-running query, from the earliest snapshot in which it qualifies."""
    alerts_table = SnapshotTable(
        get_source_session(sessions),
        f"{job_dir}/alerts",
        partition_by_key_range("query_id"),
    )

    def process_batch(batch_df: DataFrame) -> None:
        long_queries_df = batch_df.filter(is_long_running(threshold_s)).select(
            *QUERY, F.col("snapshot_ts").alias("first_seen"), "time_s", "user_name"
        )
        keep_greatest(
            alerts_table, long_queries_df, QUERY, -epoch_micros(F.col("first_seen"))
        )

    return create_foreach_batch_job(sessions, process_batch, alerts_table, job_dir)


def status_board(probes: StreamSource, job_dir: str) -> StreamJob:
    """Maintain one row per server with its probe counts, latest result and outage start time.

    Each batch recomputes the hourly aggregates it affects, rolls up the affected days, and then
    rolls up all days into the status table.
    """
    spark = get_source_session(probes)
    hourly_summary = PeriodSummary(spark, job_dir, _aggregate_status_by_period)
    daily_table = SnapshotTable(spark, f"{job_dir}/days", by_day("period"))
    status_table = SnapshotTable(spark, f"{job_dir}/board")

    def process_batch(batch_df: DataFrame) -> None:
        hour = period_start(F.col("probe_ts"), HOUR)
        affected_partitions = hourly_summary.absorb(
            batch_df.select(*_PROBE_KEY, hour.alias("period"))
        )
        hourly_df = hourly_summary.table.read(affected_partitions).withColumn(
            "period", F.to_date("period")
        )
        daily_table.replace_partitions(_merge_statuses(hourly_df, ["server", "period"]))
        status_table.replace(_merge_statuses(daily_table.read(), ["server"]))

    return create_foreach_batch_job(probes, process_batch, status_table, job_dir)


def unstable_servers(
    probes: StreamSource,
    job_dir: str,
    min_failures: int = 3,
    window_duration: timedelta = HOUR,
    slide: timedelta = 15 * MINUTE,
) -> StreamJob:
    """Flag each sliding window in which a server failed at least ``min_failures`` probes."""
    if window_duration % slide:
        raise ValueError("the window length must be a multiple of the slide")
    slot_start = period_start(F.col("probe_ts"), slide)
    window_starts = F.array(
        *[F.col("slot") - F.lit(i * slide) for i in range(window_duration // slide)]
    )

    def extract_facts(batch_df: DataFrame) -> DataFrame:
        # Store each probe under the start hour of every window that contains it.
        hours = F.array_distinct(
            F.transform(window_starts, lambda start: period_start(start, HOUR))
        )
        return batch_df.withColumn("slot", slot_start).select(
            *_PROBE_KEY, F.explode(hours).alias("period")
        )

    def aggregate_facts(facts: DataFrame) -> DataFrame:
        return (
            facts.distinct()
            .groupBy("server", "period", slot_start.alias("slot"), "errno")
            .count()
            .withColumn("window_start", F.explode(window_starts))
            .filter(period_start(F.col("window_start"), HOUR) == F.col("period"))
            .groupBy("server", "window_start", "period")
            .agg(
                F.sum("count").alias("probes"),
                F.sum(F.when(has_failed(), F.col("count")).otherwise(0)).alias(
                    "failures"
                ),
                F.size(F.collect_set("errno")).alias("error_kinds"),
            )
            .filter(F.col("failures") >= min_failures)
        )

    return create_period_summary_job(probes, extract_facts, aggregate_facts, job_dir)


def daily_disk_alerts(
    collector_lines: StreamSource,
    job_dir: str,
    rule: disks.DiskRule = disks.CURRENT_RULE,
) -> StreamJob:
    """Maintain one cumulative disk usage alert per host, mount and local day."""

    def extract_facts(batch_df: DataFrame) -> DataFrame:
        local_date = F.to_date(to_local(F.col("captured_at"))).alias("period")
        breaches_df = disks.breaches(disks.parse_readings(batch_df), rule)
        return breaches_df.select(
            *disks.MOUNT_KEY, "captured_at", "line_no", "use_pct", local_date
        )

    def aggregate_facts(facts: DataFrame) -> DataFrame:
        return (
            facts.distinct()
            .groupBy(*disks.MOUNT_KEY, "period", F.col("period").alias("local_date"))
            .agg(
                F.count("*").alias("breaches"),
                F.min("captured_at").alias("first_at"),
                F.max("captured_at").alias("last_at"),
                F.max("use_pct").alias("peak_pct"),
            )
        )

    return create_period_summary_job(
        collector_lines, extract_facts, aggregate_facts, job_dir
    )


def complete_hours(
    job_runs: StreamSource, job_defs: DataFrame, job_dir: str
) -> StreamJob:
    """Track the clock hours in which every signal that a consumer depends on was raised."""
    period = F.to_date("hour_start").alias("period")

    def extract_facts(batch_df: DataFrame) -> DataFrame:
        signals_df = signals.raises(batch_df, signals.get_signal_producers(job_defs))
        return _get_first_signal_per_hour(signals_df).select("*", period)

    def aggregate_facts(facts: DataFrame) -> DataFrame:
        return _find_complete_hours(facts, job_defs).select("*", period)

    return create_period_summary_job(job_runs, extract_facts, aggregate_facts, job_dir)


def watermarked_complete_hours(
    job_runs: DataFrame, job_defs: DataFrame, job_dir: str, watermark_delay: timedelta
) -> StreamJob:
    """Watermarked :func:`complete_hours` for runs that arrive at most ``watermark_delay`` late.

    Runs behind the watermark may be dropped. Spark's state store holds each job's first successful
    run in every open hourly window. An hour is emitted once, when the watermark passes its end,
    and is never updated.
    """
    hours_table = SnapshotTable(
        job_runs.sparkSession, f"{job_dir}/hours", by_day("hour_start")
    )
    first_runs_df = (
        add_event_time_watermark(
            signals.filter_successful_runs(job_runs), "end_date", watermark_delay
        )
        .groupBy("job_id", "state", F.window("event_time", "1 hour"))
        .agg(F.min("end_date").alias("end_date"), F.min("id").alias("id"))
        .drop("window")
    )

    def process_batch(batch_df: DataFrame) -> None:
        # All rows of an hourly window are emitted in one batch, so the remaining steps are stateless.
        with stage(batch_df) as staged_runs:
            if staged_runs.count or not hours_table.exists():
                signals_df = signals.raises(
                    staged_runs.rows, signals.get_signal_producers(job_defs)
                )
                with stage(_find_complete_hours(signals_df, job_defs)) as staged_hours:
                    hours_table.upsert(staged_hours.rows, ["job_id", "hour_start"])

    return create_foreach_batch_job(first_runs_df, process_batch, hours_table, job_dir)


def _get_first_signal_per_hour(signals_df: DataFrame) -> DataFrame:
    hour = period_start(F.col("raised_at"), HOUR).alias("hour_start")
    return signals_df.groupBy("signal", hour).agg(F.min("raised_at").alias("raised_at"))


def _find_complete_hours(signals_df: DataFrame, job_defs: DataFrame) -> DataFrame:
    dependencies_df = signals.get_signal_consumers(job_defs).select(
        "job_id",
        F.size("awaited").alias("signals"),
        F.explode("awaited").alias("signal"),
    )
    return (
        salted_join(dependencies_df, _get_first_signal_per_hour(signals_df), ["signal"])
        .groupBy("job_id", "hour_start", "signals")
        .agg(F.count("*").alias("raised"), F.max("raised_at").alias("complete_at"))
        .filter(F.col("raised") == F.col("signals"))
        .drop("raised")
    )


def _aggregate_status_by_period(facts: DataFrame) -> DataFrame:
    probe_ts = F.col("probe_ts")
    probe_statuses_df = facts.distinct().select(
        "server",
        "period",
        F.lit(1).alias("probes"),
        has_failed().cast("int").alias("failures"),
        probe_ts.alias("last_probe_ts"),
        F.col("errno").alias("last_errno"),
        F.when(~has_failed(), probe_ts).alias("last_success_ts"),
        F.when(has_failed(), probe_ts).alias("down_since"),
    )
    return _merge_statuses(probe_statuses_df, ["server", "period"])


def _merge_statuses(statuses_df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge the statuses of non-overlapping time ranges into one status per key."""
    last_success = F.max("last_success_ts").over(Window.partitionBy(*keys))
    is_still_down = last_success.isNull() | (F.col("down_since") > last_success)
    return (
        statuses_df.withColumn("down_since", F.when(is_still_down, F.col("down_since")))
        .groupBy(*keys)
        .agg(
            F.sum("probes").alias("probes"),
            F.sum("failures").alias("failures"),
            F.max("last_probe_ts").alias("last_probe_ts"),
            F.max_by("last_errno", "last_probe_ts").alias("last_errno"),
            F.max("last_success_ts").alias("last_success_ts"),
            F.min("down_since").alias("down_since"),
        )
    )
