"""Reports over the job run history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.numbers import floor_div
from fleetwright.functions.text import html
from fleetwright.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    WEEK,
    clock_text,
    local_columns,
    micros_between,
    parse_utc,
    to_local,
)
from fleetwright.operators.joins import salted_join
from fleetwright.operators.ordered import order_by_time, with_episode, with_lag
from fleetwright.operators.ranks import exact_median
from fleetwright.sources.tables import AppendTable, partition_by_key_range


def filter_finished_runs(job_runs: DataFrame) -> DataFrame:
    """Return the runs that succeeded or failed."""
    return job_runs.filter(F.col("state").isin("success", "failed"))


def broken_jobs(job_runs: DataFrame) -> DataFrame:
    """Return the ``job_id`` of each job whose latest finished run failed."""
    latest_run_failed = F.max_by(
        F.col("state") == "failed", F.struct("execution_date", "id")
    )
    job_status_df = (
        filter_finished_runs(job_runs)
        .groupBy("job_id")
        .agg(latest_run_failed.alias("broken"))
    )
    return job_status_df.filter("broken").select("job_id")


def build_status_notices(job_runs: DataFrame, job_defs: DataFrame) -> DataFrame:
    """Build a notice for each finished run, timestamped with its interval end in local time."""
    first_failed_task = F.get(
        F.filter("tasks", lambda task: task["state"] == "failed"), 0
    )["task_id"]
    runs_df = filter_finished_runs(job_runs).select(
        "id",
        "job_id",
        "run_id",
        "state",
        F.when(F.col("state") == "failed", first_failed_task).alias("failed_task"),
        "execution_date",
        "external_trigger",
    )
    interval_minutes = F.when(F.col("external_trigger"), 0).otherwise(
        F.zeroifnull("period_minutes")
    )
    local_time = clock_text(
        to_local(F.col("execution_date") + F.lit(MINUTE) * interval_minutes)
    )
    summary = html(
        "<b>Status</b>: %s\n<b>Job</b>: %s\n<b>Run</b>: %s\n<b>Time</b>: %s",
        F.col("state"),
        F.col("job_id"),
        F.col("run_id"),
        local_time,
    )
    failed_task_line = F.when(
        F.isnotnull("failed_task"), html("<b>Failed task</b>: %s", F.col("failed_task"))
    )
    periods_df = job_defs.select("job_id", "period_minutes")
    return salted_join(runs_df, periods_df, ["job_id"], "left").select(
        "id",
        "job_id",
        "run_id",
        "state",
        "failed_task",
        local_time.alias("local_time"),
        F.concat_ws("\n", summary, failed_task_line).alias("message"),
    )


def write_notices(
    job_runs: DataFrame, job_defs: DataFrame, notices_path: str
) -> AppendTable:
    """Append new notices only. A retried run that ends in a different state gets another notice."""
    notices_table = AppendTable(
        job_runs.sparkSession, notices_path, partition_by_key_range("id")
    )
    notices_table.append_new(build_status_notices(job_runs, job_defs), ["id", "state"])
    return notices_table


def parse_run_id_timestamp() -> Column:
    """Parse the UTC timestamp after the first ``__`` in ``run_id``; null if there is none."""
    return parse_utc(F.regexp_extract("run_id", r"(?s)__(.*)", 1))


def normalize_run_id_timestamps(
    job_runs: DataFrame, lag: timedelta = WEEK
) -> DataFrame:
    """Return the timestamp in each run ID as UTC, lagged and local-time columns."""
    utc_ts = F.col("utc_ts")
    return job_runs.select("id", parse_run_id_timestamp().alias("utc_ts")).withColumns(
        {"lagged_ts": utc_ts - F.lit(lag), **local_columns(utc_ts)}
    )


def compute_reliability_metrics(job_runs: DataFrame) -> DataFrame:
    """Compute each job's failure count, longest and current failure streak, and median duration."""
    is_failed = F.col("failed")
    runs_df = filter_finished_runs(job_runs).withColumn(
        "failed", F.col("state") == "failed"
    )
    totals_df = runs_df.groupBy("job_id").agg(
        F.count("*").alias("runs"),
        F.count_if(is_failed).alias("failures"),
        F.max(F.when(~is_failed, F.col("execution_date"))).alias("last_success_at"),
    )
    outcomes_df = runs_df.select("job_id", "execution_date", "id", "failed")
    streaks_df = (
        with_episode(
            outcomes_df,
            ["job_id"],
            order_by_time("execution_date", "id", block=HOUR),
            is_failed,
        )
        .groupBy("job_id", "episode")
        .agg(
            F.count_if(is_failed).alias("length"),
            F.bool_and(is_failed).alias("ongoing"),
        )
        .groupBy("job_id")
        .agg(
            F.max("length").alias("longest"),
            F.max(F.when(F.col("ongoing"), F.col("length"))).alias("current"),
        )
    )
    duration_micros = micros_between(F.col("start_date"), F.col("end_date"))
    median_durations_df = exact_median(
        runs_df.filter(~is_failed), ["job_id"], duration_micros
    )
    return (
        totals_df.join(streaks_df, "job_id", "left")
        .join(median_durations_df, "job_id", "left")
        .select(
            "job_id",
            "runs",
            "failures",
            F.zeroifnull("longest").alias("longest_streak"),
            F.zeroifnull("current").alias("current_streak"),
            "last_success_at",
            (F.col("median") / (SECOND // MICROSECOND)).alias("median_duration_s"),
        )
    )


def find_missed_intervals(job_runs: DataFrame, job_defs: DataFrame) -> DataFrame:
    """Find the schedule intervals missed between consecutive scheduled runs of each job."""
    scheduled_runs_df = job_runs.filter(~F.col("external_trigger")).select(
        "id", "job_id", F.col("execution_date").alias("next_run")
    )
    periodic_jobs_df = job_defs.filter(F.col("period_minutes") > 0).select(
        "job_id", "period_minutes"
    )
    run_times_df = (
        salted_join(scheduled_runs_df, periodic_jobs_df, ["job_id"])
        .drop("id")
        .distinct()
    )

    previous_run = F.col("previous_run")
    period = F.lit(MINUTE) * F.col("period_minutes")
    period_micros = F.col("period_minutes").cast("long") * (MINUTE // MICROSECOND)
    missed_count = floor_div(
        micros_between(previous_run, F.col("next_run")) - 1, period_micros
    )
    return (
        with_lag(
            run_times_df,
            ["job_id"],
            order_by_time("next_run"),
            "next_run",
            "previous_run",
        )
        .filter(missed_count > 0)
        .select(
            "job_id",
            "previous_run",
            "next_run",
            missed_count.alias("missed"),
            (previous_run + period).alias("first_missed"),
            (previous_run + period * missed_count).alias("last_missed"),
        )
    )
