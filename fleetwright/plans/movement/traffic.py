"""Data quality checks for the access log and its exports."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.numbers import distinct_sketch
from fleetwright.functions.times import (
    DAY,
    HOUR,
    WEEK,
    period_start,
    require_aligned,
    seconds_between,
    timestamp,
    in_time_range,
)
from fleetwright.operators.ordered import (
    order_by_key,
    greatest,
    with_running_aggregates,
)
from fleetwright.sources.staging import stage

# Weekday seasonality is ignored unless the variance between weekday means exceeds this multiple
# of their sampling variance.
_WEEKDAY_EVIDENCE_THRESHOLD = 4.0


def late_rows(access_log_df: DataFrame) -> DataFrame:
    """Count late-arriving rows per hour, which an export run at the end of the hour would miss.

    IDs define the write order. ``frontier`` is the high-water mark of ``date_created`` over the
    preceding rows, and a row is late if that mark has already reached a later hour.
    """
    created_at = F.col("date_created")
    events_df = (
        access_log_df.filter(created_at.isNotNull())
        .select("id", "date_created")
        .distinct()
    )
    hour_start = period_start(created_at, HOUR)
    is_late = F.col("frontier") >= hour_start + F.lit(HOUR)
    return (
        with_running_aggregates(
            events_df, [], order_by_key("id"), frontier=greatest(created_at)
        )
        .groupBy(hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_late).alias("late_rows"),
            F.max(
                F.when(is_late, seconds_between(created_at, F.col("frontier")))
            ).alias("max_delay_s"),
        )
    )


def estimate_distinct_visitors(access_log_df: DataFrame) -> DataFrame:
    """Estimate distinct users, subscribers and IP addresses per day and trailing week.

    The log is scanned once to build daily HyperLogLog sketches, which are merged for the weekly
    user and address estimates.
    """
    daily_sketches_df = (
        access_log_df.filter(F.isnotnull("date_created"))
        .groupBy(F.to_date("date_created").alias("day"))
        .agg(
            distinct_sketch(F.col("user_id")).alias("users"),
            distinct_sketch(F.col("subscriber_id")).alias("subscribers"),
            distinct_sketch(F.col("ip_address")).alias("addresses"),
        )
    )

    def estimate_distinct(sketch_col: str, days: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") < days, F.col(sketch_col)))
        )

    return (
        daily_sketches_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(WEEK.days - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("log_date"))
        .agg(
            F.min("age").alias("least_age"),
            *[
                estimate_distinct(name, 1).alias(name)
                for name in ("users", "subscribers", "addresses")
            ],
            *[
                estimate_distinct(name, WEEK.days).alias(f"{name}_7d")
                for name in ("users", "addresses")
            ],
        )
        .filter(F.col("least_age") == 0)
        .drop("least_age")
    )


def forecast_volume(
    access_log_df: DataFrame, forecast_start: datetime, half_life: timedelta = 4 * WEEK
) -> DataFrame:
    """Return predicted and actual hourly volume for the week beginning at ``forecast_start``.

    ``forecast_start`` must be midnight. The model fits a mean per hour of day and a seasonal
    factor per weekday on all earlier days with requests, weighted by exponential decay with the
    given ``half_life``. The factors are shrunk towards 1 to the extent that sampling noise could
    explain them.
    """
    require_aligned(DAY, forecast_start)
    hourly_counts_df = stage(
        access_log_df.filter(
            in_time_range(F.col("date_created"), None, forecast_start + WEEK)
        )
        .groupBy(period_start(F.col("date_created"), HOUR).alias("hour_start"))
        .agg(F.count_distinct("id").alias("actual_rows"))
    ).rows
    day = F.to_date("hour_start")
    hour = F.hour("hour_start")
    calendar_columns = {"day": day, "hour": hour, "weekday": F.weekday(day)}
    weight = F.pow(
        0.5, F.date_diff(F.lit(forecast_start.date()), "day") / (half_life / DAY)
    )

    history_df = hourly_counts_df.filter(
        F.col("hour_start") < timestamp(forecast_start)
    ).withColumns(calendar_columns)
    daily_df = history_df.groupBy("weekday", "day").agg(
        F.sum("actual_rows").alias("rows")
    )
    daily_df = daily_df.withColumn("weight", weight).filter("weight > 0")
    by_hour_df = history_df.groupBy("hour").agg(
        F.sum(weight * F.col("actual_rows")).alias("weighted")
    )
    baseline = F.try_divide("weighted", daily_df.agg(F.sum("weight")).scalar())
    predicted = F.round(F.zeroifnull(baseline) * F.coalesce("factor", F.lit(1.0)), 6)
    return (
        access_log_df.sparkSession.range(0, WEEK // HOUR, numPartitions=1)
        .select(
            (timestamp(forecast_start) + F.lit(HOUR) * F.col("id")).alias("hour_start")
        )
        .withColumns(calendar_columns)
        .join(hourly_counts_df, "hour_start", "left")
        .join(by_hour_df, "hour", "left")
        .join(_compute_weekday_factors(daily_df), "weekday", "left")
        .select("hour_start", "actual_rows", predicted.alias("predicted_rows"))
        .fillna({"actual_rows": 0})
    )


def _compute_weekday_factors(daily_df: DataFrame) -> DataFrame:
    weight = F.col("weight")
    effective_sample_size = F.try_divide(F.sum(weight) ** 2, F.sum(weight**2))
    weekday_stats_df = daily_df.groupBy("weekday").agg(
        (F.sum(weight * F.col("rows")) / F.sum(weight)).alias("mean"),
        (F.var_samp("rows") / effective_sample_size).alias("noise"),
    )
    shrinkage = F.try_divide(
        _WEEKDAY_EVIDENCE_THRESHOLD * F.avg("noise"), F.var_samp("mean")
    )
    overall_stats = weekday_stats_df.select(
        F.struct(
            F.avg("mean").alias("mean"),
            F.greatest(1 - shrinkage, F.lit(0.0)).alias("trust"),
        )
    ).scalar()
    lift = F.zeroifnull(F.try_divide(F.col("mean"), overall_stats["mean"]) - 1)
    return weekday_stats_df.select(
        "weekday", F.round(1 + overall_stats["trust"] * lift, 6).alias("factor")
    )
