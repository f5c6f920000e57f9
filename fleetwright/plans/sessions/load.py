"""Server load metrics, client and account workload analysis, and anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.text import is_non_empty
from fleetwright.functions.times import HOUR, period_start
from fleetwright.operators.clustering import fit_centroids, nearest_centroid
from fleetwright.operators.joins import salted_join
from fleetwright.plans.sessions.snapshots import (
    LONG_QUERY_SECONDS,
    SNAPSHOT_KEY,
    is_active,
    deduplicate_sessions,
    is_waiting_for_lock,
)
from fleetwright.sources.staging import stage

ANOMALY_SCORE_THRESHOLD = 5.0

_PERCENTILES = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}

# The rank error of an approximate percentile is at most 1 / accuracy of the group's row count.
_PERCENTILE_ACCURACY = 2_000


def compute_snapshot_load(sessions: DataFrame) -> DataFrame:
    """Count the ``sessions``, ``active_sessions`` and ``lock_waits`` in each snapshot."""
    return (
        deduplicate_sessions(
            sessions,
            is_active().alias("active"),
            is_waiting_for_lock().alias("waiting"),
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("active").alias("active_sessions"),
            F.count_if("waiting").alias("lock_waits"),
        )
    )


def compute_hourly_load(sessions: DataFrame) -> DataFrame:
    """Compute peak load, mean load and distinct user count per server and hour."""
    hour_start = period_start(F.col("snapshot_ts"), HOUR).alias("hour_start")
    peak_sort_key = F.struct(-F.col("active_sessions"), "snapshot_ts")
    hourly_load_df = (
        compute_snapshot_load(sessions)
        .groupBy("server", hour_start)
        .agg(
            F.count("*").alias("snapshots"),
            F.max("sessions").alias("peak_sessions"),
            F.max("active_sessions").alias("peak_active"),
            F.min_by("snapshot_ts", peak_sort_key).alias("peak_at"),
            F.avg("active_sessions").alias("mean_active"),
        )
    )
    user_counts_df = sessions.groupBy("server", hour_start).agg(
        F.count_distinct(F.nullif("user_name", F.lit(""))).alias("users")
    )
    return hourly_load_df.join(user_counts_df, ["server", "hour_start"])


def compute_baselines(load_df: DataFrame) -> DataFrame:
    """Compute the median and median absolute deviation (MAD) of active sessions per server.

    The MAD has a lower bound of 1. Both statistics come from a histogram of the counts. The
    distinct counts sum to at most the number of sessions, so even a trillion sessions produce
    fewer than 1.5 million histogram rows per server.
    """
    histogram_df = load_df.groupBy("server", "active_sessions").agg(
        F.count("*").alias("snapshots")
    )
    medians_df = histogram_df.groupBy("server").agg(
        F.percentile("active_sessions", 0.5, F.col("snapshots")).alias("baseline")
    )
    abs_deviation = F.abs(F.col("active_sessions") - F.col("baseline"))
    mad = F.greatest(F.percentile(abs_deviation, 0.5, F.col("snapshots")), F.lit(1.0))
    return (
        histogram_df.join(medians_df, "server")
        .groupBy("server", "baseline")
        .agg(mad.alias("spread"))
    )


def score_load(
    load_df: DataFrame,
    baselines_df: DataFrame,
    threshold: float = ANOMALY_SCORE_THRESHOLD,
) -> DataFrame:
    """Score each snapshot in MADs above its server's baseline; null if there is no baseline."""
    score = (F.col("active_sessions") - F.col("baseline")) / F.col("spread")
    joined_df = salted_join(
        load_df.select(*SNAPSHOT_KEY, "active_sessions"),
        baselines_df,
        ["server"],
        "left",
    )
    return joined_df.withColumns({"score": score, "anomalous": score > threshold})


def estimate_time_percentiles(sessions: DataFrame) -> DataFrame:
    """Compute approximate percentiles of session time per server and command."""
    valid_df = sessions.filter(F.isnotnull("time_s") & is_non_empty(F.col("command")))
    percentiles = F.percentile_approx(
        "time_s", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        deduplicate_sessions(valid_df, "command", "time_s")
        .groupBy("server", "command")
        .agg(
            F.count("*").alias("samples"),
            F.max("time_s").alias("max_time_s"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ],
        )
    )


def find_heavy_hitter_clients(sessions: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return client hosts accounting for at least ``min_percent`` of rows, with exact counts."""
    client_counts_df = (
        sessions.select(F.regexp_replace("host", r":\d+\z", "").alias("client"))
        .filter(is_non_empty(F.col("client")))
        .groupBy("client")
        .agg(F.count("*").alias("sessions"))
    )
    return client_counts_df.withColumn(
        "total_sessions", client_counts_df.agg(F.sum("sessions")).scalar()
    ).filter(F.col("sessions") * 100 >= F.col("total_sessions") * min_percent)


def cluster_accounts_by_workload(
    sessions: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Cluster accounts by their shares of idle, lock-waiting and long-running sessions."""
    features = {
        "idle_share": F.col("command") == "Sleep",
        "lock_share": is_waiting_for_lock(),
        "long_share": F.col("time_s") > LONG_QUERY_SECONDS,
    }
    user_sessions_df = sessions.filter(is_non_empty(F.col("user_name")))
    accounts_df = stage(
        deduplicate_sessions(
            user_sessions_df,
            "user_name",
            *[feature.alias(name) for name, feature in features.items()],
        )
        .groupBy("server", "user_name")
        .agg(
            F.count("*").alias("samples"),
            *[(F.count_if(name) / F.count("*")).alias(name) for name in features],
        )
    ).rows
    centroids = fit_centroids(accounts_df, list(features), num_clusters)
    return accounts_df.withColumn(
        "group_no", nearest_centroid(list(features), centroids)
    )
