"""Group server, host and cluster alerts into incidents.

Alerts are related if they overlap in time and share a subject or an affected server. To avoid a
pairwise self-join, the alerts of each subject and each server are sessionized into contiguous
intervals (the ``spell`` column). Incidents are the connected components of the intervals that
share an alert.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.functions.times import HOUR, MINUTE, WEEK
from fleetwright.operators.graphs import connected_components
from fleetwright.operators.joins import salted_join
from fleetwright.operators.keyed import union_all
from fleetwright.operators.ordered import (
    order_by_time,
    greatest,
    with_running_aggregates,
)
from fleetwright.plans.alerting.fleet import fleet_alerts
from fleetwright.plans.hosts import disks
from fleetwright.plans.sessions.monitor import session_alerts
from fleetwright.sources.staging import stage, staging_only_the_result

# Duration of each alert kind. The order breaks ties between causes that start at the same time:
# exhausted resources rank first because they cause outages, not the reverse.
ALERT_DURATIONS = {
    "disk": HOUR,
    "memory": 15 * MINUTE,
    "session": 15 * MINUTE,
    "outage": 15 * MINUTE,
    "cluster": 15 * MINUTE,
}

# The topology column that holds each alert kind's subject. For other kinds, it is a server.
_TOPOLOGY_COLUMN_BY_KIND = {"disk": "host", "memory": "host", "cluster": "cluster_name"}

_ALERT_KEY = ["kind", "subject", "alert_ts"]


def build_all_alerts(
    probes: DataFrame, sessions: DataFrame, collector_lines: DataFrame
) -> DataFrame:
    """Return the distinct ``kind``, ``subject`` and ``alert_ts`` of all monitors' alerts."""
    disk_breaches = disks.breaches(disks.parse_readings(collector_lines))
    alert_dfs = [
        fleet_alerts(probes, collector_lines).select(_ALERT_KEY),
        session_alerts(sessions).select(F.lit("session"), "server", "snapshot_ts"),
        disk_breaches.select(F.lit("disk"), "conn_id", "captured_at"),
    ]
    return union_all(df.toDF(*_ALERT_KEY) for df in alert_dfs).distinct()


def build_placement_intervals(server_topology: DataFrame) -> DataFrame:
    """Build the validity intervals of each server's host and cluster assignments.

    ``subject`` is the host or cluster, and ``listed_as`` is its topology column. An assignment is
    valid from its listing date (``since``) to the server's next different assignment (``until``).
    """
    topology_cols = sorted(set(_TOPOLOGY_COLUMN_BY_KIND.values()))
    history_window = Window.partitionBy("server", "listed_as").orderBy("since")
    return (
        server_topology.withColumnRenamed("listed_on", "since")
        .unpivot(["server", "since"], topology_cols, "listed_as", "subject")
        .withColumn("before", F.lag("subject").over(history_window))
        .filter(~F.col("before").eqNullSafe(F.col("subject")))
        .withColumn("until", F.lead("since").over(history_window))
        .drop("before")
    )


@staging_only_the_result
def group_incidents(
    alerts: DataFrame,
    server_topology: DataFrame,
    durations: Mapping[str, timedelta] = ALERT_DURATIONS,
) -> DataFrame:
    """Add ``cause_rank`` and the incident's time range, alert count and top cause to each alert.

    ``alerts`` must be distinct. An incident's causes are its (kind, subject) pairs, ranked by the
    time of their first alert.
    """
    intervals = stage(
        _sessionize_alerts(
            _expand_to_affected_servers(stage(alerts).rows, server_topology), durations
        )
    ).rows
    subject_intervals = intervals.filter("NOT spell.is_server")
    server_intervals = intervals.filter("spell.is_server").withColumnRenamed(
        "spell", "dst"
    )
    edges = subject_intervals.withColumnRenamed("spell", "src").join(
        server_intervals, _ALERT_KEY
    )
    components = connected_components(edges).withColumnRenamed("node", "spell")

    labelled = salted_join(subject_intervals, components, ["spell"], "left")
    incident_alerts = stage(
        labelled.select(*_ALERT_KEY, F.coalesce("label", "spell").alias("incident"))
    ).rows
    ranked = salted_join(
        incident_alerts,
        _rank_causes(incident_alerts, list(durations)),
        ["incident", *_ALERT_KEY[:2]],
    )
    return ranked.drop("incident")


def _expand_to_affected_servers(
    alerts: DataFrame, server_topology: DataFrame
) -> DataFrame:
    """Expand each alert to one row for its subject and one per affected server, keyed by ``name``."""
    alerts = alerts.withColumn("listed_as", _lookup_by_kind(_TOPOLOGY_COLUMN_BY_KIND))
    alert_date = F.col("alert_ts").cast("date")
    alerts_with_servers = salted_join(
        alerts, build_placement_intervals(server_topology), ["listed_as", "subject"]
    ).filter(
        (F.col("since") <= alert_date)
        & (F.isnull("until") | (alert_date < F.col("until")))
    )
    sources = (
        (alerts, False, "subject"),
        (alerts.filter(F.isnull("listed_as")), True, "subject"),
        (alerts_with_servers, True, "server"),
    )
    return union_all(
        df.select(
            *_ALERT_KEY,
            F.lit(is_server).alias("is_server"),
            F.col(name_col).alias("name"),
        )
        for df, is_server, name_col in sources
    )


def _sessionize_alerts(
    expanded_alerts: DataFrame, durations: Mapping[str, timedelta]
) -> DataFrame:
    """Merge overlapping alerts per subject or server, labelling each row's interval as ``spell``."""
    group_cols = ["is_server", "name"]
    alert_ts = F.col("alert_ts")
    order = order_by_time("alert_ts", "kind", "subject", block=WEEK)
    max_end_df = with_running_aggregates(
        stage(expanded_alerts).rows,
        group_cols,
        order,
        reach=greatest(alert_ts + _lookup_by_kind(durations)),
    )
    new_interval_start = F.when(
        F.isnull("reach") | (F.col("reach") < alert_ts), alert_ts
    )
    interval_start_df = with_running_aggregates(
        stage(max_end_df).rows, group_cols, order, opened=greatest(new_interval_start)
    )
    interval_id = F.struct(
        *group_cols, F.coalesce(new_interval_start, "opened").alias("opened")
    )
    return interval_start_df.select(*_ALERT_KEY, interval_id.alias("spell"))


def _rank_causes(alerts: DataFrame, kinds: list[str]) -> DataFrame:
    incident_window = Window.partitionBy("incident")
    rank_window = incident_window.orderBy(
        "first", F.array_position(F.lit(kinds), F.col("kind")), "subject"
    )
    return (
        alerts.groupBy("incident", "kind", "subject")
        .agg(
            F.min("alert_ts").alias("first"),
            F.max("alert_ts").alias("last"),
            F.count("*").alias("alerts"),
        )
        .select(
            "incident",
            "kind",
            "subject",
            F.row_number().over(rank_window).alias("cause_rank"),
            F.min("first").over(incident_window).alias("started_at"),
            F.max("last").over(incident_window).alias("last_alert_at"),
            F.sum("alerts").over(incident_window).alias("alert_count"),
            F.first("kind").over(rank_window).alias("top_kind"),
            F.first("subject").over(rank_window).alias("top_subject"),
        )
    )


def _lookup_by_kind(values_by_kind: Mapping[str, object]) -> Column:
    return F.create_map(*map(F.lit, chain.from_iterable(values_by_kind.items())))[
        F.col("kind")
    ]
