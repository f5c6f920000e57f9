from __future__ import annotations

import random
from collections import defaultdict
from datetime import date

from fleetwright.functions.times import MINUTE
from fleetwright.plans.alerting import incidents, queries
from fleetwright.plans.alerting.sql import ALL_ALERTS
from fleetwright.sources.landing import literal_table
from tests.support import (
    assert_matches_sql,
    at,
    make_landed_df,
    collect_rows,
    get_sample_data_dir,
)

ALERTS_SCHEMA = "kind string, subject string, alert_ts timestamp_ntz"


def test_alert_table_is_idempotent_and_mentions_only_for_urgent_outages(
    spark, tmp_path
):
    options = {"mentions": ["<on-call>"], "work_dir": str(tmp_path)}
    first_run = collect_rows(
        queries.fleet_alert_table(spark, get_sample_data_dir("sf0.01"), **options)
    )
    assert (
        collect_rows(
            queries.fleet_alert_table(spark, get_sample_data_dir("sf0.01"), **options)
        )
        == first_run
    )
    for _, subject, _, _, mention, message in first_run:
        assert subject in message
        assert ("&lt;on-call&gt;" in message) == mention


def reference_incidents(alerts: list[tuple], topology_rows: list[dict]) -> list[tuple]:
    """Group alerts into incidents by brute-force pairwise comparison."""

    def get_affected_servers(kind: str, subject: str, time) -> set[str]:
        if kind in ("outage", "session"):
            return {subject}
        sorted_rows = sorted(topology_rows, key=lambda row: row["listed_on"])
        latest = {
            row["server"]: row for row in sorted_rows if row["listed_on"] <= time.date()
        }
        column = "cluster_name" if kind == "cluster" else "host"
        return {server for server, row in latest.items() if row[column] == subject}

    def are_related(left: tuple, right: tuple) -> bool:
        first, second = sorted([left, right], key=lambda alert: alert[2])
        overlaps = second[2] - first[2] <= MINUTE * (60 if first[0] == "disk" else 15)
        return overlaps and (
            left[1] == right[1]
            or bool(get_affected_servers(*left) & get_affected_servers(*right))
        )

    groups: list[list[tuple]] = []
    for alert in alerts:
        related_groups = [
            group
            for group in groups
            if any(are_related(alert, member) for member in group)
        ]
        groups = [group for group in groups if group not in related_groups] + [
            sum(related_groups, [alert])
        ]

    kinds = ["disk", "memory", "session", "outage", "cluster"]
    rows = []
    for group in groups:
        times = defaultdict(list)
        for kind, subject, time in group:
            times[kind, subject].append(time)
        causes = sorted(times, key=lambda c: (min(times[c]), kinds.index(c[0]), c[1]))
        summary = (
            min(time for *_, time in group),
            max(time for *_, time in group),
            len(group),
        )
        rows += [
            (*alert, causes.index(alert[:2]) + 1, *summary, *causes[0])
            for alert in group
        ]
    return sorted(rows)


def test_incidents_match_brute_force_reference_with_changing_topology(spark):
    rng = random.Random(0)
    servers = "abcde"
    hosts = ["h1", "H1", "h2", "a", "", None]
    clusters = ["r1", "r2", "h2", None]
    topology_rows = [
        {"server": server, "listed_on": date(2023, 8, day)}
        | {"host": rng.choice(hosts), "cluster_name": rng.choice(clusters)}
        for server in servers
        for day in rng.sample(range(14, 19), 3)
    ]
    subjects = {"disk": hosts[:-1], "memory": hosts[:-1], "cluster": clusters[:-1]}
    alerts = {
        (
            kind,
            rng.choice(subjects.get(kind, servers)),
            at("08-16 08:00") + 5 * MINUTE * slot,
        )
        for kind in incidents.ALERT_DURATIONS
        for slot in rng.choices(range(400), k=90)
    }
    incidents_df = incidents.group_incidents(
        literal_table(spark, alerts, ALERTS_SCHEMA),
        make_landed_df(spark, "server_topology", topology_rows),
    )
    expected = reference_incidents(sorted(alerts), topology_rows)
    assert (
        collect_rows(incidents_df) == expected and max(row[3] for row in expected) > 4
    )


def test_every_alert_belongs_to_exactly_one_incident(spark):
    data_dir = get_sample_data_dir("sf0.01")
    grouped_df = queries.incident_grouping(spark, data_dir)
    num_alerts = assert_matches_sql(
        grouped_df.select(grouped_df.columns[:3]), data_dir, ALL_ALERTS
    )
    incident_sizes = collect_rows(
        grouped_df.select(grouped_df.columns[4:]).distinct(), "alert_count"
    )
    assert sum(count for (count,) in incident_sizes) == num_alerts
