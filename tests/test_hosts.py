from __future__ import annotations

from base64 import b64encode
from datetime import time

import pytest

from fleetwright.functions.times import MINUTE
from fleetwright.operators.keyed import union_all
from fleetwright.plans.hosts import backups, clusters, disks, memory
from fleetwright.sources.tables import AppendTable
from tests.support import at, make_landed_df, collect_rows, collect_values


@pytest.fixture
def capture(spark):
    def build(
        kind: str,
        *lines: str | None,
        host: str = "ssh-app-1",
        capture_time: str = "04:00",
    ):
        rows = [
            {"line_no": line_no, "line": line}
            for line_no, line in enumerate(lines, start=1)
        ]
        defaults = {
            "conn_id": host,
            "address": "192.0.2.1",
            "captured_at": at(capture_time),
        }
        return make_landed_df(spark, "collector_lines", rows, kind=kind, **defaults)

    return build


def test_malformed_disk_lines_are_quarantined(spark, capture, tmp_path):
    # Synthetic test data: deliberately truncated and wrapped `df` output lines.
    malformed_lines = [None, "/dev/mapper/long-name\n", "none 0 0 0 - /sys\n"]
    header = "Filesystem Size Used Avail Use% Mounted on\n"
    lines_df = capture(
        "df", header, "//nas 1.5K - 7 12% /shared  files\n", *malformed_lines
    )
    paths = str(tmp_path / "readings"), str(tmp_path / "quarantine")

    readings_df = (
        disks.store_readings(lines_df, *paths).read().drop("conn_id", "captured_at")
    )

    assert collect_rows(readings_df) == [
        (2, "//nas", "/shared files", 12, 1536.0, None, 7.0)
    ]
    assert (
        collect_values(AppendTable(spark, paths[1]).read(), "line") == malformed_lines
    )


def test_backup_hosts_have_a_higher_threshold(capture):
    listing = [
        f"d 1 1 1 {use_pct}% {mount}"
        for use_pct in (79, 80, 89, 90)
        for mount in ("/", "/backup")
    ]
    lines_df = capture("df", *listing).union(
        capture("df", *listing, host="ssh-vault-1")
    )
    breaches = collect_rows(
        disks.breaches(disks.parse_readings(lines_df)), "threshold", "mount", "use_pct"
    )
    assert breaches == [
        (80, "/", 80),
        (80, "/", 89),
        (80, "/", 90),
        (90, "/", 90),
        (90, "/backup", 90),
    ]


def test_disk_alert_includes_earlier_breaches_from_same_capture(capture, tmp_path):
    lines_df = capture("df", "b 1 1 1 60% /r&d", "c 1 1 1 50% /ok", "a 1 1 1 51% /")
    rule = disks.DiskRule([disks.MountSelector()], 99, {"ssh-": 10, "ssh-app-": 50})
    for _ in range(2):
        alerts = disks.monitor_disks(
            lines_df, str(tmp_path), rule, mentions=["on-call"]
        )

    first, second = collect_rows(alerts.read(), "line_no", "breaches", "message")
    assert (first[1], second[1]) == (["/r&d"], ["/r&d", "/"])
    assert second[2].splitlines() == [
        "<b>[APP-1 - 192.0.2.1]</b> Disk space is running out:",
        "<b>/r&amp;d</b> (b) is 60% full",
        "<b>/</b> (a) is 51% full",
        "Please check, on-call.",
    ]


def test_base64_disk_readings_alert_above_seventy_percent(spark, capture, tmp_path):
    encoded = [
        b64encode(f"d 1 1 1 {use_pct}% /\ne 1 1 1 99% /x".encode()).decode()
        for use_pct in (70, 71)
    ]
    checks_df = disks.monitor_encoded(
        capture("df_base64", *encoded, "timed out"), str(tmp_path)
    )
    assert collect_rows(checks_df, "use_pct", "alert") == [
        (None, False),
        (70, False),
        (71, True),
    ]
    assert collect_values(AppendTable(spark, str(tmp_path)).read(), "use_pct") == [71]


def test_memory_alerts_fire_only_within_local_time_window(spark, capture, tmp_path):
    listing = [
        f"0:01 {pid} svc 1 sort <in 12 {mem_pct} 0.5"
        for pid, mem_pct in enumerate((1, 60.0, 5, 5))
    ]
    capture_times = ["21:44:59", "21:45", "22:15", "22:15:00.000001"]
    lines_df = union_all(
        capture("ps", *listing, capture_time=ts) for ts in capture_times
    )

    breaches_df = memory.monitor_memory(lines_df, str(tmp_path))

    assert collect_rows(
        breaches_df.filter("minute(local_ts) = 45"), "place", "pid"
    ) == [(1, 1), (2, 2), (3, 3)]
    alerts = collect_rows(
        AppendTable(spark, str(tmp_path)).read(), "alert_ts", "measure", "message"
    )
    assert [alert[:2] for alert in alerts] == [(at("21:45"), 60.0), (at("22:15"), 60.0)]
    assert alerts[0][2].count("<code>sort &lt;in 12</code>") == 3
    higher_threshold_rule = memory.MemoryRule(60.1, time.min, time.max)
    assert memory.find_memory_breaches(
        memory.parse_processes(lines_df), higher_threshold_rule
    ).isEmpty()


def test_cluster_monitor_counts_empty_members_and_reports_malformed_captures(
    capture, tmp_path
):
    statuses = {
        "empty": "v\t\n",
        "two": "v\ta,<b>\n",
        "three": "v\ta,,\n",
        "refused": "no",
        "cut": None,
    }
    lines_df = union_all(
        capture("cluster", "header\t", line, host=name)
        for name, line in statuses.items()
    )
    paths = str(tmp_path / "alerts"), str(tmp_path / "unreadable")

    report = clusters.monitor_clusters(lines_df, *paths)

    assert collect_rows(report.degraded, "cluster_name", "members") == [
        ("empty", [""]),
        ("two", ["a", "<b>"]),
    ]
    assert collect_values(report.degraded, "message")[1].endswith("a, &lt;b&gt;")
    assert collect_values(report.unreadable.read(), "conn_id") == ["cut", "refused"]
    assert (
        clusters.monitor_clusters(lines_df, *paths, least_members=4).degraded.count()
        == 3
    )


def test_archive_is_deletable_only_when_old_enough_idle_and_fully_copied(
    capture, tmp_path
):
    def make_host_captures(
        host: str,
        mtime: str,
        day: str = "19",
        copy_size: str = "5G",
        process_count: int = 2,
    ):
        ls_template = f"-rw- 1 u g %s Aug 19 {mtime} full-2023-08-{day}.tar"
        listings = {
            "ls_source": ["total 5G", ls_template % "5G"],
            "ls_dest": [ls_template % copy_size],
            "ps_archiver": ["grep tar"] * process_count,
        }
        return union_all(
            capture(kind, *lines, host=host) for kind, lines in listings.items()
        )

    lines_df = union_all(
        [
            make_host_captures("delete_source", "10:49"),
            make_host_captures("too_fresh", "10:50"),
            make_host_captures("busy", "10:00", process_count=3),
            make_host_captures("copy_failed", "10:00", copy_size="1G"),
            make_host_captures("no_archive", "10:00", day="18"),
        ]
    )
    paths = [str(tmp_path / name) for name in ("copy", "delete", "alerts")]
    for _ in range(2):
        report = backups.offload_backups(lines_df, *paths)

    assert all(
        host == action
        for host, action in collect_rows(report.decisions, "conn_id", "action")
    )
    assert collect_values(report.to_copy.read(), "conn_id") == [
        "copy_failed",
        "delete_source",
    ]
    assert collect_rows(report.to_delete.read(), "archive", "base_dir") == [
        ("full-2023-08-19.tar", "base/2023-08-19")
    ]
    assert collect_values(report.alerts.read(), "subject") == ["copy_failed"]
    ready_df = backups.filter_ready_archives(
        backups.decide_offload(lines_df, least_age=30 * MINUTE)
    )
    assert collect_values(ready_df, "conn_id") == ["copy_failed"]
