"""Test reports and job options on small synthetic inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from fleetwright.registry import get_builtin_queries
from fleetwright.sources import schemas
from tests.awkward import write_tables
from tests.support import at, collect_rows


@pytest.fixture
def report(spark, tmp_path):
    def run_report(
        name: str, *columns: str, options: dict | None = None, **tables
    ) -> list[tuple]:
        data_dir = write_tables(
            dict.fromkeys(schemas.TABLE_SCHEMAS, ()) | tables, tmp_path
        )
        return collect_rows(
            get_builtin_queries()[name](spark, data_dir, **options or {}), *columns
        )

    return run_report


def table(columns: str, *rows: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


def day(day_of_month: int) -> date:
    return date(2023, 8, day_of_month)


def declared(*names: str, **fields) -> list[dict]:
    return [{"platform": "mariadb", "name": name, **fields} for name in names]


def readings(*rows: tuple[str, str, str, int]) -> list[dict]:
    return [
        {
            "conn_id": host,
            "kind": "df",
            "captured_at": at(time),
            "line_no": line_no,
            "line": f"/dev/sda1 9G 5G 4G {percent}% {mount}\n",
        }
        for line_no, (host, time, mount, percent) in enumerate(rows)
    ]


def test_sync_plan(report):
    sync_state = table(
        "id enabled table_name column_list key_mark time_mark change_column",
        (1, True, "usage_log_v2", " k,x", None, None, "c"),
        (2, True, "a_v2_v2", ",x", None, at("10:00"), ""),
        (3, True, None, None, None, at("10:00"), "c"),
        (4, True, "a", "k", 0, at("10:00"), ""),
        (5, True, "a", "k", 0, None, "c"),
        (6, None, "a", "k", 0, at("10:00"), "c"),
    )
    columns = "id", "source_table", "source_connection", "key_column", "mode"
    assert report("sync_plan", *columns, sync_state=sync_state) == [
        (1, "usage_log", "secondary", " k", "full"),
        (2, "a_v2", "primary", None, "invalid"),
        (3, None, "primary", None, "time_only"),
        (4, "a", "primary", "k", "key_only"),
        (5, "a", "primary", "k", "key_or_default_time"),
    ]


def test_voucher_revenue_rollup(report):
    ledger = table(
        "voucher_id trn_date currency site_id amount",
        (1, at("23:59"), " idr ", None, Decimal("1.10")),
        (1, at("00:00"), "IDR", 7, Decimal("-0.05")),
        (2, at("10:00"), "", 7, None),
        (None, at("10:00"), "IDR", 7, Decimal(9)),
        (3, None, "IDR", 7, Decimal(9)),
    )
    assert report("voucher_revenue_rollup", ledger=ledger) == [
        ("day", "-", day(19), None, 1, 1, 0),
        ("day", "IDR", day(19), None, 2, 1, Decimal("1.05")),
        ("site", "-", day(19), 7, 1, 1, 0),
        ("site", "IDR", day(19), None, 1, 1, Decimal("1.10")),
        ("site", "IDR", day(19), 7, 1, 1, Decimal("-0.05")),
        ("total", "-", None, None, 1, 1, 0),
        ("total", "IDR", None, None, 2, 1, Decimal("1.05")),
    ]


def test_availability_daily(report):
    outcomes = (
        ("08-01 16:59", 1),
        ("08-01 17:00", 1),
        ("08-08 10:00", None),
        ("08-08 10:00", None),
    )
    probes = table(
        "probe_ts errno", *[(at(time), errno) for time, errno in outcomes], server="a"
    )
    assert report("availability_daily", db_probes=probes) == [
        ("a", day(1), 1, 1, 0, 0),
        ("a", day(2), 1, 1, 0, 0),
        ("a", day(8), 1, 0, 1, 0.5),
    ]


def test_outage_session_context(report):
    probes = table("server", ("a",), ("b",), probe_ts=at("10:30"), errno=7)
    sessions = table(
        "id server snapshot_ts user_name command",
        (1, "a", at("10:00"), "x", None),
        (2, "a", at("10:00"), "Y", "Query"),
        (3, "a", at("10:00"), "x", "Sleep"),
        (4, "a", at("10:30"), "z", "Query"),
        (5, "b", at("09:59:59"), "z", "Query"),
    )
    assert report("outage_session_context", db_probes=probes, db_sessions=sessions) == [
        ("a", at("10:30"), 7, at("10:00"), 3, 2, "Y"),
        ("b", at("10:30"), 7, None, None, None, None),
    ]


def test_session_load_hourly(report):
    sessions = table(
        "id snapshot_ts command user_name",
        (1, at("10:00"), "Sleep", "u"),
        (2, at("10:00"), "Daemon", "U"),
        (1, at("10:05"), None, ""),
        (1, at("10:55"), "sleep", None),
        server="a",
    )
    assert report("session_load_hourly", db_sessions=sessions * 2) == [
        ("a", at("10:00"), 3, 2, 1, at("10:05"), pytest.approx(2 / 3), 2)
    ]


def test_heavy_client_hosts(report):
    hosts = ["a:1"] * 200 + ["a"] * 96 + ["b:x:22"] * 3 + ["rare:1", ":80", "", None]
    sessions = table("host", *zip(hosts), id=1)
    assert report("heavy_client_hosts", db_sessions=sessions) == [
        ("a", 296, 300),
        ("b:x", 3, 300),
    ]


def test_disk_rule_comparison(report):
    lines = readings(
        ("ssh-a", "09:00", "/", 70),
        ("ssh-a", "10:00", "/", 80),
        ("ssh-vault-1", "11:00", "/backup", 90),
    )
    assert [
        row[2:] for row in report("disk_rule_comparison", collector_lines=lines * 2)
    ] == [
        *[(2, 1, at("10:00")), (1, 1, at("11:00"))] * 2,
        *[(2, 0, None), (1, 0, None)],
        *[(2, 1, at("10:00")), (1, 1, at("11:00"))],
    ]


def test_disk_alert_episodes(report):
    usage = ("01:00", 80), ("09:00", 10), ("09:00", 95), ("10:00", 79), ("11:00", 81)
    lines = readings(*[("ssh-a", time, "/", percent) for time, percent in usage])
    assert report("disk_alert_episodes", collector_lines=lines) == [
        ("ssh-a", "/", at("01:00"), at("09:00"), 2, 95, at("10:00")),
        ("ssh-a", "/", at("11:00"), at("11:00"), 1, 81, None),
    ]


def test_disk_fill_forecast(report):
    usage = {
        "/growing": [60, 50, 55, 60],
        "/flat": [40, 40, 40, 40],
        "/just cleaned": [80, 85, 20, 25],
    }
    lines = readings(
        *[
            ("ssh-a", f"08-{16 + n} 00:00", mount, usage[mount][n])
            for mount in usage
            for n in range(4)
        ]
    )
    assert [row[1:] for row in report("disk_fill_forecast", collector_lines=lines)] == [
        pytest.approx(("/flat", 4, 0, 40, None)),
        pytest.approx(("/growing", 3, 5, 65, 7)),
    ]


def test_backup_coverage(report):
    def make_ls_row(kind: str, captured_at: str, size: str, backup_day: int) -> tuple:
        return (
            kind,
            at(captured_at),
            f"-rw 1 me us {size} Aug 1 03:00 dump-2023-08-{backup_day}.tar",
        )

    lines = table(
        "kind captured_at line",
        make_ls_row("ls_source", "08-14 04:00", "1G", 13),
        *[
            make_ls_row("ls_source", f"08-15 0{hour}:00", "2G", 15)
            for hour in (4, 5, 6)
        ],
        *[
            make_ls_row("ls_dest", f"08-15 0{hour}:00", f"{min(hour - 3, 2)}G", 15)
            for hour in (4, 5, 6)
        ],
        make_ls_row("ls_source", "08-18 04:00", "1G", 18),
        conn_id="ssh-a",
        line_no=1,
    )
    assert [row[1:] for row in report("backup_coverage", collector_lines=lines)] == [
        (day(14), "no_archive", None, None),
        (day(15), "stored", at("08-15 05:00"), 0),
        (day(18), "not_copied", None, 3),
    ]


def test_collector_gaps(report):
    lines = table(
        "kind captured_at",
        ("ls_dest", at("08-18 06:00")),
        ("ls_dest", at("07:00")),
        ("df", at("21:59")),
        ("ps", at("23:50")),
        ("ps", at("23:55")),
        ("uptime", at("00:00")),
        conn_id="ssh-a",
    )
    assert [row[1:] for row in report("collector_gaps", collector_lines=lines * 2)] == [
        ("df", at("21:59"), at("08-20 00:00"), 2, True),
        ("ls_dest", at("08-18 06:00"), at("07:00"), 4, False),
    ]


KEYS = table(
    "harvested_on table_name data_type column_key",
    (day(2), "t", "MediumInt", "PRI"),
    (day(2), "u", "tinyint", "PRI"),
    (day(2), "v", "int", "pri"),
    (day(1), "old", "int", "PRI"),
    table_schema="s",
    column_name="id",
)


LOGS = table(
    "worker path is_dir size_bytes mtime",
    ("w", "j", True, 4_096, at("10:00")),
    ("w", "j/r", True, 4_096, None),
    ("w", "j/r2/t/1.log", False, 5, at("08-17 00:00")),
    ("w", "j/r2/t/2.log", False, None, at("08-17 00:00:01")),
    ("w", "j/r3/t/1.log", False, 7, None),
    ("other", "j/r2/t/1.log", False, 100, None),
    ("w", "jj/r/t/1.log", False, None, None),
    ("w", "top.log", False, 1, at("01-01 00:00")),
)


def test_log_usage_by_directory(report):
    assert report("log_usage_by_directory", log_files=LOGS) == [
        ("w", "j", 1, 3, 12, 1, 5, at("08-17 00:00:01")),
        ("w", "j/r", 2, 0, 0, 0, 0, None),
    ]


def test_orphan_run_logs(report):
    history = {
        "job_runs": [{"job_id": "j", "run_id": "r3"}],
        "job_defs": [{"job_id": "j"}],
    }
    assert report("orphan_run_logs", log_files=LOGS, **history) == [
        ("j", "r2", 3, 2, 105, at("08-17 00:00:01"), True),
        ("jj", "r", 1, 1, 0, None, False),
    ]


RUNS = table(
    "id job_id execution_date external_trigger tasks",
    (
        1,
        "a",
        at("08-13 00:00"),
        False,
        [{"start_date": at("08-18 00:00")}, {"start_date": None}],
    ),
    (2, "a", at("08-13 03:00"), False, None),
    (3, "a", at("08-13 04:01"), False, None),
    (4, "b", at("08-13 04:01"), True, None),
    (5, "a", at("08-13 01:00"), None, None),
)
JOBS = [
    {
        "job_id": "a",
        "period_minutes": 60,
        "last_seen": at("08-13 00:00"),
        "tags": ["x", None],
    }
]


def test_retention_dry_run(report):
    counts = {
        "files": (6, 1, 0),
        "jobs": (1, 1, 1),
        "runs": (5, 3, 1),
        "tags": (2, 2, 2),
    }
    assert report(
        "retention_dry_run", job_runs=RUNS, job_defs=JOBS, log_files=LOGS
    ) == [
        (target, age, total, expired)
        for target, (total, *expired_by_age) in (counts | {"tasks": (2, 1, 0)}).items()
        for age, expired in zip((2, 7, 30), (*expired_by_age, 0))
    ]


def test_missed_schedule_intervals(report):
    assert report("missed_schedule_intervals", job_runs=RUNS, job_defs=JOBS) == [
        (
            "a",
            at("08-13 00:00"),
            at("08-13 03:00"),
            2,
            at("08-13 01:00"),
            at("08-13 02:00"),
        ),
        (
            "a",
            at("08-13 03:00"),
            at("08-13 04:01"),
            1,
            at("08-13 04:00"),
            at("08-13 04:00"),
        ),
    ]


def test_metadata_cleanup_affects_only_selected_tables_and_their_children(report):
    kwargs = {"options": {"tables": ["jobs"]}, "job_runs": RUNS[:2], "job_defs": JOBS}
    deleted_counts = report(
        "metadata_clean_per_job", "table_name", "deleted_rows", **kwargs
    )
    assert deleted_counts == [("jobs", 1), ("runs", 0), ("tags", 2), ("tasks", 0)]


def test_disk_thresholds_and_mounts_are_configurable(report):
    lines = readings(*[(host, "10:00", "/data", 50) for host in ("ssh-a", "ssh-b")])
    options = {
        "threshold": 50,
        "host_thresholds": ["ssh-b=51"],
        "more_mounts": ["/data"],
    }
    alerts = report(
        "disk_usage_monitor", "conn_id", options=options, collector_lines=lines
    )
    assert alerts == [("ssh-a",)]


def test_memory_threshold_and_time_window_are_configurable(report):
    line = {
        "kind": "ps",
        "conn_id": "ssh-a",
        "line_no": 2,
        "line": "0:01 7 me 1 db 20.0 1.0",
    }
    lines = table("captured_at", (at("03:00"),), (at("04:01"),), **line)
    options = {
        "threshold": 20,
        "earliest": at("10:00").time(),
        "latest": at("11:00").time(),
    }
    alerts = report(
        "memory_monitor", "captured_at", options=options, collector_lines=lines
    )
    assert alerts == [(at("03:00"),)]


def test_low_priority_servers_are_configurable(report):
    probes = table("server", ("standby-1",), ("test-1",), errno=1, probe_ts=at("10:05"))
    kwargs = {"options": {"low_priority": ["test-"]}, "db_probes": probes}
    alerts = report("database_status_monitor", "server", "alert", **kwargs)
    assert alerts == [("standby-1", True), ("test-1", False)]


def test_key_range_load_excludes_upper_bound(report):
    kwargs = {
        "options": {"min_id": 1, "max_id": 7, "step": 5},
        "payments": table("id", *zip(range(9))),
    }
    assert report("key_range_load", **kwargs) == [(0, 5, 1, 5), (1, 1, 6, 6)]


def test_ledger_payment_gaps(report):
    payment_refs = [*enumerate([None, 0, 1, 1, 2, 3, 3, 4])]
    ledger = [
        *table("id payment_id", *payment_refs, trn_date=at("23:59")),
        {"id": 9, "payment_id": 1},
    ]
    payments = table("id payment_date", (0, at("10:00")), (1, at("10:00")), (2, None))
    assert report("ledger_payment_gaps", ledger=ledger, payments=payments) == [
        (None, 1, 0, 0, 0, 1, 0),
        (day(19), 8, 2, 3, 1, 2, 2),
    ]


def test_late_row_audit(report):
    times = ["09:10", "09:05", "10:00", "09:59:30", None, "10:20", "09:20"]
    log_rows = table(
        "id date_created", *[(n, time and at(time)) for n, time in enumerate(times)]
    )
    assert report("late_row_audit", access_log=log_rows + log_rows[-1:]) == [
        (at("09:00"), 4, 2, 3_600),
        (at("10:00"), 2, 0, None),
    ]


def test_cluster_member_changes(report):
    lines_by_time = {
        "10:00": "v\ta,b\n",
        "10:05": "v\tb,,a,a",
        "10:10": "no tab",
        "10:15": "v\tb,C\n",
    }
    lines = table(
        "captured_at line",
        *[(at(time), line) for time, line in lines_by_time.items()],
        conn_id="ring",
        kind="cluster",
        line_no=2,
    )
    assert report("cluster_member_changes", collector_lines=lines) == [
        ("ring", at("10:15"), "C", "joined", 2),
        ("ring", at("10:15"), "a", "left", 2),
    ]
