"""Time filters on date-partitioned tables must prune partitions without changing results."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest

from fleetwright.functions.times import DAY, HOUR, MINUTE
from fleetwright.plans.mirroring.control import SyncEntry
from fleetwright.plans.mirroring.delta import extract_delta
from fleetwright.plans.movement import feeds
from fleetwright.registry import get_builtin_queries
from fleetwright.sources import tables
from fleetwright.sources.landing import LandedTable, read_polls, read_table
from tests.awkward import write_tables
from tests.support import (
    at,
    collect_rows,
    rows_scanned,
    without_aqe,
)

PER_DAY, DAYS = 48, 12
TIMES = [at("08-08 00:00") + 30 * MINUTE * i for i in range(PER_DAY * DAYS)]

LAYOUTS = {
    "ledger": ["trn_date", "date_created", "date_modified"],
    "payments": ["payment_date"],
    "access_log": ["date_created"],
    "db_probes": ["probe_ts"],
    "collector_lines": ["captured_at"],
    "catalog_columns": ["harvested_on"],
}


def land(spark, table_rows: dict[str, list[dict]], root) -> tuple[str, str]:
    """Write the tables in unpartitioned and date-partitioned layouts and return both paths."""
    flat_dir = write_tables(table_rows, root / "flat")
    partitioned_dir = write_tables(
        {name: table_rows[name] for name in table_rows.keys() - LAYOUTS},
        root / "by_day",
    )
    for name in LAYOUTS.keys() & table_rows:
        LandedTable(spark, partitioned_dir, name).land(
            read_table(spark, flat_dir, name), LAYOUTS[name]
        )
    return flat_dir, partitioned_dir


@pytest.fixture(scope="module")
def session(spark):
    return without_aqe(spark)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> tuple[str, str]:
    def make_rows(table: str, key: str) -> list[dict]:
        return [
            {key: n} | dict.fromkeys(LAYOUTS[table], ts) for n, ts in enumerate(TIMES)
        ]

    ledger = make_rows("ledger", "id")
    ledger[0]["date_modified"], ledger[1]["date_modified"] = TIMES[-1], None
    ledger[-1]["date_modified"], ledger[-2]["date_modified"] = TIMES[0], None
    other_tables = {
        "payments": make_rows("payments", "id"),
        "db_probes": make_rows("db_probes", "errno"),
    }
    sales = [row | {"voucher_id": 1} for row in ledger]
    return land(
        spark, {"ledger": sales, **other_tables}, tmp_path_factory.mktemp("days")
    )


TIME_BASED_SYNC_ENTRY = SyncEntry(change_column="date_modified", time_mark=TIMES[-9])


@pytest.mark.parametrize(
    ("entry", "overlap", "found", "scanned"),
    [
        (TIME_BASED_SYNC_ENTRY, timedelta(), 7, PER_DAY - 1),
        (TIME_BASED_SYNC_ENTRY, DAY, PER_DAY + 7, 2 * PER_DAY - 1),
        (
            replace(TIME_BASED_SYNC_ENTRY, key_mark=len(TIMES) - 3),
            timedelta(),
            9,
            PER_DAY + 1,
        ),
        (
            replace(TIME_BASED_SYNC_ENTRY, key_mark=len(TIMES) - 5),
            timedelta(),
            9,
            2 * PER_DAY - 1,
        ),
    ],
)
def test_delta_scans_only_new_keys_and_changed_partitions(
    session, folders, entry, overlap, found, scanned
):
    flat_df, partitioned_df = (
        extract_delta(LandedTable(session, folder, "ledger"), entry, overlap)
        for folder in folders
    )
    assert (
        collect_rows(partitioned_df) == collect_rows(flat_df)
        and partitioned_df.count() == found
    )
    assert (rows_scanned(partitioned_df), rows_scanned(flat_df)) == (
        scanned,
        len(TIMES),
    )


@pytest.mark.parametrize(
    ("name", "options", "days"),
    [
        ("interval_closed", {"start": at("08-10 12:00"), "end": at("08-12 00:00")}, 3),
        ("interval_lagged", {"start": at("08-19 00:00")}, 1),
        ("relative_date_extract", {}, 1),
    ],
)
def test_interval_query_scans_only_matching_partitions(
    session, folders, name, options, days
):
    flat_df, partitioned_df = (
        get_builtin_queries()[name](session, folder, **options) for folder in folders
    )
    assert collect_rows(partitioned_df) == collect_rows(flat_df) != []
    assert rows_scanned(partitioned_df) == days * PER_DAY


def test_read_polls_prunes_partitions_before_since_date(session, folders):
    polls_df = read_polls(session, folders[1], "db_probes", at("08-18 23:00"))
    assert (polls_df.count(), rows_scanned(polls_df)) == (PER_DAY + 2, 2 * PER_DAY)


@pytest.mark.parametrize(
    ("name", "options", "rows"),
    [
        ("interval_csv_export", {"start": at("03:00"), "end": at("04:00")}, 3),
        (
            "lagged_table_copy",
            {"start": at("03:00"), "run_time": at("03:00") + HOUR},
            2,
        ),
        (
            "interval_replicate",
            {"start": at("03:00"), "run_time": at("03:00") + HOUR},
            2,
        ),
    ],
)
def test_hourly_job_scans_one_partition(
    session, folders, monkeypatch, name, options, rows
):
    written_dfs = []
    monkeypatch.setattr(tables, "_write", lambda df, *_: written_dfs.append(df))
    get_builtin_queries()[name](session, folders[1], **options)
    assert (written_dfs[0].count(), rows_scanned(written_dfs[0])) == (rows, PER_DAY)


@pytest.fixture
def written(monkeypatch) -> list:
    """Record every DataFrame written to a table, in write order."""
    written_dfs, original_write = [], tables._write
    monkeypatch.setattr(
        tables,
        "_write",
        lambda df, *args: written_dfs.append(df) or original_write(df, *args),
    )
    return written_dfs


def test_revenue_extract_scans_one_partition(session, folders, written):
    flat_df, partitioned_df = (
        get_builtin_queries()["voucher_revenue_extract"](session, folder)
        for folder in folders
    )
    assert (
        collect_rows(partitioned_df) == collect_rows(flat_df)
        and partitioned_df.count() == PER_DAY
    )
    assert list(map(rows_scanned, written)) == [len(TIMES), PER_DAY]


def test_feed_produce_prunes_partitions_before_since_date(
    session, tmp_path, monkeypatch
):
    # Synthetic response used only in this test.
    payload = (
        '{"items": [{"name": "a", "category": "b", "kind": "c", "instructions": "d"}]}'
    )
    response = {"conn_id": "feed", "kind": "feed", "line_no": 1, "line": payload}
    lines = [response | {"captured_at": ts} for ts in TIMES[::PER_DAY]]
    _, partitioned_dir = land(session, {"collector_lines": lines}, tmp_path)
    input_dfs = []
    original_first_items = feeds.first_items
    monkeypatch.setattr(
        feeds,
        "first_items",
        lambda df: input_dfs.append(df) or original_first_items(df),
    )

    def count_feed_lines(since: str) -> int:
        options = {"since": at(since), "work_dir": f"{tmp_path}/work"}
        return get_builtin_queries()["feed_produce"](
            session, partitioned_dir, **options
        ).count()

    assert [count_feed_lines("08-19 00:00"), count_feed_lines("08-17 00:00")] == [2, 6]
    assert list(map(rows_scanned, input_dfs)) == [1, 3]
