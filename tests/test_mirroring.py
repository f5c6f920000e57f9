from __future__ import annotations
from datetime import datetime

import pytest

from fleetwright.functions.times import HOUR, MINUTE
from fleetwright.plans.mirroring import delta, queries, steps
from fleetwright.plans.mirroring.control import ControlTable, SyncEntry
from fleetwright.sources.landing import literal_table
from tests.awkward import write_tables
from tests.support import (
    at,
    make_landed_df,
    collect_rows,
    collect_values,
)

RUN_TIME = at("08-20 00:00")


def at_minute(minute: int) -> datetime:
    return at("10:00") + MINUTE * minute


@pytest.fixture
def orders(spark):
    return lambda *rows: literal_table(
        spark, rows, "id bigint, changed timestamp_ntz, value string"
    )


@pytest.fixture
def control_with(spark, tmp_path):
    def build(*rows: dict) -> ControlTable:
        control = ControlTable(
            spark, str(tmp_path / "control"), str(tmp_path / "backup")
        )
        defaults = {
            "enabled": True,
            "column_list": "id,changed,value",
            "change_column": "changed",
        }
        control.back_up(make_landed_df(spark, "sync_state", rows, **defaults))
        return control

    return build


@pytest.mark.parametrize(
    ("key_mark", "time_mark", "change_column", "selected"),
    [
        (4, at_minute(5), "changed", [3, 5]),
        (4, None, "changed", [3, 4, 5]),
        (4, at_minute(5), None, [5]),
        (4, at_minute(5), "value", [5]),
        (None, at_minute(5), "changed", [3]),
        (None, at_minute(5), None, []),
        (None, None, None, [1, 2, 3, 4, 5]),
    ],
)
def test_delta_selects_rows_strictly_after_watermarks(
    orders, key_mark, time_mark, change_column, selected
):
    change_times = [None, datetime(2000, 1, 1), at_minute(6), at_minute(5), None]
    source_df = orders(
        *[(key, changed_at, "") for key, changed_at in enumerate(change_times, start=1)]
    )
    entry = SyncEntry(
        key_mark=key_mark, time_mark=time_mark, change_column=change_column
    )
    assert collect_values(delta.extract_delta(source_df, entry), "id") == selected


@pytest.mark.parametrize(("cap", "more_pending"), [(2, True), (3, False), (4, False)])
def test_page_contains_lowest_keys(orders, cap, more_pending):
    keys = [5, 2**21, 2**43]
    source_df = orders(*[(key, None, "") for key in [*keys[::-1], 1]])
    page_df = delta.number_page_rows(
        delta.list_page(source_df, SyncEntry(key_mark=1), cap)
    )
    assert collect_rows(page_df, "place", "row_id", "more_pending") == [
        (row_number, key, more_pending)
        for row_number, key in enumerate(keys[:cap], start=1)
    ]


def test_restore_does_not_overwrite_existing_control_table(control_with):
    control = control_with({"id": 1, "key_mark": 2**53 + 1})
    assert control.restore_if_missing()
    assert collect_values(control.read(), "key_mark") == [2**53 + 1]
    control.save_marks([SyncEntry(id=1, key_mark=7)], RUN_TIME)
    assert not control.restore_if_missing()
    assert collect_values(control.read(), "key_mark") == [7]


def test_empty_delta_has_null_watermarks_and_updates_last_sync_time(spark, tmp_path):
    sync_state = [
        {"id": 1, "table_name": "payments", "enabled": True, "key_mark": 4},
        {"id": 2, "table_name": "payments_v2", "enabled": True, "key_mark": 5},
        {"id": 3, "table_name": "payments", "enabled": False, "key_mark": 0},
    ]
    tables = {
        "sync_state": sync_state,
        "payments": [{"id": 5}],
        "ledger": [],
        "access_log": [],
    }
    data_dir = write_tables(tables, tmp_path)
    assert collect_rows(steps.batch_watermarks(spark, data_dir)) == [
        (1, 5, None),
        (2, None, None),
    ]
    updated_state = collect_rows(
        steps.advance_watermarks(spark, data_dir), "id", "key_mark", "last_sync_at"
    )
    assert updated_state == [(1, 5, RUN_TIME), (2, 5, RUN_TIME), (3, 0, None)]
