"""Streaming results match batch results regardless of arrival order, batching and restarts."""

from __future__ import annotations

import os

import pytest

from fleetwright.functions.times import MINUTE, SECOND
from fleetwright.sources.landing import literal_table, read_stream
from fleetwright.sources.tables import SnapshotTable
from fleetwright.streaming import monitoring, movement, queries
from fleetwright.streaming.jobs import PeriodSummary
from tests.awkward import write_tables
from tests.support import at, collect_rows, stopping

STREAMING_QUERIES = [
    queries.stream_mirror,
    queries.stream_interval_export,
    queries.stream_ledger_payment_join,
    queries.stream_session_alerts,
    queries.stream_long_query_alerts,
    queries.stream_server_status,
    queries.stream_unstable_servers,
    queries.stream_disk_alerts,
    queries.stream_feeds_complete,
]


def test_ledger_join_matches_late_payment_after_mid_batch_failure(spark, tmp_path):
    data_dir = tmp_path / "data"
    options = {"work_dir": str(tmp_path / "work")}

    def run_join() -> list[tuple]:
        joined_df = queries.stream_ledger_payment_join(spark, str(data_dir), **options)
        return collect_rows(joined_df, "id", "matched", "payment_date")

    write_tables(
        {"ledger": [{"id": 1, "payment_id": 2**40}], "payments": [{"id": 5}]}, data_dir
    )
    assert run_join() == [(1, False, None)]

    late_payment = {"id": 2**40, "payment_date": at("10:00")}
    write_tables(
        {"ledger": [{"id": 2, "payment_id": 5}], "payments": [late_payment]},
        data_dir,
        part=1,
    )
    with stopping(SnapshotTable, "upsert"):
        run_join()
    assert run_join() == [(1, True, at("10:00")), (2, True, None)]


def test_export_partitions_by_interval_and_separates_null_timestamps(spark, tmp_path):
    timestamps = [at("10:09:59"), at("10:10"), None]
    rows = [
        {"id": key, "date_created": timestamp}
        for key, timestamp in enumerate(timestamps)
    ]
    log_stream = read_stream(
        spark, write_tables({"access_log": rows}, tmp_path / "data"), "access_log"
    )

    result_df = movement.export_slices(
        log_stream, "date_created", str(tmp_path), 10 * MINUTE
    ).drain()

    assert collect_rows(result_df, "slice_start", "id") == [
        (at("10:00"), 0),
        (at("10:10"), 1),
    ]
    (undated_file,) = tmp_path.glob("slices/slice=undated/*.csv")
    assert undated_file.read_text().splitlines()[1].startswith("2,")


def test_status_board_updates_after_each_micro_batch(spark, tmp_path):
    def write_probe(part: int, probe_time: str, errno: int | None) -> str:
        probe = {"server": "main", "probe_ts": at(probe_time), "errno": errno}
        return write_tables({"db_probes": [probe]}, tmp_path / "data", part)

    write_probe(0, "08-01 10:00", 2003)
    data_dir = write_probe(1, "08-03 10:00", 1040)
    job = monitoring.status_board(
        read_stream(spark, data_dir, "db_probes"), str(tmp_path / "work")
    )
    query = job.start(every=SECOND / 5)
    try:
        query.processAllAvailable()
        assert collect_rows(job.result(), "probes", "down_since") == [
            (2, at("08-01 10:00"))
        ]
        write_probe(2, "08-02 10:00", None)
        query.processAllAvailable()
        assert collect_rows(job.result(), "probes", "down_since") == [
            (3, at("08-03 10:00"))
        ]
    finally:
        query.stop()


@pytest.mark.parametrize("table", ["ledger", "db_sessions"])
def test_micro_batch_is_read_once_and_skips_write_when_no_rows_change(
    spark, tmp_path, table
):
    def write_and_process(part: int) -> int:
        ledger_row = {"id": 1, "date_modified": at("10:00") - MINUTE * part}
        session_row = {
            "id": 1,
            "server": "a",
            "time_s": 9_000,
            "snapshot_ts": at("10:00") + MINUTE * part,
        }
        rows_by_table = {"ledger": [ledger_row], "db_sessions": [session_row]}
        stream = read_stream(
            spark, write_tables(rows_by_table, tmp_path / "data", part), table
        )
        if table == "ledger":
            job = movement.mirror_latest_versions(
                {table: stream}, "id", "date_modified", f"{tmp_path}/work"
            )
        else:
            job = monitoring.long_query_alerts(stream, f"{tmp_path}/work")
        query = job.writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    assert [write_and_process(part) for part in range(2)] == [1, 1]
    assert len(list(tmp_path.glob("work/*/v*"))) == 1


def test_matched_ledger_entries_are_removed_from_pending_state(spark, tmp_path):
    ledger_rows = [{"id": key, "payment_id": 10 + key} for key in range(3)]
    for part, rows_by_table in enumerate(
        [{"ledger": ledger_rows, "payments": []}, {"payments": [{"id": 11}]}]
    ):
        data_dir = write_tables(rows_by_table, tmp_path / "data", part)
        queries.stream_ledger_payment_join(spark, data_dir, work_dir=str(tmp_path))
    pending_table = SnapshotTable(
        spark, f"{tmp_path}/stream_ledger_payment_join/waiting"
    )
    assert collect_rows(pending_table.read(), "id") == [(0,), (2,)]


def test_period_summary_recomputes_only_affected_periods(spark, tmp_path):
    input_counts = []

    def count_by_period(facts_df):
        input_counts.append(facts_df.count())
        return facts_df.groupBy("period").count()

    summary = PeriodSummary(spark, str(tmp_path), count_by_period)
    for batch_periods in (["09:00", "09:00", "10:00"], ["10:00"]):
        summary.absorb(
            literal_table(
                spark,
                [[at(period)] for period in batch_periods],
                "period timestamp_ntz",
            )
        )
    assert input_counts == [3, 2]
    assert collect_rows(summary.table.read()) == [(at("09:00"), 2), (at("10:00"), 2)]


def test_stream_ingests_restored_file_with_old_mtime(spark, tmp_path):
    def write_and_process(part: int, mtime: int) -> int:
        data_dir = write_tables({"ledger": [{"id": part}]}, tmp_path / "data", part)
        os.utime(f"{data_dir}/ledger.parquet/part-{part}.parquet", (0, mtime))
        streams = {"ledger": read_stream(spark, data_dir, "ledger")}
        mirror_job = movement.mirror_latest_versions(
            streams, "id", "date_modified", str(tmp_path)
        )
        return mirror_job.drain().count()

    assert write_and_process(0, 10**9 + 10**8) == 1
    assert write_and_process(1, 10**9) == 2


def test_initial_run_ingests_files_of_any_age(spark, tmp_path):
    for part in range(3):
        data_dir = write_tables({"ledger": [{"id": part}]}, tmp_path / "data", part)
        os.utime(
            f"{data_dir}/ledger.parquet/part-{part}.parquet", (0, 10**9 + part * 10**8)
        )
    streams = {"ledger": read_stream(spark, data_dir, "ledger", files_per_batch=1)}
    mirror_job = movement.mirror_latest_versions(
        streams, "id", "date_modified", str(tmp_path)
    )
    assert mirror_job.drain().count() == 3
