"""Tests for streams that bound memory use by expiring tracked files and evicting old state."""

from __future__ import annotations

import os
from dataclasses import replace

from fleetwright.functions.times import HOUR, MINUTE, SECOND
from fleetwright.sources.landing import read_stream
from fleetwright.sources.tables import AppendTable
from fleetwright.streaming import monitoring, movement, queries
from fleetwright.streaming.inbox import FileInbox, FileIngestor
from tests.awkward import write_tables
from tests.support import at, collect_rows, stopping, collect_values

RECENT, YEARS_BEFORE = 10**9 + 10**8, 10**9


def deliver(base_dir, part: int, mtime: int) -> str:
    data_dir = write_tables({"ledger": [{"id": part}]}, base_dir / "data", part)
    file = base_dir / f"data/ledger.parquet/part-{part}.parquet"
    os.utime(file, (0, mtime))
    file.rename(file.with_name(f"[{part}] 100%.parquet"))
    return data_dir


def create_mirror_job(spark, base_dir, **overrides):
    inbox = replace(FileInbox.of(spark, f"{base_dir}/data", "ledger"), **overrides)
    return movement.mirror_latest_versions(
        {"ledger": inbox}, "id", "date_modified", f"{base_dir}/work"
    )


def test_old_files_skipped_by_source_are_ingested_exactly_once(
    spark, tmp_path, monkeypatch
):
    batches, original_take = [], FileIngestor.take
    monkeypatch.setattr(
        FileIngestor,
        "take",
        lambda self, files: batches.append(files) or original_take(self, files),
    )
    deliver(tmp_path, 0, RECENT)
    assert collect_values(create_mirror_job(spark, tmp_path).drain(), "id") == [0]

    for part in (1, 2):
        deliver(tmp_path, part, YEARS_BEFORE)
    job = create_mirror_job(spark, tmp_path, files_per_batch=1)
    job.writer.trigger(availableNow=True).start().awaitTermination()
    assert collect_values(job.result(), "id") == [0]

    for _ in range(2):
        assert collect_values(job.drain(), "id") == [0, 1, 2]
    assert (
        sum(map(len, batches))
        == AppendTable(spark, f"{tmp_path}/work/absorbed").read().count()
    )
    assert sum(map(len, batches)) == 3


def test_failure_before_recording_old_file_creates_no_duplicates(spark, tmp_path):
    deliver(tmp_path, 0, RECENT)
    create_mirror_job(spark, tmp_path).drain()
    deliver(tmp_path, 1, YEARS_BEFORE)
    with stopping(AppendTable, "append"):
        create_mirror_job(spark, tmp_path).drain()
    assert collect_values(create_mirror_job(spark, tmp_path).drain(), "id") == [0, 1]


def test_running_stream_ingests_old_files_in_next_batch(spark, tmp_path):
    deliver(tmp_path, 0, RECENT)
    create_mirror_job(spark, tmp_path).drain()
    deliver(tmp_path, 1, YEARS_BEFORE)
    deliver(tmp_path, 2, RECENT + 1)
    job = create_mirror_job(spark, tmp_path)
    query = job.start(every=SECOND / 5)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_values(job.result(), "id") == [0, 1, 2]


def test_watermark_bounds_session_state_across_restarts(spark, tmp_path):
    def run(part: int, *snapshots: tuple) -> int:
        defaults = {"server": "db", "user_name": "app", "command": "Query"}
        rows = [
            defaults | {"snapshot_ts": time, "id": n}
            for time, ids in snapshots
            for n in ids
        ]
        data_dir = write_tables({"db_sessions": rows}, tmp_path / "data", part)
        sessions = read_stream(spark, data_dir, "db_sessions")
        jobs.append(
            monitoring.watermarked_busy_user_alerts(
                sessions, str(tmp_path), 10 * MINUTE, 3
            )
        )
        query = jobs[-1].writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    # The first snapshot's timestamp falls in a DST gap in the Spark session time zone.
    jobs, (first, second, third) = [], [at("03-12 02:30") + HOUR * n for n in range(3)]
    assert run(0, (first, [1, 2, 2, 3])) == 4
    assert collect_rows(jobs[-1].result()) == [("db", first, "app", 3)]
    assert run(1, (first, [3, 4]), (second, [1, 2])) == 3
    assert run(2, (first, [5]), (second, [3]), (third, [1, 2])) == 3
    assert collect_rows(jobs[-1].result()) == [
        ("db", first, "app", 4),
        ("db", second, "app", 3),
    ]


def test_watermark_finalises_hourly_windows_and_evicts_state(spark, tmp_path):
    jobs = [{"job_id": name, "emits": [name]} for name in "ab"]
    write_tables(
        {"job_defs": [*jobs, {"job_id": "c", "waits_for": ["a", "b"]}]},
        tmp_path / "data",
    )

    def run(part: int, *completions: str) -> list[tuple]:
        runs = [
            {
                "id": 10 * part + n,
                "job_id": completion[0],
                "state": "success",
                "end_date": at(completion[1:]),
            }
            for n, completion in enumerate(completions)
        ]
        data_dir = write_tables({"job_runs": runs}, tmp_path / "data", part)
        options = {"lateness": 30 * MINUTE, "work_dir": str(tmp_path)}
        return collect_rows(queries.stream_feeds_complete(spark, data_dir, **options))

    assert run(0, "a09:10", "b09:50", "a10:20") == []
    assert run(1, "b09:40", "a10:30") == [("c", at("09:00"), 2, at("09:40"))]
    assert run(2, "b09:20", "b10:59", "a11:05", "b14:00") == [
        ("c", at("09:00"), 2, at("09:40")),
        ("c", at("10:00"), 2, at("10:59")),
    ]
    (checkpoint_dir,) = tmp_path.glob("*/progress")
    assert spark.read.format("statestore").load(str(checkpoint_dir)).count() == 1
