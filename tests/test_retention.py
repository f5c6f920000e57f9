from __future__ import annotations

from dataclasses import replace

import pytest

from fleetwright.plans.retention import files, history, queries, rows
from fleetwright.sources.tables import SnapshotTable, by_day
from tests.awkward import write_tables
from tests.support import (
    at,
    make_landed_df,
    collect_rows,
    rows_scanned,
    stopping,
    collect_values,
    without_aqe,
)

RUN_TIME = at("08-20 00:00")
OLD, OLDER = at("08-02 00:00"), at("08-01 00:00")


@pytest.fixture
def tables(spark, tmp_path) -> dict[str, SnapshotTable]:
    job_runs = [
        {
            "id": 1,
            "job_id": "a",
            "execution_date": OLDER,
            "tasks": [{"start_date": None}],
        },
        {"id": 2, "job_id": "a", "execution_date": OLD, "tasks": [{"start_date": OLD}]},
        {"id": 3, "job_id": "b", "execution_date": OLDER},
        {
            "id": 4,
            "job_id": "b",
            "execution_date": at("08-18 00:00"),
            "external_trigger": None,
        },
        {
            "id": 5,
            "job_id": "b",
            "execution_date": at("08-18 07:00"),
            "external_trigger": True,
        },
    ]
    job_defs = [
        {"job_id": "a", "last_seen": None, "tags": ["kept"]},
        {"job_id": "b", "last_seen": OLD, "tags": ["gone", None]},
    ]
    flattened_dfs = history.flatten_history(
        make_landed_df(spark, "job_runs", job_runs, external_trigger=False),
        make_landed_df(spark, "job_defs", job_defs),
    )
    snapshot_tables = {
        name: SnapshotTable(spark, str(tmp_path / name)) for name in flattened_dfs
    }
    for name, table in snapshot_tables.items():
        table.create(flattened_dfs[name])
    return snapshot_tables


def get_row_counts(tables: dict[str, SnapshotTable]) -> list[int]:
    return [table.read().count() for table in tables.values()]


@pytest.mark.parametrize(
    ("days", "day"), [(None, 18), (0, 18), (-3, 18), (1, 19), (10, 10)]
)
def test_invalid_retention_period_defaults_to_two_days(days, day):
    assert rows.Cutoff.days_before(RUN_TIME, days).moment == at(f"08-{day} 00:00")


def test_dry_run_reports_expired_rows_without_deleting(tables):
    report = history.purge_history(tables, RUN_TIME, dry_run=True)
    assert report.counts == {"runs": 1, "tasks": 1, "jobs": 1, "tags": 2}
    assert collect_values(report.expired["runs"], "id") == [4]
    assert get_row_counts(tables) == [5, 2, 2, 3]


def test_purge_deletes_child_rows_first_and_completes_on_retry(tables):
    with stopping(SnapshotTable, "replace_partitions", after_calls=1):
        history.purge_history(tables, RUN_TIME)
    assert get_row_counts(tables) == [5, 2, 2, 1]

    history.purge_history(tables, RUN_TIME)
    assert get_row_counts(tables) == [4, 1, 1, 1]
    assert not any(history.purge_history(tables, RUN_TIME).counts.values())


def test_clean_history_keeps_latest_run_per_job_and_skips_missing_tables(
    spark, tables, tmp_path
):
    tables["jobs"] = SnapshotTable(spark, str(tmp_path / "missing"))
    history.clean_history(tables, RUN_TIME, ["runs", "jobs", "runs", "unknown"])

    assert collect_values(tables["runs"].read(), "id") == [2, 3, 5]
    assert collect_values(tables["tasks"].read(), "run") == [2]
    assert tables["tags"].read().count() == 3


def test_cyclic_policies_are_rejected():
    child_policy = rows.RetentionPolicy(parent=rows.ParentRelation("b", "id", "id"))
    cyclic_policies = {
        "a": child_policy,
        "b": replace(child_policy, parent=rows.ParentRelation("a", "id", "id")),
    }
    with pytest.raises(ValueError, match="cycle"):
        rows.resolve_policies(["a"], cyclic_policies)


def test_log_cleanup_counts_whole_days_and_stops_after_three_passes(spark, tmp_path):
    mtimes = {
        "top.log": OLD,
        "x/old": at("08-17 00:00"),
        "y/young": at("08-17 00:01"),
        "y/?": None,
    }
    entries = [
        {"path": path, "is_dir": False, "mtime": mtime}
        for path, mtime in mtimes.items()
    ]
    entries += [
        {"path": path, "is_dir": True} for path in ("a", "a/b", "a/b/c", "x", "y")
    ]
    inventory_df = make_landed_df(spark, "log_files", entries, worker="w")

    report = files.plan_cleanup(inventory_df, RUN_TIME, str(tmp_path))

    manifest = collect_rows(report.manifest.read(), "pass_no", "path")
    assert manifest == [(1, "x/old"), (2, "a/b/c"), (3, "a/b"), (3, "x")]
    assert report.entries_per_pass == {1: 1, 2: 1, 3: 2}


def test_purge_lists_expired_paths_for_deletion_and_skips_unaffected_partitions(
    spark, tmp_path
):
    times = [OLD, at("08-18 00:00"), at("08-18 00:01"), at("08-19 00:00")]
    runs = [
        {"id": key, "job_id": "a", "execution_date": time}
        for key, time in enumerate(times)
    ]
    data_dir = write_tables({"job_runs": runs, "job_defs": []}, tmp_path / "data")
    queries.metadata_retention(spark, data_dir, work_dir=str(tmp_path))

    runs_table = SnapshotTable(spark, f"{tmp_path}/history/runs")
    deletion_paths = collect_values(runs_table.deletions(), "path")
    retained_paths = sorted(
        {str(path) for path in tmp_path.glob("history/runs/v*/day=*")}
        - set(deletion_paths)
    )
    retained_df = spark.read.option("recursiveFileLookup", True).parquet(
        *retained_paths
    )
    assert collect_values(retained_df, "id") == [2, 3]
    assert (
        len(deletion_paths) == 2
        and "/v1-" in retained_paths[0]
        and retained_paths[0].endswith("2023-08-19")
    )


def test_rewrite_scans_only_partition_containing_cutoff(spark, tmp_path, monkeypatch):
    session = without_aqe(spark)
    times = [
        at(f"08-{day} {hour}:00") for day in range(15, 20) for hour in range(10, 20)
    ]
    runs = [
        {"id": key, "job_id": "a", "execution_date": time}
        for key, time in enumerate(times)
    ]
    runs_table = SnapshotTable(session, str(tmp_path), by_day("execution_date"))
    runs_table.create(make_landed_df(session, "job_runs", runs))
    written_dfs = []
    monkeypatch.setattr(
        runs_table, "replace_partitions", lambda df, _: written_dfs.append(df)
    )

    policy = rows.RetentionPolicy("execution_date", rows.KeepLast("job_id"))
    rows.purge({"runs": runs_table}, {"runs": policy}, rows.Cutoff(at("08-17 12:00")))

    rows_per_day, num_protected_times = 10, 1
    assert (written_dfs[0].count(), rows_scanned(written_dfs[0])) == (
        7,
        rows_per_day + num_protected_times,
    )
