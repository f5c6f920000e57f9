from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from fleetwright.plans.sessions import load, queries, snapshots
from fleetwright.sources.landing import read_table
from fleetwright.sources.tables import SnapshotTable
from tests.support import (
    at,
    make_landed_df,
    collect_rows,
    get_sample_data_dir,
    collect_values,
)


@pytest.fixture
def snapshot(spark):
    def make_snapshot(*rows: dict):
        rows_with_ids = [
            {"id": row_id} | row for row_id, row in enumerate(rows, start=9)
        ]
        defaults = {"server": "main", "snapshot_ts": at("10:00"), "command": "Query"}
        return make_landed_df(spark, "db_sessions", rows_with_ids, **defaults)

    return make_snapshot


@pytest.fixture(scope="module")
def sample(spark) -> list:
    return (
        read_table(spark, get_sample_data_dir("sf0.01"), "db_sessions")
        .distinct()
        .collect()
    )


def test_union_process_lists_tags_rows_with_source_server(spark, snapshot):
    process_list_df = snapshot({}).drop("server", "snapshot_ts")
    process_lists = {"a": process_list_df, "down": None, "b": process_list_df}
    union_df = snapshots.union_process_lists(spark, process_lists, at("11:00"))
    assert collect_rows(union_df, "server", "snapshot_ts") == [
        ("a", at("11:00")),
        ("b", at("11:00")),
    ]
    assert snapshots.union_process_lists(spark, {"down": None}, at("11:00")).isEmpty()


def test_sessions_csv_overwrites_per_server_and_supports_type_inference(
    spark, snapshot, tmp_path
):
    snapshots.write_sessions_csv(
        snapshot({"server": "a/1", "db": "1"}, {"db": "2"}), str(tmp_path), ";"
    )
    snapshots.write_sessions_csv(
        snapshot({"server": "a/1", "db": "003"}), str(tmp_path), ";"
    )

    assert collect_values(
        snapshots.read_sessions_csv(spark, str(tmp_path), ";"), "db"
    ) == ["003", "2"]
    inferred_df = snapshots.read_sessions_csv(
        spark, str(tmp_path), ";", infer_types=True
    )
    assert collect_values(inferred_df, "db") == [2, 3]


def test_scores_new_snapshots_against_persisted_baselines(spark, snapshot, tmp_path):
    queries.session_load_anomalies(
        spark, get_sample_data_dir("sf0.001"), work_dir=str(tmp_path)
    )
    baselines_df = SnapshotTable(spark, str(tmp_path / "session_baselines")).read()
    known_server = baselines_df.first()["server"]
    new_snapshot_df = snapshot(*[{"server": known_server}] * 500, {"server": "~new"})
    scored_df = load.score_load(
        load.compute_snapshot_load(new_snapshot_df), baselines_df
    )
    assert collect_rows(scored_df, "server", "anomalous") == [
        (known_server, True),
        ("~new", None),
    ]


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, sample):
    durations = defaultdict(list)
    for row in sample:
        if row.time_s is not None and row.command:
            durations[row.server, row.command].append(row.time_s)

    result = queries.session_time_percentiles(
        spark, get_sample_data_dir("sf0.01")
    ).collect()

    assert len(result) == len(durations)
    for server, command, sample_count, max_duration, *estimates in result:
        values = sorted(durations[server, command])
        assert (sample_count, max_duration, estimates) == (
            len(values),
            values[-1],
            sorted(estimates),
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * sample_count) for rank in ranks)
                <= 0.001 * sample_count + 1
            )


def test_accounts_are_assigned_to_nearest_cluster_centroid(spark, sample):
    session_flags = defaultdict(list)
    for row in sample:
        if row.user_name:
            is_locked = (row.state or "").startswith("Waiting for table")
            is_long_running = (row.time_s or 0) > 1_800
            session_flags[row.server, row.user_name].append(
                (row.command == "Sleep", is_locked, is_long_running)
            )

    accounts = collect_rows(
        queries.account_workload_groups(spark, get_sample_data_dir("sf0.01"))
    )

    assert [row[:-1] for row in accounts] == sorted(
        (*account, len(rows), *np.mean(rows, axis=0))
        for account, rows in session_flags.items()
    )
    features = np.array([row[3:6] for row in accounts])
    labels = np.array([row[6] for row in accounts])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    assert (
        np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).all()
