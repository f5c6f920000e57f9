from __future__ import annotations

import numpy as np
import pytest

from fleetwright.plans.availability import outages, queries, risk, status
from fleetwright.plans.sessions.load import compute_snapshot_load
from fleetwright.sources.landing import read_table
from fleetwright.sources.tables import AppendTable, SnapshotTable
from tests.awkward import write_tables
from tests.support import (
    at,
    make_landed_df,
    collect_rows,
    get_sample_data_dir,
    collect_values,
)


@pytest.fixture
def probes(spark):
    def build(errno_by_time: dict[str, int | None], server: str = "main"):
        rows = [
            {"probe_ts": at(time), "errno": errno}
            for time, errno in errno_by_time.items()
        ]
        return make_landed_df(
            spark, "db_probes", rows, server=server, error_text="lost <link>"
        )

    return build


def area_under_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_low_priority_servers_alert_on_the_hour_without_mentions(
    spark, probes, tmp_path
):
    probes_df = probes({"10:00": None, "10:05": 2013}).union(
        probes({"10:00": 1049, "10:05": 1}, "lab-1")
    )
    paths = str(tmp_path / "history"), str(tmp_path / "alerts")
    for _ in range(2):
        history = status.monitor_status(
            probes_df, *paths, low_priority=["lab-"], mentions=["A & B"]
        )

    assert history.read().count() == 4
    low_priority, urgent = collect_rows(
        AppendTable(spark, paths[1]).read(), "subject", "mention", "message"
    )
    assert low_priority[:2] == ("lab-1", False) and low_priority[2].endswith(
        "Database does not exist"
    )
    assert urgent[:2] == ("main", True)
    assert "2023-08-19, 17:05:00" in urgent[2]
    assert urgent[2].endswith("lost &lt;link&gt;\nPlease check, A &amp; B.")


def test_overlapping_runs_do_not_duplicate_probes(spark, tmp_path):
    rows = [
        {"server": "main", "probe_ts": at(time)} for time in ("09:55", "10:00", "10:05")
    ]
    data_dir = write_tables({"db_probes": rows}, tmp_path)
    work_dir = str(tmp_path / "work")
    for since in (at("10:05"), at("10:00")):
        history = queries.database_status_monitor(
            spark, data_dir, since=since, work_dir=work_dir
        )
    assert collect_values(history, "probe_ts") == [at("10:00"), at("10:05")]


def test_outage_spans_missed_polls_and_error_code_changes(probes):
    history = probes(
        {"08-01 23:55": 2003, "08-03 00:00": 1040, "08-03 00:05": None, "23:55": 1}
    )
    assert collect_rows(outages.find_outages(history).drop("server")) == [
        (at("08-01 23:55"), at("08-03 00:00"), 2, 2003, at("08-03 00:05"), 87_000),
        (at("23:55"), at("23:55"), 1, 1, None, None),
    ]


def test_gaps_count_only_polls_due_strictly_between_probes(probes):
    history = probes({"10:00": None, "10:05": None, "10:10:01": 1, "10:20": None})
    assert collect_rows(
        outages.find_gaps(history, at("10:35")).drop("server", "gap_end")
    ) == [
        (at("10:05"), 1, False, False),
        (at("10:10:01"), 1, False, True),
        (at("10:20"), 2, True, False),
    ]


def test_snapshots_are_labelled_by_failures_in_next_fifteen_minutes(spark, probes):
    times = ["09:44:59", "09:45", "09:59", "10:00"]
    rows = [{"snapshot_ts": at(time)} for time in times]
    sessions = make_landed_df(spark, "db_sessions", rows * 2, id=1, server="main")
    failures = probes({"10:00": 1, "10:05": None}).union(probes({"09:50": 1}, "other"))
    labelled = collect_rows(
        risk.label_snapshots(sessions, failures), "snapshot_ts", "sessions", "went_down"
    )
    assert [row[1:] for row in labelled] == [
        (1, False),
        (1, True),
        (1, True),
        (1, False),
    ]


def test_saved_risk_model_beats_session_count_baseline_on_holdout(spark, tmp_path):
    sessions = read_table(spark, get_sample_data_dir("sf0.1"), "db_sessions")
    history = read_table(spark, get_sample_data_dir("sf0.1"), "db_probes")
    paths = str(tmp_path / "model"), str(tmp_path / "quality")

    scored = collect_rows(risk.train_and_score(sessions, history, *paths))

    session_counts, labels, risks = (
        np.array([row[column] for row in scored]) for column in (2, 3, 4)
    )
    assert ((0 < risks) & (risks < 1)).all()
    assert area_under_roc(labels, risks) > area_under_roc(labels, session_counts)
    report = SnapshotTable(spark, paths[1]).read().first()
    expected = len(scored), labels.sum(), area_under_roc(labels, risks)
    assert tuple(report) == pytest.approx(expected, abs=1e-3)

    model = risk.RiskModel.load(spark, paths[0])
    rescored = compute_snapshot_load(sessions).select(
        "server", "snapshot_ts", model.risk()
    )
    assert {(*row[:2], row[4]) for row in scored} <= set(collect_rows(rescored))
    assert (
        collect_rows(risk.train_and_score(sessions.repartition(7), history, *paths))
        == scored
    )
