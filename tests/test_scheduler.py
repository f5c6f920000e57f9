from __future__ import annotations

import random
from bisect import bisect_right
from datetime import datetime
from itertools import count

from fleetwright.functions.times import DAY, MINUTE
from fleetwright.plans.scheduler import runs, signals
from tests.support import at, make_landed_df, collect_rows, collect_values


def test_notification_includes_first_failed_task_and_is_written_once(spark, tmp_path):
    tasks = [
        {"task_id": "a", "state": "success"},
        None,
        {"task_id": "b&c", "state": "failed"},
    ]
    run = {
        "id": 1,
        "job_id": "<job>",
        "run_id": "r",
        "execution_date": at("16:30"),
        "tasks": tasks,
    }
    job_defs_df = make_landed_df(
        spark, "job_defs", [{"job_id": "<job>", "period_minutes": 30}]
    )
    for state in ("running", "failed", "failed"):
        job_runs_df = make_landed_df(spark, "job_runs", [run], state=state)
        notifications = runs.write_notices(job_runs_df, job_defs_df, str(tmp_path))

    assert collect_values(notifications.read(), "message") == [
        "<b>Status</b>: failed\n<b>Job</b>: &lt;job&gt;\n<b>Run</b>: r\n"
        "<b>Time</b>: 2023-08-20, 00:00:00\n<b>Failed task</b>: b&amp;c"
    ]


def test_failure_streaks_are_ordered_by_execution_date_then_id(spark):
    states = "failed failed running failed success failed success failed failed".split()
    rows = [
        {"id": -key, "state": state, "execution_date": at("00:00") - DAY * (key // 2)}
        | {"start_date": at("00:00"), "end_date": at("00:00") + MINUTE * key}
        for key, state in enumerate(reversed(states))
    ]
    metrics_df = runs.compute_reliability_metrics(
        make_landed_df(spark, "job_runs", rows, job_id="job")
    )
    assert collect_rows(metrics_df) == [("job", 8, 6, 3, 2, at("08-18 00:00"), 180.0)]


def test_each_trigger_requires_all_signals_since_previous_trigger(spark):
    job_defs = [
        {"job_id": "a", "emits": ["x", "x"]},
        {"job_id": "b", "emits": ["y"]},
        {"job_id": "both", "waits_for": ["y", None, "x", "y"]},
        {"job_id": "never", "waits_for": ["x", "X"]},
    ]
    end_times = {
        "a": ["01:00", "02:00", "03:00", "09:00"],
        "b": ["03:00", "04:00", "10:00"],
    }
    rows = [
        {"job_id": job, "end_date": at(time)}
        for job in end_times
        for time in end_times[job]
    ]
    job_runs_df = make_landed_df(spark, "job_runs", rows, id=0, state="success")

    assert collect_rows(
        signals.replay_triggers(
            job_runs_df, make_landed_df(spark, "job_defs", job_defs)
        )
    ) == [
        ("both", 1, at("03:00"), at("01:00")),
        ("both", 2, at("09:00"), at("04:00")),
    ]


def test_replay_matches_reference_for_hot_signal_with_many_consumers(spark):
    rng = random.Random(1)
    event_counts = {"hot": 20_000, "warm": 3_000} | {f"rare{i}": 6 for i in range(300)}
    event_times = {
        signal: sorted(
            at("00:00") + MINUTE * rng.randrange(30_000) for _ in range(num_events)
        )
        for signal, num_events in event_counts.items()
    }
    event_times["rare0"] = [
        event_times["warm"][9] + MINUTE * step for step in range(40)
    ]
    dependencies = {
        f"after {name}": ["hot", name] for name in event_counts if name != "hot"
    }
    dependencies |= {f"three {i}": ["hot", "warm", f"rare{i}"] for i in range(50)}

    expected = []
    for job, names in dependencies.items():
        fired_at = datetime.min
        for trigger_no in count(1):
            next_events = [
                event_times[name][bisect_right(event_times[name], fired_at) :][:1]
                for name in names
            ]
            if not all(next_events):
                break
            (fired_at,) = max(next_events)
            expected.append((job, trigger_no, fired_at, *min(next_events)))

    job_defs = [{"job_id": name, "emits": [name]} for name in event_counts]
    job_defs += [
        {"job_id": job, "waits_for": names} for job, names in dependencies.items()
    ]
    run_rows = [
        {"job_id": name, "end_date": end}
        for name in event_times
        for end in event_times[name]
    ]
    job_runs_df = make_landed_df(spark, "job_runs", run_rows, id=0, state="success")
    result_df = signals.replay_triggers(
        job_runs_df, make_landed_df(spark, "job_defs", job_defs)
    )
    assert collect_rows(result_df) == sorted(expected)


def test_signal_lookup_matches_full_replay(spark, monkeypatch):
    rng, names = random.Random(2), "abcdef"
    job_defs = [{"job_id": name, "emits": [name]} for name in names]
    job_defs += [
        {"job_id": str(n), "waits_for": rng.sample(names, 1 + n % 4)} for n in range(30)
    ]
    run_rows = [
        {"job_id": name, "end_date": at("00:00") + MINUTE * 10 * rng.randrange(200)}
        for name in rng.choices(names, [1, 2, 5, 20, 40, 40], k=500)
    ]
    input_dfs = make_landed_df(
        spark, "job_runs", run_rows, id=0, state="success"
    ), make_landed_df(spark, "job_defs", job_defs)
    results = []
    for lookup_threshold in (-(10**9), 10**9):
        monkeypatch.setattr(signals, "_WORTH_LOOKING_UP", lookup_threshold)
        results.append(collect_rows(signals.replay_triggers(*input_dfs)))
    assert results[0] == results[1] and len(results[0]) > 300
