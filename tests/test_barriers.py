from __future__ import annotations

import random

import pytest

from fleetwright.functions.times import DAY, MINUTE
from fleetwright.operators.barriers import compute_barrier_firings
from fleetwright.sources.landing import literal_table
from tests.support import at, collect_rows


def reference_replay(arrivals: list[tuple], num_inputs: int) -> list[tuple]:
    firings, last_fired_at = [], at("01-01 00:00")
    while True:
        pending = [
            [t for input_id, t in arrivals if input_id == i and t > last_fired_at]
            for i in range(num_inputs)
        ]
        if not all(pending):
            return firings
        last_fired_at = max(map(min, pending))
        firings.append((len(firings) + 1, last_fired_at, min(map(min, pending))))


@pytest.mark.parametrize(
    ("block", "walk_length"), [(MINUTE, 512), (20 * MINUTE, 20), (DAY, 4)]
)
def test_firings_are_independent_of_block_length(
    spark, monkeypatch, block, walk_length
):
    monkeypatch.setattr("fleetwright.operators.barriers._WALK_LENGTH", walk_length)
    rng = random.Random(1)

    def make_random_arrivals(*counts: int) -> list[tuple]:
        return [
            (input_id, at("00:00") + MINUTE * rng.randrange(400))
            for input_id, count in enumerate(counts)
            for _ in range(count)
        ]

    barriers = {
        "single": (make_random_arrivals(60), 1),
        "even": (make_random_arrivals(150, 150, 150), 3),
        "one rare input": (make_random_arrivals(300, 4, 40), 3),
        "alternating": (
            [(step % 2, at("00:00") + MINUTE * 3 * step) for step in range(99)],
            2,
        ),
        "never complete": (make_random_arrivals(30, 0), 2),
    }
    arrivals = literal_table(
        spark,
        [
            (name, num_inputs, *event)
            for name, (events, num_inputs) in barriers.items()
            for event in events
        ],
        "barrier string, inputs int, input int, at timestamp_ntz",
    )
    listeners = literal_table(spark, [[name] for name in barriers], "barrier string")
    assert collect_rows(compute_barrier_firings(arrivals, listeners, block)) == sorted(
        (name, *firing)
        for name in barriers
        for firing in reference_replay(*barriers[name])
    )
