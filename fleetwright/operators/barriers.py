"""Replay barrier firings. A barrier fires once all its inputs have arrived since it last fired.

Each firing depends on the previous one, which a window function cannot express. Windows can,
however, compute a candidate cycle for every event: when a cycle opened there would fire, and hence
where the next would open. The actual cycles are the path along those links from the first event.
The path is traced within blocks in parallel, then recursively over block-level shortcuts, so no
single task has to traverse a barrier's full history.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.numbers import floor_div
from fleetwright.functions.times import HOUR
from fleetwright.operators.joins import salted_join
from fleetwright.operators.ordered import (
    BlockOrdering,
    order_by_time,
    greatest,
    least,
    with_running_aggregates,
    total,
)
from fleetwright.sources.staging import stage

# Number of events, or lower-level blocks, covered by one block traversal.
_WALK_LENGTH = 512
_EVENTS_PER_WINDOW_BITS = 20
_NEVER = 2**62


def compute_barrier_firings(
    arrivals: DataFrame, listeners: DataFrame, block: timedelta = 6 * HOUR
) -> DataFrame:
    """Return each row of ``listeners`` once per firing of its ``barrier``.

    ``arrivals`` has the columns ``barrier``, ``inputs`` (the number of inputs), ``input`` (the
    0-based index of the input that arrived) and the timestamp ``at``. Repeated arrivals do not
    carry over to the next cycle. Each firing has a 1-based ``firing_no``, its timestamp
    ``fired_at``, and ``opened_at``, the timestamp of its first arrival.
    """
    arrivals_by_time = arrivals.groupBy("barrier", "inputs", "at").agg(
        F.collect_set("input").alias("arrived")
    )
    numbered = with_running_aggregates(
        arrivals_by_time,
        ["barrier"],
        order_by_time("at", block=block),
        no=total(F.lit(1)),
    )
    events = stage(numbered, last=F.max("no"))
    candidates = stage(_find_candidate_cycles(events.rows)).rows
    cycle_starts = _trace_path_from_start(candidates, events.measures["last"] or 0)
    cycles = candidates.join(cycle_starts, ["barrier", "no"], "left_semi")
    firings = with_running_aggregates(
        cycles, ["barrier"], _sequence_order(), earlier=total(F.lit(1))
    ).select(
        "barrier", (F.col("earlier") + 1).alias("firing_no"), "fired_at", "opened_at"
    )
    listener_firings = salted_join(stage(firings).rows, listeners, ["barrier"])
    return listener_firings.select(*listeners.columns, *firings.columns[1:])


def _find_candidate_cycles(events: DataFrame) -> DataFrame:
    """Compute the timestamps of a cycle opened at each event ``no``, and where the ``next`` opens.

    A cycle fires once every input has arrived again since its last arrival before the cycle opened.
    A sentinel row treats all inputs as having arrived just before the first event.
    """
    all_inputs = F.sequence(F.lit(0), F.col("inputs") - 1)
    sentinels = events.filter("no = 0").withColumns(
        {"no": F.lit(-1), "arrived": all_inputs}
    )
    arrivals = events.union(sentinels).withColumn("input", F.explode("arrived"))
    with_next_arrival = with_running_aggregates(
        arrivals,
        ["barrier", "input"],
        _sequence_order().backwards(),
        again=least(F.struct("no", "at")),
    )
    next_arrival = F.coalesce("again", F.struct(F.lit(_NEVER).alias("no"), "at"))
    latest = with_next_arrival.groupBy("barrier", "no", "at").agg(
        F.max(next_arrival).alias("again")
    )
    return (
        with_running_aggregates(
            latest, ["barrier"], _sequence_order(), fires=greatest(F.col("again"))
        )
        .filter(F.col("fires.no") < _NEVER)
        .select(
            "barrier",
            "no",
            (F.col("fires.no") + 1).alias("next"),
            F.col("fires.at").alias("fired_at"),
            F.col("at").alias("opened_at"),
        )
    )


def _trace_path_from_start(
    steps: DataFrame, max_event_no: int, block_size: int = 1
) -> DataFrame:
    """Return the ``barrier`` and ``no`` of each step reached by following ``next`` from event 0.

    A block has at most as many entry points as the barrier has inputs, which bounds the number of
    traversals.
    """
    block_size *= _WALK_LENGTH
    block_id = floor_div(F.col("no"), block_size)
    blocks = steps.groupBy("barrier", block_id.alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("no", "next"))).alias("steps")
    )

    def extend_path(path: Column, step: Column) -> Column:
        is_on_path = step["no"] == F.element_at(path, -1)
        return F.when(is_on_path, F.array_append(path, step["next"])).otherwise(path)

    def traverse_blocks(entry_points: DataFrame) -> DataFrame:
        joined = entry_points.withColumn("block", block_id).join(
            blocks, ["barrier", "block"]
        )
        return joined.withColumn(
            "path", F.aggregate("steps", F.array("no"), extend_path)
        )

    entry_points = steps.filter("no = 0").select("barrier", "no")
    if block_size <= max_event_no:
        cross_block_targets = steps.filter(
            floor_div(F.col("next"), block_size) > block_id
        ).select("barrier", "next")
        shortcuts = traverse_blocks(
            entry_points.union(cross_block_targets).distinct()
        ).select("barrier", "no", F.element_at("path", -1).alias("next"))
        entry_points = _trace_path_from_start(
            stage(shortcuts).rows.filter("next > no"), max_event_no, block_size
        )
    visited = F.slice("path", 1, F.size("path") - 1)
    return traverse_blocks(entry_points).select(
        "barrier", F.explode(visited).alias("no")
    )


def _sequence_order() -> BlockOrdering:
    return BlockOrdering(("no",), (F.shiftright("no", _EVENTS_PER_WINDOW_BITS),))
