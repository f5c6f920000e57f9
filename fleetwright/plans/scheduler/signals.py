"""Signal triggers: successful runs emit signals, and consumers wait for all required signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.functions.times import MICROSECOND
from fleetwright.operators.barriers import compute_barrier_firings
from fleetwright.operators.joins import salted_join, with_nearest_time
from fleetwright.operators.keyed import union_all
from fleetwright.sources.staging import stage, staging_only_the_result

# Use as-of lookups instead of a full event replay when that saves at least this many rows.
_WORTH_LOOKING_UP = 2_000


def get_signal_producers(job_defs: DataFrame) -> DataFrame:
    """Return one row per ``job_id`` and ``signal`` that the job emits on success."""
    return job_defs.select(
        "job_id", F.explode(F.array_distinct(F.array_compact("emits"))).alias("signal")
    )


def get_signal_consumers(job_defs: DataFrame) -> DataFrame:
    """Return each consumer's ``job_id`` with its sorted, distinct signals in ``awaited``."""
    awaited_signals = F.array_sort(F.array_distinct(F.array_compact("waits_for")))
    return job_defs.select("job_id", awaited_signals.alias("awaited")).filter(
        F.size("awaited") > 0
    )


def filter_successful_runs(job_runs: DataFrame) -> DataFrame:
    """Return the successful runs that have an ``end_date``."""
    return job_runs.filter((F.col("state") == "success") & F.isnotnull("end_date"))


def raises(job_runs: DataFrame, producers_df: DataFrame) -> DataFrame:
    """Join producers to their successful runs to get signal events, timestamped ``raised_at``."""
    run_ends_df = filter_successful_runs(job_runs).select(
        "id", "job_id", F.col("end_date").alias("raised_at")
    )
    return salted_join(run_ends_df, producers_df, ["job_id"]).drop("id", "job_id")


@staging_only_the_result
def replay_triggers(job_runs: DataFrame, job_defs: DataFrame) -> DataFrame:
    """Replay signal events to compute each consumer's trigger times.

    A consumer fires once all its signals have been emitted since it last fired. Consumers that
    wait for the same signals share a barrier, so each distinct signal set is replayed only once.
    """
    consumers_df = get_signal_consumers(job_defs).withColumn(
        "barrier", F.sha2(F.to_json("awaited"), 256)
    )
    events_df = stage(
        raises(job_runs, get_signal_producers(job_defs)).withColumnRenamed(
            "raised_at", "at"
        )
    ).rows
    staged_inputs = stage(
        _build_barrier_inputs(consumers_df, events_df), lopsided=F.count_if("lopsided")
    )

    balanced_inputs_df = staged_inputs.rows.filter(~F.col("lopsided"))
    arrivals_df = salted_join(events_df, balanced_inputs_df, ["signal"])
    if staged_inputs.measures["lopsided"]:
        arrivals_df = arrivals_df.unionByName(
            _filter_candidate_events(staged_inputs.rows.filter("lopsided"), events_df)
        )
    return compute_barrier_firings(arrivals_df, consumers_df).select(
        "job_id",
        F.col("firing_no").cast("int"),
        "fired_at",
        F.col("opened_at").alias("first_signal_at"),
    )


def _build_barrier_inputs(consumers_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return the input signals of each barrier that can fire, flagging skewed frequencies."""
    signal_stats_df = events_df.groupBy("signal").agg(
        F.count("*").alias("raises"), F.min("at").alias("first_at")
    )
    barrier_window = Window.partitionBy("barrier")
    num_inputs = F.col("inputs")
    rows_saved = F.sum("raises").over(barrier_window) - F.min("raises").over(
        barrier_window
    ) * num_inputs * (num_inputs + 1)
    rarest_input = F.min(F.struct("raises", "input")).over(barrier_window)["input"]
    inputs_df = (
        consumers_df.select(
            "barrier", F.size("awaited").alias("inputs"), F.posexplode("awaited")
        )
        .withColumnsRenamed({"pos": "input", "col": "signal"})
        .distinct()
    )
    return (
        salted_join(inputs_df, signal_stats_df, ["signal"])
        .withColumns(
            {
                "can_fire": F.count("*").over(barrier_window) == num_inputs,
                "lopsided": rows_saved >= _WORTH_LOOKING_UP,
                "rarest": F.col("input") == rarest_input,
            }
        )
        .filter("can_fire")
    )


def _filter_candidate_events(inputs_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Keep only events that can affect a firing, to avoid join fan-out on frequent signals.

    Every firing is the first event of some signal at or after an event of the barrier's rarest
    signal. The replay needs only each signal's earliest event, those candidate firings, and each
    signal's next event after each candidate.
    """

    def find_next_events(timestamps_df: DataFrame) -> DataFrame:
        lookups_df = salted_join(
            timestamps_df.toDF("barrier", "after").distinct(), inputs_df, ["barrier"]
        )
        matched_df = with_nearest_time(
            lookups_df, "after", events_df, "at", ["signal"], "after"
        )
        return matched_df.drop("after").filter(F.isnotnull("at"))

    rarest_events_df = salted_join(events_df, inputs_df.filter("rarest"), ["signal"])
    candidates_df = stage(
        find_next_events(
            rarest_events_df.select("barrier", F.col("at") - F.lit(MICROSECOND))
        )
    ).rows
    first_events_df = inputs_df.withColumn("at", F.col("first_at"))
    return union_all(
        [
            first_events_df,
            candidates_df,
            find_next_events(candidates_df.select("barrier", "at")),
        ]
    )
