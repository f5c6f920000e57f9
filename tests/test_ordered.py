"""Compare the block-wise operators with plain Python implementations on random, skewed data."""

from __future__ import annotations

import random
import statistics
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from fleetwright.functions.times import HOUR, MINUTE
from fleetwright.operators import ordered
from fleetwright.operators.joins import salted_join, with_nearest_time
from fleetwright.sources.landing import literal_table
from tests.support import at, collect_rows

SCHEMA = "name string, moment timestamp_ntz, value bigint"


def readings(seed: int, count: int = 400) -> list[tuple]:
    rng = random.Random(seed)
    keys = {
        (rng.choice("aaaaaabbc"), at("00:00") + MINUTE * rng.randrange(0, 6_000, 5))
        for _ in range(count)
    }
    return [(*key, rng.choice([None, *range(-3, 6)])) for key in sorted(keys)]


def group_by_name(rows: list[tuple]) -> list[list[tuple]]:
    return [list(group) for _, group in groupby(rows, lambda row: row[0])]


@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_span_empty_and_populated_blocks(spark, backwards):
    rows = readings(1)
    order = ordered.order_by_time("moment", block=HOUR)
    expected = []
    for group in group_by_name(rows[::-1] if backwards else rows):
        for position, row in enumerate(group):
            preceding = [prev[2] for prev in group[:position] if prev[2] is not None]
            expected.append(
                (
                    *row[:2],
                    max(preceding, default=None),
                    min(preceding, default=None),
                    sum(preceding),
                )
            )

    value_col = F.col("value")
    result_df = ordered.with_running_aggregates(
        literal_table(spark, rows, SCHEMA),
        ["name"],
        order.backwards() if backwards else order,
        high=ordered.greatest(value_col),
        low=ordered.least(value_col),
        sum=ordered.total(value_col),
    )
    assert collect_rows(result_df.drop("value")) == sorted(expected)


def test_row_numbering_covers_full_64_bit_key_range(spark):
    rng = random.Random(2)
    random_keys = {
        rng.randrange(-(2**bits), 2**bits) for bits in range(64) for _ in range(5)
    }
    keys = sorted(random_keys | {-(2**63), 2**63 - 1})
    df = literal_table(spark, [[key] for key in keys], "key bigint")
    result_df = ordered.with_running_aggregates(
        df, [], ordered.order_by_key("key"), n=ordered.total(F.lit(1))
    )
    assert collect_rows(result_df, "n", "key") == list(enumerate(keys))


def test_lag_preserves_nulls(spark):
    rows = readings(3)
    expected = [
        (*row[:2], prev_row and prev_row[2])
        for group in group_by_name(rows)
        for prev_row, row in zip([None, *group], group, strict=False)
    ]
    df = literal_table(spark, rows, SCHEMA)
    result_df = ordered.with_lag(
        df, ["name"], ordered.order_by_time("moment"), "value", "before"
    )
    assert collect_rows(result_df.drop("value")) == expected


def test_episodes_are_consecutive_runs_including_closing_row(spark):
    rows = [(name, timestamp, value or 0) for name, timestamp, value in readings(4)]
    expected = []
    for group in group_by_name(rows):
        episode = []
        for _, timestamp, value in group:
            if episode or value > 0:
                episode.append(timestamp)
            if episode and (value <= 0 or timestamp == group[-1][1]):
                expected.append((group[0][0], episode))
                episode = []

    order = ordered.order_by_time("moment", block=HOUR)
    episodes_df = ordered.with_episode(
        literal_table(spark, rows, SCHEMA), ["name"], order, F.expr("value > 0")
    )
    result_df = episodes_df.groupBy("name", "episode").agg(
        F.sort_array(F.collect_list("moment"))
    )
    assert collect_rows(result_df.drop("episode")) == expected


@pytest.mark.parametrize("side", ["before", "after"])
def test_asof_join_excludes_exact_matches_and_respects_tolerance(spark, side):
    rows = readings(6)
    events = readings(7)
    tolerance = 30 * MINUTE
    sign = 1 if side == "after" else -1

    def find_nearest_time(name, timestamp):
        gaps = [sign * (event[1] - timestamp) for event in events if event[0] == name]
        gap = min((gap for gap in gaps if timedelta() < gap <= tolerance), default=None)
        return gap and timestamp + sign * gap

    events_df = literal_table(spark, events * 2, SCHEMA).withColumnRenamed(
        "moment", "event"
    )
    readings_df = literal_table(spark, rows, SCHEMA)
    result_df = with_nearest_time(
        readings_df, "moment", events_df, "event", ["name"], side, tolerance
    )
    assert collect_rows(result_df) == [
        (*row, find_nearest_time(*row[:2])) for row in rows
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(3_000).select(
        "id", F.expr("elt(1 + int(id % 3), '7', NULL, id) AS key")
    )
    lookup_df = spark.range(900).select(
        F.expr("string(id % 600) AS key"), F.col("id").alias("found")
    )
    salted_df = salted_join(df, lookup_df, ["key"], how, piece_rows=50)
    assert collect_rows(salted_df) == collect_rows(df.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = session.range(30_000).select(
        "id", F.expr("if(id % 3 = 0, id, 0) AS key")
    )
    joined_df = salted_join(
        skewed_df, session.range(30_000).toDF("key"), ["key"], piece_rows=100
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 1.3 * sum(partition_sizes) / int(
        session.conf.get("spark.sql.shuffle.partitions")
    )
