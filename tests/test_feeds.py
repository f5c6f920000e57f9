from __future__ import annotations

import json

import pytest

from fleetwright.functions.times import MINUTE
from fleetwright.plans.movement.feeds import FeedStore, first_items
from fleetwright.sources.locations import Location
from tests.support import at, make_landed_df, collect_rows, stopping, collect_values

RUN_TIME = at("08-20 00:00")


def response(name: str) -> str:
    return json.dumps(
        {"items": [{"name": name, "kind": "k", "category": "c", "instructions": "i"}]}
    )


def responses(spark, *lines: str | None):
    rows = [
        {"line": line, "captured_at": at("00:00") + MINUTE * n}
        for n, line in enumerate(lines)
    ]
    return make_landed_df(
        spark, "collector_lines", rows[::-1], conn_id="feed", kind="feed", line_no=1
    )


def build_expected_lines(*names: str) -> list[tuple]:
    info = [("info", f"{name} is a(n) k cocktail from category c.") for name in names]
    instructions = [("instructions", f"See how to prepare {name}: i") for name in names]
    return [
        (position, *line) for position, line in enumerate(info + instructions, start=1)
    ]


def test_rerun_appends_only_new_responses(spark, tmp_path):
    store = FeedStore(spark, str(tmp_path))
    store.produce(responses(spark, *map(response, "ba")), RUN_TIME)
    for _ in range(2):
        store.produce(responses(spark, *map(response, "bab")), RUN_TIME)
    assert collect_rows(store.consume()) == build_expected_lines("b", "a", "b")


def test_consume_fails_until_both_feeds_are_written(spark, tmp_path):
    store = FeedStore(spark, str(tmp_path))
    responses_df = responses(spark, response("a\r\n\nb"))
    with stopping(Location, "create_text", after_calls=1):
        store.produce(responses_df, RUN_TIME)
    with pytest.raises(FileNotFoundError, match="not both been written"):
        store.consume()

    store.produce(responses_df, RUN_TIME)
    assert collect_rows(store.consume()) == build_expected_lines("a b")


def test_responses_without_valid_item_are_quarantined(spark, tmp_path):
    # Synthetic test data: deliberately malformed JSON.
    malformed = [
        None,
        response("a")[:-1],
        response("a") + "}",
        response("a").replace('"', "'"),
    ]
    invalid_lines = [*malformed, '{"items": []}', '{"items": ["text"]}']
    store = FeedStore(spark, str(tmp_path))
    store.produce(responses(spark, response("a"), *invalid_lines), RUN_TIME)
    assert set(collect_values(store.unusable(), "line")) == set(invalid_lines)
    assert store.lines().count() == 2


def test_line_order_is_preserved_across_files_and_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.files.maxPartitionBytes", 2_000)
    names = [f"drink {i * 7_919 % 500}" for i in range(500)]
    store = FeedStore(session, str(tmp_path))
    store.produce(responses(session, *map(response, names)), RUN_TIME)
    assert len(list(tmp_path.glob("info/*/part-*"))) > 1
    assert collect_rows(store.consume()) == build_expected_lines(*names)


def test_first_items_requires_valid_json_with_object_as_first_item(spark):
    # Synthetic test data: JSON that is malformed or has unexpected value types.
    expected_names = {
        response("a") + '],"x":[1': None,
        response("a") + ',"x":1': None,
        response("a") + "," + response("b"): None,
        json.dumps({"items": [json.dumps({"name": "a"})]}): None,
        '{"items": {"name": "a"}}': None,
        '{"items": [{"name": null}]}': None,
        '{"items": [{"name": " é "}, 3]}\n': " é ",
        '{"items": [{"name": 12345678901234567890.123}]}': "12345678901234567890.123",
        '{"items": [{"name": 1.0}]}': "1.0",
        '{"items": [{"name": [12345678901234567890.123, -1]}]}': "[12345678901234567890.123,-1]",
        '{"items": [{"name": "a"}], "x": 1, "x": 2}': "a",
        '{"items": [{"name": "b"}, {"name": 1, "name": 2}]}': "b",
        '{"items": [{"name": "c", "name": "d"}]}': "c",
        r'{"n": 1e-3, "items": [{"name": "\\\" 7 true"}]}': '\\" 7 true',
        '{"items": [{"name": 01}]}': None,
        '{"items": [{"name": NaN}]}': None,
        '{"items": [[{"name": "a"}]]}': None,
        json.dumps(
            {"items": [{"name": "e", "n": [*range(50_000)], "s": "\n" * 50_000}]}
        ): "e",
        '{"items": [{"name": {"z": [true], "a": null}}]}': '{"z":[true],"a":null}',
    }
    assert (
        dict(
            collect_rows(
                first_items(responses(spark, *expected_names)), "line", "item.name"
            )
        )
        == expected_names
    )
