from __future__ import annotations

from base64 import b64encode
from datetime import UTC, datetime, time, timedelta

import pytest
from pyspark.sql import functions as F

from fleetwright.functions import numbers, paths, text, times
from fleetwright.sources.landing import literal_table
from tests.support import at


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input to its expected value."""

    def assert_results(function, data_type: str, expected: dict) -> None:
        df = literal_table(spark, [[value] for value in expected], f"value {data_type}")
        assert dict(df.select("value", function(F.col("value"))).collect()) == expected

    return assert_results


def test_floor_div_is_exact_over_full_bigint_range(check):
    values = [-(2**63), -1001, -1000, -1, 0, 999, 2**53 + 1, 2**63 - 1]
    check(
        lambda value: numbers.floor_div(value, 1000),
        "bigint",
        {v: v // 1000 for v in values},
    )


def test_row_hash_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    df = literal_table(spark, rows, "one string, other string")
    assert df.select(numbers.row_hash(df.columns)).distinct().count() == len(rows)


def test_period_start_ignores_dst_and_floors_pre_epoch_timestamps(check):
    check(
        lambda ts: times.period_start(ts, times.HOUR),
        "timestamp_ntz",
        {
            at("03-12 02:30"): at("03-12 02:00"),
            at("11-05 01:59:59.999999"): at("11-05 01:00"),
            datetime(1969, 12, 31, 23, 59, 59, 500_000): datetime(1969, 12, 31, 23),
            None: None,
        },
    )


def test_clock_text_truncates_fractional_seconds_and_ignores_dst(check):
    check(
        times.clock_text,
        "timestamp_ntz",
        {at("03-12 02:05:00.999"): "2023-03-12, 02:05:00"},
    )


def test_folder_timestamp_round_trips(check):
    timestamps = [at("00:00"), at("03-12 02:10:30")]
    expected = {ts: ts for ts in timestamps}
    check(
        lambda ts: times.parse_folder_timestamp(times.format_folder_timestamp(ts)),
        "timestamp_ntz",
        expected,
    )


def test_rejects_timezone_aware_datetimes_and_unaligned_bounds(spark):
    with pytest.raises(ValueError, match="without a zone"):
        times.timestamp(datetime(2023, 8, 20, tzinfo=UTC))
    with pytest.raises(ValueError, match="does not begin"):
        times.require_aligned(times.HOUR, None, at("10:30"))


def test_time_of_day_range_can_cross_midnight(check):
    check(
        lambda ts: times.time_of_day_between(ts, time(23), time(1)),
        "timestamp_ntz",
        {
            at("22:59:59"): False,
            at("23:00"): True,
            at("01:00"): True,
            at("01:00:00.000001"): False,
        },
    )


def test_duration_text_matches_python_timedelta_format(check):
    seconds = [0, 59, 1801, 86_399, 86_400, 180_122, -1, -86_401]
    expected = {value: str(timedelta(seconds=value)) for value in seconds}
    check(times.duration_text, "bigint", expected | {None: None})


def test_parse_utc_accepts_only_strictly_valid_timestamps(check):
    valid_cases = {
        "2023-08-19T10:00:00": at("10:00"),
        "2023-08-19 10:00:00.5": at("10:00:00.500"),
        "2023-08-19, 10:00:00+07:00": at("03:00"),
        "2023-08-19T10:00:00.000001-00:30": at("10:30:00.000001"),
        "2023-08-19T18:00:00+18:00": at("00:00"),
        "2023-03-12T02:30:00-00:00": at("03-12 02:30"),
        "2024-02-29T00:00:00": datetime(2024, 2, 29),
    }
    invalid_inputs = [
        "2023-02-29T00:00:00",
        "2023-13-01T00:00:00",
        "0000-01-01T00:00:00",
        "2023-08-19T24:00:00",
        "2023-08-19T10:00:60",
        "2023-08-19T10:00:00+18:01",
        "2023-08-19T10:00:00+07:60",
        "2023-08-19T10:00:00.1234567",
        "2023-08-19T10:00:00Z",
        "2023-08-19T10:00:00\n",
        "2023-08-19",
        "",
        None,
    ]
    check(times.parse_utc, "string", valid_cases | dict.fromkeys(invalid_inputs))


def test_tokens_splits_only_on_ascii_whitespace(check):
    check(
        text.tokens,
        "string",
        {" a\tb\x0bc\r\n": ["a", "b", "c"], "a\xa0b": ["a\xa0b"], "": []},
    )


def test_decode_base64_requires_valid_padding_and_utf8(check):
    invalid_utf8 = b64encode(b"\xff\xfe").decode()
    invalid_cases = dict.fromkeys(
        ["YQ", "YQ==\n", "Y Q=", "Y===", "====", "-_-_", invalid_utf8, None]
    )
    check(
        text.decode_base64,
        "string",
        {b64encode("é\n".encode()).decode(): "é\n"} | invalid_cases,
    )


def test_html_escapes_values_but_not_the_template(check):
    expected = {"<a&b> %s": "<b>&lt;a&amp;b&gt; %s</b>", None: "<b>-</b>"}
    check(lambda value: text.html("<b>%s</b>", value), "string", expected)


def test_paths_split_at_every_slash(check):
    check(paths.parent, "string", {"a": None, "a/b c/d": "a/b c", "a/": "a", "/a": ""})
    check(paths.with_ancestors, "string", {"a/b/c": ["a", "a/b", "a/b/c"], None: None})
