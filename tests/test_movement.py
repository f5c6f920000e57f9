from __future__ import annotations

import csv
import json
import random
from collections import Counter
from datetime import date
from pathlib import Path
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetwright.functions.times import DAY, HOUR, WEEK
from fleetwright.plans.movement import exports, ledger, queries, traffic
from fleetwright.sources.landing import literal_table, read_table
from fleetwright.sources.named_tables import CatalogTable
from fleetwright.sources.tables import SnapshotTable
from tests.support import (
    at,
    make_landed_df,
    collect_rows,
    get_sample_data_dir,
    collect_values,
)


@pytest.fixture
def requests(spark):
    def make_requests_df(*times: str | None):
        rows = [(key, time and at(time)) for key, time in enumerate(times, start=1)]
        return literal_table(spark, rows, "id bigint, created timestamp_ntz")

    return make_requests_df


def test_hourly_export_uses_local_hours_with_inclusive_bounds(requests, tmp_path):
    log_df = requests("06:59:59", "07:00", "07:30", "08:00", "09:00", "09:00:01", None)

    table = exports.export_hourly_csv(
        log_df.union(log_df), "created", at("00:00"), at("02:00"), str(tmp_path)
    )

    assert collect_rows(exports.read_hourly_exports(table), "interval_start", "id") == [
        *[(at("07:00"), key) for key in (2, 3, 4)],
        *[(at("08:00"), key) for key in (4, 5)],
    ]
    (partition_dir,) = table.paths(["2023-08-19T08-00-00_2023-08-19T09-00-00"])
    (csv_file,) = Path(partition_dir).glob("*.csv")
    header, *lines = csv.reader(csv_file.read_text().splitlines())
    assert (header, min(lines)) == (
        ["id", "created"],
        ["4", "2023-08-19 08:00:00.000000"],
    )


def test_hourly_export_overwrites_partitions_in_range_even_if_empty(requests, tmp_path):
    exports.export_hourly_csv(
        requests("07:10", "08:10", "09:10"), "created", None, None, str(tmp_path)
    )
    rerun_df = requests("07:20", "08:20")
    table = exports.export_hourly_csv(
        rerun_df, "created", at("01:00"), at("03:00"), str(tmp_path)
    )
    assert collect_values(table.read(), "created") == [at("07:10"), at("08:20")]


def test_load_documents_inserts_missing_rows(spark, tmp_path):
    source_df = literal_table(
        spark, [(key, None) for key in (-1, 0, 5, 2_000)], "id bigint, note string"
    )
    exports.load_documents(source_df, "id", 0, 4, str(tmp_path))
    collection = exports.load_documents(source_df, "id", -1, 2_000, str(tmp_path))

    assert collect_rows(exports.read_documents(collection, "id")) == collect_rows(
        source_df
    )
    lines = [
        line
        for file in tmp_path.glob("*/*.json")
        for line in file.read_text().splitlines()
    ]
    assert {"_id": 5, "note": None} in map(json.loads, lines)


def test_payment_table_is_overwritten_and_lineage_recorded_once(spark, tmp_path):
    rows = [
        {"id": key, "trn_date": at(time)}
        for key, time in enumerate(["10:00", "11:00", "11:00"])
    ]
    ledger_df = make_landed_df(spark, "ledger", rows, payment_id=7)
    payments_df = make_landed_df(spark, "payments", [{"id": 7}])
    outputs = CatalogTable(spark, "booked", f"{tmp_path}/table"), f"{tmp_path}/edges"
    for start in ("10:00", "11:00"):
        ledger.build_payment_table(
            ledger_df, payments_df, at(start), at("11:00"), *outputs
        )

    assert (
        collect_rows(spark.table("booked"), "trn_date", "id") == [(at("11:00"), 7)] * 2
    )
    upstream = collect_values(SnapshotTable(spark, outputs[1]).read(), "upstream")
    assert [urn.split(",")[1] for urn in upstream] == [
        "billing.ledger",
        "shop.payments",
    ]


def test_revenue_extract_overwrites_only_target_date_partition(spark, tmp_path):
    rows = [
        {"id": 1, "trn_date": at("08-14 23:59:59")},
        {"id": 2, "trn_date": at("08-15 00:00")},
    ]
    sales_df = make_landed_df(spark, "ledger", rows, voucher_id=1)
    ledger.extract_voucher_revenue(sales_df, at("08-19 13:00"), str(tmp_path))
    ledger.extract_voucher_revenue(sales_df, at("08-20 00:00"), str(tmp_path))

    assert ledger.extract_voucher_revenue(
        sales_df.limit(0), at("08-20 01:00"), str(tmp_path)
    ).isEmpty()
    stored_df = SnapshotTable(spark, str(tmp_path)).read()
    assert collect_rows(stored_df, "revenue_date", "id") == [(date(2023, 8, 14), 1)]


def test_visitor_estimates_are_close_to_exact_counts(spark):
    sample_df = read_table(spark, get_sample_data_dir("sf0.1"), "access_log").filter(
        "day(date_created) <> 3"
    )
    log_df = sample_df.union(
        make_landed_df(
            spark, "access_log", [{"id": 0, "date_created": at("01-01 00:00")}]
        )
    )
    rows = log_df.select(
        F.to_date("date_created"), "user_id", "subscriber_id", "ip_address"
    ).collect()

    def count_distinct(day: date, column_index: int, window_days: int) -> int:
        window_dates = {day - DAY * offset for offset in range(window_days)}
        return len(
            {row[column_index] for row in rows if row[0] in window_dates} - {None}
        )

    estimates = collect_rows(traffic.estimate_distinct_visitors(log_df))
    assert {day for day, *_ in estimates} == {row[0] for row in rows} - {None}
    for day, *approx_counts in estimates[::4]:
        expected = [
            count_distinct(day, *args)
            for args in ((1, 1), (2, 1), (3, 1), (1, 7), (3, 7))
        ]
        assert approx_counts == pytest.approx(expected, rel=0.03, abs=1)


def compute_forecast_and_baseline_mae(log_df, forecast_df) -> tuple[float, float]:
    timestamps = [
        row[1]
        for row in log_df.select("id", "date_created").dropna().distinct().collect()
    ]
    hourly_counts = Counter(
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    )
    rows = collect_rows(forecast_df)
    forecast_start = rows[0][0]
    assert [row[:2] for row in rows] == [
        (h, hourly_counts[h]) for h in (forecast_start + HOUR * n for n in range(168))
    ]
    hourly_means = [
        mean(
            hourly_counts[forecast_start + HOUR * hour - DAY * lag]
            for lag in range(1, 22)
        )
        for hour in range(24)
    ]
    return (
        mean(abs(actual - predicted) for _, actual, predicted in rows),
        mean(abs(actual - hourly_means[hour.hour]) for hour, actual, _ in rows),
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_is_no_worse_than_hourly_mean_baseline(spark, scale):
    log_df = read_table(spark, get_sample_data_dir(scale), "access_log")
    forecast_df = queries.access_volume_forecast(spark, get_sample_data_dir(scale))
    forecast_mae, baseline_mae = compute_forecast_and_baseline_mae(log_df, forecast_df)
    assert forecast_mae <= 1.02 * baseline_mae


def test_forecast_captures_weekly_seasonality(spark):
    rng = random.Random(1)
    forecast_start = at("08-14 00:00")
    hours = [forecast_start - 3 * WEEK + HOUR * step for step in range(4 * 168)]
    timestamps = [
        hour
        for hour in hours
        for _ in range(rng.randint(0, 3) + 12 * (hour.weekday() < 5))
    ]
    log_df = literal_table(
        spark, enumerate(timestamps), "id bigint, date_created timestamp_ntz"
    )
    forecast_mae, baseline_mae = compute_forecast_and_baseline_mae(
        log_df, traffic.forecast_volume(log_df, forecast_start)
    )
    assert forecast_mae < 0.3 * baseline_mae


def test_forecast_gives_older_days_lower_nonzero_weight(spark):
    forecast_start = at("08-14 00:00")
    timestamps = [
        forecast_start - DAY + 5 * HOUR,
        forecast_start - DAY - 4 * WEEK + 9 * HOUR,
    ] * 3
    log_df = literal_table(
        spark, enumerate(timestamps), "id bigint, date_created timestamp_ntz"
    )
    forecast = dict(
        collect_rows(
            traffic.forecast_volume(log_df, forecast_start),
            "hour_start",
            "predicted_rows",
        )
    )
    assert [forecast[forecast_start + hour * HOUR] for hour in (4, 5, 9)] == [0, 2, 1]
