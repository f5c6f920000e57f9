"""Check the physical plan properties that jobs need in order to scale to large tables."""

from __future__ import annotations

import re
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from fleetwright.operators.keyed import deduplicate_by_partition
from fleetwright.registry import get_builtin_queries
from fleetwright.sources.formats import FileFormat
from fleetwright.sources.landing import literal_table
from tests.support import (
    get_physical_plan,
    collect_rows,
    rows_scanned,
    get_sample_data_dir,
    collect_values,
    without_aqe,
)


@pytest.fixture(scope="module")
def plan(spark):
    """Return a function that gets a query's physical plan with auto-broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return lambda name: get_physical_plan(
        get_builtin_queries()[name](session, get_sample_data_dir("sf0.001"))
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("delta_key_or_time", "Or(GreaterThan(id,"),
        ("delta_time_only", "GreaterThan(date_modified,"),
        ("interval_closed", "LessThanOrEqual(trn_date,"),
        ("interval_lagged", "LessThan(date_modified,"),
        ("relative_date_extract", "GreaterThanOrEqual(trn_date,"),
        ("disk_rule_comparison", "EqualTo(kind,df)"),
        ("degraded_clusters", "EqualTo(line_no,2)"),
        ("expired_files", "LessThanOrEqual(mtime,"),
    ],
)
def test_filters_are_pushed_down(plan, name, pushed):
    assert any(
        pushed in line
        for line in plan(name).splitlines()
        if line.startswith("PushedFilters")
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("late_row_audit", {"id", "date_created"}),
        ("outage_episodes", {"server", "probe_ts", "errno"}),
        ("heavy_client_hosts", {"host"}),
        ("ledger_payment_gaps", {"trn_date", "payment_id", "id", "payment_date"}),
        ("delta_extract", {"id", "date_created", "date_modified", "payment_date"}),
    ],
)
def test_unused_columns_are_pruned(plan, name, columns):
    read_schemas = " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan(name)))
    assert set(re.findall(r"(\w+):", read_schemas)) == columns


@pytest.mark.parametrize(
    "name",
    [
        "outage_episodes",
        "probe_gaps",
        "disk_alert_episodes",
        "cluster_member_changes",
        "missed_schedule_intervals",
        "late_row_audit",
        "capped_batch",
    ],
)
def test_window_queries_use_blocks_and_avoid_expensive_operators(plan, name):
    plan_text = plan(name)
    window_specs = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan_text
    )
    assert window_specs and all("_block_" in spec for spec in window_specs)
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|Broadcast", plan_text)


def test_top_memory_processes_applies_partial_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 3, Partial", plan("top_memory_processes"))


@pytest.mark.parametrize(
    "name", ["lineage_edges", "normalize_run_timestamps", "expired_files"]
)
def test_narrow_transformations_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


@pytest.mark.parametrize(
    "name",
    [
        "access_log_hourly_export",
        "interval_csv_export",
        "interval_replicate",
    ],
)
def test_exports_and_replication_shuffle_once(spark, monkeypatch, name):
    written_dfs = []
    monkeypatch.setattr(
        FileFormat, "writer", lambda _, df: written_dfs.append(df) or Mock()
    )
    get_builtin_queries()[name](spark, get_sample_data_dir("sf0.001"))
    plan_tree = get_physical_plan(written_dfs[0]).partition("\n\n")[0]
    assert "Join" not in plan_tree and plan_tree.count("Exchange") == 1


def test_deduplicate_shuffles_once_for_uniform_duplicates_and_preaggregates_hot_key(
    spark,
):
    session = without_aqe(spark)
    partition_col = F.col("id") % 2
    df = (
        session.range(300)
        .withColumn("id", F.col("id") % 100)
        .withColumn("wide", F.lit("x"))
    )
    deduped_df = deduplicate_by_partition(df, "id", partition_col, task_rows=50)
    assert collect_values(deduped_df, "id") == [*range(100)]
    assert get_physical_plan(deduped_df).partition("\n\n")[0].count("Exchange") == 1

    skewed_df = df.union(session.range(10_000).selectExpr("7 AS id", "'x' AS wide"))
    deduped_df = deduplicate_by_partition(skewed_df, "id", partition_col, task_rows=50)
    assert sorted(row.id for row in deduped_df.collect()) == [*range(100)]
    node = deduped_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert node.metrics().apply("shuffleRecordsWritten").value() < 300


@pytest.mark.parametrize(
    "folder", ["0", "id % 30", "id % 700", "IF(id < 15000, NULL, id % 50)"]
)
def test_deduplicate_limits_rows_per_task(spark, folder):
    df = spark.range(20_000).union(spark.range(0, 20_000, 10))
    deduped_df = deduplicate_by_partition(
        df, "id", F.expr(folder).cast("string"), task_rows=1_000
    )
    task_assignments = deduped_df.select(
        "id", F.spark_partition_id().alias("task")
    ).collect()
    assert sorted(row.id for row in task_assignments) == [*range(20_000)]
    assert max(Counter(row.task for row in task_assignments).values()) <= 1_000


def test_deduplicate_scans_input_once_after_counting(spark):
    df = without_aqe(spark).range(1_000)
    assert (
        rows_scanned(deduplicate_by_partition(df, "id", F.col("id") % 7, task_rows=100))
        == 1_000
    )


def test_deduplicate_splits_large_partition_without_fragmenting_small_ones(spark):
    partition_col = F.expr("IF(id < 10000, -1, id % 100)")
    deduped_df = deduplicate_by_partition(
        spark.range(20_000), "id", partition_col, task_rows=1_000
    )
    output_files = (
        deduped_df.select(partition_col, F.spark_partition_id()).distinct().collect()
    )
    file_counts = Counter(partition for partition, _ in output_files)
    assert file_counts.pop(-1) >= 10 and max(file_counts.values()) <= 2


@pytest.mark.parametrize("task_rows", [1, 100])
@pytest.mark.parametrize("copies", [0, 1, 3])
def test_deduplicate_removes_only_exact_duplicates_and_is_null_safe(
    spark, copies, task_rows
):
    unique_rows = [
        (None, None, None),
        (None, "a", ""),
        (1, None, "x"),
        (1, "a", "x"),
        (1, "a", "y"),
    ]
    df = literal_table(
        spark, unique_rows * copies, "id bigint, folder string, note string"
    )
    deduped_df = deduplicate_by_partition(df, "id", F.col("folder"), task_rows)
    assert collect_rows(deduped_df) == (unique_rows if copies else [])
