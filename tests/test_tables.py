from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from fleetwright.sources.formats import JSON_LINES, make_csv_format
from fleetwright.sources.inventory import (
    list_entries,
    refresh_inventory,
    compute_usage_by_folder,
)
from fleetwright.sources.landing import literal_table
from fleetwright.sources.locations import Location
from fleetwright.sources.staging import CHECKPOINT_SETTING, shared_folder, stage
from fleetwright.sources.tables import (
    AppendTable,
    Partitioning,
    SnapshotTable,
    partition_by_key_range,
)
from tests.support import at, get_physical_plan, collect_rows

# Synthetic strings that delimited formats tend to corrupt.
EDGE_CASE_TEXT = [
    *(
        "a,b",
        "a;b",
        "a^b",
        '"',
        '""',
        '"quoted"',
        'a"b',
        "\\",
        '\\"',
        "\\N",
        "#note",
        "'",
    ),
    *(
        " ",
        " edge ",
        "\tedge\t",
        "\n",
        "a\nb",
        "a\rb",
        "a\r\nb",
        "end\r",
        "\x00",
        "\ufeffa",
    ),
    *("NULL", "null", "NA", "007", "1e3", "残高 🙂", "long " * 20_000, "", None),
]


@pytest.fixture
def pairs(spark):
    return lambda *rows: literal_table(spark, rows, "id bigint, value string")


@pytest.fixture
def table(spark, tmp_path, pairs):
    snapshot_table = SnapshotTable(
        spark, str(tmp_path / "table"), partition_by_key_range("id", 10)
    )
    snapshot_table.create(pairs((1, "a"), (2, "b"), (11, "c"), (21, "d")))
    return snapshot_table


def test_upsert_rewrites_only_affected_partitions(table, pairs):
    first_path, second_path, third_path = table.paths()

    table.upsert(pairs((2, "new"), (31, "added")).select("value", "id"), ["id"])

    assert collect_rows(table.read()) == [
        (1, "a"),
        (2, "new"),
        (11, "c"),
        (21, "d"),
        (31, "added"),
    ]
    assert {second_path, third_path} < set(table.paths())
    assert table.superseded() == [f"{table.path}/_contents-0000000001.json", first_path]


def test_upsert_can_delete_keys_and_drop_empty_partition(table, pairs):
    table.upsert(pairs((1, "new")), ["id"], replacing=pairs((1, None), (11, None)))
    assert collect_rows(table.read()) == [(1, "new"), (2, "b"), (21, "d")]
    assert table.partitions() == {"0", "2"}


def test_partition_lookup_on_distinct_rows_shuffles_only_partition_values(spark, table):
    df = spark.range(100).withColumn("value", F.col("id").cast("string")).distinct()
    partitions_df = df.select(table.partition()).distinct()
    assert get_physical_plan(partitions_df).partition("\n\n")[0].count("Exchange") == 1


def test_null_and_empty_values_share_default_partition(spark, tmp_path, pairs):
    df = pairs((1, None), (2, ""), (3, "a"), (3, "a"), (None, "0"))
    snapshot_table = SnapshotTable(
        spark, str(tmp_path), Partitioning("folder", "value")
    )
    snapshot_table.create(df)
    assert snapshot_table.partitions_of(df.distinct()) == snapshot_table.partitions()
    assert len(snapshot_table.partitions()) == 3
    assert snapshot_table.partitions_of(pairs()) == set()


def test_failed_write_leaves_table_unchanged(table, pairs):
    original_rows = collect_rows(table.read())
    failing_expr = F.when(F.col("id") == 21, F.raise_error("lost executor")).otherwise(
        "x"
    )
    with pytest.raises(Exception, match="lost executor"):
        table.replace(table.read().withColumn("value", failing_expr))
    assert collect_rows(table.read()) == original_rows
    assert all(Path(path).name.startswith("v2-") for path in table.superseded())


def test_existing_readers_have_snapshot_isolation(table, pairs):
    previous_df = table.read()
    table.replace(pairs())
    assert previous_df.count() == 4
    assert table.read().columns == ["id", "value"] and table.read().isEmpty()


def test_table_reopened_by_path_preserves_partitioning(spark, table, pairs):
    reopened_table = SnapshotTable(spark, table.path)
    assert not reopened_table.create(pairs((99, "ignored")))
    reopened_table.upsert(pairs((41, "e")), ["id"])
    assert table.partitions() == {"0", "1", "2", "4"}


def test_added_columns_read_as_null_without_rewriting_data(table):
    paths = table.paths()
    table.add_columns([StructField("extra", StringType())])
    assert table.paths() == paths
    assert collect_rows(table.read())[0] == (1, "a", None)


def test_upsert_rejects_schema_mismatch(table, pairs):
    with pytest.raises(ValueError, match="extra"):
        table.upsert(pairs((1, "x")).withColumn("extra", F.lit(1)), ["id"])


def test_sparse_keys_map_to_fixed_number_of_partitions(spark, tmp_path):
    keys_df = spark.range(500).select(F.xxhash64("id").alias("id"))
    snapshot_table = SnapshotTable(
        spark, str(tmp_path), partition_by_key_range("id", folders=8)
    )
    snapshot_table.replace(keys_df)
    assert len(snapshot_table.partitions()) == 8
    assert collect_rows(snapshot_table.read()) == collect_rows(keys_df)


def test_append_new_skips_existing_keys_including_null(spark, tmp_path, pairs):
    append_table = AppendTable(spark, str(tmp_path), partition_by_key_range("id", 10))
    with pytest.raises(FileNotFoundError):
        append_table.read()
    append_table.append_new(pairs((1, "a"), (None, "b")), ["id"])
    append_table.append_new(
        pairs((1, "again"), (None, "again"), (2, "c"), (12, "d")), ["id"]
    )
    assert collect_rows(append_table.read()) == [
        (None, "b"),
        (1, "a"),
        (2, "c"),
        (12, "d"),
    ]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(st.text(',;^"\\\r\n \ta#é'), min_size=100),
    delimiter=st.sampled_from(",;^"),
)
@example(texts=EDGE_CASE_TEXT, delimiter=",")
@example(texts=EDGE_CASE_TEXT, delimiter=";")
@example(texts=EDGE_CASE_TEXT, delimiter="^")
def test_csv_round_trip_preserves_values_except_empty_strings(
    spark, tmp_path_factory, texts, delimiter
):
    rows = [
        (text, row_id, at("03-12 02:30:00.000001"), text)
        for row_id, text in enumerate(texts)
    ]
    csv_table = SnapshotTable(
        spark, str(tmp_path_factory.mktemp("csv")), None, make_csv_format(delimiter)
    )
    csv_table.replace(
        literal_table(spark, rows, "first string, id int, t timestamp_ntz, last string")
    )
    assert sorted(map(tuple, csv_table.read().collect()), key=lambda row: row[1]) == [
        (text or None, row_id, timestamp, text or None)
        for text, row_id, timestamp, _ in rows
    ]


def test_json_lines_round_trip_preserves_all_values(spark, tmp_path):
    amount = Decimal("-9999999999999999.99")
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    rows = [
        (2**62 + index, text, amount, timestamp)
        for index, text in enumerate(EDGE_CASE_TEXT)
    ]
    json_table = SnapshotTable(spark, str(tmp_path), file_format=JSON_LINES)
    json_table.replace(
        literal_table(
            spark, rows, "id long, a string, b decimal(18,2), c timestamp_ntz"
        )
    )
    assert collect_rows(json_table.read()) == rows


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    file = Location(spark, str(tmp_path)) / "note"
    file.create_text("é")
    with pytest.raises(FileExistsError):
        file.create_text("other")
    assert file.read_text() == "é"


def test_stage_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with stage(spark.range(5), highest=F.max("id")) as staged:
        assert (staged.count, staged.measures, staged.rows.count()) == (
            5,
            {"highest": 4},
            5,
        )
        staging_dir = Path(staged.folder.path)
        assert staging_dir.parent == Path(spark.conf.get(CHECKPOINT_SETTING))
    assert staging_dir.parent.exists() and not staging_dir.exists()


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_inventory_lists_non_hidden_files_recursively(spark, tmp_path):
    root = tmp_path / "root"
    for name, size in {
        "top": 1,
        "a/one": 2,
        "a/two": 3,
        "a/b/c/deep": 4,
        "a/_x": 9,
        ".y": 9,
    }.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("x" * size)
        os.utime(root / name, (size, size))

    usage_df = compute_usage_by_folder(
        refresh_inventory(spark, str(root), str(tmp_path / "inventory")).read()
    )

    assert collect_rows(usage_df) == [
        (f"file:{root}", 1, 1, datetime(1970, 1, 1, 0, 0, 1)),
        (f"file:{root}/a", 5, 2, datetime(1970, 1, 1, 0, 0, 3)),
        (f"file:{root}/a/b/c", 4, 1, datetime(1970, 1, 1, 0, 0, 4)),
    ]


def test_append_does_not_commit_orphaned_task_output(spark, tmp_path, pairs):
    append_table = AppendTable(spark, str(tmp_path), partition_by_key_range("id", 10))
    orphaned_task_dir = (
        tmp_path / "_temporary/0/task_202308190000_0001_m_000000/key_range=0"
    )
    pairs((1, "a")).write.parquet(str(orphaned_task_dir))
    append_table.append_new(pairs((1, "a")), ["id"])
    assert collect_rows(append_table.read()) == [(1, "a")]


def test_list_entries_includes_empty_files_and_directories(spark, tmp_path):
    (tmp_path / "a b/é/empty").mkdir(parents=True)
    (tmp_path / "a b/.lock").touch()
    entries_df = list_entries(spark, str(tmp_path), hidden=True)
    assert collect_rows(entries_df, "path", "is_dir", "size_bytes") == [
        ("a b", True, None),
        ("a b/.lock", False, 0),
        ("a b/é", True, None),
        ("a b/é/empty", True, None),
    ]
