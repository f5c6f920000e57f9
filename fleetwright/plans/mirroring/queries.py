"""Mirroring queries over the landed ledger, payments, access log and control table."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.concurrency import run_concurrently
from fleetwright.functions.times import HOUR
from fleetwright.operators.keyed import union_all
from fleetwright.plans.defaults import RUN_TIME, resolve_work_dir
from fleetwright.plans.mirroring import delta
from fleetwright.plans.mirroring.control import ControlTable, SyncEntry, plan_syncs
from fleetwright.plans.mirroring.workspace import (
    control_table,
    get_landed_sources,
    get_ledger_entry,
    ledger_mirror,
    get_active_syncs,
)
from fleetwright.sources.landing import LandedTable, literal_table, read_table
from fleetwright.sources.tables import (
    KEY_FOLDERS,
    KEYS_PER_RANGE,
    AppendTable,
    Partitioning,
    SnapshotTable,
    partition_by_key_range,
)

# The default catch-up batch size is the source row count divided by this number.
_CATCH_UP_BATCHES = 25


def sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each enabled control row into its source, connection, key column and mode."""
    plan_df = plan_syncs(read_table(spark, data_dir, "sync_state"))
    return plan_df.drop("database_name", "change_column", "key_mark", "time_mark")


def sync_state_backup_restore(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Back up the control table to CSV and restore it from that backup if it is missing."""
    control = control_table(spark, data_dir, resolve_work_dir(spark, work_dir))
    control.restore_if_missing()
    return control.read()


def delta_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source keys selected by each control row's watermarks, with the reason for each."""
    delta_dfs = [
        delta.list_delta_keys(source, entry)
        for source, entry in get_active_syncs(spark, data_dir)
    ]
    return (
        union_all(delta_dfs)
        if delta_dfs
        else delta.list_delta_keys(*_empty_sync(spark, data_dir))
    )


def capped_batch(
    spark: SparkSession, data_dir: str, *, cap: int = delta.DEFAULT_BATCH_LIMIT
) -> DataFrame:
    """List the next page of each key-based extract: the lowest ``cap`` keys of its delta."""
    key_based_syncs = [
        sync
        for sync in get_active_syncs(spark, data_dir)
        if sync[1].key_mark is not None
    ]
    return delta.list_page_keys(spark, key_based_syncs, cap)


def _empty_sync(spark: SparkSession, data_dir: str) -> tuple[DataFrame, SyncEntry]:
    return read_table(spark, data_dir, "ledger").limit(0), SyncEntry(
        source_table="ledger"
    )


def _open_mirror_and_control(
    spark: SparkSession, data_dir: str, work_dir: str | None, layout: Partitioning
) -> tuple[SnapshotTable, ControlTable]:
    workspace_args = spark, data_dir, resolve_work_dir(spark, work_dir)
    mirror, control = run_concurrently(
        spark,
        [
            partial(ledger_mirror, *workspace_args, layout=layout),
            partial(control_table, *workspace_args),
        ],
    )
    return mirror, control
