"""Individual sync steps, exposed for inspecting what a run would do."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.operators.keyed import anti_join_null_safe
from fleetwright.plans.defaults import RUN_TIME, resolve_work_dir
from fleetwright.plans.mirroring import queries, sync
from fleetwright.plans.mirroring.control import plan_syncs, update_watermarks
from fleetwright.plans.mirroring.delta import extract_delta
from fleetwright.plans.mirroring.workspace import (
    control_table,
    get_ledger_entry,
    ledger_mirror,
    get_active_syncs,
)
from fleetwright.sources.landing import LandedTable, literal_table, read_table


def sync_state_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the source, key, change column and starting watermarks of each enabled sync."""
    return plan_syncs(read_table(spark, data_dir, "sync_state")).drop("mode")


def delta_key_or_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ledger rows that exceed the saved key or time watermark."""
    return _extract_ledger_delta(spark, data_dir)


def delta_default_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ledger rows that a sync would copy after its time watermark was cleared."""
    return _extract_ledger_delta(spark, data_dir, time_mark=None)


def delta_key_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ledger rows that a sync without a change column would copy: only new keys."""
    return _extract_ledger_delta(spark, data_dir, change_column=None)


def delta_time_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ledger delta by change timestamp only, as if there were no key watermark."""
    return _extract_ledger_delta(spark, data_dir, key_mark=None)


def stage_batch(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Stage the ledger's next batch in the mirror's schema, without applying it."""
    mirror = ledger_mirror(spark, data_dir, resolve_work_dir(spark, work_dir))
    ledger = LandedTable(spark, data_dir, "ledger")
    return sync.stage_delta(ledger, mirror, get_ledger_entry(spark, data_dir)).rows


def drop_staged_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the mirror rows whose keys are not in the next sync's delta."""
    mirror_df = read_table(spark, data_dir, "ledger_mirror")
    return anti_join_null_safe(
        mirror_df, _extract_ledger_delta(spark, data_dir), ["id"]
    )


def upsert(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Upsert the full ledger into the mirror, ignoring watermarks; deletes are not propagated."""
    mirror = ledger_mirror(spark, data_dir, resolve_work_dir(spark, work_dir))
    mirror.upsert(read_table(spark, data_dir, "ledger"), ["id"])
    return mirror.read()


def batch_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum key and change time of each active sync's delta; nulls if it is empty."""
    active_ids = [[entry.id] for _, entry in get_active_syncs(spark, data_dir)]
    watermarks_df = (
        queries.delta_extract(spark, data_dir)
        .groupBy(F.col("state_id").alias("id"))
        .agg(F.max("row_id").alias("key_mark"), F.max("changed_at").alias("time_mark"))
    )
    return literal_table(spark, active_ids, "id bigint").join(
        watermarks_df, "id", "left"
    )


def advance_watermarks(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Preview the control table with its watermarks advanced past all pending deltas."""
    state_df = read_table(spark, data_dir, "sync_state")
    return update_watermarks(state_df, batch_watermarks(spark, data_dir), run_time)


def sync_state_export(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Back up the control table to CSV and return the backup as stored."""
    return control_table(
        spark, data_dir, resolve_work_dir(spark, work_dir)
    ).backup.read()


def sync_state_restore(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Restore the control table from its backup and return the resulting sync plan."""
    return plan_syncs(
        queries.sync_state_backup_restore(spark, data_dir, work_dir=work_dir)
    )


def _extract_ledger_delta(
    spark: SparkSession, data_dir: str, **overrides: None
) -> DataFrame:
    entry = replace(get_ledger_entry(spark, data_dir), **overrides)
    return extract_delta(LandedTable(spark, data_dir, "ledger"), entry)
