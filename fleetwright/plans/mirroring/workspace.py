"""Mirror and control tables stored in a work directory, initialized from the landed tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from fleetwright.plans.mirroring.control import (
    ControlTable,
    SyncEntry,
    find_entry,
    collect_sync_entries,
)
from fleetwright.sources.landing import LandedTable, read_table
from fleetwright.sources.tables import (
    Partitioning,
    SnapshotTable,
    partition_by_key_range,
)


def get_landed_sources(spark: SparkSession, data_dir: str) -> dict[str, LandedTable]:
    """Return the tables that can be mirrored, each with one row per ``id``."""
    dedup_keys = {"ledger": (), "payments": (), "access_log": ("id", "date_created")}
    return {
        name: LandedTable(spark, data_dir, name, keys)
        for name, keys in dedup_keys.items()
    }


def get_active_syncs(
    spark: SparkSession, data_dir: str
) -> list[tuple[LandedTable, SyncEntry]]:
    """Return a (source, entry) pair for each enabled entry that has a landed source."""
    sources = get_landed_sources(spark, data_dir)
    entries = collect_sync_entries(read_table(spark, data_dir, "sync_state"), "id")
    return [
        (sources[entry.source_table], entry)
        for entry in entries
        if entry.source_table in sources
    ]


def get_ledger_entry(spark: SparkSession, data_dir: str) -> SyncEntry:
    """Return the ledger's entry in the landed control table, or a default with no watermarks."""
    return (
        find_entry(read_table(spark, data_dir, "sync_state"), "ledger", "id")
        or SyncEntry()
    )


def ledger_mirror(
    spark: SparkSession,
    data_dir: str,
    work: str,
    name: str = "ledger_mirror",
    layout: Partitioning = partition_by_key_range("id"),
) -> SnapshotTable:
    """Open the ledger mirror, creating it with the ``layout`` partitioning if it does not exist."""
    mirror = SnapshotTable(spark, f"{work}/{name}", layout)
    mirror.create(read_table(spark, data_dir, "ledger_mirror"))
    return mirror


def control_table(spark: SparkSession, data_dir: str, work: str) -> ControlTable:
    """Open the control table, seeding its backup if missing; the first sync restores from it."""
    control = ControlTable(spark, f"{work}/sync_state", f"{work}/sync_state_backup")
    if not control.backup.exists():
        control.back_up(read_table(spark, data_dir, "sync_state"))
    return control
