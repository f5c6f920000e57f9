"""Command-line entry points for jobs that run against live databases.

Each job takes the path of a connections file (see ``sources.connections``) and references
tables as ``CONNECTION:TABLE``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetwright.functions.times import HOUR
from fleetwright.plans.defaults import parse_settings
from fleetwright.plans.metadata.harvest import harvest_database
from fleetwright.plans.mirroring import delta, onboarding, sync
from fleetwright.plans.mirroring.control import (
    CONNECTION_ROUTES,
    ControlTable,
    collect_sync_entries,
)
from fleetwright.plans.movement import exports
from fleetwright.plans.movement.transfers import SliceTransfer
from fleetwright.plans.sessions import polling
from fleetwright.plans.sessions.snapshots import BUSY_USER_SESSIONS, LONG_QUERY_SECONDS
from fleetwright.sources.connections import Connections
from fleetwright.sources.formats import FOLDER_FORMATS, make_file_format
from fleetwright.sources.landing import literal_table


def sync_databases(
    spark: SparkSession,
    connections: str,
    *,
    tables: Sequence[str],
    control: str,
    run_time: datetime,
    work_dir: str,
    routes: Sequence[str] = (),
    cap: int | None = None,
    overlap: timedelta = timedelta(),
) -> DataFrame:
    """Sync each DATABASE.TABLE into the control table's database; routes are TABLE=CONNECTION."""
    registry = Connections.load(spark, connections)
    control_table = _build_control_table(registry, control, work_dir)
    sync.sync_databases(
        registry,
        registry.table(control).database,
        [tuple(name.split(".", 1)) for name in tables],
        control_table,
        run_time,
        sync.SyncOptions(cap=cap, overlap=overlap),
        parse_settings(routes) or CONNECTION_ROUTES,
    )
    return control_table.read()


def next_pages(
    spark: SparkSession,
    connections: str,
    *,
    control: str,
    routes: Sequence[str] = (),
    cap: int = delta.DEFAULT_BATCH_LIMIT,
) -> DataFrame:
    """List the next page of keys for each row-limited sync, as selected by its source database."""
    registry = Connections.load(spark, connections)
    route_map = parse_settings(routes) or CONNECTION_ROUTES
    syncs = [
        (sync.database_source(registry, entry), entry)
        for entry in collect_sync_entries(
            registry.table(control).read(), routes=route_map
        )
        if entry.key_mark is not None
    ]
    return delta.list_page_keys(spark, syncs, cap)


def onboard_tables(
    spark: SparkSession,
    connections: str,
    *,
    tables: Sequence[str],
    control: str,
    run_time: datetime,
    work_dir: str,
    page_rows: int = delta.DEFAULT_BATCH_LIMIT,
) -> DataFrame:
    """Onboard each CONNECTION:DATABASE.TABLE[:CHANGE_COLUMN] into the control table's database."""
    registry = Connections.load(spark, connections)
    control_table = _build_control_table(registry, control, work_dir)
    target_db = registry.table(control).database
    new_tables = [onboarding.NewTable.parse(spec) for spec in tables]
    onboarding.onboard_tables(
        registry, target_db, new_tables, control_table, run_time, page_rows
    )
    return control_table.read()


def transfer_slices(
    spark: SparkSession,
    connections: str,
    *,
    source: str,
    destination: str,
    time: str,
    run_time: datetime,
    first_run: datetime | None = None,
    period: timedelta = HOUR,
    lag: timedelta = timedelta(),
    key: str = "id",
    columns: Sequence[str] = (),
) -> DataFrame:
    """Append the time slices of all runs that ended by the run time to the destination table."""
    registry = Connections.load(spark, connections)
    endpoints = registry.table(source), registry.table(destination)
    added_rows = SliceTransfer(*endpoints, time, period, lag, key, columns).run(
        first_run, run_time
    )
    return literal_table(
        spark, [(destination, added_rows)], "destination string, added_rows bigint"
    )


def load_collection(
    spark: SparkSession,
    connections: str,
    *,
    source: str,
    folder: str | None = None,
    key: str = "id",
    lowest: int | None = None,
    highest: int | None = None,
    step: int = exports.DEFAULT_KEY_STEP,
    writer: str = "json",
    writer_options: Sequence[str] = (),
) -> DataFrame:
    """Export a table as documents to a folder or connector, and return counts per key range."""
    if (writer in FOLDER_FORMATS) == (folder is None):
        raise ValueError(
            f"{sorted(FOLDER_FORMATS)} need a folder, and connectors take none"
        )
    table = Connections.load(spark, connections).table(source)
    output_format = make_file_format(writer, parse_settings(writer_options))
    collection = exports.load_documents(
        table, key, lowest, highest, folder, step, output_format
    )
    return exports.summarize_key_ranges(collection, step, origin=lowest or 0)


def poll_sessions(
    spark: SparkSession,
    connections: str,
    *,
    run_time: datetime,
    work_dir: str,
    servers: Sequence[str] = (),
    busy_sessions: int = BUSY_USER_SESSIONS,
    long_seconds: int = LONG_QUERY_SECONDS,
) -> DataFrame:
    """Poll the process lists of the given connections (all by default) and write alerts."""
    registry = Connections.load(spark, connections)
    databases = {name: registry[name] for name in servers or registry}
    thresholds = {"busy_sessions": busy_sessions, "long_seconds": long_seconds}
    return polling.poll_fleet(
        spark, databases, work_dir, run_time, **thresholds
    ).findings


def harvest_catalog(
    spark: SparkSession,
    connections: str,
    *,
    server: str,
    run_time: datetime,
    work_dir: str,
    schemas: Sequence[str] = (),
) -> DataFrame:
    """Harvest a connection's table and column metadata into the catalog (default: all schemas)."""
    database = Connections.load(spark, connections)[server]
    path = f"{work_dir}/catalog"
    return harvest_database(database, path, run_time.date(), schemas or None).columns


def _build_control_table(
    registry: Connections, address: str, work_dir: str
) -> ControlTable:
    table = registry.table(address)
    return ControlTable(table.database.spark, table, f"{work_dir}/sync_state_backup")
