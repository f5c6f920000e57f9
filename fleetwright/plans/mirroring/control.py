"""The sync control table, which tracks the mirrored tables and their watermarks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.text import is_non_empty
from fleetwright.functions.times import timestamp
from fleetwright.sources import schemas
from fleetwright.sources.databases import DatabaseTable
from fleetwright.sources.formats import make_csv_format
from fleetwright.sources.landing import literal_table
from fleetwright.sources.tables import SnapshotTable

# Lower bound for change detection when a table has no time watermark yet.
DEFAULT_TIME_WATERMARK = datetime(2000, 1, 1)

# The default source connection and its per-table overrides.
DEFAULT_CONNECTION = "primary"
CONNECTION_ROUTES = {"usage_log": "secondary"}

# Optional suffix appended to a source table's name to form the target name.
TARGET_SUFFIX = "_v2"

# A target table, as (database, table) or as an unqualified name that matches any database.
TableName = tuple[str, str] | str


@dataclass(frozen=True)
class SyncEntry:
    """Sync configuration and watermarks for one mirrored table."""

    id: int = 0
    database_name: str | None = None
    table_name: str | None = None
    source_table: str | None = None
    source_connection: str = DEFAULT_CONNECTION
    key_column: str | None = "id"
    change_column: str | None = None
    key_mark: int | None = None
    time_mark: datetime | None = None
    always_by_key: bool = False

    @property
    def by_time_alone(self) -> bool:
        """Whether rows are filtered by change time only, which rules out keyset pagination."""
        return (
            self.key_mark is None
            and self.time_mark is not None
            and not self.always_by_key
        )

    def followed_by(self, key_column: str, change_column: str | None) -> SyncEntry:
        """Return a copy of this entry that always extracts by both the key and change columns.

        Normally an entry with only a time watermark is synced by time only. Here a missing key
        watermark is treated as lower than every key, as keyset pagination requires.
        """
        return replace(
            self,
            key_column=key_column,
            change_column=change_column,
            time_mark=self.time_mark
            or (DEFAULT_TIME_WATERMARK if change_column else None),
            always_by_key=True,
        )


def plan_syncs(
    state: DataFrame, routes: Mapping[str, str] = CONNECTION_ROUTES
) -> DataFrame:
    """Resolve each enabled control row into its source, connection, key column and mode.

    A target named ``orders_v2`` mirrors the source ``orders``. The key is the first listed column.
    ``routes`` maps a source ``database.table``, or a table name in any database, to its connection.
    """
    source_table = F.regexp_replace("table_name", rf"{TARGET_SUFFIX}\z", "")
    connection = F.lit(DEFAULT_CONNECTION)
    for source in (source_table, F.concat_ws(".", "database_name", source_table)):
        for table, connection_name in routes.items():
            connection = F.when(source == table, connection_name).otherwise(connection)

    no_key_watermark = F.isnull("key_mark")
    no_time_watermark = F.isnull("time_mark")
    no_change_column = ~is_non_empty(F.col("change_column"))
    mode = (
        F.when(no_key_watermark & no_time_watermark, "full")
        .when(no_key_watermark & no_change_column, "invalid")
        .when(no_key_watermark, "time_only")
        .when(no_change_column, "key_only")
        .when(no_time_watermark, "key_or_default_time")
        .otherwise("key_or_time")
    )
    return state.filter("enabled").select(
        "id",
        "table_name",
        source_table.alias("source_table"),
        connection.alias("source_connection"),
        F.nullif(F.substring_index("column_list", ",", 1), F.lit("")).alias(
            "key_column"
        ),
        "database_name",
        "change_column",
        "key_mark",
        "time_mark",
        mode.alias("mode"),
    )


def collect_sync_entries(
    state: DataFrame,
    key_column: str | None = None,
    routes: Mapping[str, str] = CONNECTION_ROUTES,
) -> list[SyncEntry]:
    """Return the enabled entries sorted by id. ``key_column`` overrides each row's key column.

    The control table has one row per mirrored table, so it is small enough to collect.
    """
    plan = plan_syncs(state, routes).drop("mode")
    if key_column is not None:
        plan = plan.withColumn("key_column", F.lit(key_column))
    return sorted(
        (SyncEntry(**row.asDict()) for row in plan.collect()),
        key=lambda entry: entry.id,
    )


def find_entry(
    state: DataFrame, table: TableName, key_column: str | None = None
) -> SyncEntry | None:
    """Return the first enabled entry for a target table, or ``None``."""
    return first_entry_for_table(collect_sync_entries(state, key_column), table)


def first_entry_for_table(
    entries: Sequence[SyncEntry], table: TableName
) -> SyncEntry | None:
    """Return the first entry whose target is ``table``, or ``None``."""
    for entry in entries:
        if table in (entry.table_name, (entry.database_name, entry.table_name)):
            return entry
    return None


def update_watermarks(
    state: DataFrame, watermarks: DataFrame, run_time: datetime | None
) -> DataFrame:
    """Return ``state`` with ``key_mark`` and ``time_mark`` updated for the ids in ``watermarks``.

    A null watermark keeps the existing value. ``last_sync_at`` is still set to ``run_time``, if given.
    """
    updates = watermarks.select(
        "id",
        F.col("key_mark").alias("new_key_mark"),
        F.col("time_mark").alias("new_time_mark"),
        timestamp(run_time).alias("new_last_sync_at"),
    )
    updated_columns = {
        name: F.coalesce(f"new_{name}", name)
        for name in ("key_mark", "time_mark", "last_sync_at")
    }
    return (
        state.join(updates, "id", "left")
        .withColumns(updated_columns)
        .select(*state.columns)
    )


class ControlTable:
    """A file- or database-backed control table with a CSV backup."""

    def __init__(
        self, spark: SparkSession, place: str | DatabaseTable, backup_path: str
    ):
        self.spark = spark
        self.table = SnapshotTable(spark, place) if isinstance(place, str) else place
        self.backup = SnapshotTable(
            spark, backup_path, file_format=make_csv_format(",")
        )
        self._writing = Lock()

    def read(self) -> DataFrame:
        """Read the current control rows."""
        return self.table.read()

    def has_synced(self, entry: SyncEntry) -> bool:
        """Return whether the entry's control row has a ``last_sync_at`` timestamp."""
        with self._writing:
            return (
                not self.read()
                .filter(f"id = {entry.id} AND last_sync_at IS NOT NULL")
                .isEmpty()
            )

    def register(
        self,
        database: str,
        table: str,
        columns: Sequence[str],
        change_column: str | None,
    ) -> SyncEntry:
        """Insert an enabled row with no watermarks if the target is new, and return its entry."""
        with self._writing:
            rows = self.read().collect()
            if not any(
                (row.database_name, row.table_name) == (database, table) for row in rows
            ):
                next_id = max((row.id for row in rows), default=0) + 1
                column_list = ",".join(columns)
                row = (
                    next_id,
                    database,
                    table,
                    True,
                    None,
                    change_column,
                    None,
                    column_list,
                    None,
                )
                self.table.upsert(
                    literal_table(self.spark, [row], schemas.SYNC_STATE), ["id"]
                )
            entry = find_entry(self.read(), (database, table))
        if entry is None:
            raise ValueError(f"the control row of {database}.{table} is disabled")
        return entry

    def save_marks(
        self, entries: Sequence[SyncEntry], run_time: datetime | None
    ) -> None:
        """Persist the entries' watermarks. Call this only after their targets have been written."""
        watermarks = literal_table(
            self.spark,
            [(entry.id, entry.key_mark, entry.time_mark) for entry in entries],
            "id bigint, key_mark bigint, time_mark timestamp_ntz",
        )
        with self._writing:
            state = update_watermarks(self.read(), watermarks, run_time)
            if isinstance(self.table, DatabaseTable):
                changed_rows = state.filter(
                    F.col("id").isin([entry.id for entry in entries])
                )
                self.table.upsert(changed_rows, ["id"])
            else:
                self.table.replace(state)

    def back_up(self, state: DataFrame | None = None) -> None:
        """Back up the control table, or ``state`` if given, as CSV with ``enabled`` as 1 or 0."""
        df = self.read() if state is None else state
        self.backup.replace(df.withColumn("enabled", F.col("enabled").cast("int")))

    def restore_if_missing(self) -> bool:
        """Restore a missing control table from the backup, and return whether it was restored.

        The restore is atomic: an interruption leaves no partial table, so the next run can retry.
        """
        if self.table.exists():
            return False
        backup_df = self.backup.read()
        return self.table.create(
            backup_df.withColumn("enabled", F.col("enabled").cast("boolean"))
        )

    def create_if_missing(self) -> None:
        """Restore a missing control table, or create an empty one if there is no backup."""
        if self.backup.exists():
            self.restore_if_missing()
        else:
            self.table.create(literal_table(self.spark, [], schemas.SYNC_STATE))
