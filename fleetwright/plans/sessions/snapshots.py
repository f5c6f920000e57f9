"""Process-list snapshot ingestion, and predicates for active and long-running sessions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.text import is_null_or_not_in
from fleetwright.functions.times import timestamp
from fleetwright.operators.keyed import union_all
from fleetwright.sources import schemas
from fleetwright.sources.formats import make_csv_format
from fleetwright.sources.landing import literal_table
from fleetwright.sources.tables import Partitioning, SnapshotTable

SNAPSHOT_KEY = ["server", "snapshot_ts"]

# Commands and states that mark a session as idle, and commands allowed to run indefinitely.
IDLE_COMMANDS = ("Sleep", "Daemon")
IDLE_STATES = ("User sleep",)
LONG_QUERY_EXCLUDED_COMMANDS = ("Binlog Dump", "Killed")
LOCK_WAIT_PREFIX = "Waiting for table"

LONG_QUERY_SECONDS = 1_800
BUSY_USER_SESSIONS = 50

# Maps the server's process-list column names to those in the snapshot schema.
_SERVER_COLUMN_RENAMES = {"user": "user_name", "time": "time_s"}


def is_active() -> Column:
    """Return whether a session is active. A null command or state does not count as idle."""
    return is_null_or_not_in(F.col("command"), *IDLE_COMMANDS) & is_null_or_not_in(
        F.col("state"), *IDLE_STATES
    )


def is_long_running(threshold_s: int = LONG_QUERY_SECONDS) -> Column:
    """Return whether a session's query has run longer than ``threshold_s``. Treat null as false."""
    is_running_query = is_active() & is_null_or_not_in(
        F.col("command"), *LONG_QUERY_EXCLUDED_COMMANDS
    )
    return is_running_query & (F.col("time_s") > threshold_s)


def is_waiting_for_lock() -> Column:
    """Return whether a session is waiting for a table lock. Treat null as false."""
    return F.col("state").startswith(LOCK_WAIT_PREFIX)


def deduplicate_sessions(sessions: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the snapshot key, session ``id`` and given columns, and drop duplicate rows."""
    return sessions.select(*SNAPSHOT_KEY, "id", *columns).distinct()


def union_process_lists(
    spark: SparkSession,
    process_lists: Mapping[str, DataFrame | None],
    snapshot_time: datetime | None,
) -> DataFrame:
    """Union the servers' process lists into one snapshot table, skipping servers without one.

    If ``snapshot_time`` is None, each process list must have its own ``snapshot_ts`` column.
    """
    empty_df = literal_table(spark, [], schemas.DB_SESSIONS)
    snapshot_ts = (
        F.col("snapshot_ts") if snapshot_time is None else timestamp(snapshot_time)
    )
    typed_columns = [
        F.col(name).cast(dtype).alias(name) for name, dtype in empty_df.dtypes
    ]
    server_dfs = [
        df.withColumnsRenamed(_SERVER_COLUMN_RENAMES)
        .withColumns({"server": F.lit(server), "snapshot_ts": snapshot_ts})
        .select(typed_columns)
        for server, df in process_lists.items()
        if df is not None
    ]
    return union_all([empty_df, *server_dfs])


def write_sessions_csv(
    sessions: DataFrame, path: str, delimiter: str = "^"
) -> SnapshotTable:
    """Overwrite the CSV partition of each server in ``sessions``, leaving the others unchanged."""
    partitioning = Partitioning("origin", "url_encode(server)")
    table = SnapshotTable(
        sessions.sparkSession, path, partitioning, make_csv_format(delimiter)
    )
    table.replace_partitions(sessions)
    return table


def read_sessions_csv(
    spark: SparkSession, path: str, delimiter: str = "^", infer_types: bool = False
) -> DataFrame:
    """Read all servers' CSV partitions, using the stored schema unless ``infer_types`` is set."""
    table = SnapshotTable(spark, path)
    if infer_types and table.partitions():
        return make_csv_format(delimiter).read(spark, table.paths(), None)
    return table.read()
