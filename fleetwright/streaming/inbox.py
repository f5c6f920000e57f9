"""Incrementally ingest landing tables without keeping every file path on the driver.

Spark's file source can only detect new files by tracking the ones it has seen, or by ignoring files
older than a maximum age. Here it tracks one day of files. All processed paths are recorded in a
table, and a reconciliation pass (``sweep``) finds any files the source missed, such as restored or
backfilled ones, by listing directories on the executors and anti-joining against that table.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.times import DAY, SECOND, epoch_micros
from fleetwright.operators.keyed import union_all
from fleetwright.sources.inventory import list_files
from fleetwright.sources.landing import LandedTable, literal_table
from fleetwright.sources.locations import Location
from fleetwright.sources.staging import stage
from fleetwright.sources.tables import AppendTable

log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class FileInbox:
    """A file source over landing tables; ``combine`` merges their rows into one DataFrame."""

    tables: Sequence[LandedTable]
    combine: Callable[..., DataFrame] = lambda df: df
    files_per_batch: int = 1_000
    remembered: timedelta = DAY

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, table_name: str) -> FileInbox:
        """Create an inbox for a single landing table."""
        return cls([LandedTable(spark, data_dir, table_name)])

    def arrivals(self) -> DataFrame:
        """Stream new files as ``table_no``, ``path`` and ``modified`` (epoch microseconds)."""
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxFileAge": f"{self.remembered // SECOND}s",
        }
        modified = F.unix_micros("modificationTime").alias("modified")
        return union_all(
            table.follow(
                table.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA),
                **options,
            ).select(F.lit(table_no).alias("table_no"), "path", modified)
            for table_no, table in enumerate(self.tables)
        )

    def listing(self) -> DataFrame:
        """List all current files, with the same columns as :meth:`arrivals`."""
        return union_all(
            _list_table_files(table).withColumn("table_no", F.lit(table_no))
            for table_no, table in enumerate(self.tables)
        )

    def read(self, files: Sequence[Row]) -> DataFrame:
        """Read each of the given files with its table's schema, and combine the results."""
        return self.combine(
            *[
                table.read_files(
                    [file.path for file in files if file.table_no == table_no]
                )
                for table_no, table in enumerate(self.tables)
            ]
        )


# A job's input: either a streaming DataFrame or files from landing tables.
StreamSource = DataFrame | FileInbox


def get_source_session(source: StreamSource) -> SparkSession:
    """Return the source's SparkSession."""
    return (
        source.tables[0].spark if isinstance(source, FileInbox) else source.sparkSession
    )


def combine_sources(
    sources: Sequence[StreamSource], combine: Callable[..., DataFrame]
) -> StreamSource:
    """Combine several sources into one. They must be all inboxes or all DataFrames."""
    if not isinstance(sources[0], FileInbox):
        return combine(*sources)

    def combine_all(*dfs: DataFrame) -> DataFrame:
        df_iter = iter(dfs)
        return combine(
            *[
                source.combine(*islice(df_iter, len(source.tables)))
                for source in sources
            ]
        )

    tables = [table for source in sources for table in source.tables]
    return replace(sources[0], tables=tables, combine=combine_all)


class FileIngestor:
    """Passes the rows of an inbox's files to ``process_batch``, then records the processed paths.

    A failure between the two steps replays the files, so ``process_batch`` must be idempotent.
    """

    def __init__(
        self,
        inbox: FileInbox,
        process_batch: Callable[[DataFrame], None],
        file_log_path: str,
    ):
        self._inbox = inbox
        self._absorb = process_batch
        self._absorbed = AppendTable(get_source_session(inbox), file_log_path)

    def take(self, files: Sequence[Row]) -> None:
        """Ingest one batch of files and record them as processed."""
        if files:
            self._absorb(self._inbox.read(files))
            paths = [[file.path] for file in files]
            paths_df = literal_table(self._absorbed.spark, paths, "path string")
            self._absorbed.append(paths_df.coalesce(1))

    def take_and_sweep(self, files: Sequence[Row]) -> None:
        """Ingest a batch and, unless there is a backlog, any older files the stream missed."""
        self.take(files)
        if 0 < len(files) < self._inbox.files_per_batch:
            self.sweep(max(file.modified for file in files))

    def sweep(self, max_modified_micros: float = math.inf) -> None:
        """Ingest files not yet recorded as processed, roughly ``files_per_batch`` at a time."""
        files_df = self._inbox.listing().filter(
            F.col("modified") <= max_modified_micros
        )
        if self._absorbed.exists():
            files_df = files_df.join(self._absorbed.read(), "path", "left_anti")
        with stage(files_df) as unprocessed:
            num_batches = math.ceil(unprocessed.count / self._inbox.files_per_batch)
            for batch_index in range(num_batches):
                self.take(
                    unprocessed.rows.filter(
                        F.pmod(F.hash("path"), num_batches) == batch_index
                    ).collect()
                )
        if unprocessed.count:
            log.info(
                "absorbed %d files that the stream had not announced", unprocessed.count
            )


def _list_table_files(table: LandedTable) -> DataFrame:
    location = Location(table.spark, table.path)
    if not location.is_folder():
        file_rows = [(location.qualified(), 0)] if location.exists() else []
        return literal_table(table.spark, file_rows, "path string, modified bigint")
    files_df = list_files(table.spark, table.path).filter("size_bytes > 0")
    return files_df.select("path", epoch_micros(F.col("mtime")).alias("modified"))
