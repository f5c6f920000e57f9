"""Landing tables, each stored as a ``NAME.parquet`` file or directory under the data directory.

Spark cannot skip Parquet row groups on ``TIMESTAMP_NTZ`` columns, so a time filter on an
unpartitioned table causes a full scan. Large tables should therefore be partitioned by the day of a
timestamp or date column, in directories such as ``COLUMN_day=2023-08-19``, nested if there are
several partition columns. Time range queries can then use partition pruning.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from fleetwright.functions.times import SECOND, timestamp
from fleetwright.sources import schemas
from fleetwright.sources.locations import Location

_DAY_PARTITION_SUFFIX = "_day"


@dataclass(frozen=True)
class LandedTable:
    """A landing table with a declared schema. Its file listing is cached on first use.

    Rows are deduplicated on the ``repeats_by`` columns. Filters on those columns are still pushed
    down to the scan, so include any time columns used for filtering along with the key.
    """

    spark: SparkSession = field(repr=False)
    data_dir: str
    name: str
    repeats_by: Sequence[str] = ()

    @property
    def path(self) -> str:
        """The path of the table's file or directory."""
        return f"{self.data_dir}/{self.name}.parquet"

    @cached_property
    def folder_times(self) -> list[str]:
        """The timestamp columns that the table is partitioned on by day, outermost first."""
        day_cols = [
            name
            for name in self._stored.columns
            if name.endswith(_DAY_PARTITION_SUFFIX)
        ]
        return [name.removesuffix(_DAY_PARTITION_SUFFIX) for name in day_cols]

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self._presented(self._stored)

    def covering(
        self, time_col: str, start: datetime | None, end: datetime | None
    ) -> DataFrame:
        """Read the day partitions from ``start`` to ``end``; may include rows outside the range."""
        if time_col not in self.folder_times:
            return self.read()
        day = F.col(time_col + _DAY_PARTITION_SUFFIX).cast("date")
        partition_filter = day.isNotNull()
        if start is not None:
            partition_filter &= day >= timestamp(start).cast("date")
        if end is not None:
            partition_filter &= day <= timestamp(end).cast("date")
        return self._presented(self._stored.where(partition_filter))

    def last_day(self, time_col: str) -> DataFrame:
        """Read the latest day partition of ``time_col``, or all rows if not partitioned on it."""
        if time_col not in self.folder_times:
            return self.read()
        day = F.col(time_col + _DAY_PARTITION_SUFFIX).cast("date")
        (latest_day,) = self._stored.agg(F.max(day)).first()
        return self._presented(self._stored.where(day == F.lit(latest_day)))

    def read_files(self, paths: Sequence[str]) -> DataFrame:
        """Read only the given files of the table."""
        if not paths:
            return literal_table(self.spark, [], schemas.TABLE_SCHEMAS[self.name])
        escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
        reader = self.spark.read.schema(schemas.TABLE_SCHEMAS[self.name])
        return reader.parquet(*escaped_paths, recursiveFileLookup=True)

    def follow(self, reader: DataStreamReader, **options: object) -> DataFrame:
        """Load the table's files as a stream with ``reader``, including all subdirectories."""
        # The file stream source rejects a plain path to a single file, but accepts a matching glob.
        glob = f"{self.data_dir}/{{{self.name}.parquet}}"
        return reader.load(glob, recursiveFileLookup=True, **options)

    def land(self, rows: DataFrame, time_cols: Sequence[str]) -> LandedTable:
        """Append rows, partitioned by the day of each of ``time_cols``; return the updated table.

        Files are sorted by the first column, so filters on an increasing key also skip row groups.
        """
        if Location(self.spark, self.path).exists():
            current = replace(self)
            if current.folder_times != list(time_cols) and not current.read().isEmpty():
                raise ValueError(
                    f"{self.path} has day folders for {current.folder_times}, not {time_cols}"
                )
        day_cols = {
            name + _DAY_PARTITION_SUFFIX: F.col(name).cast("date") for name in time_cols
        }
        conformed_df = rows.to(StructType.fromDDL(schemas.TABLE_SCHEMAS[self.name]))
        rebalanced_df = conformed_df.withColumns(day_cols).hint("rebalance", *day_cols)
        sorted_df = rebalanced_df.sortWithinPartitions(
            *day_cols, conformed_df.columns[0]
        )
        sorted_df.write.partitionBy(*day_cols).parquet(self.path, mode="append")
        return replace(self)

    @cached_property
    def _stored(self) -> DataFrame:
        return self.spark.read.schema(schemas.TABLE_SCHEMAS[self.name]).parquet(
            self.path
        )

    def _presented(self, raw_df: DataFrame) -> DataFrame:
        df = raw_df.drop(*[name + _DAY_PARTITION_SUFFIX for name in self.folder_times])
        return df.dropDuplicates(list(self.repeats_by)) if self.repeats_by else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return LandedTable(spark, data_dir, name).read()


def read_polls(
    spark: SparkSession, data_dir: str, name: str, since: datetime | None
) -> DataFrame:
    """Read a polled table, optionally from ``since`` onwards, pruning older day partitions."""
    table = LandedTable(spark, data_dir, name)
    time_col = schemas.POLL_TIME_COLUMNS[name]
    if since is None:
        return table.read()
    return table.covering(time_col, since, None).where(
        F.col(time_col) >= timestamp(since)
    )


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = 1_000,
    max_file_age: timedelta = timedelta.max,
) -> DataFrame:
    """Stream a landing table as its files arrive. By default, files of any age are read.

    This requires the stream to track every file path. With ``max_file_age``, it tracks only files
    within that age of the newest one, and ignores older files after its first run.
    """
    return LandedTable(spark, data_dir, name).follow(
        spark.readStream.format("parquet").schema(schemas.TABLE_SCHEMAS[name]),
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=f"{max_file_age // SECOND}s",
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as a job report, without Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
