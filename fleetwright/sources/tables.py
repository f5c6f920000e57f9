"""File-based output tables whose writes can be retried after a failure at any point.

Plain files cannot be updated in place, and an interrupted write in Spark's overwrite mode leaves
nothing readable. This module therefore never overwrites or deletes files: an :class:`AppendTable`
only adds files, and a :class:`SnapshotTable` writes each change to a new directory and then commits
metadata that points to it. Each table assumes a single writer at a time.
"""

from __future__ import annotations

import json
import re
import secrets
from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from fleetwright.operators.keyed import conform_to_schema, anti_join_null_safe
from fleetwright.session import clone_session
from fleetwright.sources.formats import PARQUET, TEXT, FileFormat
from fleetwright.sources.landing import literal_table
from fleetwright.sources.locations import Location
from fleetwright.sources.staging import stage

KEYS_PER_RANGE = 10_000_000
KEY_FOLDERS = 4_096

_DELETIONS = "deletions"
_ONLY_PARTITION = "all"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VERSION = re.compile(r"v\d+-[0-9a-f]{8}")


@dataclass(frozen=True)
class Partitioning:
    """Hive-style ``name=VALUE`` partitioning, where VALUE is computed by a SQL expression.

    The ``name`` column is stored only in the directory name, not in the data files. ``share`` is a
    salt expression that spreads a partition across write tasks; the default spreads even identical
    rows. Set it to ``None`` to skip the shuffle when the input is already clustered by partition.
    If ``order`` names a column, files are sorted by it so that filters on it can skip row groups.
    """

    name: str
    expression: str
    share: str | None = "pmod(xxhash64(*, spark_partition_id()), 4)"
    order: str | None = None


def by_day(column: str) -> Partitioning:
    """Partition by the date of a timestamp or date column."""
    return Partitioning("day", f"CAST(`{column}` AS DATE)")


def partition_by_key_range(
    column: str, keys: int = KEYS_PER_RANGE, folders: int = KEY_FOLDERS
) -> Partitioning:
    """Assign ranges of an integer key round-robin to a fixed number of partitions.

    With increasing keys, recent changes touch few partitions, and the partition count stays bounded
    however sparse the keys are. A change rewrites its whole partition, so for a large table size
    ``keys`` to fill one or two files and set ``folders`` to the expected number of ranges.
    """
    salt_expr = f"pmod(`{column}`, {keys}) * 16 DIV {keys}"
    return Partitioning(
        "key_range", f"pmod(`{column}` DIV {keys}, {folders})", salt_expr, column
    )


def input_partition_value() -> Column:
    """Extract VALUE from the ``name=VALUE`` directory of each row's input file."""
    partition_dir = F.substring_index(
        F.substring_index(F.input_file_name(), "/", -2), "/", 1
    )
    return F.substring_index(partition_dir, "=", -1)


@dataclass(frozen=True)
class _TableMetadata:
    """Metadata stored alongside the data, so that a table can be opened from its path alone."""

    schema: StructType
    partitioning: Partitioning | None
    file_format: FileFormat
    folders: dict[str, str] = field(default_factory=dict)

    def with_columns_of(self, rows: DataFrame) -> _TableMetadata:
        data_df = rows.drop(self.partitioning.name) if self.partitioning else rows
        return replace(self, schema=data_df.schema.toNullable())

    def save(self, file: Location) -> None:
        file.create_text(
            json.dumps(asdict(replace(self, schema=self.schema.jsonValue())))
        )

    @classmethod
    def load(cls, file: Location) -> _TableMetadata:
        payload = json.loads(file.read_text())
        return cls(
            StructType.fromJson(payload["schema"]),
            payload["partitioning"] and Partitioning(**payload["partitioning"]),
            FileFormat(**payload["file_format"]),
            payload["folders"],
        )


class _BaseTable(ABC):
    """Base class for tables. ``partitioning`` and ``file_format`` apply only to new tables."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._root = Location(spark, path)
        self._blank = _TableMetadata(StructType(), partitioning, file_format)

    @abstractmethod
    def _stored(self) -> _TableMetadata | None:
        """Load the table metadata, or return ``None`` if the table has never been written."""

    @abstractmethod
    def _folders(self, contents: _TableMetadata) -> dict[str, str]:
        """Map each partition value to its directory, relative to the table root."""

    def _existing(self) -> _TableMetadata:
        metadata = self._stored()
        if metadata is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return metadata

    def _paths(
        self, contents: _TableMetadata, partitions: Collection[str] | None
    ) -> list[str]:
        folders = self._folders(contents)
        selected = (
            folders.keys() if partitions is None else folders.keys() & set(partitions)
        )
        return [f"{self.path}/{folders[partition]}" for partition in sorted(selected)]

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return self._stored() is not None

    def schema(self) -> StructType:
        """Return the stored table's schema."""
        return self._existing().schema

    def conform(self, rows: DataFrame) -> DataFrame:
        """Reorder and cast ``rows`` to the table's schema, if any. Column names must match."""
        metadata = self._stored()
        return (
            rows
            if metadata is None
            else conform_to_schema(rows, metadata.schema, self.path)
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        metadata = self._existing()
        paths = self._paths(metadata, partitions)
        if not paths:
            return literal_table(self.spark, [], metadata.schema)
        return metadata.file_format.read(self.spark, paths, metadata.schema)

    def paths(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the data directories of the whole table, or of the given partitions."""
        return self._paths(self._existing(), partitions)

    def partitions(self) -> set[str]:
        """Return the stored partition values."""
        metadata = self._stored()
        return set(self._folders(metadata)) if metadata else set()

    def partition(self) -> Column:
        """Return an expression for each row's partition value."""
        partitioning = (self._stored() or self._blank).partitioning
        if partitioning is None:
            return F.lit(_ONLY_PARTITION)
        # Avoid ``nullif``: Spark could not merge a group-by on it with an upstream ``distinct``.
        value = F.expr(partitioning.expression).cast("string")
        return F.when(value != "", value).otherwise(_NULL_PARTITION)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``rows``, at most one per directory."""
        if (self._stored() or self._blank).partitioning is None:
            return {_ONLY_PARTITION}
        return {row[0] for row in rows.select(self.partition()).distinct().collect()}


class AppendTable(_BaseTable):
    """An append-only table stored as a standard partitioned directory."""

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, matching columns by name."""
        rows = self.conform(rows)
        metadata = self._stored()
        if metadata is None:
            metadata = self._blank.with_columns_of(rows)
            metadata.save(self._root / "_contents.json")
        _write(rows, self._root, metadata)

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose key is not yet in their partition, making reruns idempotent.

        Only existing rows within the batch's min/max range of the first key are read, so list a
        timestamp or another increasing column first.
        """
        if not self.exists():
            self.append(rows)
            return
        leading_key = F.col(keys[0])
        with stage(rows) as batch:
            min_key, max_key = (
                batch.rows.agg(agg_fn(leading_key)).scalar()
                for agg_fn in (F.min, F.max)
            )
            existing_df = self.read(self.partitions_of(batch.rows))
            pruned_df = existing_df.filter(
                leading_key.isNull() | leading_key.between(min_key, max_key)
            )
            self.append(anti_join_null_safe(batch.rows, pruned_df, keys))

    def _stored(self) -> _TableMetadata | None:
        metadata_file = self._root / "_contents.json"
        return _TableMetadata.load(metadata_file) if metadata_file.exists() else None

    def _folders(self, contents: _TableMetadata) -> dict[str, str]:
        return _list_partition_folders(self._root, contents.partitioning)


class SnapshotTable(_BaseTable):
    """A copy-on-write table with atomic commits.

    Each commit lists the directories it made obsolete in a text manifest under ``deletions``.
    """

    def create(self, rows: DataFrame) -> bool:
        """Create the table from ``rows`` if it does not exist; return whether it was created."""
        is_new = not self.exists()
        if is_new:
            self.replace(rows)
        return is_new

    def replace(self, rows: DataFrame, gathered: bool = False) -> None:
        """Create or replace the table with ``rows``, which may be derived from the table itself."""
        self.replace_partitions(rows, self.partitions(), gathered)

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str] = (), gathered: bool = False
    ) -> None:
        """Overwrite the partitions present in ``rows``, and drop any others in ``partitions``.

        Set ``gathered`` to skip the shuffle when ``rows`` is already clustered by partition.
        """
        version = self._latest_number() + 1
        metadata = (self._stored() or self._blank).with_columns_of(rows)
        version_dir = f"v{version}-{secrets.token_hex(4)}"
        _write(rows, self._root / version_dir, metadata, gathered)
        retained_dirs = {
            name: metadata.folders[name]
            for name in metadata.folders.keys() - set(partitions)
        }
        written_dirs = _list_partition_folders(
            self._root / version_dir, metadata.partitioning
        )
        active_dirs = retained_dirs | {
            name: f"{version_dir}/{folder}" for name, folder in written_dirs.items()
        }
        replace(metadata, folders=active_dirs).save(self._contents_file(version))
        if obsolete_dirs := sorted(
            set(metadata.folders.values()) - set(active_dirs.values())
        ):
            manifest = "".join(
                f"{self.path}/{folder}".rstrip("/") + "\n" for folder in obsolete_dirs
            )
            (self._root / _DELETIONS / f"{version:010d}.txt").create_text(manifest)

    def add_columns(self, columns: Sequence[StructField]) -> None:
        """Add columns without rewriting any data. Existing rows read them as null."""
        metadata = self._existing()
        new_schema = StructType([*metadata.schema, *columns]).toNullable()
        replace(metadata, schema=new_schema).save(
            self._contents_file(self._latest_number() + 1)
        )

    def cast_column(self, name: str, data_type: DataType) -> None:
        """Rewrite the table with one column cast to ``data_type``, without a shuffle.

        The data is already partitioned. Each task reads a single file, so it sorts no more rows
        than the task that wrote that file.
        """
        # Setting the open cost to maxPartitionBytes stops Spark packing several files into a task.
        max_partition_bytes = self.spark.conf.get("spark.sql.files.maxPartitionBytes")
        session = clone_session(
            self.spark, {"spark.sql.files.openCostInBytes": max_partition_bytes}
        )
        source_table = (
            SnapshotTable(session, self.path) if self._existing().partitioning else self
        )
        self.replace(
            source_table.read().withColumn(name, F.col(name).cast(data_type)),
            gathered=True,
        )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by key, rewriting only the affected partitions.

        ``replacing`` lists all keys to delete first, when these go beyond the keys in ``rows``.
        The partition value must be derived from the keys. Both inputs are evaluated more than once,
        so stage them if they are expensive or non-deterministic.
        """
        if not self.exists():
            self.replace(rows)
            return
        delete_keys_df = (rows if replacing is None else replacing).select(*keys)
        affected_partitions = self.partitions_of(delete_keys_df)
        if affected_partitions:
            retained_df = anti_join_null_safe(
                self.read(affected_partitions), delete_keys_df, keys
            )
            self.replace_partitions(
                retained_df.union(self.conform(rows)), affected_partitions
            )

    def deletions(self) -> DataFrame:
        """Read the deletion manifests, with one row per obsolete ``path``."""
        manifest_dir = self._root / _DELETIONS
        if not manifest_dir.exists():
            return literal_table(self.spark, [], "path string")
        return TEXT.read(self.spark, manifest_dir.path, "path string")

    def superseded(self) -> list[str]:
        """Return all unreferenced paths for cleanup, including orphans from interrupted runs."""
        metadata = self._existing()
        active_dirs = set(metadata.folders.values())
        active_versions = {folder.partition("/")[0] for folder in active_dirs}
        names = self._root.names()
        unused = [name for name in names if name.startswith("_contents-")][:-1]
        unused += [
            name
            for name in names
            if _VERSION.fullmatch(name) and name not in active_versions
        ]
        for version_dir in active_versions:
            written_dirs = _list_partition_folders(
                self._root / version_dir, metadata.partitioning
            ).values()
            unused += {
                f"{version_dir}/{folder}" for folder in written_dirs
            } - active_dirs
        return [f"{self.path}/{name}" for name in sorted(unused)]

    def _contents_file(self, version: int) -> Location:
        return self._root / f"_contents-{version:010d}.json"

    def _latest_number(self) -> int:
        files = [name for name in self._root.names() if name.startswith("_contents-")]
        return (
            int(files[-1].removeprefix("_contents-").removesuffix(".json"))
            if files
            else 0
        )

    def _stored(self) -> _TableMetadata | None:
        version = self._latest_number()
        return _TableMetadata.load(self._contents_file(version)) if version else None

    def _folders(self, contents: _TableMetadata) -> dict[str, str]:
        return contents.folders


def append_by_day(
    rows: DataFrame, path: str, time: str, keys: Sequence[str], gathered: bool = False
) -> AppendTable:
    """Append to a day-partitioned table, skipping rows whose ``time`` and ``keys`` are stored."""
    partitioning = replace(by_day(time), share=None) if gathered else by_day(time)
    table = AppendTable(rows.sparkSession, path, partitioning)
    table.append_new(rows, [time, *keys])
    return table


def _write(
    rows: DataFrame, folder: Location, contents: _TableMetadata, gathered: bool = False
) -> None:
    partitioning = contents.partitioning
    if partitioning is None:
        writer = contents.file_format.writer(rows)
    else:
        output_df = rows.withColumn(partitioning.name, F.expr(partitioning.expression))
        if partitioning.share is not None and not gathered:
            # Rebalance to coalesce small partitions into few files and split large ones over tasks.
            salted_df = output_df.withColumn("_share", F.expr(partitioning.share))
            output_df = salted_df.hint("rebalance", partitioning.name, "_share").drop(
                "_share"
            )
        if partitioning.order is not None:
            output_df = output_df.sortWithinPartitions(
                partitioning.name, partitioning.order
            )
        writer = contents.file_format.writer(output_df).partitionBy(partitioning.name)
    # Reusing an attempt ID would also commit any partial output left by a killed write.
    writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
    writer.mode("append").save(folder.path)


def _list_partition_folders(
    folder: Location, partitioning: Partitioning | None
) -> dict[str, str]:
    if partitioning is None:
        return {_ONLY_PARTITION: ""}
    prefix = f"{partitioning.name}="
    names = [name for name in folder.names() if name.startswith(prefix)]
    return {unquote(name.removeprefix(prefix)): name for name in names}
