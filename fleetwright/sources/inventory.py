"""Distributed file listing that runs on the executors and returns a DataFrame.

Directories are traversed breadth-first, one level per pass, so parallelism scales with the width of
the tree and the listing is never collected on one node. PyArrow must support the file system.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.paths import parent
from fleetwright.functions.times import from_epoch_micros
from fleetwright.operators.keyed import union_all
from fleetwright.sources.landing import literal_table
from fleetwright.sources.locations import Location
from fleetwright.sources.staging import stage, staging_only_the_result
from fleetwright.sources.tables import SnapshotTable

_DIRECTORIES_PER_TASK = 200
_LISTING_BATCH_SIZE = 10_000


@staging_only_the_result
def list_entries(spark: SparkSession, root: str, hidden: bool = False) -> DataFrame:
    """Recursively list each entry's relative ``path``, ``is_dir``, ``size_bytes`` and UTC ``mtime``.

    File contents are not read. Names that start with ``.`` or ``_`` are included only when
    ``hidden`` is set, which is required to detect empty directories correctly.
    """
    location = Location(spark, root)
    if not location.exists():
        raise FileNotFoundError(f"there is no folder at {root}")
    level_dfs = []
    dirs_df = literal_table(spark, [[""]], "path string")
    dir_count = 1
    while dir_count:
        partitioned_df = dirs_df.repartition(
            -(-dir_count // _DIRECTORIES_PER_TASK), "path"
        )
        level = stage(
            _children(partitioned_df, location.uri(), hidden),
            directories=F.count_if("is_dir"),
        )
        level_dfs.append(level.rows)
        dirs_df = level.rows.filter("is_dir").select("path")
        dir_count = level.measures["directories"]
    return union_all(level_dfs).withColumn("mtime", from_epoch_micros(F.col("mtime")))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the full ``path``, ``size_bytes`` and UTC ``mtime`` of non-hidden files under a root."""
    path = F.concat(F.lit(Location(spark, root).qualified() + "/"), "path").alias(
        "path"
    )
    return (
        list_entries(spark, root)
        .filter(~F.col("is_dir"))
        .select(path, "size_bytes", "mtime")
    )


def refresh_inventory(
    spark: SparkSession, root: str, inventory_path: str
) -> SnapshotTable:
    """Overwrite the inventory table with the current listing of ``root``."""
    inventory = SnapshotTable(spark, inventory_path)
    inventory.replace(list_files(spark, root))
    return inventory


def compute_usage_by_folder(inventory_df: DataFrame) -> DataFrame:
    """Aggregate total size, file count and latest mtime per ``folder``, excluding subfolders."""
    return inventory_df.groupBy(parent(F.col("path")).alias("folder")).agg(
        F.sum("size_bytes").alias("total_bytes"),
        F.count("*").alias("files"),
        F.max("mtime").alias("newest_mtime"),
    )


def _children(dirs_df: DataFrame, uri: str, hidden: bool) -> DataFrame:
    """List the immediate children of each directory, treating a deleted directory as empty."""

    def iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        filesystem, root = FileSystem.from_uri(uri)
        for batch in batches:
            for directory in batch["path"].to_pylist():
                selector = FileSelector(f"{root}/{directory}", allow_not_found=True)
                for entry in filesystem.get_file_info(selector):
                    if hidden or not entry.base_name.startswith((".", "_")):
                        path = f"{directory}/{entry.base_name}".removeprefix("/")
                        mtime_micros = entry.mtime_ns and entry.mtime_ns // 1_000
                        yield path, entry.type == FileType.Directory, entry.size, mtime_micros

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_types = {
            "path": "string",
            "is_dir": "bool",
            "size_bytes": "int64",
            "mtime": "int64",
        }
        for chunk in batched(iter_entries(batches), _LISTING_BATCH_SIZE):
            yield pa.record_batch(list(zip(*chunk)), schema=pa.schema(arrow_types))

    schema = "path string, is_dir boolean, size_bytes bigint, mtime bigint"
    return dirs_df.mapInArrow(list_partition, schema)
