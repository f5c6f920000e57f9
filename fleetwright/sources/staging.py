"""Materialize intermediate results in the cluster's shared checkpoint directory.

A staged table survives executor loss, gives every downstream step the same rows, and has accurate
size statistics that Spark can use to decide whether to broadcast it.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from dataclasses import dataclass
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetwright.sources.locations import PrivateFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_staging_folders: ContextVar[list[PrivateFolder]] = ContextVar("passes")


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="fleetwright-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_staging_folder(spark: SparkSession, prefix: str) -> PrivateFolder:
    """Return a uniquely named staging directory under the checkpoint directory."""
    return PrivateFolder(spark, shared_folder(spark), prefix)


@dataclass(frozen=True)
class StagedData:
    """A materialized DataFrame. When used as a context manager, its files are deleted on exit."""

    rows: DataFrame
    count: int
    measures: dict[str, Any]
    folder: PrivateFolder

    def discard(self) -> None:
        """Delete the staged files; ``rows`` cannot be read afterwards."""
        self.folder.remove()

    def __enter__(self) -> StagedData:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


def stage(rows: DataFrame, **measures: Column) -> StagedData:
    """Materialize ``rows``, computing the row count and named aggregates in the same pass."""
    spark = rows.sparkSession
    folder = create_staging_folder(spark, "staged")
    _scoped_staging_folders.get([]).append(folder)
    observation = Observation()
    agg_exprs = [expr.alias(name) for name, expr in measures.items()]
    rows.observe(observation, F.count("*").alias("_rows"), *agg_exprs).write.parquet(
        folder.path
    )
    metrics = observation.get
    staged_df = spark.read.schema(rows.schema).parquet(folder.path)
    return StagedData(staged_df, metrics.pop("_rows"), metrics, folder)


def staging_only_the_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate an operator to stage its result and delete any intermediate tables it staged."""

    @wraps(operator)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        inner_folders = []
        outer_folders = _scoped_staging_folders.get([])
        token = _scoped_staging_folders.set(inner_folders)
        try:
            result = stage(operator(*args, **kwargs))
            outer_folders.append(inner_folders.pop())
            return result.rows
        finally:
            _scoped_staging_folders.reset(token)
            for folder in inner_folders:
                folder.remove()

    return wrapper
