"""Helpers for staging and joining intermediate tables with minimal disk usage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.operators.joins import PIECE_ROWS, salted_join
from fleetwright.sources.staging import StagedData, stage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_MAX_BROADCAST_KEYS = 500_000


def stage_and_release_shuffle(df: DataFrame, **metrics: Column) -> StagedData:
    """Stage ``df`` in the shared directory and clean up its upstream shuffle files.

    Spark otherwise keeps shuffle files until their plan is garbage-collected, so a multi-step job
    would need disk space for all of its shuffles at once.
    """
    with _temporary_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return stage(df, **metrics)


def broadcast_if_small(keys: StagedData) -> DataFrame:
    """Add a broadcast hint to a small table of fixed-width keys; larger ones use a shuffle join."""
    return F.broadcast(keys.rows) if keys.count <= _MAX_BROADCAST_KEYS else keys.rows


def skew_join(
    staged: StagedData, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join with the hot keys of ``staged`` salted, skipping salting if it fits in one task."""
    if staged.count <= PIECE_ROWS:
        return staged.rows.join(lookup_df, keys, how)
    return salted_join(staged.rows, lookup_df, keys, how, PIECE_ROWS)


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        # If the value was already set, the caller that set it (possibly another thread) restores it.
        if previous_value != value:
            spark.conf.set(name, previous_value)
