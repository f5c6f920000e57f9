"""Catalog and lineage queries over the landed column metadata and job definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwright.plans.defaults import resolve_work_dir
from fleetwright.plans.metadata import dependencies, lineage
from fleetwright.sources.landing import LandedTable, read_table

_MIRRORED_TABLES = ("ledger", "payments", "access_log")


def dataset_urns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset registry, parsing each URN into platform, name and environment."""
    return lineage.build_dataset_registry(_read_job_defs(spark, data_dir))


def lineage_emit(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Store each job's declared inputs and outputs as lineage edges, and return the edge table."""
    path = f"{resolve_work_dir(spark, work_dir)}/lineage_edges"
    return lineage.emit_lineage(_read_job_defs(spark, data_dir), path).edges.read()


def lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dataset's downstream datasets and their distance, for impact analysis."""
    return dependencies.compute_downstream_impact(_read_job_defs(spark, data_dir))


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group datasets into connected components that can be migrated or rebuilt independently."""
    return dependencies.find_connected_datasets(_read_job_defs(spark, data_dir))


def job_build_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort jobs into topological levels by data dependency, flagging those blocked by cycles."""
    return dependencies.compute_build_order(_read_job_defs(spark, data_dir))


def stale_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the potentially stale datasets downstream of jobs whose latest run failed."""
    job_runs = read_table(spark, data_dir, "job_runs")
    return dependencies.find_stale_datasets(_read_job_defs(spark, data_dir), job_runs)


def _read_job_defs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_defs")
