"""Individual catalog and lineage ingestion steps. Both are read-only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwright.plans.metadata import catalog, lineage
from fleetwright.sources.landing import LandedTable, read_table


def catalog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest harvest's table records, excluding tables only in the stored catalog."""
    harvests = LandedTable(spark, data_dir, "catalog_columns")
    return catalog.table_records(catalog.latest_harvest(harvests))


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently declared lineage edges, excluding those stored for retired jobs."""
    return lineage.build_lineage_edges(read_table(spark, data_dir, "job_defs"))
