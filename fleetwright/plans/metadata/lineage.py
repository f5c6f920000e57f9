"""Dataset lineage derived from the inputs and outputs that jobs declare."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.urns import declared_urn, table_urn, urn_parts
from fleetwright.sources.landing import literal_table
from fleetwright.sources.named_tables import CatalogTable
from fleetwright.sources.tables import SnapshotTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EmitReport:
    """The lineage edge table and the declarations dropped because they resolve to no URN."""

    edges: SnapshotTable
    dropped: DataFrame


@dataclass(frozen=True)
class JobLineage:
    """A job's inputs and output as ``schema.table``. The output defaults to the published table."""

    job_id: str
    inputs: Sequence[str]
    output: str | None = None


def get_job_datasets(job_defs: DataFrame) -> DataFrame:
    """Return each ``job_id`` with the distinct URNs that it ``reads`` and ``writes``."""

    def distinct_urns(declarations_col: str) -> Column:
        urns = F.array_distinct(
            F.array_compact(F.transform(declarations_col, declared_urn))
        )
        return F.coalesce(urns, F.array())

    return job_defs.select(
        "job_id",
        distinct_urns("inlets").alias("reads"),
        distinct_urns("outlets").alias("writes"),
    )


def get_dataset_usage(job_defs: DataFrame) -> DataFrame:
    """Return one row per ``job_id`` and ``urn``, with boolean ``reads`` and ``writes`` flags."""
    usage = get_job_datasets(job_defs).withColumn(
        "urn", F.explode(F.array_union("reads", "writes"))
    )
    return usage.withColumns(
        {
            col_name: F.array_contains(col_name, F.col("urn"))
            for col_name in ("reads", "writes")
        }
    )


def count_jobs_per_dataset(job_defs: DataFrame) -> DataFrame:
    """Count the ``jobs`` that declare each ``urn`` as an input or output."""
    return get_dataset_usage(job_defs).groupBy("urn").agg(F.count("*").alias("jobs"))


def build_dataset_registry(job_defs: DataFrame) -> DataFrame:
    """Return each declared dataset with its URN components and its reader and writer counts."""
    return (
        get_dataset_usage(job_defs)
        .groupBy("urn")
        .agg(
            F.count_if("reads").alias("readers"), F.count_if("writes").alias("writers")
        )
        .select("urn", *urn_parts(F.col("urn")), "readers", "writers")
    )


def build_lineage_edges(job_defs: DataFrame) -> DataFrame:
    """Build an edge from each of a job's inputs to each of its outputs, without a shuffle."""
    return (
        get_job_datasets(job_defs)
        .withColumn("upstream", F.explode("reads"))
        .select("job_id", "upstream", F.explode("writes").alias("downstream"))
    )


def find_invalid_declarations(job_defs: DataFrame) -> DataFrame:
    """Return declarations with no URN, keyed by ``job_id``, ``side`` and 1-based ``position``."""
    declarations_by_side = F.create_map(
        F.lit("inlets"), "inlets", F.lit("outlets"), "outlets"
    )
    return (
        job_defs.select(
            "job_id", F.explode(declarations_by_side).alias("side", "declarations")
        )
        .select(
            "job_id",
            "side",
            F.posexplode("declarations").alias("position", "declaration"),
        )
        .filter(declared_urn(F.col("declaration")).isNull())
        .withColumn("position", F.col("position") + 1)
    )


def emit_lineage(job_defs: DataFrame, edges_path: str) -> EmitReport:
    """Replace the stored edges for these jobs only, including jobs that no longer have any."""
    edges = SnapshotTable(job_defs.sparkSession, edges_path)
    edges.upsert(build_lineage_edges(job_defs), ["job_id"], replacing=job_defs)
    dropped = find_invalid_declarations(job_defs)
    if count := dropped.count():
        log.info("dropped %d declarations that name no dataset", count)
    return EmitReport(edges, dropped)


def record_job_lineage(
    spark: SparkSession,
    job_id: str,
    inputs: Sequence[str],
    output: str,
    edges_path: str,
) -> None:
    """Upsert a job's lineage edges from ``inputs`` to ``output``, all given as ``schema.table``."""
    table_edges = literal_table(
        spark,
        [(job_id, input_table, output) for input_table in inputs],
        "job_id string, upstream string, downstream string",
    )
    edges = table_edges.withColumns(
        {c: table_urn(F.col(c)) for c in ("upstream", "downstream")}
    )
    SnapshotTable(spark, edges_path).upsert(edges, ["job_id"])


def publish_with_lineage(
    df: DataFrame, table: CatalogTable, lineage: JobLineage, edges_path: str
) -> DataFrame:
    """Create or replace a catalog table, record its lineage, and read it back by name."""
    table.replace(df)
    published = table.spark.catalog.getTable(table.name)
    output = lineage.output or f"{published.database}.{published.name}"
    record_job_lineage(table.spark, lineage.job_id, lineage.inputs, output, edges_path)
    return table.read()
