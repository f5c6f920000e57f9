"""Transitive dependency analysis over the lineage graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.operators.graphs import (
    connected_components,
    dependency_levels,
    distances_from,
    shortest_paths,
)
from fleetwright.operators.joins import salted_join
from fleetwright.plans.metadata.lineage import (
    get_dataset_usage,
    build_lineage_edges,
    get_job_datasets,
)
from fleetwright.plans.scheduler.runs import broken_jobs
from fleetwright.sources.staging import stage


def compute_downstream_impact(job_defs: DataFrame) -> DataFrame:
    """Return each reachable ``upstream``/``downstream`` dataset pair with its minimum ``hops``."""
    paths = shortest_paths(_build_dataset_edges(job_defs))
    return paths.withColumnsRenamed({"src": "upstream", "dst": "downstream"})


def find_connected_datasets(job_defs: DataFrame) -> DataFrame:
    """Label each dataset with the minimum URN and the size of its connected component."""
    # A job with both inputs and outputs connects all its datasets, so a star graph is sufficient.
    linking_jobs = get_job_datasets(job_defs).filter(
        (F.size("reads") > 0) & (F.size("writes") > 0)
    )
    star_edges = linking_jobs.select(
        F.get("writes", 0).alias("src"),
        F.explode(F.array_union("reads", "writes")).alias("dst"),
    )
    labels = connected_components(star_edges).withColumnRenamed("node", "urn")
    datasets = (
        get_dataset_usage(job_defs).select("urn").distinct().join(labels, "urn", "left")
    )
    labelled = stage(datasets.withColumn("label", F.coalesce("label", "urn"))).rows
    components = labelled.groupBy("label").agg(
        F.min("urn").alias("component"), F.count("*").alias("component_size")
    )
    return salted_join(labelled, components, ["label"]).drop("label")


def find_stale_datasets(job_defs: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Return datasets downstream of failed jobs, with the nearest such job and the job count."""
    # Jobs with the same outputs reach the same datasets, so traverse once per output set.
    origins = stage(
        get_job_datasets(job_defs)
        .join(broken_jobs(job_runs), "job_id")
        .groupBy(F.array_sort("writes").alias("writes"))
        .agg(F.min("job_id").alias("origin"), F.count("*").alias("jobs"))
    ).rows
    start_nodes = origins.select(
        F.struct("origin", "jobs").alias("origin"), F.explode("writes").alias("node")
    )
    nearest = F.min(F.struct("hops", "origin.origin"))
    return (
        distances_from(start_nodes, _build_dataset_edges(job_defs))
        .groupBy(F.col("node").alias("urn"))
        .agg(
            nearest["hops"].alias("distance"),
            nearest["origin"].alias("nearest_job"),
            F.sum("origin.jobs").alias("broken_jobs"),
        )
    )


def compute_build_order(job_defs: DataFrame) -> DataFrame:
    """Return each job's topological ``level``, or a ``status`` explaining why it has none."""
    levels = (
        dependency_levels(_build_job_edges(job_defs))
        .filter("node.is_job")
        .select(F.col("node.name").alias("job_id"), "level", "in_cycle")
    )
    is_isolated = F.isnull("in_cycle")
    status = (
        F.when(F.col("in_cycle"), "in_cycle")
        .when(is_isolated | F.isnotnull("level"), "ordered")
        .otherwise("behind_cycle")
    )
    return job_defs.join(levels, "job_id", "left").select(
        "job_id",
        status.alias("status"),
        F.when(is_isolated, 0).otherwise(F.col("level").cast("int")).alias("level"),
    )


def _build_job_edges(job_defs: DataFrame) -> DataFrame:
    """Build dependency edges that order writers before readers, avoiding their cross product.

    Each dataset's edges are routed through a hub node: writers -> hub -> readers. The hub is, in
    order of preference, a job that both reads and writes the dataset (which avoids a
    self-dependency), its only writer or reader, or the dataset itself as a zero-weight node that
    does not add to the path length.
    """

    def make_node(name: Column, is_job: bool = True) -> Column:
        return F.struct(F.lit(is_job).alias("is_job"), name.alias("name"))

    def job_if_unique(condition: Column) -> Column:
        return F.when(F.count_if(condition) == 1, F.min(F.when(condition, job)))

    usage = get_dataset_usage(job_defs)
    job = F.col("job_id")
    reads = F.col("reads")
    writes = F.col("writes")
    hub_job = F.coalesce(
        F.min(F.when(reads & writes, job)), job_if_unique(writes), job_if_unique(reads)
    )
    hub = F.when(hub_job.isNull(), make_node(F.col("urn"), is_job=False)).otherwise(
        make_node(hub_job)
    )
    hubs = (
        usage.groupBy("urn")
        .agg(
            hub.alias("hub"), (F.bool_or(reads) & F.bool_or(writes)).alias("passed_on")
        )
        .filter("passed_on")
    )
    writer_edge = F.when(
        writes, F.struct(make_node(job).alias("src"), F.col("hub").alias("dst"))
    )
    reader_edge = F.when(
        reads, F.struct(F.col("hub").alias("src"), make_node(job).alias("dst"))
    )
    return (
        salted_join(usage, hubs, ["urn"])
        .select(F.inline(F.array(writer_edge, reader_edge)))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
        .withColumn("length", F.col("dst.is_job").cast("long"))
    )


def _build_dataset_edges(job_defs: DataFrame) -> DataFrame:
    edges = build_lineage_edges(job_defs)
    return edges.select(
        F.col("upstream").alias("src"), F.col("downstream").alias("dst")
    )
