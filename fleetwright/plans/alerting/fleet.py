"""Combine the findings of several monitors into one alert table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetwright.operators.keyed import union_all
from fleetwright.plans.availability import status
from fleetwright.plans.hosts import clusters, memory


def fleet_alerts(
    probes: DataFrame, collector_lines: DataFrame, mentions: Sequence[str] = ()
) -> DataFrame:
    """Union outage, cluster and memory alerts. Urgent outage alerts include ``mentions``."""
    memory_breaches = memory.find_memory_breaches(
        memory.parse_processes(collector_lines)
    )
    return union_all(
        [
            status.outage_alerts(status.classify(probes), mentions),
            clusters.cluster_alerts(
                clusters.degraded(clusters.parse_members(collector_lines))
            ),
            memory.memory_alerts(memory_breaches),
        ]
    )
