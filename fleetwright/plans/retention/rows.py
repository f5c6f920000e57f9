"""Row-level retention policies: age-based expiry, keep-last protection and cascading deletes."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from graphlib import TopologicalSorter
from typing import Literal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fleetwright.concurrency import run_concurrently
from fleetwright.functions.times import DAY, timestamp
from fleetwright.operators.joins import Salting
from fleetwright.operators.keyed import union_with_origin
from fleetwright.sources.staging import stage
from fleetwright.sources.tables import SnapshotTable

log = logging.getLogger(__name__)

DEFAULT_MAX_AGE_DAYS = 2

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class KeepLast:
    """Protect the latest timestamp of each ``per`` group among rows matching the ``among`` filter.

    With scope ``table``, every row with that timestamp is protected. With scope ``group``, only
    the rows in that group that also match the filter are protected.
    """

    per: str
    among: str = "true"
    scope: Literal["table", "group"] = "table"


@dataclass(frozen=True)
class ParentRelation:
    """A cascading delete from the parent ``table``, matching its ``key`` to ``foreign_key``."""

    table: str
    key: str
    foreign_key: str


@dataclass(frozen=True)
class RetentionPolicy:
    """Expiry rules for one table. Rows with a null timestamp never expire by age."""

    age_column: str | None = None
    keep_last: KeepLast | None = None
    parent: ParentRelation | None = None


@dataclass(frozen=True)
class Cutoff:
    """Retention cutoff: rows before ``moment`` expire, as do rows at it if ``inclusive``."""

    moment: datetime
    inclusive: bool = True

    @classmethod
    def days_before(cls, run_time: datetime, max_age_days: int | None = None) -> Cutoff:
        """Return the cutoff for ``max_age_days``, using the default if it is None or below 1."""
        is_valid = max_age_days is not None and max_age_days >= 1
        return cls(
            run_time - (max_age_days if is_valid else DEFAULT_MAX_AGE_DAYS) * DAY
        )

    def expires(self) -> Column:
        """Return a non-null expiry predicate for rows from :func:`add_expiry_timestamps`."""
        aged_since = F.col("aged_since")
        cutoff_ts = timestamp(self.moment)
        return aged_since.isNotNull() & (
            aged_since <= cutoff_ts if self.inclusive else aged_since < cutoff_ts
        )


@dataclass(frozen=True)
class PurgeReport:
    """Per-table expired rows and row counts from a purge or dry run."""

    expired: Mapping[str, DataFrame]
    counts: Mapping[str, int]


def get_latest_timestamps(
    df: DataFrame, age_column: str, keep_last: KeepLast
) -> DataFrame:
    """Return the latest timestamp per group among rows matching the ``keep_last`` filter."""
    eligible_df = df.filter(keep_last.among)
    return eligible_df.groupBy(keep_last.per).agg(F.max(age_column).alias(age_column))


def add_expiry_timestamps(
    tables: Mapping[str, DataFrame], policies: Mapping[str, RetentionPolicy]
) -> dict[str, DataFrame]:
    """Add ``aged_since``, the timestamp compared with the cutoff, to each table that has a policy.

    The value is null for protected rows. The parent's timestamp is used when it is earlier.
    """
    transforms = _build_expiry_transforms(
        tables, policies, held=lambda lookup_df: lookup_df
    )
    return {name: transform(tables[name]) for name, transform in transforms.items()}


def count_expired(expiry_dfs: Mapping[str, DataFrame], cutoff: Cutoff) -> DataFrame:
    """Return ``total_rows`` and ``expired_rows`` for each ``table_name``."""
    agg_exprs = [
        F.count("*").alias("total_rows"),
        F.count_if(cutoff.expires()).alias("expired_rows"),
    ]
    totals_df = union_with_origin(
        {name: expiry_dfs[name].agg(*agg_exprs) for name in expiry_dfs}, "table_name"
    )
    return totals_df.select("table_name", "total_rows", "expired_rows")


def resolve_policies(
    table_names: Collection[str], policies: Mapping[str, RetentionPolicy]
) -> dict[str, RetentionPolicy]:
    """Return policies for the listed tables, plus cascade-only ones for unlisted descendants."""
    resolved: dict[str, RetentionPolicy] = {}
    for level in _group_tables_by_depth(policies):
        for name in level:
            policy = policies[name]
            if name in table_names:
                resolved[name] = policy
            elif policy.parent is not None and policy.parent.table in resolved:
                resolved[name] = replace(policy, age_column=None, keep_last=None)
    return resolved


def purge(
    tables: Mapping[str, SnapshotTable],
    policies: Mapping[str, RetentionPolicy],
    cutoff: Cutoff,
    dry_run: bool = False,
) -> PurgeReport:
    """Delete expired rows from all existing tables, or only report them if ``dry_run`` is set.

    Child tables are purged before their parents, so an interrupted run leaves no orphans and the
    next run completes it. Only partitions with both expired and retained rows are read in full and
    rewritten. All directories that contained expired rows are then listed in the table's deletion
    manifest.
    """
    active_policies = {
        name: policies[name]
        for name in policies
        if name in tables and tables[name].exists()
    }
    for name in policies.keys() - active_policies.keys():
        log.warning("skipping the missing table %s", name)
    if not active_policies:
        return PurgeReport({}, {})

    source_dfs = {name: tables[name].read() for name in active_policies}
    transforms = _build_expiry_transforms(
        source_dfs, active_policies, held=lambda lookup_df: stage(lookup_df).rows
    )
    expiry_dfs = {
        name: transform(source_dfs[name]) for name, transform in transforms.items()
    }
    spark = tables[next(iter(active_policies))].spark

    def collect_partition_stats(name: str) -> list[Row]:
        by_partition = expiry_dfs[name].groupBy(
            tables[name].partition().alias("partition")
        )
        agg_exprs = F.count_if(cutoff.expires()).alias("expired"), F.count("*").alias(
            "size"
        )
        return by_partition.agg(*agg_exprs).filter("expired > 0").collect()

    partition_stats = dict(
        zip(
            expiry_dfs,
            run_concurrently(
                spark, [partial(collect_partition_stats, name) for name in expiry_dfs]
            ),
        )
    )
    counts = {
        name: sum(row.expired for row in partition_stats[name])
        for name in partition_stats
    }
    log.info("rows expired by %s: %s", cutoff.moment, counts)

    def rewrite_partitions(name: str) -> None:
        partially_expired = [
            row.partition for row in partition_stats[name] if row.expired < row.size
        ]
        retained_df = transforms[name](tables[name].read(partially_expired)).filter(
            ~cutoff.expires()
        )
        affected_partitions = [row.partition for row in partition_stats[name]]
        tables[name].replace_partitions(
            retained_df.drop("aged_since"), affected_partitions
        )

    if not dry_run:
        for level in reversed(_group_tables_by_depth(active_policies)):
            run_concurrently(
                spark,
                [partial(rewrite_partitions, name) for name in level if counts[name]],
            )
    expired_dfs = {
        name: expiry_dfs[name].filter(cutoff.expires()).drop("aged_since")
        for name in expiry_dfs
    }
    return PurgeReport(expired_dfs, counts)


def _build_expiry_transforms(
    tables: Mapping[str, DataFrame],
    policies: Mapping[str, RetentionPolicy],
    held: Transform,
) -> dict[str, Transform]:
    """Build a transform per table that adds ``aged_since`` to any subset of its rows.

    Lookups computed from full tables (protected timestamps and parent timestamps) are each passed
    through ``held`` once, so the caller can materialize them.
    """
    transforms: dict[str, Transform] = {}
    for level in _group_tables_by_depth(
        {name: policies[name] for name in policies if name in tables}
    ):
        for name in level:
            table_df = tables[name]
            parent = policies[name].parent
            transforms[name] = _build_table_expiry_transform(
                table_df, policies[name], held
            )
            if parent is not None and parent.table in transforms:
                parent_df = transforms[parent.table](tables[parent.table]).select(
                    parent.key, "aged_since"
                )
                lookup_df = held(parent_df.toDF(parent.foreign_key, "_parent"))
                transforms[name] = _cascade_parent_expiry(
                    transforms[name], table_df, lookup_df, parent.foreign_key
                )
    return transforms


def _build_table_expiry_transform(
    table_df: DataFrame, policy: RetentionPolicy, held: Transform
) -> Transform:
    age_ts = timestamp(None) if policy.age_column is None else F.col(policy.age_column)
    if policy.age_column is None or (keep_last := policy.keep_last) is None:
        return lambda df: df.withColumn("aged_since", age_ts)

    join_keys, is_protected = [policy.age_column], F.isnotnull("_latest")
    if keep_last.scope == "group":
        join_keys, is_protected = [keep_last.per, *join_keys], is_protected & F.expr(
            keep_last.among
        )
    latest_df = held(
        get_latest_timestamps(table_df, policy.age_column, keep_last)
        .select(*join_keys)
        .distinct()
    )
    latest_df, salting = latest_df.withColumn("_latest", F.lit(True)), Salting.measure(
        table_df, join_keys
    )
    aged_since = F.when(is_protected, None).otherwise(age_ts).alias("aged_since")
    return lambda df: salting.join(df, latest_df, join_keys, "left").select(
        *df.columns, aged_since
    )


def _cascade_parent_expiry(
    child_transform: Transform, child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> Transform:
    salting = Salting.measure(child_df, [join_key])
    earliest_ts = F.least("aged_since", "_parent")
    columns = *child_df.columns, earliest_ts.alias("aged_since")
    return lambda df: salting.join(
        child_transform(df), parent_df, [join_key], "left"
    ).select(*columns)


def _group_tables_by_depth(
    policies: Mapping[str, RetentionPolicy],
) -> list[tuple[str, ...]]:
    """Group tables into topological levels, with parents before their children."""
    sorter = TopologicalSorter()
    for name, policy in policies.items():
        has_parent = policy.parent is not None and policy.parent.table in policies
        sorter.add(name, *([policy.parent.table] if has_parent else []))
    sorter.prepare()
    levels = []
    while sorter.is_active():
        levels.append(sorter.get_ready())
        sorter.done(*levels[-1])
    return levels
