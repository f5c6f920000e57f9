"""Skew-resistant window calculations that never put a whole group into one task.

A window partitioned by server or job sorts all rows of its hottest key in a single task. These
operators split the ordering into blocks instead: a window runs within each block, and one summary
row per block carries the result across blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.functions.times import HOUR, period_index


@dataclass(frozen=True)
class BlockOrdering:
    """Sort columns without nulls or ties, and nested block indexes from coarsest to finest."""

    columns: tuple[str, ...]
    blocks: tuple[Column, ...]
    descending: bool = False

    def backwards(self) -> BlockOrdering:
        """Return this ordering with the sort direction reversed."""
        return replace(self, descending=not self.descending)

    @property
    def position(self) -> Column:
        """A single sort key equivalent to the sort columns."""
        return (
            F.struct(*self.columns) if len(self.columns) > 1 else F.col(self.columns[0])
        )


def order_by_time(
    column: str, *tie_breakers: str, block: timedelta = 6 * HOUR
) -> BlockOrdering:
    """Order by a timestamp. A task holds one group's rows for one ``block`` of time."""
    return BlockOrdering((column, *tie_breakers), (period_index(F.col(column), block),))


def order_by_key(column: str) -> BlockOrdering:
    """Order by a unique integer. No task holds more than 2**22 rows of a group, at any scale."""
    return BlockOrdering(
        (column,), (F.shiftright(column, 42), F.shiftright(column, 20))
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that can be computed per block and then combined."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def greatest(value: Column) -> RunningAggregate:
    """Return a running maximum, which is null until the first non-null value."""
    return RunningAggregate(value, F.max, F.greatest)


def least(value: Column) -> RunningAggregate:
    """Return a running minimum, which is null until the first non-null value."""
    return RunningAggregate(value, F.min, F.least)


def total(value: Column) -> RunningAggregate:
    """Return a running sum that starts at 0."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order: BlockOrdering,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add the named aggregates, computed over all preceding rows in each row's group.

    The group columns must not be null.
    """
    # Non-nullable block columns stop the optimiser from adding filters that would make the window's
    # input differ from the summary's, so a shared upstream shuffle runs only once.
    block_cols = {
        f"_block_{level}": F.coalesce(block, F.lit(0))
        for level, block in enumerate(order.blocks)
    }
    scanned = _prefix_scan(
        df.withColumns(block_cols),
        list(group_cols),
        list(block_cols),
        order,
        aggregates,
    )
    return scanned.select(*df.columns, *aggregates)


def with_lag(
    df: DataFrame,
    group_cols: Sequence[str],
    order: BlockOrdering,
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the value of ``input_col`` in the group's previous row, like ``lag``."""
    agg_fn = least if order.descending else greatest
    sortable_value = F.struct(
        order.position.alias("position"), F.col(input_col).alias("value")
    )
    scanned = with_running_aggregates(
        df, group_cols, order, **{output_col: agg_fn(sortable_value)}
    )
    return scanned.withColumn(output_col, F.col(output_col)["value"])


def with_episode(
    df: DataFrame, group_cols: Sequence[str], order: BlockOrdering, is_active: Column
) -> DataFrame:
    """Keep each run of consecutive active rows and the row that ends it, if there is one.

    The rows of a run share an ``episode`` value to group by. ``is_active`` must not be null.
    """
    scanned = with_running_aggregates(
        df,
        group_cols,
        order,
        episode=greatest(F.when(~is_active, order.position)),
        _last_active=greatest(F.when(is_active, order.position)),
    )
    follows_active = F.greatest("_last_active", "episode") == F.col("_last_active")
    return scanned.filter(is_active | follows_active).drop("_last_active")


def _prefix_scan(
    df: DataFrame,
    group_cols: list[str],
    block_cols: list[str],
    order: BlockOrdering,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    keys = group_cols + block_cols
    direction = F.desc if order.descending else F.asc
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*map(direction, order.columns))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_block_df = df.withColumns(
        {
            name: agg.aggregate(agg.value).over(preceding_window)
            for name, agg in aggregates.items()
        }
    )
    if not block_cols:
        return within_block_df

    block_summaries = df.groupBy(*keys).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    carry_aggs = {
        f"_carried_{name}": replace(agg, value=F.col(name))
        for name, agg in aggregates.items()
    }
    carry_df = _prefix_scan(
        block_summaries,
        group_cols,
        block_cols[:-1],
        replace(order, columns=(block_cols[-1],)),
        carry_aggs,
    )
    return within_block_df.join(carry_df.select(*keys, *carry_aggs), keys).withColumns(
        {
            name: agg.combine(F.col(name), F.col(f"_carried_{name}"))
            for name, agg in aggregates.items()
        }
    )
