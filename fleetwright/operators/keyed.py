"""Union, join and deduplication operators that match rows by key and columns by name."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_DUPLICATE_BUCKETS = 1 << 22
_ROWS_PER_TASK = 500_000
_SPLITS_PER_TASK = 8
_PARTITION_GROUPS = 4_096


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_origin(
    dfs_by_name: Mapping[str, DataFrame], origin_col: str
) -> DataFrame:
    """Union the named DataFrames, recording each row's source name in ``origin_col``."""
    return union_all(
        df.withColumn(origin_col, F.lit(name)) for name, df in dfs_by_name.items()
    )


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Reorder and cast ``df`` to a table's schema, which must have the same column names."""
    mismatched_cols = set(schema.names) ^ set(df.columns)
    if mismatched_cols:
        raise ValueError(
            f"the rows and the table {table_name} differ in {sorted(mismatched_cols)}"
        )
    return df.to(schema)


def semi_join_null_safe(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key occurs in ``other_df``, using null-safe equality."""
    return _filter_by_keys(df, other_df, keys, "left_semi")


def anti_join_null_safe(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not occur in ``other_df``, using null-safe equality."""
    return _filter_by_keys(df, other_df, keys, "left_anti")


def deduplicate_by_partition(
    df: DataFrame, key: str, partition_col: Column, task_rows: int = _ROWS_PER_TASK
) -> DataFrame:
    """Deduplicate ``df`` and cluster it by ``partition_col`` in one shuffle of the full rows.

    Duplicate rows must have equal keys. A first pass over the keys counts the rows of the output
    partitions, hashed into a fixed number of groups. The counts determine how many tasks are needed
    to keep each under ``task_rows``, and the task boundaries. This balances the tasks and writes
    few files per partition, without the extra pass ``repartitionByRange`` needs to sample the rows.

    Only hot keys, with more duplicates than fit in a task, are deduplicated before that shuffle.
    They are identified by 22-bit hashes, which bounds the size of the broadcast.
    """
    group = F.pmod(F.hash(partition_col), F.lit(_PARTITION_GROUPS))
    key_counts = df.groupBy(group.alias("_group"), key).agg(
        F.count("*").alias("_copies")
    )
    is_hot_key = F.col("_copies") > task_rows
    shuffle_count = F.when(is_hot_key, 1).otherwise(F.col("_copies"))
    group_counts = (
        key_counts.groupBy("_group")
        .agg(F.sum("_copies"), F.sum(shuffle_count))
        .collect()
    )
    group_sizes = {group_id: size for group_id, _, size in group_counts}
    total_rows = sum(size for _, size, _ in group_counts)
    shuffle_rows = sum(group_sizes.values())
    if shuffle_rows < total_rows:
        bucket = F.pmod(F.hash(key), F.lit(_DUPLICATE_BUCKETS))
        hot_buckets = key_counts.filter(is_hot_key).select(bucket.alias("_crowded"))
        join_args = F.broadcast(hot_buckets.distinct()), bucket == F.col("_crowded")
        df = df.join(*join_args, "left_anti").union(
            df.join(*join_args, "left_semi").distinct()
        )
    # Target half-full tasks, since a task boundary cannot divide a split or a row's duplicates.
    num_tasks = max(
        math.ceil(2 * total_rows / task_rows),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    offset = _split_offset(
        group, key, group_sizes, math.ceil(task_rows / _SPLITS_PER_TASK)
    )
    task_id = (offset / (shuffle_rows // num_tasks + 1)).cast("int")
    return (
        df.withColumn("_task", task_id)
        .repartitionById(num_tasks, "_task")
        .distinct()
        .drop("_task")
    )


def max_row_per_key(df: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    """Return the row with the greatest ``rank`` for each key. ``rank`` must not be null.

    Unlike a ranking window, this partially aggregates skewed keys before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    max_rows = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), rank).alias("_best")
    )
    return max_rows.select(*keys, "_best.*").select(*df.columns)


def _split_offset(
    group: Column, key: str, group_sizes: Mapping[int, int], split_rows: int
) -> Column:
    """Return the start offset of a row's split, with rows ordered by group and then by key hash.

    A group of up to ``split_rows`` rows is a single split, so its partitions stay in one task.
    """
    cumulative_sizes = accumulate(
        (group_sizes.get(group_id, 0) for group_id in range(_PARTITION_GROUPS)),
        initial=0,
    )
    group_offsets = F.expr(f"array({', '.join(map(str, cumulative_sizes))})")
    # A live source may gain rows in a group that was empty when it was counted.
    group_size = F.greatest(group_offsets[group + 1] - group_offsets[group], F.lit(1))
    split_index = F.floor(F.pmod(F.xxhash64(key), group_size) / split_rows)
    return group_offsets[group] + split_index * split_rows


def _filter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other_df.select(*[F.col(key).alias(f"_other_{key}") for key in keys])
    return df.join(
        other_keys, [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys], how
    )
