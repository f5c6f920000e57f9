"""Exact integer arithmetic and hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers give a standard error below one percent in at most 8 KiB per sketch.
_HLL_LG_CONFIG_K = 14


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Floor-divide by a positive integer, preserving the 64-bit precision that ``/`` would lose."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a null-aware 64-bit hash of the columns.

    ``xxhash64`` skips nulls, so on its own it gives ('a', null) and (null, 'a') the same hash.
    """
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return F.expr(f"xxhash64({seed}, {hash_args})")


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _HLL_LG_CONFIG_K
    )
