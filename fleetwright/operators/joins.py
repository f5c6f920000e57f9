"""Joins that spread skewed keys across tasks or avoid reshuffling one side."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import timedelta
from itertools import chain
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.operators.keyed import union_all
from fleetwright.operators.ordered import (
    order_by_time,
    greatest,
    least,
    with_running_aggregates,
)

# A task is not worth splitting below this many rows.
PIECE_ROWS = 100_000

_NUM_KEY_BUCKETS = 4_096
_TYPICAL_MAX_SALTS = 1_024


@dataclass(frozen=True)
class Salting:
    """The number of salts for each skewed hash bucket of a join key. Defaults to no salting."""

    pieces: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], piece_rows: int = PIECE_ROWS
    ) -> Salting:
        """Count the rows in 4,096 hash buckets and salt those that exceed the target size.

        The target is at least ``piece_rows``. Beyond that, it never exceeds the average shuffle
        partition size, however large the table.
        """
        bucket_sizes = dict(df.groupBy(_hash_bucket(keys)).count().collect())
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        target_size = max(
            piece_rows,
            sum(bucket_sizes.values()) / max(_TYPICAL_MAX_SALTS, num_partitions),
        )
        return cls(
            {
                bucket: math.ceil(size / target_size)
                for bucket, size in bucket_sizes.items()
                if size > target_size
            }
        )

    def join(
        self, df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join with one salt per ``df`` row, replicating ``lookup`` rows across their bucket's salts.

        The salt is a hash of the row, so it is deterministic across task retries. The keys must
        have the same types on both sides. A right join emits an unmatched lookup row once for each
        salt that has no match.
        """
        return self._join_salted(self._salted(df, keys), lookup, keys, how)

    @contextmanager
    def held_for_joins(
        self, df: DataFrame, keys: Sequence[str], tasks: int
    ) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function that joins ``df`` with any lookup table, shuffling ``df`` only once.

        The rows are cached in ``tasks`` sorted partitions. Spark recomputes any lost partition.
        """
        partition_cols = [*keys, "_salt"] if self.pieces else keys
        partitioned = self._salted(df, keys).repartition(tasks, *partition_cols)
        cached = partitioned.sortWithinPartitions(*partition_cols).persist()
        try:
            # Materialize the cache, since the planner only sees its partitioning once it is filled.
            cached.count()
            yield lambda lookup: self._join_salted(cached, lookup, keys, "inner")
        finally:
            cached.unpersist()

    def _salted(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        if not self.pieces:
            return df
        return df.withColumn("_salt", F.pmod(F.hash("*"), self._pieces_of(keys)))

    def _join_salted(
        self, salted: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        if not self.pieces:
            return salted.join(lookup, list(keys), how)
        salts = F.explode(F.sequence(F.lit(0), self._pieces_of(keys) - 1))
        return salted.join(
            lookup.withColumn("_salt", salts), [*keys, "_salt"], how
        ).drop("_salt")

    def _pieces_of(self, keys: Sequence[str]) -> Column:
        salts_by_bucket = F.create_map(
            *map(F.lit, chain.from_iterable(self.pieces.items()))
        )
        return F.coalesce(salts_by_bucket[_hash_bucket(keys)], F.lit(1))


class SeenKeys:
    """A growing set of keys that stays partitioned, so an anti join shuffles only the new rows.

    Keys are shuffled once and then cached. Spark recomputes any lost partition from the table that
    was added. Up to ``most_loose`` recent keys are joined uncached, which is cheaper than caching
    such a small batch.
    """

    def __init__(self, keys: Sequence[str], most_loose: int):
        self._keys = list(keys)
        self._most_loose = most_loose
        self._held: list[DataFrame] = []
        self._loose: list[DataFrame] = []
        self._loose_count = 0

    def add(self, df: DataFrame, row_count: int) -> None:
        """Add the keys of a materialized table that has ``row_count`` rows."""
        self._loose.append(df.select(self._keys))
        self._loose_count += row_count
        if self._loose_count > self._most_loose:
            num_partitions = int(
                df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            partitioned = union_all(self._loose).repartition(
                num_partitions, *self._keys
            )
            self._held.append(partitioned.sortWithinPartitions(*self._keys).persist())
            # Materialize the cache, since the planner only sees its partitioning once it is filled.
            self._held[-1].count()
            self._loose, self._loose_count = [], 0

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys have not been added."""
        # Join each cached batch separately, because a union would lose their partitioning.
        for batch in self._held:
            df = df.join(batch, self._keys, "left_anti")
        return (
            df.join(union_all(self._loose), self._keys, "left_anti")
            if self._loose
            else df
        )

    def close(self) -> None:
        """Unpersist the cached keys."""
        for batch in self._held:
            batch.unpersist()


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
    piece_rows: int = PIECE_ROWS,
) -> DataFrame:
    """Run ``df.join(lookup, keys, how)``, salting any keys that are skewed in ``df``.

    Measuring the skew costs one extra pass over the keys of ``df``, which runs eagerly.
    """
    return Salting.measure(df, keys, piece_rows).join(df, lookup, keys, how)


def with_nearest_time(
    df: DataFrame,
    time_col: str,
    events: DataFrame,
    event_time_col: str,
    keys: Sequence[str],
    direction: Literal["before", "after"],
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Add the timestamp of the nearest event strictly before or after each row (an as-of join).

    The added column, named by ``event_time_col``, is null if there is no such event with the same
    keys, or none within ``tolerance``. Both sides are unioned into one timeline, which avoids a
    pairwise join. The keys and timestamps must not be null.
    """
    query_rows = df.select(
        *keys, F.col(time_col).alias("_at"), F.struct(*df.columns).alias("_row")
    )
    event_times = events.select(*keys, F.col(event_time_col).alias("_at")).distinct()
    is_event = F.col("_row").isNull()
    # On timestamp ties, the scan must reach the row before the event, in either direction.
    timeline = query_rows.unionByName(event_times, allowMissingColumns=True).withColumn(
        "_turn", is_event if direction == "before" else ~is_event
    )
    order = order_by_time("_at", "_turn")
    nearest_agg = greatest
    if direction == "after":
        order, nearest_agg = order.backwards(), least
    scanned = with_running_aggregates(
        timeline, keys, order, _found=nearest_agg(F.when(is_event, F.col("_at")))
    )
    time_diff = F.abs(F.col("_found") - F.col("_at"))
    within_tolerance = (
        F.lit(True) if tolerance is None else time_diff <= F.lit(tolerance)
    )
    return scanned.filter(~is_event).select(
        "_row.*", F.when(within_tolerance, F.col("_found")).alias(event_time_col)
    )


def _hash_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_NUM_KEY_BUCKETS)).cast("int")
