"""Mix sources to target weights, writing shards that are each a representative sample of the mix.

Each source's documents are concatenated in a seeded random order, repeated for as many epochs as
its target requires, and split into blocks. This gives an exact block quota per source. A binary
tree over the output shards splits the quotas with one multivariate hypergeometric draw per node,
matching the distribution of a global shuffle of all blocks (Sanders, 1998). Each shard then takes
its own range of every source's permuted blocks and shuffles its documents locally.

The result is independent of partitioning and row order, so reruns and task retries are
deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.numbers import floor_div
from fleetwright.llm.batches import Columns, map_batches, concat_ranges
from fleetwright.llm.scratch import stage_and_release_shuffle
from fleetwright.llm.tables import null_to_empty, row_key, unique_column_name
from fleetwright.operators.ordered import BlockOrdering, with_running_aggregates, total
from fleetwright.sources.landing import literal_table

Source = str | None
Weights = Mapping[Source, float]

_MAX_SOURCES = 100_000
# NumPy's sampler requires fewer than a billion items, so the block size grows to respect this limit.
_MAX_BLOCKS = 900_000_000


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: which documents are sampled, how many times, and into which shards.

    ``members`` has one row per input row, with its ``key``, ``size``, ``source_size`` and ``target``.
    ``draws`` has one row for each time a ``key`` is sampled, with its ``epoch`` and ``shard``.
    """

    members: DataFrame
    draws: DataFrame
    shards: int
    seed: int

    def shuffled(self) -> DataFrame:
        """Return the draws in the same order as :meth:`apply`, with their sort key in ``place``."""
        sorted_df = self._arranged(
            self.draws.select(_sample_struct().alias("draw")), "draw"
        )
        return sorted_df.select("draw.*", self._place("draw").alias("place"))

    def apply(
        self,
        documents: DataFrame,
        shard_column: str | None = None,
        order_column: str | None = None,
    ) -> DataFrame:
        """Return the sampled rows with all columns, in an order independent of the partition count.

        ``shard_column`` adds the shard id, and ``order_column`` adds a global sort key. Either
        replaces an existing column of the same name.
        """
        draw_col = unique_column_name(documents, "draw")
        sampled_df = documents.join(
            self.draws.select(_sample_struct().alias(draw_col)),
            _member_key() == F.col(draw_col)["key"],
        )
        optional_cols = (shard_column, F.col(draw_col)["shard"]), (
            order_column,
            self._place(draw_col),
        )
        extra_cols = {name: value for name, value in optional_cols if name}
        return (
            self._arranged(sampled_df, draw_col).withColumns(extra_cols).drop(draw_col)
        )

    def _place(self, draw_col: str) -> Column:
        shard = F.col(draw_col)["shard"].cast("long")
        draw_hash = F.xxhash64(F.lit(self.seed), draw_col)
        return F.shiftleft(shard, 32) + F.shiftrightunsigned(draw_hash, 32)

    def _arranged(self, df: DataFrame, draw_col: str) -> DataFrame:
        """Distribute contiguous shard ranges evenly over partitions and shuffle each shard locally."""
        num_partitions = min(
            self.shards, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        partition_id = floor_div(
            F.col(draw_col)["shard"].cast("long") * num_partitions, self.shards
        ).cast("int")
        return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
            self._place(draw_col), draw_col
        )


def word_count() -> Column:
    """Count the words in ``text``, splitting on ASCII whitespace. Null text counts as 0."""
    return F.regexp_count(null_to_empty(), F.lit(r"[^\x20\x09-\x0D]+"))


def compute_capped_targets(
    sizes: Mapping[Source, int], weights: Weights, budget: float, max_epochs: float
) -> dict[Source, Fraction]:
    """Allocate the budget by weight, capping sources at ``max_epochs`` and redistributing the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("a weight must not be negative")
    positive_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_budget = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        allocation = remaining_budget * positive_weights[source] / remaining_weight
        targets[source] = min(allocation, Fraction(max_epochs) * sizes[source])
        remaining_budget = remaining_budget - targets[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def plan_mix(
    documents: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    fraction: float = 1.0,
    max_epochs: float = 3,
    size: Column | None = None,
    block_size: int = 4_096,
    shard_size: int = 4_000_000,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``fraction`` times the total size, measured in words unless ``size`` is given.

    ``weights`` may be a callable that receives the sources in code point order, nulls last. Sources
    without a weight are excluded. Documents are never split, so a source can miss its target by up
    to half a document. Documents of size 0, such as null texts, are never sampled. Null is treated
    as a regular source, and rows with the same source, id and text are sampled together. Each text
    is counted in a single task regardless of length. Empty input produces an empty mix.
    """
    spark = documents.sparkSession
    size_expr = F.zeroifnull(word_count() if size is None else size).cast("long")
    doc_sizes_df = stage_and_release_shuffle(
        documents.select(_member_key().alias("key"), size_expr.alias("size"))
    ).rows
    sizes = _collect_source_sizes(doc_sizes_df)
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = compute_capped_targets(
        sizes, weights, Fraction(fraction) * sum(sizes.values()), max_epochs
    )
    rounded_targets = [round(targets[source]) for source in sizes]

    sources_df = literal_table(
        spark,
        zip(
            range(len(sizes)),
            sizes,
            sizes.values(),
            map(float, targets.values()),
            rounded_targets,
        ),
        "source_no int, source string, source_size bigint, target double, wanted bigint",
    )
    members_df = doc_sizes_df.join(
        F.broadcast(sources_df), F.col("key.source").eqNullSafe(F.col("source"))
    )

    block_size = max(block_size, math.ceil(sum(rounded_targets) / _MAX_BLOCKS))
    quotas = [-(-target // block_size) for target in rounded_targets]
    num_shards = max(math.ceil(sum(rounded_targets) / shard_size), 1)
    blocks_df = _assign_blocks_to_shards(spark, quotas, num_shards, seed)
    with stage_and_release_shuffle(
        _copies(members_df, block_size, seed)
    ) as staged_copies:
        assigned_df = staged_copies.rows.join(blocks_df, ["source_no", "block"])
        staged_draws = stage_and_release_shuffle(
            assigned_df.select("key", "epoch", "shard")
        )
    return MixPlan(
        members_df.select("key", "size", "source_size", "target"),
        staged_draws.rows,
        num_shards,
        seed,
    )


def compute_shard_quotas(
    quotas: Sequence[int], num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts for all preceding shards and for this shard.

    Each tree node has its own seed, so shards can traverse the tree independently and still get
    consistent results. Shard sizes differ by at most one block.
    """
    counts = np.array(quotas, np.int64)
    offsets = np.zeros_like(counts)
    total_blocks = sum(quotas)
    low = 0
    high = num_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_size = (
            total_blocks * middle // num_shards - total_blocks * low // num_shards
        )
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_size)
        if shard < middle:
            counts, high = left_counts, middle
        else:
            offsets = offsets + left_counts
            counts = counts - left_counts
            low = middle
    return offsets, counts


def _collect_source_sizes(doc_sizes_df: DataFrame) -> dict[Source, int]:
    totals_df = (
        doc_sizes_df.groupBy("key.source")
        .sum("size")
        .orderBy(F.asc_nulls_last("source"))
    )
    sizes = dict(totals_df.take(_MAX_SOURCES + 1))
    if len(sizes) > _MAX_SOURCES:
        raise ValueError(f"more than {_MAX_SOURCES} sources; group them before mixing")
    return sizes


def _copies(members_df: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Return one row per sampled document and ``epoch``, with the ``block`` it starts in.

    The final partial epoch includes a document if its midpoint falls before the target.
    """
    grouped_df = (
        members_df.filter("size > 0 AND wanted > 0")
        .groupBy("key", "source_no", "source_size", "wanted")
        .agg(F.sum("size").alias("size"))
        .withColumn("lot", F.xxhash64(F.lit(seed), "key"))
    )
    # Sum 4,096 hash ranges per source in parallel so that a large source does not cause task skew.
    hash_ordering = BlockOrdering(("lot", "key"), (F.shiftright("lot", 52),))
    offsets_df = with_running_aggregates(
        grouped_df, ["source_no"], hash_ordering, start=total(F.col("size"))
    )
    in_partial_epoch = 2 * F.col("start") + F.col("size") < 2 * (
        F.col("wanted") % F.col("source_size")
    )
    num_epochs = floor_div(
        F.col("wanted"), F.col("source_size")
    ) + in_partial_epoch.cast("long")
    offset = F.col("epoch") * F.col("source_size") + F.col("start")
    return (
        offsets_df.filter(num_epochs > 0)
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), num_epochs.cast("int") - 1))
        )
        .select(
            "key", "epoch", "source_no", floor_div(offset, block_size).alias("block")
        )
    )


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: list[int], num_shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to every ``block`` of every source."""
    rng = np.random.default_rng(seed)
    sizes = np.maximum(np.array(quotas, np.int64), 1)
    # Draw i of a source maps to block (stride * i + offset) mod size. This is a permutation when
    # stride and size are coprime.
    strides, offsets = rng.integers(sizes), rng.integers(sizes)
    while (has_common_factor := np.gcd(strides, sizes) > 1).any():
        strides += has_common_factor

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                starts, counts = compute_shard_quotas(quotas, num_shards, shard, seed)
                source = np.repeat(np.arange(len(counts)), counts)
                block = (
                    strides[source] * concat_ranges(starts, counts) + offsets[source]
                ) % sizes[source]
                yield {
                    "source_no": source,
                    "block": block,
                    "shard": np.full(len(block), shard),
                }

    return map_batches(
        spark.range(num_shards), assign_blocks, "source_no int, block bigint, shard int"
    )


def _member_key() -> Column:
    return F.struct("source", row_key().alias("document"))


def _sample_struct() -> Column:
    return F.struct("key", "epoch", "shard")
