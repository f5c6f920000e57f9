"""Near-duplicate detection using SimHash fingerprints and a Gray-order index.

Fingerprints are deduplicated first, so any number of exact copies takes one index entry. The
distinct fingerprints are sorted by Gray rank and partitioned into *cells*. The upper index levels,
built on the bits common to each cell, identify the cell pairs that may contain neighbors. Each
candidate pair is then searched on the lower levels as one bounded unit of work. The search is
exact: it uses no banding or sampling.

Null text is treated as empty text: it has no words and a fingerprint of zero. Every input row
produces one output row, including duplicates. Null IDs are ignored when choosing a group's
minimum ID.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.llm.batches import (
    Columns,
    to_bytes_array,
    map_batches,
    map_text_batches,
)
from fleetwright.llm.gray_index import GrayIndex, MaskedCodes, gray_rank
from fleetwright.llm.scratch import stage_and_release_shuffle, skew_join
from fleetwright.llm.tables import row_key
from fleetwright.operators.graphs import connected_components
from fleetwright.sources.staging import StagedData, staging_only_the_result

# The cell size is increased as needed to stay within this limit, which bounds the upper index size.
_MAX_FULL_CELLS = 1 << 18
_FINGERPRINTS_PER_TASK = 1 << 24
_NEIGHBOURS_PER_COPY = 16
_SHINGLE_BATCH_SIZE = 1 << 15
_SEED = 42


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_size: int = 8_192,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the minimum ID in the connected component. ``cell_size`` controls how the
    work is partitioned and does not affect the result.
    """
    return _assign_representatives(
        documents, shingle_words, max_distance, cell_size
    ).select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_size: int = 8_192,
) -> DataFrame:
    """Keep exactly one row per group, the one with the minimum ID, preserving all columns.

    Ties between rows with the same ID and text are broken arbitrarily.
    """
    grouped = _assign_representatives(documents, shingle_words, max_distance, cell_size)
    representatives = grouped.filter(F.col("document") == F.col("leader")).select(
        "leader"
    )
    keyed_df = documents.select(row_key().alias("key"), F.struct("*").alias("row"))
    matched_df = keyed_df.join(
        representatives.distinct(), F.col("key") == F.col("leader")
    )
    # The join output is already partitioned by "leader", so the text is not shuffled again.
    return matched_df.dropDuplicates(["leader"]).select("row.*")


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each ``document`` key and ``fingerprint``, the bitwise majority of its shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        hashes = b"".join(
            _compute_simhash(text, shingle_words)
            for text in to_bytes_array(batch["text"])
        )
        return {
            "document": batch["document"],
            "fingerprint": np.frombuffer(hashes, np.int64),
        }

    schema = "document struct<doc_id bigint, text_hash int>, fingerprint bigint"
    return map_text_batches(
        documents, [row_key().alias("document")], fingerprint_batch, schema
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for chunk in batched(shingles, _SHINGLE_BATCH_SIZE):
        hashes = np.array(
            [xxhash.xxh64_intdigest(shingle, _SEED) for shingle in chunk], np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


@staging_only_the_result
def _assign_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int, cell_size: int
) -> DataFrame:
    """Return each ``document`` key, its ``fingerprint`` and its representative's key (``leader``)."""
    nulls_last_key = F.struct(
        F.isnull("document.doc_id").alias("anonymous"), "document"
    )
    fingerprints = stage_and_release_shuffle(
        compute_fingerprints(documents, shingle_words)
    )
    distinct = stage_and_release_shuffle(
        fingerprints.rows.groupBy("fingerprint").agg(
            F.min(nulls_last_key).alias("first")
        )
    )
    components = connected_components(
        _build_similarity_edges(distinct, max_distance, cell_size)
    )
    labeled = stage_and_release_shuffle(
        distinct.rows.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    min_keys = stage_and_release_shuffle(
        labeled.rows.groupBy("label").agg(F.min("first").alias("least"))
    )
    connected = skew_join(labeled, min_keys.rows, ["label"]).select(
        "fingerprint", "least"
    )
    representatives = distinct.rows.join(connected, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least", "first")["document"].alias("leader")
    )
    return skew_join(
        fingerprints, stage_and_release_shuffle(representatives).rows, ["fingerprint"]
    )


def _build_similarity_edges(
    fingerprints: StagedData, radius: int, cell_size: int
) -> DataFrame:
    """Return ``src``, ``dst`` edges with the same connectivity as all pairs within ``radius``."""
    cell_size = max(cell_size, math.ceil(fingerprints.count / _MAX_FULL_CELLS))
    cells = stage_and_release_shuffle(
        _partition_into_cells(fingerprints.rows, cell_size)
    ).rows
    pairs = stage_and_release_shuffle(
        _find_candidate_cell_pairs(cells.drop("members"), radius)
    )
    num_partitions = max(
        fingerprints.rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(pairs.count * cell_size / _FINGERPRINTS_PER_TASK),
    )

    def join_members(df: DataFrame, side: str) -> DataFrame:
        members = cells.select(
            F.col("cell").alias(side), F.col("members").alias(f"{side}_members")
        )
        return (
            members.repartition(num_partitions, side)
            .join(df, side)
            .repartition(num_partitions, "high", "copy")
        )

    # Replicate cells with many neighbors so that each replica is searched by only a few of them.
    row_number = F.row_number().over(Window.partitionBy("high").orderBy("low"))
    salted_pairs = pairs.rows.withColumn(
        "copy", F.ceil(row_number / _NEIGHBOURS_PER_COPY)
    )
    replicas = salted_pairs.select("high", "copy").distinct()
    joined = join_members(salted_pairs, "low").join(
        join_members(replicas, "high"), ["high", "copy"]
    )
    return map_batches(
        joined, partial(_search_cells, radius=radius), "src bigint, dst bigint"
    )


def _partition_into_cells(fingerprints: DataFrame, cell_size: int) -> DataFrame:
    """Split Gray-ordered fingerprints into cells, keyed by first rank, with their common bits."""

    def build_cell(codes: np.ndarray) -> Columns:
        bits, mask = MaskedCodes.exactly(codes).shared(np.array([0]))
        unsigned_columns = {"cell": gray_rank(codes[:1]), "bits": bits, "mask": mask}
        signed_columns = {
            name: value.view(np.int64) for name, value in unsigned_columns.items()
        }
        return {**signed_columns, "members": [codes.tobytes()]}

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = np.empty(0, np.uint64)
        min_cell_size = cell_size // 4
        for batch in batches:
            buffer = np.append(buffer, _to_uint64(batch["fingerprint"]))
            while len(buffer) > cell_size:
                # Split where the highest rank bit changes to maximize the common bits on each side.
                ranks = gray_rank(buffer[min_cell_size : cell_size + 1])
                end = min_cell_size + 1 + np.argmax(ranks[1:] ^ ranks[:-1])
                yield build_cell(buffer[:end])
                buffer = buffer[end:]
        if len(buffer):
            yield build_cell(buffer)

    ranked_df = fingerprints.select(
        "fingerprint", _gray_sort_key(F.col("fingerprint")).alias("rank")
    )
    sorted_df = ranked_df.repartitionByRange("rank").sortWithinPartitions("rank")
    return map_batches(
        sorted_df,
        split_partition,
        "cell bigint, bits bigint, mask bigint, members binary",
    )


def _find_candidate_cell_pairs(summaries: DataFrame, radius: int) -> DataFrame:
    """Return cell pairs ``low <= high`` whose common bits differ in at most ``radius`` positions."""
    # Small enough to collect: three integers per cell, and at most 4 * _MAX_FULL_CELLS cells plus
    # one per partition.
    table = summaries.toArrow()
    order = np.argsort(_to_uint64(table["cell"]))
    broadcast_summaries = summaries.sparkSession.sparkContext.broadcast(
        [_to_uint64(table[name])[order] for name in ("cell", "bits", "mask")]
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        cells, bits, masks = broadcast_summaries.value
        index = GrayIndex(MaskedCodes(bits, masks), cells)
        for batch in batches:
            query_codes = MaskedCodes(
                _to_uint64(batch["bits"]), _to_uint64(batch["mask"])
            )
            for query_idx, leaf_idx in index.search(query_codes, radius):
                low = batch["cell"].to_numpy()[query_idx]
                high = cells[leaf_idx].view(np.int64)
                yield {"low": low[low <= high], "high": high[low <= high]}

    return map_batches(summaries, search_partition, "low bigint, high bigint")


def _search_cells(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[Columns]:
    indexed_cell = None
    for batch in batches:
        members = zip(batch["low_members"], batch["high_members"], strict=True)
        for cell, pair in zip(batch["high"].to_numpy(), members, strict=True):
            query_codes, index_codes = (
                np.frombuffer(side.as_py(), np.uint64) for side in pair
            )
            if cell != indexed_cell:
                indexed_cell = cell
                index = GrayIndex(
                    MaskedCodes.exactly(index_codes), gray_rank(index_codes)
                )
            for query_idx, leaf_idx in index.search(
                MaskedCodes.exactly(query_codes), radius
            ):
                src, dst = _reduce_to_star_edges(
                    query_codes[query_idx], index_codes[leaf_idx]
                )
                yield {"src": src.view(np.int64), "dst": dst.view(np.int64)}


def _reduce_to_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to at most one edge per node, so dense groups shuffle fewer edges."""
    nodes, endpoints = np.unique(np.append(src, dst), return_inverse=True)
    src_roots, dst_roots = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (src_roots != dst_roots).any():
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src_roots = roots[src_roots]
        dst_roots = roots[dst_roots]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _gray_sort_key(code: Column) -> Column:
    """Return the Gray rank with its sign bit flipped, so signed ordering matches rank ordering."""
    rank = F.aggregate(
        F.lit([1, 2, 4, 8, 16, 32]),
        code,
        lambda acc, shift: acc.bitwiseXOR(
            F.call_function("shiftrightunsigned", acc, shift)
        ),
    )
    return rank.bitwiseXOR(F.lit(-(2**63)))


def _to_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().view(np.uint64)
