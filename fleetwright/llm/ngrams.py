"""Task-local n-gram utilities: sorting, sharding, and compact serialization for shuffles.

N-grams are stored as the columns of a word id array whose last row holds the predicted words.
Dropping the last row gives their contexts, and dropping the first gives the next lower order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from fleetwright.llm.batches import (
    TokenizedTexts,
    build_byte_class_table,
    concat_ranges,
)

UNKNOWN, START, END = range(3)
FIRST_WORD_ID = 3

# A token is a run of letters and digits, or a run of ASCII punctuation and symbols.
_TOKEN_CLASS_TABLE = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]", rb"[!-~]")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def tokenize_texts(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts for the language model, preserving case."""
    return TokenizedTexts.split(texts, _TOKEN_CLASS_TABLE)


def extract_ngrams(ids: np.ndarray, n_tokens: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each word and ``END`` token. ``n_tokens`` includes ``END``."""
    sizes = n_tokens + order - 1
    starts = np.cumsum(sizes) - sizes
    padded = np.full(sizes.sum(), START, np.int64)
    padded[concat_ranges(starts + order - 1, n_tokens - 1)] = ids
    padded[starts + sizes - 1] = END
    target_indices = np.flatnonzero(padded != START)
    return np.stack([padded[target_indices - lag] for lag in reversed(range(order))])


@dataclass(frozen=True)
class ShardLayout:
    """Maps n-grams to shards. All word ids must be below ``id_limit``.

    N-grams are sharded by the word before the predicted one, which co-locates each n-gram with its
    backoff n-grams. Hot words (``busy``) are salted by the preceding word across ``spread`` shards.
    A hot word's bigrams, bounded by the vocabulary size, are replicated to each of those shards.
    """

    busy: np.ndarray
    spread: np.ndarray
    shards: int
    id_limit: int

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the lookup shard for each n-gram. For bigrams, this is the first replica."""
        salt = (
            _hash_ids(ngrams[-3]) % self._spread_of(ngrams[-2])
            if len(ngrams) > 2
            else 0
        )
        return (_hash_ids(ngrams[-2]) + salt) % self.shards

    def homes(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of n-gram indices and shard ids, with one entry per replica."""
        indices = np.arange(ngrams.shape[1])
        shard_ids = self.shard_of(ngrams)
        if len(ngrams) > 2:
            return indices, shard_ids
        replica_counts = self._spread_of(ngrams[0])
        return (
            np.repeat(indices, replica_counts),
            concat_ranges(shard_ids, replica_counts) % self.shards,
        )

    def _spread_of(self, ids: np.ndarray) -> np.ndarray:
        return np.append(self.spread, 1)[find_key_indices(self.busy, ids)]


def find_key_indices(keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in the sorted ``keys``, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(query_keys), -1)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, indices, -1)


def compute_sort_keys(ngrams: np.ndarray) -> np.ndarray:
    """Encode n-grams as order-preserving integers, replacing prefixes with ranks to avoid overflow."""
    keys = ngrams[0]
    for ids in ngrams[1:]:
        radix = int(ids.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix > 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + ids
    return keys


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1))


def sum_ngram_counts(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the distinct n-grams in ascending order, with their summed counts as an extra row."""
    keys = compute_sort_keys(ngrams)
    sort_indices = np.argsort(keys)
    starts = find_run_starts(keys[sort_indices])
    return np.vstack(
        [
            ngrams.take(sort_indices[starts], axis=1),
            np.add.reduceat(counts[sort_indices], starts),
        ]
    )


def pack_by_shard(
    shard_ids: np.ndarray, table: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Group the table's columns by shard, preserving order, and yield each shard id and payload."""
    sort_indices = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    for indices in np.split(sort_indices, find_run_starts(shard_ids[sort_indices]))[1:]:
        yield int(shard_ids[indices[0]]), pack(*table.take(indices, axis=1))


def pack(sorted_row: np.ndarray, *other_rows: np.ndarray) -> bytes:
    """Serialize equal-length rows, delta-encoding the first and compressing by byte plane."""
    rows = [row.astype("<u8") for row in (np.diff(sorted_row, prepend=0), *other_rows)]
    widths = [max(-(-int(row.max(initial=0)).bit_length() // 8), 1) for row in rows]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        size=sum(widths) * len(sorted_row)
    )
    planes = (
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for row, width in zip(rows, widths)
        for plane in _to_byte_planes(row)[:width]
    )
    return bytes([*widths, 0]) + b"".join(planes) + stream.flush()


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize the output of ``pack``."""
    widths, _, compressed = packed.partition(b"\0")
    data = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        sum(widths), -1
    )
    planes = iter(data)
    table = np.zeros((len(widths), data.shape[1]), "<i8")
    for row, width in zip(table, widths):
        for plane in _to_byte_planes(row)[:width]:
            plane[:] = next(planes)
    table[0] = np.cumsum(table[0])
    return table


def _to_byte_planes(row: np.ndarray) -> np.ndarray:
    return row.view(np.uint8).reshape(-1, 8).T


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return (ids.astype(np.uint64) * _HASH_MULTIPLIER >> np.uint64(33)).astype(np.int64)
