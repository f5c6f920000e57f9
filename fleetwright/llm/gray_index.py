"""A hierarchical index for Hamming-distance search over 64-bit codes.

Codes that are close in Gray order share most of their bits. Each internal node stores the bits
common to all codes in its subtree that no ancestor already stores. A search accumulates the Hamming
distance as it descends and prunes a subtree once that exceeds the radius (Tang et al., 2015).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fleetwright.llm.batches import concat_ranges

ALL_BITS = np.uint64(2**64 - 1)

_RANK_BITS_PER_LEVEL = 2
_MAX_FRONTIER_SIZE = 1 << 16


class MaskedCodes(NamedTuple):
    """Codes with wildcard bits: ``bits`` is significant only where ``masks`` is set."""

    bits: np.ndarray
    masks: np.ndarray

    @classmethod
    def exactly(cls, codes: np.ndarray) -> MaskedCodes:
        """Create fully specified codes with no wildcard bits."""
        return cls(codes, np.full(len(codes), ALL_BITS))

    def shared(self, starts: np.ndarray) -> MaskedCodes:
        """Return the bits common to each group of codes, given the groups' start offsets."""
        common_ones = np.bitwise_and.reduceat(self.bits & self.masks, starts)
        common_zeros = np.bitwise_and.reduceat(~self.bits & self.masks, starts)
        return MaskedCodes(common_ones, common_ones | common_zeros)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return each code's position in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """An index over one or more ``leaves``, which must be sorted by ascending Gray ``ranks``."""

    def __init__(self, leaves: MaskedCodes, ranks: np.ndarray):
        # Per level, root first: each node's non-inherited bits and the offset of its first child.
        self._levels: list[MaskedCodes] = []
        self._children: list[np.ndarray] = []
        nodes = leaves
        while len(ranks) > 1:
            ranks = ranks >> np.uint64(_RANK_BITS_PER_LEVEL)
            starts = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1]))
            if len(starts) < len(ranks):
                parents = nodes.shared(starts)
                child_offsets = np.append(starts, len(ranks))
                inherited_masks = np.repeat(parents.masks, np.diff(child_offsets))
                self._levels.insert(
                    0, MaskedCodes(nodes.bits, nodes.masks & ~inherited_masks)
                )
                self._children.insert(0, child_offsets)
                nodes, ranks = parents, ranks[starts]
        self._levels.insert(0, nodes)

    def search(
        self, queries: MaskedCodes, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices of the queries and leaves that differ in at most ``radius`` non-wildcard bits.

        Matches are yielded in batches, so memory stays bounded regardless of the match count.
        """
        n_queries = len(queries.bits)
        stack = [
            (
                0,
                np.arange(n_queries),
                np.zeros(n_queries, np.int64),
                np.zeros(n_queries, np.uint8),
            )
        ]
        while stack:
            depth, query_ids, node_ids, distances = stack.pop()
            level = self._levels[depth]
            common_masks = level.masks[node_ids] & queries.masks[query_ids]
            distances = distances + np.bitwise_count(
                (level.bits[node_ids] ^ queries.bits[query_ids]) & common_masks
            )
            within_radius = np.flatnonzero(distances <= radius)
            if depth == len(self._children):
                yield query_ids[within_radius], node_ids[within_radius]
                continue
            first_child = self._children[depth][node_ids[within_radius]]
            fan_out = self._children[depth][node_ids[within_radius] + 1] - first_child
            pair_indices = np.repeat(within_radius, fan_out)
            child_ids = concat_ranges(first_child, fan_out)
            for start in range(0, len(pair_indices), _MAX_FRONTIER_SIZE):
                batch = slice(start, start + _MAX_FRONTIER_SIZE)
                stack.append(
                    (
                        depth + 1,
                        query_ids[pair_indices[batch]],
                        child_ids[batch],
                        distances[pair_indices[batch]],
                    )
                )
