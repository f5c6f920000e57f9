from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from fleetwright.llm import simhash
from fleetwright.llm.gray_index import GrayIndex, MaskedCodes, gray_rank
from fleetwright.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    are_extra_columns_unchanged,
    generate_prose,
)
from tests.support import get_physical_plan, get_sample_data_dir, collect_values


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + 3]).encode(), 42).intdigest()
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows: list[tuple], radius: int) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = [{code} for code in set(fingerprints)]
    for code in set(fingerprints):
        neighbors = [
            members
            for members in groups
            if any((code ^ x).bit_count() <= radius for x in members)
        ]
        groups = [members for members in groups if members not in neighbors] + [
            set().union(*neighbors)
        ]

    def get_min_doc_id(code: int) -> int | None:
        (group,) = (members for members in groups if code in members)
        ids = [
            row[0]
            for row, row_code in zip(rows, fingerprints)
            if row_code in group and row[0] is not None
        ]
        return min(ids, default=None)

    return [
        (row[0], code, get_min_doc_id(code)) for row, code in zip(rows, fingerprints)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build a chain of near-duplicates, unrelated texts, exact duplicates and one very long text."""
    words = generate_prose(0, 400).split()
    near_duplicates = [" ".join(words[i:] + words[:i][::-1]) for i in range(120)]
    texts = [
        *near_duplicates,
        *[generate_prose(n, n) for n in range(1, 40)],
        *[generate_prose(7, 90)] * 30,
        generate_prose(8, 40_000),
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def test_groups_match_all_pairs_reference(spark, rows):
    actual = simhash.find_near_duplicate_groups(
        documents(spark, rows), cell_size=8
    ).collect()
    expected = reference_groups(rows, 2)
    assert Counter(
        (doc_id, code % 2**64, group) for doc_id, code, group in actual
    ) == Counter(expected)
    codes_by_id = {doc_id: code for doc_id, code, _ in expected}
    assert any(
        (code ^ codes_by_id[group]).bit_count() > 2 for _, code, group in expected[:120]
    )


def test_keeps_exactly_one_row_per_group(spark, rows):
    deduped_df = simhash.drop_near_duplicates(documents(spark, rows))
    representatives = {
        (doc_id, code)
        for doc_id, code, group in reference_groups(rows, 2)
        if doc_id == group
    }
    assert Counter(collect_values(deduped_df, "doc_id")) == Counter(
        doc_id for doc_id, _ in representatives
    )
    assert are_extra_columns_unchanged(deduped_df)


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64)
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


@pytest.mark.parametrize("radius", [0, 2, 5])
@pytest.mark.parametrize("partly_known", [False, True])
def test_index_search_matches_brute_force(radius, partly_known):
    rng = np.random.default_rng(radius)

    def generate_sparse_codes(num_draws: int) -> np.ndarray:
        return np.bitwise_and.reduce(
            rng.integers(2**64, size=(num_draws, 900), dtype=np.uint64)
        )

    codes = np.unique(
        rng.choice(generate_sparse_codes(1)[:5], 900) ^ generate_sparse_codes(5)
    )
    codes = codes[np.argsort(gray_rank(codes))]
    leaves = (
        MaskedCodes(codes, ~generate_sparse_codes(3)[: len(codes)])
        if partly_known
        else MaskedCodes.exactly(codes)
    )
    batches = GrayIndex(leaves, gray_rank(codes)).search(leaves, radius)
    differing_bits = (codes[:, None] ^ codes) & leaves.masks[:, None] & leaves.masks
    expected = np.argwhere(np.bitwise_count(differing_bits) <= radius)
    assert sorted(pair for batch in batches for pair in zip(*batch)) == list(
        map(tuple, expected)
    )


def test_drop_near_duplicates_shuffles_text_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs_df = read_table(session, get_sample_data_dir("sf0.001"), "documents")
    post_join_plan, join, _ = get_physical_plan(
        simhash.drop_near_duplicates(docs_df)
    ).partition("Join")
    assert join and "Aggregate" in post_join_plan and "Exchange" not in post_join_plan
