from __future__ import annotations

import random
from os.path import commonprefix

import pytest

from fleetwright.llm.line_dedup import drop_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    are_extra_columns_unchanged,
    generate_prose,
)
from tests.support import collect_rows


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if left == right or not max_edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    offsets = ((1, 0), (0, 1), (1, 1))
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in offsets
    )


def reference_deduplicate(rows: list[tuple], max_edits: int) -> list[tuple]:
    seen, results = [], []
    for doc_id, text in rows:
        lines, removed = text.split("\n"), []
        for line_no, line in enumerate(lines):
            if line.strip():
                removed += [line_no] * any(
                    is_within_edit_distance(line, seen_line, max_edits)
                    for seen_line in seen
                )
                seen.append(line)
        kept_lines = [
            line for line_no, line in enumerate(lines) if line_no not in removed
        ]
        results.append((doc_id, "\n".join(kept_lines), removed))
    return results


def add_typos(rng: random.Random, line: str) -> str:
    """Apply up to three random edits, biased toward the start, middle and end of the line."""
    for _ in range(rng.randrange(4)):
        pos = rng.choice(
            [0, len(line) // 2, len(line) - 1, len(line), rng.randint(0, len(line))]
        )
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "🙂"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@pytest.mark.parametrize(("edits", "longest"), [(1, 9_000), (2, 90)])
def test_removed_lines_match_all_pairs_reference(spark, edits, longest):
    rng = random.Random(edits)
    base_lines = [
        generate_prose(size, size)[:size]
        for size in (1, 2, 5, 6, 11, 31, 32, 33, 34, 64, 65)
    ]
    base_lines += [generate_prose(longest, longest)[:longest], "ab" * 20, "a" * 35]
    texts = [
        "\n".join(add_typos(rng, line) for line in rng.choices(base_lines, k=6))
        for _ in range(45)
    ]
    rows = list(enumerate(texts))
    deduped_df = drop_repeated_lines(documents(spark, rows), edits)
    expected = reference_deduplicate(rows, edits)
    assert collect_rows(deduped_df, "doc_id", "text", "removed_lines") == expected
    assert expected != reference_deduplicate(rows, edits - 1)


def test_handles_edge_case_rows_and_lines_shared_by_all_documents(spark, monkeypatch):
    monkeypatch.setattr("fleetwright.llm.scratch.PIECE_ROWS", 50)
    skewed_rows = [
        (n, f"ok\n\nA text without any id{chr(0x4E00 + n) * (n % 2)}\n")
        for n in range(200)
    ]
    deduped_df = drop_repeated_lines(documents(spark, [*skewed_rows, *EDGE_CASE_ROWS]))
    expected_unchanged = [
        (n, text, 0 if text is None else text.count("\n") + 1, 0)
        for n, text in EDGE_CASE_ROWS
    ]
    results = collect_rows(deduped_df, "doc_id", "text", "n_lines", "n_removed")
    expected_deduped = [(n, "\n", 4, 2) for n in range(1, 200)]
    assert results[len(EDGE_CASE_ROWS) :] == [(0, "ok\n\n", 4, 1), *expected_deduped]
    assert sorted(results[: len(EDGE_CASE_ROWS)], key=repr) == sorted(
        expected_unchanged, key=repr
    )
    assert are_extra_columns_unchanged(deduped_df)


def test_deduplicates_short_lines_and_keeps_blank_lines(spark):
    rows = [
        (1, "Share\n\n \nRead more\nShare\n}"),
        (2, "Shore\n\n \nRead more\n}\nRead more!"),
    ]
    name_collision_df = documents(spark, rows).selectExpr("*", "'x' AS removed_lines")
    assert collect_rows(
        drop_repeated_lines(name_collision_df), "doc_id", "text", "removed_lines"
    ) == [
        (1, "Share\n\n \nRead more\n}", [4]),
        (2, "\n ", [0, 3, 4, 5]),
    ]


def test_empty_input_returns_empty_output(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()
