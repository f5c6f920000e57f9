"""Test conversation repair against a search over all edit sequences. All conversations are synthetic."""

from __future__ import annotations

import heapq
import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwright.llm import conversation_repair, turn_edits
from fleetwright.llm.conversation_repair import (
    repair_conversations,
    build_repaired_turns,
)
from fleetwright.llm.queries import repair_and_check
from fleetwright.llm.tables import SCHEMAS
from fleetwright.llm.turn_edits import EditCosts
from tests.llm.corpus import documents
from tests.support import collect_rows


def conversations(spark, rows):
    return documents(spark, rows, SCHEMAS["conversations"])


def brute_force_repair(
    rows: list[tuple[str, str, str | None]], costs: EditCosts = EditCosts()
) -> tuple:
    """Return the cost, edit script and resulting turns of the minimum-cost repair.

    Each row is (role, text, fault). Ties go to the lexicographically smallest edit script.
    """
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, edit_script, position, turns = heapq.heappop(heap)
        role_codes = "".join(role[:1] or " " for role, _ in turns)
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or (position, role_codes[-1:]) in visited
        ):
            continue
        visited.add((position, role_codes[-1:]))
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, edit_script, turns
        transitions = [
            (costs.insert, "I", 0, [(new_role, "")])
            for new_role in ("user", "assistant")
        ]
        for role, text, fault in rows[position : position + 1]:
            transitions.append((costs.delete, "D", 1, []))
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                transitions.append((penalty, "K", 1, [(role, text)]))
                for new_role in ("user", "assistant"):
                    transitions.append(
                        (costs.rerole + penalty, "R", 1, [(new_role, text)])
                    )
        for edit_cost, edit_code, consumed, emitted in transitions:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    edit_script + edit_code,
                    position + consumed,
                    (*turns, *emitted),
                ),
            )


def reference_reports(rows: list[tuple]) -> dict[int | None, tuple]:
    """Return the expected ``repair_and_check`` output for each conversation."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is not None, turn, role or "", text or ""))
    return {
        conv_id: _reference_report(sorted(turns))
        for conv_id, turns in turns_by_conv.items()
    }


def _reference_report(rows: list[tuple]) -> tuple:
    labeled_rows, seen = [], set()
    for _, _, role, text in rows:
        stripped_text = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults = {
            "blank": not stripped_text,
            "duplicate": (role, text) in seen,
            "truncated": not stripped_text.endswith((".", "!", "?")),
        }
        labeled_rows.append(
            (role, text, next((name for name in faults if faults[name]), None))
        )
        seen.add((role, text))
    turn_numbers = {turn for has_turn, turn, _, _ in rows if has_turn}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = [sum(row[2] == name for row in labeled_rows) for name in faults]
    illegal_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(labeled_rows)
    )
    cost, edit_script, turns = brute_force_repair(labeled_rows)
    digest = sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
    return gaps, *fault_counts, illegal_transitions, cost, edit_script, digest


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.tuples(st.sampled_from("suuaat"), st.sampled_from("kkktx")), min_size=1
    ),
    st.integers(1, 5),
    st.just(EditCosts())
    | st.builds(EditCosts, *[st.integers(min_cost, 3) for min_cost in (0, 0, 1, 0)]),
)
def test_edits_match_brute_force_for_any_block_size(rows, block_rows, costs):
    encoded_rows = "".join(map("".join, rows))
    block_width = 2 * block_rows
    blocks = [
        encoded_rows[i : i + block_width]
        for i in range(0, len(encoded_rows), block_width)
    ]
    checkpoints = turn_edits.compute_checkpoints(
        [turn_edits.crossings(block, costs) for block in blocks], costs
    )
    edits = [
        edit
        for block_number, (block, checkpoint) in enumerate(zip(blocks, checkpoints), 1)
        for edit in turn_edits.edits(
            block, *checkpoint, block_number == len(blocks), costs
        )
    ]
    faults = {"k": None, "t": "truncated", "x": "blank"}
    cost, edit_script, _ = brute_force_repair(
        [(role, "", faults[fault_code]) for role, fault_code in rows], costs
    )
    assert "".join(edit.letter for edit in edits) == edit_script
    assert sum(edit.cost for edit in edits) == cost


def test_edits_match_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (1, "user", "Hello?"),
        (2, "user", "Hello!"),
        (5, "user", "And then"),
        (6, "assistant", " \n"),
    ]
    edits_df = repair_conversations(
        conversations(spark, [(7, *turn) for turn in turns])
    )
    columns = "position", "edit", "cost", "fault", "skipped", "illegal"
    assert [row[1:] for row in collect_rows(edits_df, *columns)] == [
        ("K", 0, None, 0, False),
        ("K", 0, None, 0, False),
        ("D", 2, "duplicate", 0, True),
        ("R", 1, None, 0, True),
        ("D", 2, "truncated", 2, True),
        ("D", 2, "blank", 0, False),
    ]
    assert [row[2:] for row in collect_rows(build_repaired_turns(edits_df))] == [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("assistant", "Hello!"),
    ]


def test_low_insert_cost_adds_empty_turns(spark):
    rows = [
        (1, 0, "assistant", "One."),
        (1, 1, "user", "Two."),
        (1, 2, "user", "Three."),
    ]
    edits_df = repair_conversations(
        conversations(spark, rows), EditCosts(rerole=9, delete=9, insert=1)
    )
    assert [
        row[1:]
        for row in collect_rows(edits_df, "position", "edit", "turn", "role", "text")
    ] == [
        ("I", None, "user", ""),
        ("K", 0, "assistant", "One."),
        ("K", 1, "user", "Two."),
        ("I", None, "assistant", ""),
        ("K", 2, "user", "Three."),
        ("I", None, "assistant", ""),
    ]


def test_edge_case_and_long_conversations_match_brute_force(spark, monkeypatch):
    rng = random.Random(0)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "tool",
        "agent",
        "User",
        "漢",
        "",
        None,
    ]

    def generate_row(conv_id: int | None, size: int) -> tuple:
        texts = [
            f"Text {rng.randrange(size)}{suffix}"
            for suffix in (".", "?", "!\r\n", "", ".\xa0")
        ]
        text = rng.choice([*texts, *texts[:3], None, "", " \t"])
        return conv_id, rng.choice([None, *range(-2, size)]), rng.choice(roles), text

    sizes = {n: rng.randint(1, 12) for n in range(150)} | {None: 9, 500: 400}
    rows = [
        generate_row(conv_id, size)
        for conv_id, size in sizes.items()
        for _ in range(size)
    ]
    rows += [(501, None, "user", "Again.")] * 300
    rows += [
        (502, 2**61, "user", "é" * 3_000_000 + "."),
        (502, 2**62, "assistant", "Yes."),
    ]

    block_sizes = []
    original_crossings = conversation_repair._crossings

    def record_block_sizes(df, *args):
        block_sizes.extend(collect_rows(df.selectExpr("size(rows)")))
        return original_crossings(df, *args)

    monkeypatch.setattr(conversation_repair, "_crossings", record_block_sizes)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    report = collect_rows(repair_and_check(conversations(session, rows)))
    assert len(report) == len(sizes) + 2
    assert {row[0]: row[1:] for row in report} == reference_reports(rows)
    assert max(block_sizes) == (20,)


def test_handles_empty_input_and_rejects_zero_insert_cost(spark):
    assert repair_and_check(conversations(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="inserting"):
        EditCosts(insert=0)
