"""Find the minimum-cost edits that give a block of chat turns a valid role order.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
A four-state automaton accepts these sequences. A backward pass computes a vector of per-state costs
for each row. A forward pass then picks the optimal edits, breaking ties alphabetically.

A block is encoded as two characters per row: the role's initial, then ``k`` if the row can be kept,
``t`` if it is truncated and keeping it incurs a penalty, or ``x`` if it must be deleted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# The minimum cost from each state to a valid end of the conversation.
CostVector = tuple[float, ...]

# For each entry state of a block, the reachable (exit state, cost) pairs,
# sorted lexicographically by edit sequence.
BlockTransitions = Sequence[Sequence[tuple[int, int]]]


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit. Keeping a row is free; ``truncated`` is added if a truncated row is retained."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )


class Edit(NamedTuple):
    """A row edit (Delete, Keep, Rerole or Insert before), with its cost and resulting state."""

    row_no: int
    letter: str
    cost: int
    state: int

    @property
    def next_row(self) -> int:
        """The index of the row that the next edit applies to."""
        return self.row_no + (self.letter != "I")


def crossings(block: str, costs: EditCosts) -> BlockTransitions:
    """Summarize a block as the minimum cost from each entry state to each reachable exit state."""
    transitions: list[list[tuple[str, int, int]]] = [[] for _ in STATES]
    for exit_state in STATES:
        end_costs = tuple(0 if state == exit_state else math.inf for state in STATES)
        vectors = _backward_pass(block, end_costs, costs)
        for entry_state, cost in enumerate(vectors[0]):
            if cost < math.inf:
                path = _forward_pass(entry_state, block, vectors, costs)
                transitions[entry_state].append(
                    ("".join(edit.letter for edit in path), exit_state, cost)
                )
    return [[path[1:] for path in sorted(candidates)] for candidates in transitions]


def compute_checkpoints(
    blocks: Sequence[BlockTransitions], costs: EditCosts
) -> Iterator[tuple[int, CostVector]]:
    """Yield the entry state and final cost vector of each block in a conversation."""
    vectors = [
        tuple(
            sum(edit.cost for edit in _closing_insertions(0, state, costs))
            for state in STATES
        )
    ]
    for block in reversed(blocks):
        end_costs = vectors[-1]
        vectors.append(
            tuple(
                min(cost + end_costs[exit_state] for exit_state, cost in exits)
                for exits in block
            )
        )
    state, start_costs = START, vectors.pop()
    for block, end_costs in zip(blocks, reversed(vectors), strict=True):
        yield state, end_costs
        state = next(
            exit_state
            for exit_state, cost in block[state]
            if cost + end_costs[exit_state] == start_costs[state]
        )
        start_costs = end_costs


def edits(
    block: str, state: int, checkpoint: CostVector, is_last: bool, costs: EditCosts
) -> list[Edit]:
    """Reconstruct one block's edits from its entry state and final cost vector."""
    path = _forward_pass(state, block, _backward_pass(block, checkpoint, costs), costs)
    return (
        [*path, *_closing_insertions(path[-1].next_row, path[-1].state, costs)]
        if is_last
        else path
    )


def _backward_pass(
    block: str, end_costs: CostVector, costs: EditCosts
) -> list[CostVector]:
    """Return the cost vector before each row of a block, followed by ``end_costs``."""
    vectors = [end_costs]
    for row_no in reversed(range(len(block) // 2)):
        next_costs = vectors[-1]
        min_costs = [
            min(
                edit.cost + next_costs[edit.state]
                for edit in _candidate_row_edits(block, row_no, state, costs)
            )
            for state in STATES
        ]
        # An insertion always leads to AFTER_USER or AFTER_ASSISTANT, so relax those states first.
        for state in (AFTER_USER, AFTER_ASSISTANT, AFTER_SYSTEM, START):
            min_costs[state] = min(
                min_costs[state], costs.insert + min_costs[_next_state(state)]
            )
        vectors.append(tuple(min_costs))
    return vectors[::-1]


def _forward_pass(
    state: int, block: str, vectors: Sequence[CostVector], costs: EditCosts
) -> list[Edit]:
    """Return the lexicographically smallest minimum-cost edit sequence for a block."""
    row_no, path = 0, []
    while row_no < len(block) // 2:
        best_edit = min(
            edit
            for edit in (
                *_candidate_row_edits(block, row_no, state, costs),
                _make_insert_edit(row_no, state, costs),
            )
            if edit.cost + vectors[edit.next_row][edit.state] == vectors[row_no][state]
        )
        path.append(best_edit)
        row_no, state = best_edit.next_row, best_edit.state
    return path


def _closing_insertions(row_no: int, state: int, costs: EditCosts) -> Iterator[Edit]:
    """Yield the insertions needed to complete a conversation that ends in ``state``."""
    while state not in (START, AFTER_ASSISTANT):
        yield _make_insert_edit(row_no, state, costs)
        state = _next_state(state)


def _candidate_row_edits(
    block: str, row_no: int, state: int, costs: EditCosts
) -> Iterator[Edit]:
    role, status = block[2 * row_no : 2 * row_no + 2]
    yield Edit(row_no, "D", costs.delete, state)
    if status != "x":
        penalty = costs.truncated if status == "t" else 0
        if role == "s" and state == START:
            yield Edit(row_no, "K", penalty, AFTER_SYSTEM)
        if role == ("a" if state == AFTER_USER else "u"):
            yield Edit(row_no, "K", penalty, _next_state(state))
        else:
            yield Edit(row_no, "R", costs.rerole + penalty, _next_state(state))


def _make_insert_edit(row_no: int, state: int, costs: EditCosts) -> Edit:
    return Edit(row_no, "I", costs.insert, _next_state(state))


def _next_state(state: int) -> int:
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER
