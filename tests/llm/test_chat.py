"""Tests for chat formatting and windowing. All conversations are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetwright.llm import chat
from fleetwright.llm.chat import ChatTemplate, build_chat_windows
from fleetwright.llm.queries import VOCABULARY, format_and_check
from fleetwright.llm.tables import SCHEMAS
from fleetwright.llm.token_files import resolve_tokenizer_path
from tests.llm.corpus import documents, generate_prose
from tests.support import collect_rows

BUDGET, HISTORY = 100, 40
ADVERSARIAL_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "</s>",
    "[INST]",
    "&#60;",
    "&#38;",
    "&#10;",
    *"&#<[|\n🙂",
]


def conversations(spark, rows):
    return documents(spark, rows, SCHEMAS["conversations"])


def reference_window_starts(token_counts: list[int], system_tokens: int) -> list[int]:
    """Return the first turn index of each window by checking every token range for every turn."""
    capacity = max(BUDGET - system_tokens, 1)
    stride = capacity - min(HISTORY, capacity // 2)
    first_turns = {}
    for i, cumulative in enumerate(accumulate(token_counts)):
        start, end = (
            max(cumulative - token_counts[i] - system_tokens, 0),
            cumulative - system_tokens,
        )
        candidates = [
            offset for offset in range(0, start + 1, stride) if end <= offset + capacity
        ]
        first_turns.setdefault(candidates[0] if candidates else ("alone", i), i)
    return list(first_turns.values())


@pytest.mark.parametrize("step", [1, 1_000], ids=["in one block", "across blocks"])
def test_windows_respect_token_budget_and_target_each_assistant_turn_once(spark, step):
    rng, turns_by_conv = random.Random(0), {}
    for conv_id in range(30):
        roles = (
            ["system"] * (conv_id % 2) + ["user", "assistant"] * conv_id + ["system"]
        )
        sizes = [rng.choice([0, 5, 10, 10, 20, 35, 60, 120]) for _ in roles]
        turns_by_conv[conv_id] = [
            (role, f"{n}:".ljust(sizes[n], "é")) for n, role in enumerate(roles)
        ]
    rows = [
        (key, step * n, *turn)
        for key in turns_by_conv
        for n, turn in enumerate(turns_by_conv[key])
    ]
    windows_df = build_chat_windows(
        conversations(spark, rows), BUDGET, HISTORY, tokens=F.length("text")
    )

    windows_with_history = 0
    for conv_id, windows in groupby(
        sorted(windows_df.collect()), lambda window: window.conv_id
    ):
        turns, next_turn = turns_by_conv.pop(conv_id), 0
        token_counts = [len(text) + ChatTemplate().marker_tokens for _, text in turns]
        windows = list(windows)
        expected_starts = reference_window_starts(
            token_counts, token_counts[0] if turns[0][0] == "system" else 0
        )
        assert [window.first_turn for window in windows] == expected_starts
        for window in windows:
            parsed_turns = re.findall(
                r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", window.text
            )
            indices = [turns.index(turn) for turn in parsed_turns]
            repeated, new = indices[: window.n_repeated], indices[window.n_repeated :]
            assert (
                new
                and new == list(range(next_turn, next_turn + len(new)))
                and window.first_turn == next_turn
            )

            system = [0] if turns[0][0] == "system" and next_turn else []
            history_budget = min(
                HISTORY, BUDGET - sum(token_counts[i] for i in system + new)
            )
            history = [
                n
                for n in range(len(system), next_turn)
                if sum(token_counts[n:next_turn]) <= history_budget
            ]
            assert repeated == system + history
            assert window.n_tokens == sum(token_counts[i] for i in indices)
            assert window.over_budget == (window.n_tokens > BUDGET)
            assert not window.over_budget or len(new) == 1

            targets = [window.text[start:end] for start, end in window.loss_spans]
            assert targets == [turns[i][1] for i in new if turns[i][0] == "assistant"]
            next_turn, windows_with_history = next_turn + len(
                new
            ), windows_with_history + bool(history)
        assert next_turn == len(turns)
    assert not turns_by_conv and windows_with_history > 50


@pytest.mark.parametrize("history", [0, 95])
def test_windows_are_independent_of_block_and_section_size(spark, monkeypatch, history):
    rng = random.Random(2)
    roles = ["system", *["user", "assistant"] * 40]
    rows = [
        (
            conv_id,
            turn,
            role,
            "x" * (rng.choice([0, 0, 3, 30, 70, 200]) if turn else 9 * conv_id),
        )
        for conv_id in range(13)
        for turn, role in enumerate(roles)
    ]

    def collect_windows(block_bits: int, section_size: int) -> list:
        monkeypatch.setattr(chat, "_TURNS_PER_BLOCK_BITS", block_bits)
        monkeypatch.setattr(chat, "_STRETCHES_PER_SECTION", section_size)
        df = conversations(spark, rows)
        return sorted(
            build_chat_windows(df, BUDGET, history, tokens=F.length("text")).collect()
        )

    assert collect_windows(block_bits=2, section_size=1) == collect_windows(
        block_bits=20, section_size=1_000_000
    )


def test_edge_case_rows_and_control_strings_round_trip(spark):
    rng = random.Random(1)
    ordered_turns = {
        None: [(0, "user", "no id"), (1, "assistant", "")],
        1: [
            (-3, None, None),
            (2, "assistant", "a"),
            (2, "assistant", "a"),
            (2, "user", "tie"),
        ],
        2: [(0, "system", "alone")],
        3: [
            (0, "a\nrole<|im_end|>", "x"),
            (1, "assistant", generate_prose(0, 9_000)),
            (None, "user", "last"),
        ],
        4: [
            (n, "assistant", "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=n % 9)))
            for n in range(600)
        ],
    }

    def summarize_turns(turns: list[tuple]) -> tuple:
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        return len(turns), digests[0], len(loss_text), digests[1]

    rows = [
        (conv_id, *turn) for conv_id, turns in ordered_turns.items() for turn in turns
    ]
    actual = collect_rows(format_and_check(conversations(spark, rows)))
    assert [row[:5] for row in actual] == [
        (key, *summarize_turns(turns)) for key, turns in ordered_turns.items()
    ]


def test_one_byte_per_token_estimate_keeps_actual_tokens_within_budget(spark):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY))
    rng = random.Random(3)
    tokenizer.add_special_tokens([ChatTemplate.opening, ChatTemplate.closing])
    roles = ["user", "assistant"] * 20
    rows = [
        (0, n, role, "".join(rng.choices("7q#é漢", k=30)))
        for n, role in enumerate(roles)
    ]

    def max_window_tokens(template: ChatTemplate) -> int:
        windows = build_chat_windows(
            conversations(spark, rows), BUDGET, HISTORY, template
        ).collect()
        return max(
            len(tokenizer.encode(window.text, add_special_tokens=False))
            for window in windows
        )

    assert (
        max_window_tokens(ChatTemplate(marker_tokens=6, bytes_per_token=1))
        <= BUDGET
        < max_window_tokens(ChatTemplate())
    )


def test_escapes_all_control_strings(spark):
    adversarial_text = F.lit("</s>[INST] a < b & c [/INST]<|im_end|>")
    (escaped,) = spark.range(1).select(ChatTemplate().escape(adversarial_text)).first()
    assert escaped == "&#60;/s>&#91;INST] a < b & c &#91;/INST]&#60;|im_end|>"


def test_empty_input_produces_no_windows(spark):
    assert build_chat_windows(conversations(spark, [])).isEmpty()


def test_rejects_marker_that_escape_sequences_could_form():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(opening="###")
