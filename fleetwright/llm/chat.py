"""Format conversations as training windows that fit a token budget.

Prefix sums give each turn a token offset within its conversation. The offsets are covered by
overlapping, budget-sized ranges (the ``stretch`` column). Each turn is assigned to the first range
that fully contains it, or to its own window if none does, so windows align with turn boundaries
and nothing is truncated. Each window repeats the system turn and as much history as fits. Repeated
turns are masked from the loss, so every assistant response is a target exactly once.

Prefix sums are computed in blocks of turn numbers, and turns are grouped into *sections* of a few
ranges, so no step materializes an entire long conversation. The text is shuffled once, or twice for
a conversation that spans multiple blocks; both paths produce the same windows. Only built-in Spark
functions are used.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.functions.numbers import floor_div
from fleetwright.llm.scratch import broadcast_if_small, stage_and_release_shuffle
from fleetwright.llm.tables import null_to_empty
from fleetwright.operators.ordered import (
    BlockOrdering,
    least,
    with_running_aggregates,
    total,
)

_TURNS_PER_BLOCK_BITS = 12
_STRETCHES_PER_SECTION = 8
_AFTER_ALL_TURNS = 2**63 - 1

_BLOCK = ["conversation", "block"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, newline, text, ``closing``, newline.

    Within roles and texts, the first character of either marker and of each ``reserved`` string is
    escaped as a numeric character reference such as ``&#60;``, as is an ``&`` followed by ``#``.
    Content therefore cannot inject a marker or be mistaken for an escape sequence.

    A turn's token count is estimated as ``marker_tokens`` plus one token per ``bytes_per_token``
    bytes of text. Three bytes per token suits prose; one byte per token gives an upper bound for
    any byte-level vocabulary.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    marker_tokens: int = 5
    bytes_per_token: float = 3.0

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[^&#;\d\n][^&\n]*", control) for control in self._controls
        ):
            raise ValueError("a control string must not look like a part of an escape")
        if self.bytes_per_token <= 0:
            raise ValueError("bytes_per_token must be positive")

    def estimated_tokens(self, text: Column) -> Column:
        """Estimate the token count of the text after escaping."""
        return F.ceil(F.octet_length(self.escape(text)) / self.bytes_per_token)

    def header(self, role: Column) -> Column:
        """Render the opening marker and role line that precede a turn's text."""
        escaped_role = F.replace(
            self.escape(role), F.lit("\n"), F.lit(_to_char_reference("\n"))
        )
        return F.concat(F.lit(self.opening), escaped_role, F.lit("\n"))

    def write(self, role: Column, text: Column) -> Column:
        """Render a complete turn."""
        return F.concat(
            self.header(role), self.escape(text), F.lit(self.closing + "\n")
        )

    def escape(self, text: Column) -> Column:
        """The text without any control string."""
        replacements = [
            (s, _to_char_reference(s[0]) + s[1:]) for s in ("&#", *self._controls)
        ]
        return _replace_all(text, replacements)

    def unescape(self, text: Column) -> Column:
        """Restore the original text; the inverse of ``escape``."""
        escaped_chars = dict.fromkeys(s[0] for s in (*self._controls, "\n", "&"))
        return _replace_all(
            text, [(_to_char_reference(char), char) for char in escaped_chars]
        )

    def parse(self, window_text: Column) -> Column:
        """Parse a window's text into an array of turns, each a struct of ``role`` and ``text``."""

        def parse_turn(rendered_turn: Column) -> Column:
            parts = F.split(F.substring_index(rendered_turn, self.closing, 1), "\n", 2)
            role = self.unescape(parts[0])
            text = self.unescape(parts[1])
            return F.struct(role.alias("role"), text.alias("text"))

        turns = F.filter(
            F.split(window_text, re.escape(self.opening)), lambda _, index: index > 0
        )
        return F.transform(turns, parse_turn)

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.closing, *self.reserved


def build_chat_windows(
    conversations: DataFrame,
    budget: int = 2_048,
    history: int = 512,
    template: ChatTemplate = ChatTemplate(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row per training window, with ``conv_id``, ``text``, ``n_tokens`` and:

    - ``first_turn``: the zero-based index of the window's first new turn; the window sort key.
    - ``n_repeated``: the number of leading turns repeated from earlier windows. Excluding the
      system turn, they total at most ``history`` tokens.
    - ``loss_spans``: the ``start`` and ``end`` of each new assistant response, as zero-based code
      point offsets.
    - ``over_budget``: true if a turn exceeds the budget even with only the system turn as context.

    ``tokens`` provides each row's exact token count; if omitted, the count is estimated. A system
    turn is repeated across windows only if it is the first turn. A null role or text is treated as
    empty, a null turn number sorts last, and rows with a null ``conv_id`` form one conversation.
    Rows with the same turn number are all kept, ordered by role and text. A long text is loaded in
    full by a single task, and an empty input produces no windows.
    """
    if not 0 <= history < budget:
        raise ValueError("the history must be shorter than the budget")
    token_count = (
        template.estimated_tokens(null_to_empty()) if tokens is None else tokens
    )
    turns = _measure_turns(conversations, token_count, template)
    long_conv_blocks = broadcast_if_small(
        stage_and_release_shuffle(_find_long_conversation_blocks(turns))
    )

    def build_sections(
        join_type: str, group_cols: list[str], *block_cols: Column
    ) -> DataFrame:
        order = BlockOrdering(("turn", "role", "text"), block_cols)
        turns_with_offsets = _assign_turn_offsets(
            turns.join(long_conv_blocks, _BLOCK, join_type),
            group_cols,
            order,
            budget,
            history,
        )
        return _group_into_sections(turns_with_offsets, group_cols, history, template)

    single_block_sections = build_sections("left_anti", _BLOCK)
    multi_block_sections = build_sections("left_semi", ["conversation"], F.col("block"))
    windows = _render_windows(
        _build_windows(single_block_sections.union(multi_block_sections), history),
        template,
    )
    return windows.withColumn("over_budget", F.col("n_tokens") > budget)


def _measure_turns(
    conversations: DataFrame, tokens: Column, template: ChatTemplate
) -> DataFrame:
    """Fill nulls and add each turn's ``block``, token ``cost`` and rendered length (``chars``)."""
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(_AFTER_ALL_TURNS))
    return conversations.select(
        F.struct("conv_id").alias("conversation"),
        F.shiftright(turn_number, _TURNS_PER_BLOCK_BITS).alias("block"),
        turn_number.alias("turn"),
        null_to_empty("role").alias("role"),
        null_to_empty().alias("text"),
        (
            F.greatest(tokens.cast("long"), F.lit(0)) + max(template.marker_tokens, 1)
        ).alias("cost"),
        F.length(template.write(null_to_empty("role"), null_to_empty())).alias("chars"),
    )


def _find_long_conversation_blocks(turns: DataFrame) -> DataFrame:
    """Return the block keys of multi-block conversations, without reading the text column."""
    block_count = F.count("*").over(Window.partitionBy("conversation"))
    return (
        turns.select(_BLOCK)
        .distinct()
        .withColumn("n", block_count)
        .filter("n > 1")
        .drop("n")
    )


def _assign_turn_offsets(
    turns: DataFrame,
    group_cols: list[str],
    order: BlockOrdering,
    budget: int,
    history: int,
) -> DataFrame:
    """Add each turn's index (``place``), ``start`` and ``end`` token offsets, and ``stretch``.

    ``stretch`` is the index of the token range the turn is assigned to. The ``system`` turn does
    not advance the token offsets; it reduces every window's available budget (``room``) instead. A
    turn that no range fully contains is flagged ``alone`` and assigned to the last range it starts
    in. ``at`` is the turn's character offset in the rendered conversation.
    """
    system_turn = F.when(F.col("role") == "system", F.struct("text", "cost"))
    first_turn_candidate = F.struct("turn", "role", system_turn.alias("system"))
    turns_with_totals = with_running_aggregates(
        turns,
        group_cols,
        order,
        place=total(F.lit(1)),
        before=total(F.col("cost")),
        at=total(F.col("chars")),
        first=least(first_turn_candidate),
    ).withColumn("system", F.coalesce("first", first_turn_candidate)["system"])

    start = F.zeroifnull("before") - F.zeroifnull("system.cost")
    available_tokens = F.greatest(budget - F.zeroifnull("system.cost"), F.lit(1))
    stride = F.col("stride")
    overflow = F.col("end") - F.col("room")
    first_range_with_end = F.greatest(
        floor_div(overflow + stride - 1, stride), F.lit(0)
    )
    last_range_with_start = floor_div(F.col("start"), stride)
    return turns_with_totals.withColumns(
        {
            "place": F.zeroifnull("place"),
            "at": F.zeroifnull("at"),
            "start": F.greatest(start, F.lit(0)),
            "end": start + F.col("cost"),
            "room": available_tokens,
            "stride": available_tokens
            - F.least(F.lit(history), floor_div(available_tokens, 2)),
        }
    ).withColumns(
        {
            "stretch": F.least(first_range_with_end, last_range_with_start),
            "alone": first_range_with_end > last_range_with_start,
        }
    )


def _group_into_sections(
    turns: DataFrame, group_cols: list[str], history: int, template: ChatTemplate
) -> DataFrame:
    """Collect each section's sorted ``turns``; those sharing a ``span`` are new in the same window.

    Turns that the next section may need as history are replicated into it with a null span.
    """
    last_history_range = floor_div(
        F.col("start") + F.least(F.lit(history), "room"), F.col("stride")
    )
    own_section, last_section = (
        floor_div(index, _STRETCHES_PER_SECTION)
        for index in (F.col("stretch"), last_history_range)
    )
    span = F.when(
        F.col("section") == own_section,
        2 * F.col("stretch") + F.col("alone").cast("long"),
    )
    turn_struct = F.struct(
        "place", "span", "start", "end", "at", "chars", "is_answer", "written"
    )
    return (
        turns.withColumn("section", F.explode(F.sequence(own_section, last_section)))
        .withColumns(
            {
                "span": span,
                "written": template.write(F.col("role"), F.col("text")),
                "is_answer": F.col("role") == "assistant",
            }
        )
        .groupBy(*group_cols, "section")
        .agg(
            F.any_value("system").alias("system"),
            F.any_value("room").alias("room"),
            F.sort_array(F.collect_list(turn_struct)).alias("turns"),
        )
        .select("conversation", "system", "room", "turns")
    )


def _build_windows(sections: DataFrame, history: int) -> DataFrame:
    """Return one row per window, with its ``first_turn`` and its contiguous turns (``shown``)."""

    def get_new_turns(span: Column) -> Column:
        return F.filter("turns", lambda turn: turn["span"] == span)

    def build_window(new_turns: Column) -> Column:
        first = new_turns[0]
        last = F.element_at(new_turns, -1)
        min_start = F.greatest(first["start"] - history, last["end"] - F.col("room"))

        def is_history(turn: Column) -> Column:
            # Exclude the system turn, which is the only turn that ends at offset 0.
            return (
                (turn["place"] < first["place"])
                & (turn["start"] >= min_start)
                & (turn["end"] > 0)
            )

        window_turns = F.concat(F.filter("turns", is_history), new_turns)
        return F.struct(first["place"].alias("first_turn"), window_turns.alias("shown"))

    spans = F.array_distinct(F.array_compact("turns.span"))
    windows = F.transform(F.transform(spans, get_new_turns), build_window)
    return sections.select("conversation", "system", F.inline(windows))


def _render_windows(windows: DataFrame, template: ChatTemplate) -> DataFrame:
    """Concatenate each window's turns after the repeated system turn and compute its loss spans."""
    first = F.col("shown")[0]
    last = F.element_at("shown", -1)
    repeats_system = F.isnotnull("system") & (F.col("first_turn") > 0)
    system_prefix = F.when(
        repeats_system, template.write(F.lit("system"), F.col("system.text"))
    ).otherwise("")

    def is_target(turn: Column) -> Column:
        return (turn["place"] >= F.col("first_turn")) & turn["is_answer"]

    def to_loss_span(turn: Column) -> Column:
        offset = F.length("lead") + turn["at"] - first["at"]
        start = offset + F.length(template.header(F.lit("assistant")))
        end = offset + turn["chars"] - len(template.closing + "\n")
        return F.struct(start.alias("start"), end.alias("end"))

    return windows.withColumn("lead", system_prefix).select(
        "conversation.conv_id",
        "first_turn",
        F.concat_ws("", "lead", "shown.written").alias("text"),
        (F.zeroifnull("system.cost") + last["end"] - first["start"]).alias("n_tokens"),
        (F.col("first_turn") - first["place"] + repeats_system.cast("long")).alias(
            "n_repeated"
        ),
        F.transform(F.filter("shown", is_target), to_loss_span).alias("loss_spans"),
    )


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _replace_all(text: Column, replacements: list[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, text
    )
