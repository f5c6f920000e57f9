"""Minimum-cost conversation repair using dynamic programming with square-root checkpointing.

Conversations are split into blocks of up to sqrt(n) rows, where n is the longest conversation's
length. Backward cost vectors are stored only at block boundaries. Each block then recomputes its
vectors from its checkpoint and emits its edits in a forward pass. Blocks are distributed across
tasks, so per conversation a task holds at most one block of rows or one checkpoint per block. The
algorithm runs on a two-letter encoding of each row; the texts are joined back at the end.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.numbers import floor_div
from fleetwright.llm import turn_edits
from fleetwright.llm.batches import Columns, map_batches
from fleetwright.llm.scratch import stage_and_release_shuffle
from fleetwright.llm.tables import null_to_empty
from fleetwright.llm.turn_edits import AFTER_USER, EditCosts, CostVector
from fleetwright.sources.staging import staging_only_the_result

FAULTS = ("blank", "duplicate", "truncated")

_SPACES = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = (".", "!", "?")
_LEGAL_PAIRS = ("su", "ua", "au")

# Each row produces one edit plus at most three insertions.
_POSITIONS_PER_ROW = 4

# Short blocks repeat often, so each task caches results for up to this many rows.
_ROWS_REMEMBERED = 1 << 18


@staging_only_the_result
def repair_conversations(
    conversations: DataFrame, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Compute edits that turn each conversation into an optional system turn and user-assistant pairs.

    Returns one row per ``edit``: ``K`` keeps an input row, ``R`` changes its role, ``D`` deletes
    it, and ``I`` inserts an empty turn. Ties between minimum-cost sequences are broken
    alphabetically. Each row has a ``conv_id``, an increasing ``position``, a ``cost``, and the
    resulting ``role`` and ``text`` (null for deletions). It also describes the input row: its
    ``turn``, the number of turn numbers ``skipped`` before it, whether its role is ``illegal``
    after the previous role, and its first ``fault``: ``blank``, ``duplicate`` (same role and text
    as an earlier row) or ``truncated`` (ends mid-sentence). Blank and duplicate rows are always
    deleted.

    Roles are identified by their first letter. Rows are ordered by turn (nulls first), role and
    text. Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one
    conversation. Texts are never truncated. Other columns are ignored, and empty input gives an
    empty result.
    """
    turns = conversations.select(
        *[F.col(name).cast("long") for name in ("conv_id", "turn")],
        *[null_to_empty(name).alias(name) for name in ("role", "text")],
    )
    with stage_and_release_shuffle(_assign_positions(turns)) as positioned:
        max_turns = (
            positioned.rows.groupBy("conv_id").count().agg(F.max("count")).first()[0]
            or 1
        )
        block_size = math.isqrt(max_turns - 1) + 1
        blocks = stage_and_release_shuffle(_build_blocks(positioned.rows, block_size))
    cache_size = _ROWS_REMEMBERED // block_size
    checkpoints = _compute_block_checkpoints(
        _crossings(blocks.rows, costs, cache_size), costs
    )
    edits = stage_and_release_shuffle(
        _compute_edits(blocks.rows.join(checkpoints, "first"), costs, cache_size)
    )
    blocks.discard()
    return _join_texts(edits.rows, turns)


def build_repaired_turns(edits: DataFrame) -> DataFrame:
    """Return the repaired conversations. Turn numbers are increasing but not consecutive."""
    retained = edits.filter(F.col("edit") != "D")
    return retained.select("conv_id", F.col("position").alias("turn"), "role", "text")


def build_damage_report(edits: DataFrame) -> DataFrame:
    """Aggregate ``gaps``, fault counts, ``illegal`` role pairs and ``cost`` per conversation."""
    return edits.groupBy("conv_id").agg(
        F.try_sum("skipped").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS],
        F.count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
    )


def _content_hash() -> Column:
    """Return a 128-bit hash of a row's conversation ID, role and text."""
    conv_id = F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    serialized = F.concat_ws(":", conv_id, F.octet_length("role"), "role", "text")
    return F.unhex(F.substring(F.sha2(serialized, 256), 1, 32)).alias("content")


def _assign_positions(turns: DataFrame) -> DataFrame:
    """Assign each row a global sort position (``place``) and extract the fields the repair needs."""
    # Use the input partition ID as the last sort key to spread identical rows across tasks.
    ordered = turns.withColumn("origin", F.spark_partition_id()).orderBy(
        *turns.columns, "origin"
    )
    return ordered.select(
        "conv_id",
        F.monotonically_increasing_id().alias("place"),
        "turn",
        F.substring(F.make_valid_utf8("role"), 1, 1).alias("initial"),
        F.substring(F.rtrim(F.make_valid_utf8("text"), F.lit(_SPACES)), -1, 1).alias(
            "ending"
        ),
        _content_hash(),
    )


def _build_blocks(positioned: DataFrame, block_size: int) -> DataFrame:
    """Group rows into blocks with a ``first`` position, fault-tagged ``rows`` and encoded ``letters``."""
    first_occurrences = positioned.groupBy("content").agg(
        F.min("place").alias("place"), F.lit(True).alias("new")
    )
    fault = (
        F.when(F.col("ending") == "", "blank")
        .when(F.isnull("new"), "duplicate")
        .when(~F.col("ending").isin(*_SENTENCE_ENDS), "truncated")
    )

    def encode_row(row: Column) -> Column:
        fault_code = F.when(row["fault"].isNull(), "k").when(
            row["fault"] == "truncated", "t"
        )
        return F.concat(F.rpad(row["initial"], 1, " "), fault_code.otherwise("x"))

    row_struct = F.struct("place", "turn", "initial", fault.alias("fault"), "content")
    return (
        positioned.join(first_occurrences.drop("content"), "place", "left")
        .groupBy("conv_id", floor_div(F.col("place"), block_size))
        .agg(
            F.min("place").alias("first"),
            F.sort_array(F.collect_list(row_struct)).alias("rows"),
        )
        .select("conv_id", "first", "rows")
        .withColumn("letters", F.array_join(F.transform("rows", encode_row), ""))
    )


def _crossings(blocks: DataFrame, costs: EditCosts, remembered: int) -> DataFrame:
    """Return each block's last row and minimum-cost transitions (``crossings``, as compact JSON).

    ``remembered`` is the size of the per-task LRU cache, in blocks.
    """

    def add_crossings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        @lru_cache(remembered)
        def compute_crossings_json(letters: str) -> str:
            return json.dumps(
                turn_edits.crossings(letters, costs), separators=(",", ":")
            )

        return _append_computed_column(
            batches, "crossings", compute_crossings_json, "letters"
        )

    last_row_cols = [
        F.element_at("rows", -1)[name].alias(name) for name in ("turn", "initial")
    ]
    schema = (
        "conv_id bigint, first bigint, turn bigint, initial string, crossings string"
    )
    return map_batches(
        blocks.select("conv_id", "first", "letters", *last_row_cols),
        add_crossings,
        schema,
    )


def _compute_block_checkpoints(crossings: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute each block's entry ``state``, ``checkpoint``, preceding row and ``is_last`` flag."""

    def iter_checkpoint_rows(blocks: list[dict]) -> Iterator[tuple]:
        transitions = [json.loads(block["crossings"]) for block in blocks]
        previous_row = None, None
        for block, checkpoint in zip(
            blocks, turn_edits.compute_checkpoints(transitions, costs), strict=True
        ):
            yield block["first"], *checkpoint, *previous_row, block is blocks[-1]
            previous_row = block["turn"], block["initial"]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            if rows := [
                row
                for blocks in batch["blocks"]
                for row in iter_checkpoint_rows(blocks.as_py())
            ]:
                yield dict(zip(column_types, zip(*rows)))

    column_types = {
        "first": "bigint",
        "state": "int",
        "checkpoint": "array<bigint>",
        "turn_before": "bigint",
        "initial_before": "string",
        "is_last": "boolean",
    }
    sorted_blocks = F.sort_array(
        F.collect_list(F.struct("first", "turn", "initial", "crossings"))
    )
    conversation_blocks = crossings.groupBy("conv_id").agg(
        sorted_blocks.alias("blocks")
    )
    return map_batches(
        conversation_blocks,
        process_batches,
        ", ".join(map(" ".join, column_types.items())),
    )


def _compute_edits(blocks: DataFrame, costs: EditCosts, remembered: int) -> DataFrame:
    """Expand checkpointed blocks into one row per edit, with the resulting ``state``.

    ``remembered`` is the size of the per-task LRU cache, in blocks.
    """

    def add_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        cached_edits = lru_cache(remembered)(turn_edits.edits)

        def compute_steps(
            letters: str, state: int, checkpoint: CostVector, is_last: bool
        ) -> list[tuple]:
            return cached_edits(letters, state, tuple(checkpoint), is_last, costs)

        return _append_computed_column(
            batches, "steps", compute_steps, "letters", "state", "checkpoint", "is_last"
        )

    passthrough_ddl = blocks.drop(
        "letters", "state", "checkpoint", "is_last"
    ).schema.toDDL()
    steps_ddl = (
        "steps array<struct<row_no: int, edit: string, cost: bigint, state: int>>"
    )
    with_steps = map_batches(blocks, add_steps, f"{passthrough_ddl}, {steps_ddl}")

    row_no = F.col("step.row_no")
    row = F.when(F.col("step.edit") != "I", F.get("rows", row_no))

    def get_previous(name: str) -> Column:
        previous_in_block = F.get("rows", row_no - 1)[name]
        return F.when(row_no == 0, F.col(f"{name}_before")).otherwise(previous_in_block)

    role_pair = F.concat(get_previous("initial"), row["initial"])
    return with_steps.select(
        "*", F.posexplode("steps").alias("step_no", "step")
    ).select(
        "conv_id",
        (F.col("first") * _POSITIONS_PER_ROW + F.col("step_no")).alias("position"),
        *[F.col(f"step.{name}") for name in ("edit", "cost", "state")],
        *[row[name].alias(name) for name in ("turn", "fault", "content")],
        F.greatest(
            F.try_subtract(row["turn"], get_previous("turn")) - 1, F.lit(0)
        ).alias("skipped"),
        F.coalesce(~role_pair.isin(*_LEGAL_PAIRS), F.lit(False)).alias("illegal"),
    )


def _join_texts(edits: DataFrame, turns: DataFrame) -> DataFrame:
    """Join roles and texts back onto the edits.

    Retained rows have distinct content hashes and all other edits get unique placeholder keys, so
    the join has no hot keys.
    """
    edit = F.col("edit")
    placeholder_key = F.col("position").cast("string").cast("binary")
    join_key = F.when(edit.isin("K", "R"), F.col("content")).otherwise(placeholder_key)
    texts = turns.select(_content_hash(), "role", "text").dropDuplicates(["content"])
    expected_role = F.when(F.col("state") == AFTER_USER, "user").otherwise("assistant")
    role = F.when(edit == "K", F.col("role")).when(edit != "D", expected_role)
    text = F.when(edit == "I", "").otherwise(F.col("text"))
    return (
        edits.withColumn("content", join_key)
        .join(texts, "content", "left")
        .withColumns({"role": role, "text": text})
        .drop("content", "state")
    )


def _append_computed_column(
    batches: Iterator[pa.RecordBatch], name: str, func: Callable, *input_cols: str
) -> Iterator[Columns]:
    """Yield each batch with column ``name`` added by applying ``func`` row-wise to ``input_cols``."""
    for batch in batches:
        values = map(func, *[batch[col_name].to_pylist() for col_name in input_cols])
        yield {**dict(zip(batch.column_names, batch.columns)), name: list(values)}
