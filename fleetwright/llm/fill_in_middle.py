"""Fill-in-the-middle (FIM): move a span of each text to the end to train infilling (Bavarian, 2022).

Each byte is classified as a continuation byte or the start of a character, word or line. A wavelet
matrix over these classes counts a text's units as a sum of rank queries, and finds both split
points by binary search on that sum. Texts are never decoded or split into lists, and no shuffle is
needed.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from itertools import permutations, product
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.batches import (
    NON_WHITESPACE_TABLE,
    Columns,
    concat_texts,
    map_text_batches,
)
from fleetwright.llm.wavelet_matrix import WaveletMatrix

SplitUnit = Literal["character", "word", "line"]

_CONTINUATION, _CHARACTER_START, _WORD_START, _LINE_START = range(4)
_CLASS_BITS = 2

# Byte classes that can start each kind of unit.
_BOUNDARY_CLASSES = {
    "character": (_CHARACTER_START, _WORD_START, _LINE_START),
    "word": (_WORD_START, _LINE_START),
    "line": (_LINE_START,),
}

_SPLIT_TEXTS_SCHEMA = """
    doc_id bigint, text binary, n_units bigint, prefix_bytes int, middle_bytes int,
    prefix_chars bigint, middle_chars bigint
"""


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that precede the three segments. None may overlap itself or another."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        has_substring = any(left in right for left, right in permutations(tokens, 2))
        has_partial_overlap = any(
            left.endswith(right[:length])
            for left, right in product(tokens, repeat=2)
            for length in range(1, len(right))
        )
        if has_substring or has_partial_overlap:
            raise ValueError(
                f"the sentinels {tokens} overlap, so texts could not be restored"
            )


def fill_in_middle(
    documents: DataFrame,
    unit: SplitUnit = "character",
    moved_percent: int = 90,
    suffix_first_percent: int = 20,
    seed: int = 1,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply FIM, returning ``doc_id``, the new ``text``, ``form``, ``n_units`` and segment lengths.

    Both split points are sampled uniformly from the unit boundaries, including the start and end
    of the text. A character is a code point. A word includes its trailing whitespace, and every
    line start also starts a word. ``moved_percent`` of the texts are transformed:
    ``suffix_first_percent`` of those as suffix, prefix, middle (``spm``) and the rest as prefix,
    suffix, middle (``psm``). The others stay ``plain``, with null ``prefix_chars`` and
    ``middle_chars``.

    Sampling is deterministic given ``seed`` and ``doc_id``, so reruns and duplicate rows give the
    same output; a null ID is hashed as an empty string. Empty texts and texts containing a sentinel
    stay plain. Null texts are treated as empty, and invalid UTF-8 is replaced. Each text must fit
    in a single task's memory. Other columns are ignored, and empty input gives an empty result.
    """
    if unit not in _BOUNDARY_CLASSES:
        raise ValueError(f"the unit must be one of {list(_BOUNDARY_CLASSES)}")
    sanitized = documents.select("doc_id", F.make_valid_utf8("text").alias("text"))
    random_cols = [
        _random_uint32(seed, 0).alias("one_cut"),
        _random_uint32(seed, 1).alias("other_cut"),
    ]
    with_splits = map_text_batches(
        sanitized,
        ["doc_id", *random_cols],
        lambda batch: _find_split_points(batch, unit),
        _SPLIT_TEXTS_SCHEMA,
    )

    full_text = F.col("text").cast("string")
    prefix_bytes = F.col("prefix_bytes")
    middle_bytes = F.col("middle_bytes")
    is_plain = (full_text == "") | (_random_uint32(seed, 2) % 100 >= moved_percent)
    for sentinel in astuple(sentinels):
        is_plain |= full_text.contains(sentinel)
    is_suffix_first = _random_uint32(seed, 3) % 100 < suffix_first_percent
    form = F.when(is_plain, "plain").when(is_suffix_first, "spm").otherwise("psm")

    def build_segment(
        sentinel: str, offset: Column, length: Column | None = None
    ) -> Column:
        return F.concat(
            F.lit(sentinel), F.substr("text", offset + 1, length).cast("string")
        )

    prefix = build_segment(sentinels.prefix, F.lit(0), prefix_bytes)
    middle = build_segment(sentinels.middle, prefix_bytes, middle_bytes)
    suffix = build_segment(sentinels.suffix, prefix_bytes + middle_bytes)
    fim_text = (
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(full_text)
    )
    length_cols = [
        F.when(F.col("form") != "plain", F.col(name)).alias(name)
        for name in ("prefix_chars", "middle_chars")
    ]
    return with_splits.withColumn("form", form).select(
        "doc_id", fim_text.alias("text"), "form", "n_units", *length_cols
    )


def restored(text: Column, form: Column, sentinels: Sentinels = Sentinels()) -> Column:
    """Reconstruct the original text from the ``text`` and ``form`` output of :func:`fill_in_middle`."""

    def substring_after(sentinel: str) -> Column:
        return F.substring_index(text, sentinel, -1)

    def reassemble(prefix_terminator: str, suffix_terminator: str) -> Column:
        prefix = F.substring_index(
            substring_after(sentinels.prefix), prefix_terminator, 1
        )
        suffix = F.substring_index(
            substring_after(sentinels.suffix), suffix_terminator, 1
        )
        return F.concat(prefix, substring_after(sentinels.middle), suffix)

    return (
        F.when(form == "psm", reassemble(sentinels.suffix, sentinels.middle))
        .when(form == "spm", reassemble(sentinels.middle, sentinels.prefix))
        .otherwise(text)
    )


def _random_uint32(seed: int, index: int) -> Column:
    """Return the ``index``-th uniform 32-bit integer derived from ``seed`` and ``doc_id``."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    return F.conv(F.substring(digest, 8 * index + 1, 8), 16, 10).cast("long")


def _find_split_points(batch: pa.RecordBatch, unit: SplitUnit) -> Columns:
    data, offsets = concat_texts(batch["text"])
    matrix = WaveletMatrix(_classify_bytes(data, offsets), _CLASS_BITS)
    starts = offsets[:-1]
    stops = offsets[1:]
    boundary_classes = _BOUNDARY_CLASSES[unit]
    n_units = np.diff(matrix.rank(boundary_classes, offsets))
    split_indices = [
        batch[name].to_numpy() % (n_units + 1) for name in ("one_cut", "other_cut")
    ]
    middle_start, middle_end = (
        matrix.select(boundary_classes, indices, starts, stops)
        for indices in np.sort(split_indices, 0)
    )
    char_ranks = [
        matrix.rank(_BOUNDARY_CLASSES["character"], positions)
        for positions in (starts, middle_start, middle_end)
    ]
    return {
        "doc_id": batch["doc_id"],
        "text": batch["text"],
        "n_units": n_units,
        "prefix_bytes": middle_start - starts,
        "middle_bytes": middle_end - middle_start,
        "prefix_chars": char_ranks[1] - char_ranks[0],
        "middle_chars": char_ranks[2] - char_ranks[1],
    }


def _classify_bytes(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return the class of each byte in a buffer of concatenated UTF-8 texts."""
    values = np.frombuffer(data, np.uint8)
    non_whitespace = np.frombuffer(data.translate(NON_WHITESPACE_TABLE), bool)
    classes = np.full(len(values), _CHARACTER_START, np.uint8)
    classes[values & 0xC0 == 0x80] = _CONTINUATION
    classes[1:][non_whitespace[1:] & ~non_whitespace[:-1]] = _WORD_START
    classes[1:][values[:-1] == ord("\n")] = _LINE_START
    classes[offsets[offsets < len(values)]] = _LINE_START
    return classes
