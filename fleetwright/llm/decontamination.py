"""Benchmark contamination detection using a set-similarity join with prefix filtering.

Each *window* of a benchmark item is a set of word shingles with their offsets. A document span that
must contain ``k`` of the ``n`` shingles contains at least one of any ``n - k + 1`` of them, so only
the ``n - k + 1`` rarest are joined (Chaudhuri et al., 2006; Xiao et al., 2008). Each joined shingle
determines the position of a candidate span. Out-of-bounds spans are dropped and the rest are
verified word by word, so hash collisions cannot cause false matches.

The corpus is scanned once. Each task uses a fixed-size bitmap of the benchmark's shingles to emit
only candidate passages, so the full text is never shuffled and the benchmark can be of any size.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Null texts have no
words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.batches import (
    Columns,
    TokenizedTexts,
    build_byte_class_table,
    map_text_batches,
    concat_ranges,
)
from fleetwright.llm.scratch import (
    broadcast_if_small,
    stage_and_release_shuffle,
    skew_join,
)
from fleetwright.llm.tables import anti_join_keys, row_key
from fleetwright.sources.staging import staging_only_the_result

_WORD_BYTE_TABLE = build_byte_class_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# 16 MiB. A saturated bitmap yields more candidate passages but does not affect the results.
_BITMAP_BITS = 27

_PASSAGES_SCHEMA = """
    document struct<doc_id bigint, text_hash int>, n_words bigint,
    passages array<struct<start bigint, words array<binary>>>
"""


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a document against a benchmark window.

    A window is ``window_words`` consecutive words, or the whole item if it is shorter. A document
    span of the same length matches if it contains at least a ``min_containment`` fraction of the
    window's shingles at the same offsets. A value of 1 requires an exact word-for-word match.
    """

    window_words: int = 10
    shingle_words: int = 5
    min_containment: float = 1.0

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words <= self.window_words
            and 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "shingles must fit in a window, and containment lie above 0, up to 1"
            )

    def needed(self, n_shingles: int) -> int:
        """Return how many of a window's ``n_shingles`` shingles a span must contain to match."""
        return math.ceil(round(self.min_containment * n_shingles, 9))

    @property
    def most_shingles(self) -> int:
        """The number of shingles in a full window."""
        return self.window_words - self.shingle_words + 1


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Report the benchmark overlap of each document.

    Returns ``doc_id``, ``n_words``, ``hits``, ``n_hit``, ``item_ids`` and ``contaminated`` for
    every input row, including duplicates. ``hits`` holds the zero-based ``start`` and ``end`` word
    offsets of each contiguous range covered by matching spans. Duplicate items count once. An item
    with a null ID still marks a document as contaminated but is omitted from ``item_ids``.
    """
    hits = F.coalesce("hits", F.array())
    n_hit = F.aggregate(
        hits, F.lit(0).cast("long"), lambda acc, hit: acc + hit["end"] - hit["start"]
    )
    return _find_matches(documents, benchmark, matching).select(
        "document.doc_id",
        "n_words",
        hits.alias("hits"),
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.isnotnull("hits").alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that match any benchmark window, preserving all columns."""
    contaminated = _find_matches(documents, benchmark, matching).filter(
        F.isnotnull("hits")
    )
    return anti_join_keys(
        documents,
        row_key(),
        broadcast_if_small(stage_and_release_shuffle(contaminated.select("document"))),
    )


@staging_only_the_result
def _find_matches(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return each row's ``document`` key, ``n_words``, ``hits`` and ``item_ids``.

    ``hits`` and ``item_ids`` are null for documents with no match.
    """
    items = stage_and_release_shuffle(
        _prepare_benchmark_items(benchmark, matching), widths=F.collect_set("width")
    )
    widths = sorted(items.measures["widths"])
    scanned_docs = stage_and_release_shuffle(
        _find_candidate_passages(
            documents, _build_shingle_bitmap(items.rows), widths, matching
        )
    ).rows
    doc_shingles = stage_and_release_shuffle(
        _explode_passage_shingles(scanned_docs, widths, matching)
    )
    windows = stage_and_release_shuffle(_build_item_windows(items.rows, matching)).rows
    prefixes = stage_and_release_shuffle(
        _select_prefix_shingles(windows, doc_shingles.rows, matching)
    ).rows
    matches = stage_and_release_shuffle(
        _verify_candidates(skew_join(doc_shingles, prefixes, ["shingle"]))
    ).rows

    # Deduplicate first, so a window repeated in a document joins to each of its items only once.
    doc_windows = stage_and_release_shuffle(
        matches.select("document", "window").distinct()
    )
    item_ids = (
        skew_join(doc_windows, windows.select("window", "item_id"), ["window"])
        .groupBy("document")
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    contaminated = _merge_match_spans(matches).join(item_ids, "document")
    return scanned_docs.drop("passages").join(contaminated, "document", "left")


def _prepare_benchmark_items(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Tokenize each item into ``words``, with its shingle ``width`` and bitmap indices (``bits``)."""

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.split(batch["text"], _WORD_BYTE_TABLE, lower=True)
        widths = np.minimum(words.counts(), matching.shingle_words)
        bits_by_width = dict(_iter_shingle_bit_indices(words, matching.shingle_words))
        spans = zip(words.bounds[:-1], words.bounds[1:] - widths + 1, widths)
        return {
            "item_id": batch["item_id"],
            "words": _to_list_array(words.bounds, words.spellings.take(words.codes)),
            "width": widths,
            "bits": [
                bits_by_width[width][start:stop] if width else []
                for start, stop, width in spans
            ],
        }

    item_id_ddl = f"item_id {benchmark.schema['item_id'].dataType.simpleString()}"
    schema = f"{item_id_ddl}, words array<binary>, width int, bits array<bigint>"
    return map_text_batches(benchmark, ["item_id"], tokenize_batch, schema).filter(
        "width > 0"
    )


def _build_shingle_bitmap(items: DataFrame) -> np.ndarray:
    """Build the bitmap of all benchmark shingles, collecting at most one row per 64-bit word."""
    bit = F.col("bit")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int")
    )
    bit_indices = items.select(F.explode("bits").alias("bit"))
    bitmap_words = bit_indices.groupBy(F.shiftright(bit, 6).alias("at")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    table = bitmap_words.toArrow()
    bitmap = np.zeros(1 << _BITMAP_BITS - 6, np.int64)
    bitmap[table["at"].to_numpy()] = table["bits"].to_numpy()
    return bitmap


def _find_candidate_passages(
    documents: DataFrame, bitmap: np.ndarray, widths: list[int], matching: MatchConfig
) -> DataFrame:
    """Return each document's ``n_words`` and the candidate ``passages`` covering all its matches."""
    broadcast_bitmap = documents.sparkSession.sparkContext.broadcast(bitmap)
    # A span may miss this many shingles, so it can extend this many words past the ones it matches.
    padding = matching.most_shingles - matching.needed(matching.most_shingles)

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.split(batch["text"], _WORD_BYTE_TABLE, lower=True)
        is_candidate = np.zeros(len(words.codes), bool)
        for width, bits in _iter_shingle_bit_indices(words, max(widths, default=0)):
            if width in widths:
                bitmap_hits = np.flatnonzero(
                    broadcast_bitmap.value[bits >> 6] >> (bits & 63) & 1
                )
                padded_positions = concat_ranges(
                    bitmap_hits - padding,
                    np.full(len(bitmap_hits), width + 2 * padding),
                )
                is_candidate[np.clip(padded_positions, 0, len(is_candidate) - 1)] = True
        positions = np.flatnonzero(is_candidate)
        doc_indices = np.searchsorted(words.bounds, positions, side="right") - 1
        passage_offsets = np.flatnonzero(
            np.diff(positions + doc_indices, prepend=-2) > 1
        )
        passage_words = _to_list_array(
            np.append(passage_offsets, len(positions)),
            words.spellings.take(words.codes[positions]),
        )
        starts = (positions - words.bounds[doc_indices])[passage_offsets]
        passages = pa.StructArray.from_arrays(
            [starts, passage_words], ["start", "words"]
        )
        return {
            "document": batch["document"],
            "n_words": words.counts(),
            "passages": _to_list_array(
                np.searchsorted(positions[passage_offsets], words.bounds), passages
            ),
        }

    return map_text_batches(
        documents, [row_key().alias("document")], extract_passages, _PASSAGES_SCHEMA
    )


def _explode_passage_shingles(
    scanned_docs: DataFrame, widths: list[int], matching: MatchConfig
) -> DataFrame:
    """Explode passages into one row per ``shingle``, with its word offset in the document (``at``).

    ``nearby`` holds the surrounding words, and ``lead`` is how many of them precede the shingle.
    """
    position, width = F.col("place"), F.col("width")
    lead = F.least(position, F.lit(matching.most_shingles - 1))
    return (
        scanned_docs.select("document", F.inline("passages"))
        .withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
        .filter(width <= F.size("words"))
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.size("words") - width)))
        .select(
            "document",
            _shingle_hash(F.col("words"), position, width).alias("shingle"),
            (F.col("start") + position).alias("at"),
            lead.alias("lead"),
            F.slice("words", position - lead + 1, lead + matching.window_words).alias(
                "nearby"
            ),
        )
    )


def _build_item_windows(items: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return each item's distinct sliding windows, with ``window`` as an array of words."""
    last_start = F.greatest(F.size("words") - matching.window_words, F.lit(0))
    return (
        items.withColumn("place", F.explode(F.sequence(F.lit(0), last_start)))
        .select(
            "item_id",
            F.slice("words", F.col("place") + 1, matching.window_words).alias("window"),
            "width",
        )
        .distinct()
    )


def _select_prefix_shingles(
    windows: DataFrame, doc_shingles: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Select each window's rarest shingles, with their ``offset``, for prefix filtering.

    The prefix is just long enough that every match must contain at least one of its shingles.
    """
    n_shingles = F.size("window") - F.col("width") + 1
    min_overlap = F.lit(
        [matching.needed(n) for n in range(matching.most_shingles + 1)]
    )[n_shingles]
    window_shingles = (
        windows.select("window", "width")
        .distinct()
        .withColumn("offset", F.explode(F.sequence(F.lit(0), n_shingles - 1)))
        .withColumn(
            "shingle", _shingle_hash(F.col("window"), F.col("offset"), F.col("width"))
        )
    )
    grouped_shingles = (
        doc_shingles.select("shingle")
        .union(window_shingles.select("shingle"))
        .groupBy("shingle")
    )
    sorted_by_frequency = F.array_sort(
        F.collect_list(F.struct("count", "shingle", "offset"))
    )
    return (
        window_shingles.join(grouped_shingles.count(), "shingle")
        .groupBy("window", "width")
        .agg(
            F.slice(sorted_by_frequency, 1, n_shingles - min_overlap + 1).alias(
                "prefix"
            )
        )
        .select("window", "width", min_overlap.alias("needed"), F.inline("prefix"))
        .drop("count")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return the ``start`` and ``end`` of each candidate span that meets the containment threshold."""
    length, width = F.size("window"), F.col("width")
    span_offset = F.col("lead") - F.col("offset")

    def shingle_matches(position: Column) -> Column:
        return F.slice("nearby", span_offset + position, width) == F.slice(
            "window", position, width
        )

    overlap = F.size(
        F.filter(F.sequence(F.lit(1), length - width + 1), shingle_matches)
    )
    # Apply the positional filter, then the length filter.
    in_bounds = (span_offset >= 0) & (span_offset + length <= F.size("nearby"))
    start = F.col("at") - F.col("offset")
    return candidates.filter(F.when(in_bounds, overlap >= F.col("needed"))).select(
        "document", "window", start.alias("start"), (start + length).alias("end")
    )


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into contiguous word ranges (``hits``)."""
    positions = matches.select(
        "document", F.explode(F.sequence("start", F.col("end") - 1)).alias("at")
    )
    covered = positions.groupBy("document").agg(
        F.array_sort(F.collect_set("at")).alias("covered")
    )
    next_positions = F.transform("covered", lambda position: position + 1)
    boundaries = covered.select(
        "document",
        F.array_except("covered", next_positions).alias("start"),
        F.array_except(next_positions, "covered").alias("end"),
    )
    return boundaries.select("document", F.arrays_zip("start", "end").alias("hits"))


def _shingle_hash(words: Column, position: Column, width: Column) -> Column:
    return F.xxhash64(F.slice(words, position + 1, width))


def _iter_shingle_bit_indices(
    words: TokenizedTexts, max_width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with the bitmap indices of the shingles starting at each word."""
    word_hashes = words.spelling_hashes()[words.codes]
    shingle_hashes = np.zeros(len(word_hashes), np.uint64)
    for width in range(1, max_width + 1):
        last_word_hashes = word_hashes[width - 1 :]
        shingle_hashes = (
            shingle_hashes[: len(last_word_hashes)] + last_word_hashes
        ) * _HASH_MULTIPLIER
        yield width, (shingle_hashes >> np.uint64(64 - _BITMAP_BITS)).astype(np.int64)


def _to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
