"""Corpus-wide removal of duplicate and near-duplicate lines using a deletion-neighbourhood join.

Two lines are within ``k`` edits if and only if they reduce to the same *variant* when each has at
most one character deleted at each of ``k`` shared positions. The join key is a hash of the variant
and its positions, so all lines with the same key are within ``k`` edits of each other. Each line is
compared only with the earliest line for its key, which avoids enumerating all pairs.

A line has as many variants as characters, and almost none of them can match, so they are pruned in
bulk. Variants whose positions fall in the same blocks of a line share the text outside those
blocks, their *context*. If no other line has that context, none of those variants can match. Blocks
are split until they are short, and then all remaining variants are emitted. Pruning introduces no
false negatives.

Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate, combinations, count, product
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.scratch import stage_and_release_shuffle, skew_join
from fleetwright.llm.tables import null_to_empty, row_key, unique_column_name
from fleetwright.sources.staging import StagedData, staging_only_the_result

_SHORT_SEGMENT_LENGTH = 32
_MAX_BLOCK_COMBINATIONS = 16


def drop_repeated_lines(documents: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove every line that is within ``max_edits`` character edits of an earlier line.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls first), then by line number.
    Lines of any length are compared, but blank lines are always kept. All rows and columns are
    returned with ``text`` updated. ``n_lines``, ``n_removed`` and ``removed_lines`` (zero-based)
    are added, overwriting any existing columns with those names.

    Null text stays null and has zero lines. Each text is held in full by a single task, however
    long. Rows with the same id and text are treated as one document and get the same result;
    different texts with the same id are ordered by hash. Empty input produces an empty result.
    """
    if max_edits < 1:
        raise ValueError("max_edits must be at least 1")
    return _rebuild_texts(documents, _find_lines_to_keep(documents, max_edits))


@staging_only_the_result
def _find_lines_to_keep(documents: DataFrame, max_edits: int) -> DataFrame:
    """Return, per ``document``, the ``line_nos`` of lines with no earlier exact or near duplicate."""
    distinct_lines_df = stage_and_release_shuffle(
        _first_occurrences(documents, max_edits)
    ).rows
    coarse_contexts_df = distinct_lines_df.select(
        "place", F.explode("contexts").alias("context")
    )
    candidates_df = _collect_line_numbers(
        _filter_shared_contexts(stage_and_release_shuffle(coarse_contexts_df))
    )
    segments_df = _shrink_segments(
        _build_initial_segments(documents, candidates_df, max_edits), max_edits
    )
    duplicates_df = _find_near_duplicate_lines(
        _explode_deletion_variants(segments_df, max_edits), max_edits
    )
    return _collect_line_numbers(
        distinct_lines_df.join(duplicates_df, "place", "left_anti")
    )


def _first_occurrences(documents: DataFrame, max_edits: int) -> DataFrame:
    """Return the earliest ``place`` of each distinct line, with hashes of its coarsest ``contexts``.

    The contexts cover the whole line several times, so they also serve as its deduplication key.
    """
    numbered_lines = F.posexplode(_split_lines()).alias("line_no", "line")
    lines_df = (
        documents.select(row_key().alias("document"), numbered_lines)
        .withColumn("size", F.length("line"))
        .filter(_is_non_blank(F.col("line")))
    )

    def hash_context(split: Column) -> Column:
        variant_size = F.col("size") - split["deletions"]
        outside, _ = _apply_split(
            split, F.col("line"), variant_size, 2 * max_edits, max_edits
        )
        return F.xxhash64(variant_size, split["edges"], *outside)

    splits = F.filter(
        _enumerate_splits(2 * max_edits, max_edits),
        lambda split: split["deletions"] <= F.col("size"),
    )
    return lines_df.groupBy(F.transform(splits, hash_context).alias("contexts")).agg(
        F.min(F.struct("document", "line_no")).alias("place")
    )


def _filter_shared_contexts(segments: StagedData) -> DataFrame:
    """Keep only rows whose ``context`` also occurs in another line."""
    line_hash = F.xxhash64(F.isnull("place.document.doc_id"), "place")
    contexts_df = segments.rows.groupBy("context").agg(
        (F.min(line_hash) != F.max(line_hash)).alias("shared")
    )
    shared_contexts_df = stage_and_release_shuffle(
        contexts_df.filter("shared").select("context")
    ).rows
    return skew_join(segments, shared_contexts_df, ["context"], "left_semi")


def _build_initial_segments(
    documents: DataFrame, candidates_df: DataFrame, max_edits: int
) -> DataFrame:
    """Emit each candidate line as a ``piece`` with an empty context, once per ``deletions`` count."""
    texts_df = documents.select(row_key().alias("document"), "text").join(
        candidates_df, "document"
    )

    def build_segment(line_no: Column) -> Column:
        location = F.struct("document", line_no.alias("line_no"))
        return F.struct(location.alias("place"), F.col("lines")[line_no].alias("piece"))

    return (
        texts_df.select(
            "document", "line_nos", _prevent_inlining(_split_lines()).alias("lines")
        )
        .select(
            F.inline(F.transform("line_nos", build_segment)),
            F.lit(b"").alias("context"),
        )
        .withColumn("deletions", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
        .filter(F.col("deletions") <= F.length("piece"))
    )


def _shrink_segments(segments_df: DataFrame, max_edits: int) -> DataFrame:
    """Move text from segments into their contexts until all are short, pruning unshared contexts."""
    block_counts_over_limit = (
        n for n in count(max_edits + 2) if comb(n, max_edits) > _MAX_BLOCK_COMBINATIONS
    )
    num_blocks = next(block_counts_over_limit) - 1
    variant_size = F.length("piece") - F.col("deletions")
    is_long = variant_size > _SHORT_SEGMENT_LENGTH
    outside, inside = _apply_split(
        F.col("cut"), F.col("piece"), F.col("size"), num_blocks, max_edits
    )
    # Use a 128-bit hash, because equal context hashes are assumed to mean equal text.
    context_prefix = F.concat_ws(
        ",", F.hex("context"), "size", F.col("cut.edges").cast("string")
    )
    context_hash = F.unhex(F.md5(F.concat(context_prefix, *outside)))

    segments = stage_and_release_shuffle(segments_df, long=F.count_if(is_long))
    short_df = segments.rows.filter(~is_long)
    while segments.measures["long"]:
        refined_df = (
            segments.rows.filter(is_long)
            .withColumn("size", variant_size)
            .withColumn("cut", F.explode(_enumerate_splits(num_blocks, max_edits)))
            .filter(F.col("cut.deletions") == F.col("deletions"))
            .select(
                "place",
                F.concat(*inside).alias("piece"),
                context_hash.alias("context"),
                "deletions",
            )
        )
        shared_df = _filter_shared_contexts(stage_and_release_shuffle(refined_df))
        segments = stage_and_release_shuffle(
            shared_df.distinct(), long=F.count_if(is_long)
        )
        short_df = short_df.unionByName(segments.rows.filter(~is_long))
    return short_df


def _enumerate_splits(num_blocks: int, max_edits: int) -> Column:
    """Enumerate all ways to select ``max_edits`` blocks of a variant and assign deletions to them.

    ``edges`` holds the start and end of each selected block, and ``shifts`` holds the number of
    deletions before each edge.
    """
    splits = []
    for block_deletions in product(range(max_edits + 1), repeat=max_edits):
        cumulative_deletions = [0, *accumulate(block_deletions)]
        shifts = [
            cumulative_deletions[(edge + 1) // 2] for edge in range(2 * max_edits)
        ]
        splits += [
            F.struct(
                F.lit(
                    [block + side for block in selected_blocks for side in (0, 1)]
                ).alias("edges"),
                F.lit(shifts).alias("shifts"),
                F.lit(sum(block_deletions)).alias("deletions"),
            )
            for selected_blocks in combinations(range(num_blocks), max_edits)
            if sum(block_deletions) <= max_edits
        ]
    return F.array(*splits)


def _apply_split(
    split: Column, text: Column, variant_size: Column, num_blocks: int, max_edits: int
) -> tuple[list[Column], list[Column]]:
    """Return the substrings of ``text`` outside and inside the selected blocks, respectively."""
    starts = [F.lit(0)] + [
        (split["edges"][edge] * variant_size.cast("long") / num_blocks).cast("int")
        + split["shifts"][edge]
        for edge in range(2 * max_edits)
    ]
    substrings = [
        F.substr(text, start + 1, end - start) for start, end in zip(starts, starts[1:])
    ]
    substrings.append(F.substr(text, starts[-1] + 1))
    return substrings[::2], substrings[1::2]


def _explode_deletion_variants(segments_df: DataFrame, max_edits: int) -> DataFrame:
    """Explode each segment into one row per ``key`` in its deletion neighbourhood."""
    deletion_masks = F.lit([list(mask) for mask in product((0, 1), repeat=max_edits)])
    variants_df = segments_df.withColumn("deletes", F.explode(deletion_masks)).filter(
        sum(F.col("deletes")[edit] for edit in range(max_edits)) == F.col("deletions")
    )
    variant, positions = F.col("piece"), [F.lit(0)]
    for edit in range(max_edits):
        remaining_positions = F.sequence(
            positions[-1], F.length("piece") - F.col("deletions")
        )
        variants_df = variants_df.withColumn(
            f"at_{edit}", F.explode(remaining_positions)
        )
        positions.append(F.col(f"at_{edit}"))
        variant = F.overlay(
            variant, F.lit(""), positions[-1] + 1, F.col("deletes")[edit]
        )
    join_key = F.xxhash64("context", *positions, variant)
    return variants_df.select(join_key.alias("key"), "place", "context", "piece")


def _find_near_duplicate_lines(variants_df: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each line verified to be within ``max_edits`` of an earlier line."""
    staged_variants = stage_and_release_shuffle(variants_df)
    earliest_df = (
        staged_variants.rows.groupBy("key")
        .agg(
            F.min(F.struct("place", "context", "piece")).alias("first"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    return (
        skew_join(staged_variants, stage_and_release_shuffle(earliest_df).rows, ["key"])
        .filter("first.place < place AND first.context = context")
        .filter(F.levenshtein("first.piece", "piece") <= max_edits)
        .select("place")
        .distinct()
    )


def _collect_line_numbers(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy("place.document").agg(
        F.collect_set("place.line_no").alias("line_nos")
    )


def _rebuild_texts(documents: DataFrame, retained_df: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the lines listed in ``retained_df``."""
    key_col, line_nos_col, lines_col, removed_col = (
        unique_column_name(documents, name)
        for name in ("document", "line_nos", "lines", "gone")
    )

    def filter_line_nos(predicate: Callable[[Column], Column]) -> Column:
        return F.array_compact(
            F.transform(
                lines_col, lambda line, line_no: F.when(predicate(line), line_no)
            )
        )

    non_blank_line_nos = filter_line_nos(_is_non_blank)
    retained_line_nos = F.array_except(
        filter_line_nos(lambda line: F.lit(True)), removed_col
    )
    text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col(lines_col)[line_no]), "\n"
    )
    return (
        documents.join(
            retained_df.toDF(key_col, line_nos_col), row_key() == F.col(key_col), "left"
        )
        .withColumn(lines_col, _prevent_inlining(_split_lines()))
        .withColumn(
            removed_col,
            F.array_except(non_blank_line_nos, F.coalesce(line_nos_col, F.array())),
        )
        .withColumns(
            {
                "text": F.when(F.isnotnull("text"), text),
                "n_lines": F.when(F.isnull("text"), 0)
                .otherwise(F.size(lines_col))
                .cast("long"),
                "n_removed": F.size(removed_col).cast("long"),
                "removed_lines": F.col(removed_col),
            }
        )
        .drop(key_col, line_nos_col, lines_col, removed_col)
    )


def _is_non_blank(line: Column) -> Column:
    """Check that a line is not blank; blank lines only separate paragraphs.

    Testing the first character avoids the regex for most lines.
    """
    return (F.ascii(line) > ord(" ")) | line.rlike(r"\S")


def _split_lines() -> Column:
    return F.split(null_to_empty(), "\n")


def _prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` in a generator expression so the optimiser cannot inline it into a lambda."""
    return F.explode(F.array(value))
