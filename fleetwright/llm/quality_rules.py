"""Rule-based quality filtering using basic counts and divergence from a language profile.

Prose in a given language has fairly stable distributions of character classes and common words.
All-caps text, symbol noise, tables and keyword lists deviate from them, which shows up as a large
Jensen-Shannon distance from the language profile.

Fitting aggregates over the corpus, while evaluation needs no shuffle. Null text has no words, each
text is held in memory in a single task, and rows are evaluated independently regardless of id.
Empty input produces no profiles and no results.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.llm.batches import (
    Columns,
    TokenizedTexts,
    to_bytes_array,
    map_text_batches,
    concat_ranges,
    split_text_batches,
)
from fleetwright.llm.scratch import stage_and_release_shuffle
from fleetwright.llm.tables import among, anti_join_keys

# Character classes by Unicode category prefix; the first match applies. In order: uppercase letters,
# other letters and marks, digits, whitespace and control characters, punctuation, and symbols.
_CLASSES = (("Lu", "Lt"), ("L", "M"), ("N",), ("Z", "Cc"), ("P",), ("S", "C"))
# Always classified as symbols, regardless of Unicode category.
_SYMBOLS = "#*$%&|<>"

# Prior class distribution for generic prose, midway between scripts with and without spaces.
_ANY_PROSE = (0.02, 0.83, 0.01, 0.09, 0.05, 0.0)

_MOST_LANGUAGES = 10_000
_MOST_DIGESTS_TO_BROADCAST = 4_000_000
# Frequencies are summed as fixed-point integers so that profiles do not depend on row order.
_WHOLE_SHARE = 1 << 20
_SHARE_STEPS = 2_000

_VERDICTS = """
    doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint, base_failed boolean, kept boolean, class_distance double,
    word_distance double
"""


@dataclass(frozen=True)
class LanguageProfile:
    """A language's expected relative frequencies of character classes and common ``words``.

    The last element of ``word_shares`` is the combined frequency of all other words.
    """

    class_shares: tuple[float, ...]
    words: tuple[str, ...]
    word_shares: tuple[float, ...]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document.

    Below ``min_words``, histograms are unreliable and the base rules reject the text anyway. For
    longer texts, each squared distance may exceed its squared limit by ``noise_allowance`` times
    the sampling noise expected at that length, so short prose is not penalized for its length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.3
    max_word_distance: float = 0.2
    noise_allowance: float = 2.0


def fit_language_profiles(
    documents: DataFrame,
    num_common_words: int = 16,
    min_words: int = 50,
    prior_weight: float = 10,
) -> dict[str, LanguageProfile]:
    """Fit a profile for each ``lang`` that has a text of at least ``min_words`` words.

    Qualifying texts are deduplicated and weighted equally. Class frequencies are medians, so the
    input can be a raw corpus as long as each language is mostly prose; otherwise, pass trusted
    documents. They are smoothed with a generic prose prior weighted as ``prior_weight`` extra
    texts, so a language with few texts is not evaluated only against itself.
    """
    texts = _replace_invalid_utf8(
        _deduplicate_texts(documents.filter(F.isnotnull("lang")).select("lang", "text"))
    )
    medians = [
        F.percentile(
            F.when(F.col("class") == class_id, F.col("step")), 0.5, F.col("count")
        )
        for class_id in range(len(_CLASSES))
    ]
    class_stats_df = (
        _quantize_class_shares(texts, min_words)
        .select("lang", F.posexplode("steps").alias("class", "step"))
        .groupBy("lang", "class", "step")
        .count()
        .groupBy("lang")
        .agg(
            (F.sum("count") / len(_CLASSES)).alias("texts"),
            F.array(*medians).alias("medians"),
        )
    )
    rank_window = Window.partitionBy("lang").orderBy(F.desc("share"), "word")
    top_words_df = (
        _sum_word_shares(texts, min_words)
        .groupBy("lang", "word")
        .agg(F.sum("share").alias("share"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= num_common_words)
        .groupBy("lang")
        .agg(
            F.array_sort(F.collect_list(F.struct("rank", "word", "share"))).alias(
                "common"
            )
        )
    )
    language_rows = (
        class_stats_df.join(top_words_df, "lang", "left")
        .orderBy("lang")
        .take(_MOST_LANGUAGES + 1)
    )
    if len(language_rows) > _MOST_LANGUAGES:
        raise ValueError(f"the column lang has more than {_MOST_LANGUAGES} values")

    profiles = {}
    for lang, num_texts, median_steps, top_words in language_rows:
        word_shares = {
            row.word: row.share / _WHOLE_SHARE / num_texts for row in top_words or ()
        }
        class_shares = np.divide(median_steps, max(sum(median_steps), 1))
        profiles[lang] = LanguageProfile(
            tuple(
                np.average(
                    [class_shares, _ANY_PROSE], 0, [num_texts, prior_weight]
                ).tolist()
            ),
            tuple(word_shares),
            (*word_shares.values(), max(1 - sum(word_shares.values()), 0)),
        )
    return profiles


def evaluate_quality(
    documents: DataFrame,
    profiles: Mapping[str, LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id``, base counts, ``base_failed``, both distances and ``kept``.

    Words are split on ASCII whitespace. ``n_repeat_words`` counts the words in repeated trigrams,
    and ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line.

    A text whose ``lang`` is null or has no profile is compared with the nearest profile. Distances
    are null for texts that are too short, and for all texts if ``profiles`` is empty.
    """
    class_table = _build_char_class_table()

    def process_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            **_evaluate_batch(batch, class_table, profiles, thresholds),
        }

    return map_text_batches(
        _replace_invalid_utf8(documents), ["doc_id", "lang"], process_batch, _VERDICTS
    )


def drop_low_quality(
    documents: DataFrame,
    profiles: Mapping[str, LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Filter to the rows that pass ``evaluate_quality``, keeping all columns, without a shuffle.

    Invalid UTF-8 bytes in ``text`` are converted to replacement characters.
    """
    class_table = _build_char_class_table()

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary()).fill_null(b"")
            chunks = split_text_batches(
                [pa.record_batch({"lang": batch["lang"], "text": texts})]
            )
            keep_masks = [
                _evaluate_batch(chunk, class_table, profiles, thresholds)["kept"]
                for chunk in chunks
            ]
            yield batch.filter(np.concatenate(keep_masks))

    sanitized_df = _replace_invalid_utf8(documents)
    return sanitized_df.mapInArrow(filter_batches, sanitized_df.schema)


def jensen_shannon_distance(
    counts: np.ndarray, expected_shares: tuple[float, ...]
) -> np.ndarray:
    """Return the distance, from 0 to 1, between each histogram row and the expected distribution."""

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(-1)

    observed = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    expected = np.array(expected_shares)
    divergence = (
        entropy((observed + expected) / 2) - (entropy(observed) + entropy(expected)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _evaluate_batch(
    batch: pa.RecordBatch,
    class_table: np.ndarray,
    profiles: Mapping[str, LanguageProfile],
    thresholds: QualityThresholds,
) -> Columns:
    words = TokenizedTexts.split(batch["text"])
    vocab = words.spellings.cast(pa.large_string())
    n_words = words.counts()
    n_repeat_words = words.sums(_flag_repeated_trigrams(words))
    has_min_words = n_words >= thresholds.min_words
    base_failed = ~has_min_words | (
        100 * n_repeat_words > thresholds.max_repeat_percent * n_words
    )

    class_counts = _count_char_classes(batch["text"], class_table)
    normalized_vocab = _normalise_words(words)
    distances = np.full((2, len(batch)), np.inf)
    diverges = np.zeros(len(batch), bool)
    profile_ids = pc.index_in(
        batch["lang"], pa.array(list(profiles), batch["lang"].type)
    )
    profile_ids = profile_ids.fill_null(-1).to_numpy()
    for profile_id, profile in enumerate(profiles.values()):
        text_indices = np.flatnonzero(
            has_min_words & np.isin(profile_ids, (profile_id, -1))
        )
        if not len(text_indices):
            continue
        word_counts = _count_common_words(
            words, normalized_vocab, text_indices, profile.words
        )
        profile_distances, exceeds_limit = zip(
            _check_divergence(
                class_counts[text_indices],
                profile.class_shares,
                thresholds.max_class_distance,
                thresholds,
            ),
            _check_divergence(
                word_counts,
                profile.word_shares,
                thresholds.max_word_distance,
                thresholds,
            ),
        )
        is_closer = sum(profile_distances) < distances[:, text_indices].sum(0)
        distances[:, text_indices[is_closer]] = np.array(profile_distances)[
            :, is_closer
        ]
        diverges[text_indices[is_closer]] = np.any(exceeds_limit, axis=0)[is_closer]

    symbol_counts = pc.count_substring_regex(vocab, f"[{_SYMBOLS}]")
    return {
        "n_words": n_words,
        "word_chars": words.sums(pc.utf8_length(vocab).to_numpy()[words.codes]),
        "n_symbols": words.sums(symbol_counts.to_numpy()[words.codes]),
        "n_dup_lines": [
            _count_duplicate_lines(text) for text in to_bytes_array(batch["text"])
        ],
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & ~diverges,
        "class_distance": pa.array(distances[0], mask=np.isinf(distances[0])),
        "word_distance": pa.array(distances[1], mask=np.isinf(distances[1])),
    }


def _count_common_words(
    words: TokenizedTexts,
    normalized_vocab: pa.Array,
    texts: np.ndarray,
    common_words: tuple[str, ...],
) -> np.ndarray:
    """Count common words for each text index in ``texts``, with a final bin for all other words."""
    num_bins = len(common_words) + 1
    sizes = words.counts()[texts]
    code_to_bin = (
        pc.index_in(normalized_vocab, pa.array(common_words, normalized_vocab.type))
        .fill_null(num_bins - 1)
        .to_numpy()
    )
    word_bins = code_to_bin[words.codes[concat_ranges(words.bounds[texts], sizes)]]
    flat_indices = np.repeat(np.arange(len(texts)), sizes) * num_bins + word_bins
    return np.bincount(flat_indices, minlength=len(texts) * num_bins).reshape(
        -1, num_bins
    )


def _check_divergence(
    counts: np.ndarray,
    expected_shares: tuple[float, ...],
    max_distance: float,
    thresholds: QualityThresholds,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each histogram's distance and whether it exceeds the noise-adjusted ``max_distance``."""
    distance = jensen_shannon_distance(counts, expected_shares)
    sampling_noise = (len(expected_shares) - 1) / (
        8 * np.log(2) * np.maximum(counts.sum(1), 1)
    )
    return (
        distance,
        distance**2 > max_distance**2 + thresholds.noise_allowance * sampling_noise,
    )


def _flag_repeated_trigrams(words: TokenizedTexts) -> np.ndarray:
    """Flag each word that is part of a trigram occurring more than once in the same text."""
    text_indices = words.owners()
    vocab_size = len(words.spellings)
    num_trigrams = max(len(text_indices) - 2, 0)
    trigram_keys = text_indices[:num_trigrams]
    for offset in range(3):
        # Dictionary-encode only when the composite key would otherwise overflow int64.
        if (int(trigram_keys.max(initial=0)) + 1) * vocab_size >= 2**63:
            trigram_keys = _dictionary_encode(trigram_keys)
        trigram_keys = (
            trigram_keys * vocab_size + words.codes[offset : offset + num_trigrams]
        )
    starts = np.flatnonzero(text_indices[:num_trigrams] == text_indices[2:])
    trigram_keys = _dictionary_encode(trigram_keys[starts])
    repeated_starts = starts[np.bincount(trigram_keys)[trigram_keys] > 1]
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return is_repeated


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Like ``texts.distinct()``, but unique texts skip the shuffle if there are few duplicates."""
    digest = F.xxhash64("text")
    staged_duplicates = stage_and_release_shuffle(
        texts.groupBy(digest.alias("digest")).count().filter("count > 1").drop("count")
    )
    if staged_duplicates.count > _MOST_DIGESTS_TO_BROADCAST:
        return texts.distinct()
    digests_df = F.broadcast(staged_duplicates.rows)
    return anti_join_keys(texts, digest, digests_df).union(
        among(texts, digest, digests_df).distinct()
    )


def _quantize_class_shares(texts: DataFrame, min_words: int) -> DataFrame:
    """Return ``lang`` and quantized class frequencies (``steps``) for texts meeting ``min_words``."""
    class_table = _build_char_class_table()

    def process_batch(batch: pa.RecordBatch) -> Columns:
        sizes = [
            len(text.split(maxsplit=min_words))
            for text in to_bytes_array(batch["text"])
        ]
        filtered_batch = batch.filter(np.array(sizes) >= max(min_words, 1))
        counts = _count_char_classes(filtered_batch["text"], class_table)
        steps = counts * _SHARE_STEPS // counts.sum(1, keepdims=True)
        return {"lang": filtered_batch["lang"], "steps": steps.tolist()}

    return map_text_batches(
        texts, ["lang"], process_batch, "lang string, steps array<int>"
    )


def _sum_word_shares(texts: DataFrame, min_words: int) -> DataFrame:
    """Return partial sums of each ``word``'s per-text ``share``, over texts meeting ``min_words``."""

    def process_batch(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.split(batch["text"])
        langs = batch["lang"].dictionary_encode()
        sizes = words.counts()
        vocab_size = max(len(words.spellings), 1)
        text_word_keys, counts = np.unique(
            words.owners() * vocab_size + words.codes, return_counts=True
        )
        text_indices, word_codes = np.divmod(text_word_keys, vocab_size)
        shares = (
            counts
            * _WHOLE_SHARE
            // sizes[text_indices]
            * (sizes[text_indices] >= min_words)
        )
        lang_codes = langs.indices.to_numpy()[text_indices].astype(np.int64)
        lang_word_keys = pa.array(
            lang_codes * vocab_size + word_codes
        ).dictionary_encode()
        lang_codes, word_codes = np.divmod(
            lang_word_keys.dictionary.to_numpy(), vocab_size
        )
        return {
            "lang": langs.dictionary.take(lang_codes),
            "word": _normalise_words(words).take(word_codes),
            "share": np.bincount(lang_word_keys.indices.to_numpy(), shares).astype(
                np.int64
            ),
        }

    shares_df = map_text_batches(
        texts, ["lang"], process_batch, "lang string, word string, share bigint"
    )
    return shares_df.filter((F.col("word") != "") & (F.col("share") > 0))


def _normalise_words(words: TokenizedTexts) -> pa.Array:
    """Lowercase the vocabulary and strip leading and trailing punctuation and symbols."""
    lowered = pc.utf8_lower(words.spellings.cast(pa.large_string()))
    return pc.utf8_trim(lowered, _SYMBOLS + ".,;:!?¡¿()[]{}\"'«»„“”‘’-–—")


def _count_char_classes(texts: pa.Array, class_table: np.ndarray) -> np.ndarray:
    counts = np.zeros((len(texts), len(_CLASSES)), np.int64)
    for row, text in enumerate(to_bytes_array(texts)):
        code_points = np.frombuffer(text.decode().encode("utf-32-le"), "<u4")
        counts[row] = np.bincount(
            class_table.take(code_points), minlength=len(_CLASSES)
        )
    return counts


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""
    categories = [
        unicodedata.category(chr(code_point))
        for code_point in range(sys.maxunicode + 1)
    ]
    category_to_class = {
        category: next(
            class_id
            for class_id, prefixes in enumerate(_CLASSES)
            if category.startswith(prefixes)
        )
        for category in set(categories)
    }
    table = np.fromiter(map(category_to_class.get, categories), np.uint8)
    table[list(map(ord, _SYMBOLS))] = category_to_class["Sm"]
    return table


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _replace_invalid_utf8(documents: DataFrame) -> DataFrame:
    """Convert invalid UTF-8 bytes to replacement characters, which are classified as symbols."""
    return documents.withColumn("text", F.make_valid_utf8("text"))
