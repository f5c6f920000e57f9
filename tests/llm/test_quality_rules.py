from __future__ import annotations

import math
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwright.llm import quality_rules
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_ROWS,
    documents,
    are_extra_columns_unchanged,
    generate_prose,
)
from tests.support import collect_rows, collect_values

SCHEMA = "doc_id bigint, text string, lang string"

CLEAN_ROWS = [
    (n, generate_prose(n, 50 + 9 * n, lang), lang)
    for n, lang in enumerate(["en", "de"] * 30)
]
UNSPACED_TEXT = "。 ".join(
    "".join(chr(0x4E00 + 19 * n + k) for k in range(19)) for n in range(99)
)
CLEAN_ROWS += [
    (60, generate_prose(60, 300, "de"), None),
    (61, UNSPACED_TEXT, "zh"),
    (62, generate_prose(62, 80), "sole"),
]
# Deliberately corrupted rows: all caps, symbols, no stop words, digits, a mislabeled language, and
# two that are the only document in their language.
JUNK_ROWS = [
    (100, generate_prose(100, 200).upper(), "en"),
    (101, generate_prose(101, 200).replace(" ", "### "), "en"),
    (
        102,
        " ".join(word for word in generate_prose(102, 400).split() if len(word) > 5),
        "en",
    ),
    (103, " ".join(map(str, range(1_000, 1_200))), None),
    (104, generate_prose(104, 300, "de"), "en"),
    (105, " ".join("#" * n for n in range(1, 99)), ""),
    (106, "漢字 ".join(map(str, range(99))), "ja"),
]
ROWS = [*CLEAN_ROWS, *JUNK_ROWS, *[(*row, "en") for row in EDGE_CASE_ROWS]]


@pytest.fixture(scope="module")
def references(spark) -> dict:
    """Fit language profiles on a corpus dominated by duplicates of one junk text."""
    duplicates = [(1_000 + n // 2, *JUNK_ROWS[1][1:]) for n in range(200)]
    return quality_rules.fit_language_profiles(
        documents(spark, ROWS + duplicates, SCHEMA)
    )


def test_profiles_contain_common_words_of_each_language(references):
    assert {lang: set(references[lang].words[:8]) for lang in COMMON_WORDS} == {
        lang: set(words) for lang, words in COMMON_WORDS.items()
    }
    assert all(
        math.isclose(sum(profile.word_shares), 1) for profile in references.values()
    )


def test_profiles_ignore_duplicates_with_and_without_broadcast(
    spark, references, monkeypatch
):
    monkeypatch.setattr(quality_rules, "_MOST_DIGESTS_TO_BROADCAST", 0)
    assert (
        quality_rules.fit_language_profiles(
            documents(spark, ROWS + CLEAN_ROWS[:3], SCHEMA)
        )
        == references
    )


def count_character_classes(text: str) -> list[int]:
    predicates = [
        str.isupper,
        str.isalpha,
        str.isdigit,
        str.isspace,
        ".。".__contains__,
        bool,
    ]
    counts = Counter(
        next(i for i, predicate in enumerate(predicates) if predicate(char))
        for char in text
    )
    return [counts[i] for i in range(len(predicates))]


def plain_words(text: str) -> Counter:
    return Counter(word.lower().strip("#.") for word in text.split())


def reference_divergence(
    counts: list[int], expected_probs: tuple[float, ...], threshold: float
) -> tuple[float, bool]:
    pairs = [
        (count / sum(counts), prob)
        for count, prob in zip(counts, expected_probs, strict=True)
    ]
    divergence = (
        sum(p * math.log2(2 * p / sum(pair)) for pair in pairs for p in pair if p) / 2
    )
    sampling_bias = (len(counts) - 1) / (8 * math.log(2) * sum(counts))
    return math.sqrt(max(divergence, 0)), divergence > threshold**2 + 2 * sampling_bias


def test_profiles_match_reference_implementation(references):
    assert references.keys() == {lang for _, _, lang in CLEAN_ROWS + JUNK_ROWS} - {None}
    for lang, profile in references.items():
        texts = [
            text for _, text, row_lang in CLEAN_ROWS + JUNK_ROWS if row_lang == lang
        ]
        class_freqs = [
            np.divide(count_character_classes(text), len(text)) for text in texts
        ]
        medians = np.array([statistics.median(freqs) for freqs in zip(*class_freqs)])
        weighted_sum = len(texts) * medians / medians.sum() + 10 * np.array(
            quality_rules._ANY_PROSE
        )
        assert profile.class_shares == pytest.approx(
            weighted_sum / (len(texts) + 10), abs=0.001
        )

        mean_freqs = Counter()
        for counts in map(plain_words, texts):
            mean_freqs.update(
                {word: n / counts.total() / len(texts) for word, n in counts.items()}
            )
        top_words = sorted(
            filter(None, mean_freqs),
            key=lambda word: (-round(mean_freqs[word], 9), word),
        )[:16]
        assert profile.words == tuple(top_words)
        assert profile.word_shares[:-1] == pytest.approx(
            [mean_freqs[w] for w in top_words], abs=1e-5
        )


def test_distances_and_kept_flag_match_reference_implementation(spark, references):
    def score_against_profile(
        text: str, profile: quality_rules.LanguageProfile
    ) -> tuple:
        word_counts = plain_words(text)
        top_counts = [word_counts[word] for word in profile.words]
        class_result = reference_divergence(
            count_character_classes(text), profile.class_shares, 0.3
        )
        word_result = reference_divergence(
            [*top_counts, word_counts.total() - sum(top_counts)],
            profile.word_shares,
            0.2,
        )
        return class_result[0], word_result[0], not (class_result[1] or word_result[1])

    rows = [
        *CLEAN_ROWS,
        *JUNK_ROWS,
        (200, JUNK_ROWS[0][1], "unseen"),
        (201, CLEAN_ROWS[9][1], "unseen"),
    ]
    result_df = quality_rules.evaluate_quality(
        documents(spark, rows, SCHEMA), references
    )
    actual = collect_rows(
        result_df, "doc_id", "class_distance", "word_distance", "kept"
    )
    for (_, text, lang), (_, *distances, is_kept) in zip(rows, actual, strict=True):
        candidates = [references[lang]] if lang in references else references.values()
        nearest = min(
            (score_against_profile(text, profile) for profile in candidates),
            key=lambda score: sum(score[:2]),
        )
        assert (
            distances == pytest.approx(nearest[:2], abs=1e-6) and is_kept == nearest[2]
        )


def test_keeps_prose_and_drops_junk_that_passes_base_rules(spark, references):
    docs_df = documents(spark, ROWS, SCHEMA)
    results = collect_rows(
        quality_rules.evaluate_quality(docs_df, references),
        "doc_id",
        "base_failed",
        "kept",
    )
    assert [row[1:] for row in results] == (
        [(True, False)] * len(EDGE_CASE_ROWS)
        + [(False, True)] * len(CLEAN_ROWS)
        + [(False, False)] * len(JUNK_ROWS)
    )
    filtered_df = quality_rules.drop_low_quality(docs_df, references)
    assert collect_rows(filtered_df, "doc_id", "text", "lang") == CLEAN_ROWS
    assert are_extra_columns_unchanged(filtered_df)


def test_base_rule_counts_at_boundary_values(spark):
    distinct_words = [f"w{n}" for n in range(50)]
    cases = {
        "a b c x a b c": (7, 7, 0, 0, 6, True),
        "a a a a": (4, 4, 0, 0, 4, True),
        "b c": (2, 2, 0, 0, 0, True),
        "a b c A b c": (6, 6, 0, 0, 0, True),
        "é🙂 x\x0b<#>\n \n \nx\nx\r\nx": (5, 10, 3, 1, 0, True),
        " ".join(distinct_words[:49]): (49, 137, 0, 0, 0, True),
        " ".join(distinct_words): (50, 140, 0, 0, 0, False),
        " ".join(distinct_words[:45] + distinct_words[:15]): (60, 160, 0, 0, 30, False),
        " ".join(distinct_words[:44] + distinct_words[:15]): (59, 157, 0, 0, 30, True),
        "long line\n" * 300_000: (600_000, 2_400_000, 0, 299_999, 600_000, True),
        None: (0, 0, 0, 0, 0, True),
    }
    docs_df = documents(
        spark, [(n, text, None) for n, text in enumerate(cases)], SCHEMA
    )
    counts = [
        row[1:7] for row in collect_rows(quality_rules.evaluate_quality(docs_df, {}))
    ]
    assert counts == [*cases.values()]


def test_handles_invalid_utf8(spark, references):
    docs_df = documents(spark, [(1, "", "en")], SCHEMA)
    invalid_utf8_df = docs_df.withColumn("text", F.lit(b"a\xff b").cast("string"))
    assert collect_values(
        quality_rules.evaluate_quality(invalid_utf8_df, references), "word_chars"
    ) == [3]


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distances = quality_rules.jensen_shannon_distance(
        np.array([[4, 0], [0, 9], [1, 1]]), (1.0, 0.0)
    )
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_empty_input_returns_no_profiles_or_results(spark):
    empty_df = documents(spark, [], SCHEMA)
    assert quality_rules.fit_language_profiles(empty_df) == {}
    assert quality_rules.evaluate_quality(empty_df, {}).isEmpty()
