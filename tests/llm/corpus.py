"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.sources.landing import literal_table

COMMON_WORDS = {
    "en": "the of and to in is that it".split(),
    "de": "der die und zu den von mit ist".split(),
}

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """
    key row wanted document fingerprint lines line_nos gone draw size n_words kept names place
    count host rule start end words digest cost room
""".split()

# (ID, text) pairs covering null, empty and blank text, a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "Twice the very same row"),
    (-4, "Twice the very same row"),
    (-5, "One text of a shared id"),
    (-5, "Another text, ÉÀ 漢字 🙂 \x00\x1c"),
    (None, "A text without any id"),
    (None, None),
]


def generate_prose(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate random sentences from a mix of common and synthetic words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.4:
            return rng.choices(COMMON_WORDS[lang], range(8, 0, -1))[0]
        return "".join(
            rng.choices(["ka", "lo", "mi", "ren", "tu", "sé", "va", "por"], k=3)
        )

    sentences = [
        [generate_word() for _ in range(min(10, num_words - i))]
        for i in range(0, num_words, 10)
    ]
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a three-partition DataFrame with an extra column for each of ``CONFLICTING_COLUMNS``."""
    df = literal_table(spark, rows, schema).repartition(3)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def are_extra_columns_unchanged(df: DataFrame) -> bool:
    """Return whether the extra columns added by ``documents`` are unchanged in every row."""
    return df.select(CONFLICTING_COLUMNS).distinct().collect() == [
        tuple(CONFLICTING_COLUMNS)
    ]
