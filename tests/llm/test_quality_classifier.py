from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetwright.llm import kneser_ney, routing
from fleetwright.llm.kneser_ney import KneserNeyModel, estimate_discounts
from fleetwright.llm.quality_classifier import (
    classify_quality,
    compute_held_out_perplexities,
    filter_trusted_documents,
)
from fleetwright.llm.tables import SCHEMAS
from fleetwright.sources.landing import literal_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import collect_rows, collect_values

SCHEMA = "doc_id bigint, text string, lang string"


class ReferenceModel:
    """In-memory reference implementation of the standard recursive Kneser-Ney formula."""

    def __init__(self, texts: list[str | None], order: int):
        token_counts = Counter(token for text in texts for token in self.tokens(text))
        self.order = order
        self.known = {token for token in token_counts if token_counts[token] > 1}
        self.rare = len(token_counts) - len(self.known)
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for length in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            self.discounts[length] = (
                0,
                *estimate_discounts(count_of_counts[n] for n in (1, 2, 3, 4)),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def tokens(text: str | None) -> list[str]:
        return re.findall(r"(?:[0-9A-Za-z]|[^\x00-\x7f])+|[!-/:-@\[-`{-~]+", text or "")

    def ngrams(self, text: str | None) -> list[tuple]:
        words = [
            token if token in self.known else "<unk>" for token in self.tokens(text)
        ]
        padded = ["<s>"] * (self.order - 1) + words + ["</s>"]
        return [tuple(padded[i : i + self.order]) for i in range(len(words) + 1)]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.known) + 2)
        counts = self.followers[ngram[:-1]]
        discount = self.discounts[len(ngram)]
        if not counts:
            return self.probability(ngram[1:])
        ngram_count = counts.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(count, 3)] for count in counts.values())
        mass = (
            ngram_count
            - discount[min(ngram_count, 3)]
            + backoff_mass * self.probability(ngram[1:])
        )
        return mass / sum(counts.values())

    def perplexity(self, *texts: str | None) -> float:
        log_probs = [
            math.log(
                self.probability(ngram) / (self.rare + 1 if ngram[-1] == "<unk>" else 1)
            )
            for text in texts
            for ngram in self.ngrams(text)
        ]
        return math.exp(-sum(log_probs) / len(log_probs))


def test_estimates_discounts_from_count_of_counts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert estimate_discounts([0, 0, 0, 0]) == (0.5, 1.0, 1.5)


@pytest.mark.parametrize("order", [2, 3, 4, 7])
def test_sharded_perplexities_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "_TEXT_BYTES_PER_TASK", 200)
    monkeypatch.setattr(kneser_ney, "_MERGED_AT_ONCE", 100)
    monkeypatch.setattr("fleetwright.llm.batches.SLICE_BYTES", 2_000)
    train_rows = [(n, generate_prose(n, 80)) for n in range(40)] + EDGE_CASE_ROWS
    eval_rows = [(n, generate_prose(n, 3 * n)) for n in range(35, 50)] + EDGE_CASE_ROWS
    reference = ReferenceModel([text for _, text in train_rows], order)
    context = (*["<s>"] * order, "the", "of")[1 - order :]
    vocabulary = [*reference.known, "<unk>", "</s>"]
    assert sum(
        reference.probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)

    with KneserNeyModel.train(
        documents(spark, train_rows), order, 2, shard_tokens=400
    ) as model:
        actual = collect_rows(
            model.perplexities(documents(spark, eval_rows), waves=2),
            "doc_id",
            "perplexity",
        )
    expected = {
        doc_id: reference.perplexity(*[t for n, t in eval_rows if n == doc_id])
        for doc_id, _ in eval_rows
    }
    assert dict(actual) == pytest.approx(expected, rel=1e-6) and len(actual) == len(
        expected
    )


def test_hub_routing_and_direct_routing_give_same_scores(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_TEXT_BYTES_PER_TASK", 200)
    monkeypatch.setattr(routing, "_BUNDLE_COLUMNS", 60)
    monkeypatch.setattr("fleetwright.llm.batches.SLICE_BYTES", 1_000)
    train_df = documents(
        spark, [(n, generate_prose(n, 80)) for n in range(40)] + EDGE_CASE_ROWS
    )
    eval_df = documents(
        spark, [(n, generate_prose(n, 3 * n)) for n in range(35, 50)] + EDGE_CASE_ROWS
    )

    def compute_scores(max_direct_shards: int) -> list[tuple]:
        monkeypatch.setattr(routing, "_MOST_DIRECT_SHARDS", max_direct_shards)
        with KneserNeyModel.train(train_df, shard_tokens=150) as model:
            assert 20 < model.layout.shards < 100
            return collect_rows(model.perplexities(eval_df.union(eval_df), waves=1))

    assert compute_scores(max_direct_shards=1) == compute_scores(max_direct_shards=100)


def test_keeps_per_word_counts_for_multimillion_word_vocabulary(spark):
    numbers = F.sequence(F.col("id") * 1_000, F.col("id") * 1_000 + 999).cast(
        "array<string>"
    )
    train_df = spark.range(2_200).select(F.array_join(numbers, " ").alias("text"))
    word_ranges = [range(2_199_000, 2_200_000), range(3_000_000, 3_001_000)]
    eval_df = documents(
        spark, [(n, " ".join(map(str, words))) for n, words in enumerate(word_ranges)]
    )
    with KneserNeyModel.train(train_df.union(train_df)) as model:
        scores = dict(
            collect_rows(model.perplexities(eval_df, waves=1), "doc_id", "perplexity")
        )
        # A word seen in training gets probability 1/2 from its trigram plus 1/4 from its bigram.
        assert scores[0] == pytest.approx(4 / 3, rel=0.02) and scores[1] > 1e6
        assert model.unigrams.rare_words == 0


def test_drops_held_out_corrupted_documents_in_each_language(spark):
    def make_rows(lang: str, start_id: int) -> list[tuple]:
        texts = [generate_prose(start_id + n, 200, lang) for n in range(60)]
        # Corrupt the last six documents (10% of the language).
        corrupted = [text.upper() for text in texts[54:57]] + [
            t.replace(" ", " | ") for t in texts[57:]
        ]
        return [
            (start_id + n, text, lang) for n, text in enumerate(texts[:54] + corrupted)
        ]

    edge_case_rows = [(900, None, None), (901, generate_prose(901, 50_000), "rare")]
    docs_df = documents(
        spark, make_rows("en", 0) + make_rows("de", 100) + edge_case_rows, SCHEMA
    )
    trusted_ids = [*range(40), *range(100, 110)]
    labels = [
        *[(n, 1, None) for n in trusted_ids],
        (0, 1, 0),
        (54, 0, 0),
        (55, 1, 1),
        (56, None, 0),
    ]
    trusted_df = filter_trusted_documents(
        docs_df, literal_table(spark, labels, SCHEMAS["labels"])
    )
    assert collect_values(trusted_df, "doc_id") == trusted_ids

    with KneserNeyModel.train(trusted_df) as model:
        assert (
            model.unigrams.rare_words
            == ReferenceModel(collect_values(trusted_df, "text"), 2).rare
        )
        results = classify_quality(
            docs_df, model.perplexities(docs_df, waves=1)
        ).collect()
    dropped_ids = sorted(row.doc_id for row in results if not row.kept)
    assert dropped_ids == [*range(54, 60), *range(154, 160)]
    assert len(results) == 122 and {row.bucket for row in results} == {
        "head",
        "middle",
        "tail",
    }


def test_held_out_scores_are_not_biased_toward_trusted_documents(spark):
    docs_df = documents(spark, [(n, generate_prose(n, 200)) for n in range(80)])
    scores_df = compute_held_out_perplexities(
        docs_df, docs_df.filter("doc_id < 40"), waves=1
    )
    scores = [
        perplexity for _, perplexity in collect_rows(scores_df, "doc_id", "perplexity")
    ]
    assert len(scores) == 80 and sum(scores[:40]) == pytest.approx(
        sum(scores[40:]), rel=0.1
    )


def test_duplicate_trusted_texts_are_held_out_together(spark):
    rows = [(n, generate_prose(min(n, 40), 200)) for n in range(60)]
    docs_df = documents(spark, rows)
    scores = dict(
        collect_rows(
            compute_held_out_perplexities(docs_df, docs_df, waves=1),
            "doc_id",
            "perplexity",
        )
    )
    (duplicate_score,) = {scores[n] for n in range(40, 60)}
    assert duplicate_score == pytest.approx(scores[0], rel=0.5)


@pytest.mark.parametrize(
    ("added", "options", "dropped"),
    [
        ([], {}, []),
        ([1e6] * 3, {}, [100, 101, 102]),
        ([2.0] * 2_000, {}, []),
        ([1e6] * 2_000, {}, [*range(100, 2_100)]),
        ([], {"keep_quantile": 0.95, "margin": 1}, [*range(95, 100)]),
        ([1e6], {"min_tokens": 51}, [100]),
    ],
    ids=[
        "clean",
        "outliers",
        "many good copies",
        "many bad copies",
        "plain quantile",
        "short",
    ],
)
def test_drops_only_outliers_among_distinct_texts(spark, added, options, dropped):
    rows = [
        (n, "en", 50, score)
        for n, score in enumerate([*map(float, range(100, 200)), *added])
    ]
    schema = "doc_id bigint, lang string, n_tokens bigint, perplexity double"
    scores_df = literal_table(spark, rows, schema)
    result_df = classify_quality(scores_df, scores_df.drop("lang"), **options)
    assert collect_values(result_df.filter("NOT kept"), "doc_id") == dropped


def test_trusted_documents_set_threshold_regardless_of_junk_ratio(spark):
    half_junk_rows = [(n, "en", 100.0 + n if n < 50 else 1e6 + n) for n in range(100)]
    rare_lang_rows = [
        (100, "de", 90.0),
        (101, "de", 95.0),
        (102, "de", 99.0),
        (103, "de", 1e9),
    ]
    # A language with no trusted documents, whose rows have duplicate or null IDs.
    edge_case_rows = [
        (200, None, 10.0),
        (200, None, 1_000.0),
        (None, None, 120.0),
        (None, None, 120.0),
    ]
    schema = "doc_id bigint, lang string, perplexity double"
    scores_df = literal_table(
        spark, half_junk_rows + rare_lang_rows + edge_case_rows, schema
    ).selectExpr("*", "50 AS n_tokens")
    trusted_df = literal_table(
        spark, [[n] for n in (*range(0, 50, 5), 100, 999)], "doc_id bigint"
    )

    result_df = classify_quality(scores_df, scores_df.drop("lang"), trusted=trusted_df)

    assert collect_values(result_df.filter("NOT kept"), "doc_id") == [
        *range(50, 100),
        103,
    ]
    assert collect_rows(
        result_df.filter("lang IS NULL"), "doc_id", "n_tokens", "perplexity"
    ) == [(None, 100, pytest.approx(120)), (200, 100, pytest.approx(100))]


def test_short_texts_get_wider_threshold_margin(spark):
    baseline = [(50, float(score)) for score in range(100, 200)]
    outliers = [(1, 1e4), (5, 1e4), (5, 1e3), (49, 1e3), (500, 1e3)]
    schema = "doc_id bigint, lang string, n_tokens bigint, perplexity double"
    scores_df = literal_table(
        spark, [(n, "en", *row) for n, row in enumerate(baseline + outliers)], schema
    )
    result_df = classify_quality(scores_df, scores_df.drop("lang"))
    assert collect_values(result_df.filter("NOT kept"), "doc_id") == [
        100,
        101,
        103,
        104,
    ]
    assert result_df.filter("kept != (perplexity <= threshold)").isEmpty()


def test_empty_training_set_gives_uniform_distribution(spark):
    empty_df = documents(spark, [], SCHEMA)
    with KneserNeyModel.train(empty_df) as model:
        scores_df = model.perplexities(documents(spark, [(1, "any words")]), waves=1)
        assert collect_rows(scores_df) == [(1, 3, pytest.approx(2))]
        assert classify_quality(
            empty_df, model.perplexities(empty_df, waves=1)
        ).isEmpty()
