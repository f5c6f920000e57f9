"""Interpolated modified Kneser-Ney language model with counts sharded across the cluster.

The highest order stores raw n-gram counts; lower orders store continuation counts (the number of
distinct preceding words). Three discounts per order are estimated from the counts of counts 1 to 4
(Chen and Goodman, 1998). All orders and the vocabulary are sharded, so none has a size limit. Each
batch of documents first looks up its words in the vocabulary shards, then its n-grams in the count
shards. When there are many shards, requests are routed through hubs that merge them across batches.

Words too rare for the vocabulary are counted as a single unknown token. Its probability is split
evenly among those rare words plus one extra slot representing all unseen words.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.llm import ngrams
from fleetwright.llm.batches import Columns, map_batches, map_text_batches
from fleetwright.llm.ngrams import END, FIRST_WORD_ID, START, UNKNOWN, ShardLayout
from fleetwright.llm.routing import (
    MESSAGES,
    PACKS,
    RequestHandler,
    ShardRouter,
    Row,
    map_groups,
    iter_rows,
)
from fleetwright.llm.scratch import stage_and_release_shuffle
from fleetwright.operators.keyed import union_all
from fleetwright.sources.staging import StagedData

# Used when the corpus is too small or too uniform to estimate discounts.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Losses are summed as fixed-point integers so that scores do not depend on row order.
_UNITS_PER_NAT = 1 << 24
_TEXT_BYTES_PER_TASK = 32 << 20
_MERGED_AT_ONCE = 1 << 21

_TABLES = f"{PACKS}, spectrum array<bigint>"
_LOSSES = "doc_id bigint, n_tokens bigint, loss bigint"


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. When used as a context manager, it discards its staged counts on exit."""

    tables: dict[int, StagedData]
    discounts: dict[int, tuple[float, ...]]
    layout: ShardLayout
    vocabulary: StagedData
    unigrams: _UnigramStats

    @classmethod
    def train(
        cls,
        trusted: DataFrame,
        order: int = 3,
        min_count: int = 2,
        *,
        shard_tokens: int = 2_000_000,
    ) -> KneserNeyModel:
        """Train a model on all n-grams in the ``text`` column, treating null text as empty.

        The vocabulary contains every word seen at least ``min_count`` times and has no size cap.
        ``shard_tokens`` does not affect scores.
        """
        if order < 2:
            raise ValueError("an n-gram must have two words or more")
        words, layout, num_rare_words = _build_vocabulary(
            trusted, min_count, shard_tokens
        )
        router = ShardRouter.to(layout.shards)

        def count_highest_order(texts: _EncodedBatch) -> Columns:
            return _count_ngrams(
                layout, router, ngrams.extract_ngrams(texts.ids, texts.n_tokens, order)
            )

        # These ids only distinguish batches from different tasks, which may have identical content.
        texts = trusted.select(F.spark_partition_id().alias("doc_id"), "text")
        packs_df = _map_encoded_batches(
            texts, _pack_vocabulary(words.rows), router, 1, count_highest_order, PACKS
        )
        spectrum = {
            f"n{count}": F.sum(F.col("spectrum")[count - 1]) for count in (1, 2, 3, 4)
        }
        tables = {}
        merge_counts = partial(_merge_shard_counts, layout)
        for level in range(order, 1, -1):
            counts_df = map_groups(
                router.deliver(packs_df), ["shard"], merge_counts, _TABLES
            )
            tables[level] = stage_and_release_shuffle(counts_df, **spectrum)
            packs_df = map_batches(
                tables[level].rows, partial(_count_continuations, layout, router), PACKS
            )

        discounts = {
            level: estimate_discounts([table.measures[name] or 0 for name in spectrum])
            for level, table in tables.items()
        }
        with words:
            vocabulary, unigrams = _compute_unigram_stats(
                tables[2].rows, layout, words, num_rare_words
            )
        return cls(tables, discounts, layout, vocabulary, unigrams)

    def perplexities(self, documents: DataFrame, waves: int = 4) -> DataFrame:
        """Return ``n_tokens`` (including the end-of-text token) and ``perplexity`` per ``doc_id``.

        The join runs in ``waves`` passes, which cuts peak disk usage by that factor at the cost of
        one scan per pass. Rows with the same id, or with a null id, are scored as one document.
        """
        total_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        num_replicas = max(
            math.ceil(total_bytes / waves / self.layout.shards / _TEXT_BYTES_PER_TASK),
            1,
        )
        wave = F.pmod(F.xxhash64("doc_id"), F.lit(waves))
        perplexity = F.exp(F.sum("loss") / _UNITS_PER_NAT / F.sum("n_tokens"))
        return union_all(
            stage_and_release_shuffle(
                self._losses(documents.filter(wave == wave_index), num_replicas)
                .groupBy("doc_id")
                .agg(
                    F.sum("n_tokens").alias("n_tokens"), perplexity.alias("perplexity")
                )
            ).rows
            for wave_index in range(waves)
        )

    def __enter__(self) -> KneserNeyModel:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for table in (self.vocabulary, *self.tables.values()):
            table.discard()

    def _losses(self, documents: DataFrame, num_replicas: int) -> DataFrame:
        """Compute the loss per row, distributing each shard's requests across its replicas."""
        router = ShardRouter.to(self.layout.shards)
        build_requests = partial(
            _build_scoring_requests, self.layout, router, max(self.tables)
        )
        requests_df = _map_encoded_batches(
            documents,
            self.vocabulary.rows,
            router,
            num_replicas,
            build_requests,
            MESSAGES,
        )
        counts_df = union_all(table.rows for table in self.tables.values())
        make_handler = partial(
            _make_scoring_handler, self.layout.id_limit, self.unigrams, self.discounts
        )
        return router.ask(
            counts_df,
            requests_df,
            num_replicas,
            make_handler,
            _sum_shard_responses,
            _LOSSES,
        )


def estimate_discounts(spectrum: Iterable[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    n = dict(enumerate(spectrum, 1))

    def estimate(count: int) -> float:
        if not (n[1] and n[count] and n[count + 1]):
            return 0
        return max(
            count - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count], 0
        )

    return tuple(
        estimate(count) or fallback
        for count, fallback in enumerate(_FALLBACK_DISCOUNTS, 1)
    )


@dataclass(frozen=True)
class _EncodedBatch:
    """A batch of texts encoded as word ids, with each word's count from the vocabulary table."""

    name: bytes
    doc_ids: list[int | None]
    n_tokens: np.ndarray
    ids: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class _UnigramStats:
    """Unigram totals, plus the counts of the special ``UNKNOWN`` and ``END`` tokens."""

    discounts: tuple[float, ...]
    total: int
    uniform_share: float
    unknown: int
    end: int
    rare_words: int

    def probabilities(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each word's continuation probability, interpolated with the uniform distribution."""
        counts = np.select(
            [ids == UNKNOWN, ids == END], [self.unknown, self.end], counts
        )
        applied_discounts = np.array([0, *self.discounts])[np.minimum(counts, 3)]
        return (counts - applied_discounts) / max(self.total, 1) + self.uniform_share


class _TrieLevel:
    """Discounted probabilities and per-context backoff weights for one order of one shard.

    N-grams are stored as a trie, where each node's key combines its parent's index with a word id.
    """

    def __init__(
        self, grams: np.ndarray, counts: np.ndarray, id_limit: int, discounts: tuple
    ):
        self._id_limit = id_limit
        self._nodes = []
        node_indices = 0
        for ids in grams:
            context_indices = node_indices
            keys = node_indices * id_limit + ids
            is_new = np.diff(keys, prepend=-1) != 0
            self._nodes.append(keys[is_new])
            node_indices = np.cumsum(is_new) - 1
        context_starts = ngrams.find_run_starts(context_indices)
        applied_discounts = np.array(discounts)[np.minimum(counts, 3) - 1]
        totals = np.add.reduceat(counts, context_starts)
        # Append defaults for n-grams and contexts missing from this shard, which get index -1.
        self._own = np.append(
            (counts - applied_discounts) / totals[context_indices], 0.0
        )
        self._left_over = np.append(
            np.add.reduceat(applied_discounts, context_starts) / totals, 1.0
        )

    def interpolate(self, grams: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Return each n-gram's probability, interpolated with its lower-order probability."""
        node_indices = 0
        for nodes, ids in zip(self._nodes, grams):
            context_indices = node_indices
            node_indices = ngrams.find_key_indices(
                nodes, node_indices * self._id_limit + ids
            )
        return self._own[node_indices] + self._left_over[context_indices] * lower


def _build_vocabulary(
    trusted: DataFrame, min_count: int, shard_tokens: int
) -> tuple[StagedData, ShardLayout, int]:
    """Return the vocabulary (with ``shard`` and ``id``), shard layout and number of rare words."""

    def count_words(batch: pa.RecordBatch) -> Columns:
        words = ngrams.tokenize_texts(batch["text"])
        return {
            "word": words.spelling_hashes().view(np.int64),
            "n": np.bincount(words.codes),
        }

    partial_counts_df = map_text_batches(
        trusted, [], count_words, "word bigint, n bigint"
    )
    num_texts = trusted.count()
    with stage_and_release_shuffle(
        partial_counts_df.groupBy("word").agg(F.sum("n").alias("n")), tokens=F.sum("n")
    ) as words:
        num_tokens = words.measures["tokens"] or 0
        num_shards = max(math.ceil((num_tokens + num_texts) / shard_tokens), 1)
        # Assign small ids to frequent words so that they pack compactly.
        rank = (
            F.row_number().over(
                Window.partitionBy("shard").orderBy(F.desc("n"), "word")
            )
            - 1
        )
        vocabulary = stage_and_release_shuffle(
            words.rows.filter(F.col("n") >= min_count)
            .withColumn("shard", F.pmod("word", F.lit(num_shards)).cast("int"))
            .withColumn(
                "id", FIRST_WORD_ID + rank.cast("long") * num_shards + F.col("shard")
            ),
            tokens=F.sum("n"),
            last_id=F.max("id"),
        )

    # Safe to collect: fewer than four words per shard can be this frequent.
    hot_words = (
        vocabulary.rows.filter(4 * F.col("n") > shard_tokens)
        .select("id", "n")
        .collect()
    )
    unknown_count = num_tokens - (vocabulary.measures["tokens"] or 0)
    hot_ids, counts = np.array(
        [(UNKNOWN, unknown_count), (START, num_texts), *sorted(map(tuple, hot_words))]
    ).T
    shards_per_word = np.clip(np.ceil(4 * counts / shard_tokens), 1, num_shards).astype(
        np.int64
    )
    layout = ShardLayout(
        hot_ids,
        shards_per_word,
        num_shards,
        (vocabulary.measures["last_id"] or END) + 1,
    )
    return vocabulary, layout, words.count - vocabulary.count


def _pack_vocabulary(words: DataFrame) -> DataFrame:
    """Serialise the ``word``, ``id`` and count ``n`` columns into one pack per shard."""

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("word")
        pack = ngrams.pack(*[shard[name].to_numpy() for name in ("word", "id", "n")])
        return pa.table({"shard": shard["shard"][:1], "pack": [pack]})

    return words.groupBy("shard").applyInArrow(pack_shard, PACKS)


def _map_encoded_batches(
    documents: DataFrame,
    vocabulary: DataFrame,
    router: ShardRouter,
    num_replicas: int,
    batch_fn: Callable[[_EncodedBatch], Columns],
    schema: str,
) -> DataFrame:
    """Encode batches of documents as vocabulary ids and apply ``batch_fn`` to each."""

    def process_responses(
        name: bytes, answers: Iterable, memos: Iterable
    ) -> Iterator[Columns]:
        lookup = np.zeros((2, 0), np.int64)
        for response in answers:
            lookup = _ensure_capacity(lookup, response[0])
            lookup[:, response[0]] = response[1:]
        for doc_ids, n_tokens, packed_texts in memos:
            ids_and_counts = lookup.take(ngrams.unpack(packed_texts)[1], axis=1)
            yield batch_fn(_EncodedBatch(name, doc_ids, n_tokens, *ids_and_counts))

    # Sort deterministically so that a retried task produces the same batches as the original attempt.
    sorted_df = documents.sortWithinPartitions("doc_id", F.xxhash64("text"))
    requests_df = map_text_batches(
        sorted_df, ["doc_id"], partial(_build_vocabulary_requests, router), MESSAGES
    )
    return router.ask(
        vocabulary,
        requests_df,
        num_replicas,
        _make_vocabulary_handler,
        process_responses,
        schema,
    )


def _build_vocabulary_requests(router: ShardRouter, batch: pa.RecordBatch) -> Columns:
    """Build vocabulary lookup requests for a batch's distinct words.

    The memo stores the texts as indices into those words. Batches with the same key have the same
    document ids and distinct words, so they can share responses.
    """
    words = ngrams.tokenize_texts(batch["text"])
    doc_ids = batch["doc_id"].to_pylist()
    hashes = words.spelling_hashes().view(np.int64)
    sort_order = np.lexsort((hashes, hashes % router.shards))
    hashes = hashes[sort_order]
    packed_texts = ngrams.pack(words.owners(), np.argsort(sort_order)[words.codes])
    batch_key = xxhash.xxh128_digest(repr(doc_ids).encode() + hashes.tobytes())
    table = np.stack([hashes, np.arange(len(hashes))])
    return router.requests(
        batch_key,
        hashes % router.shards,
        table,
        doc_ids,
        words.counts() + 1,
        packed_texts,
    )


def _make_vocabulary_handler(stored: Iterable[np.ndarray]) -> RequestHandler:
    """Load one vocabulary shard and return a handler that looks up word ids and counts."""
    # The last column is the default for words missing from this shard, which get index -1.
    words = np.hstack([*stored, [[0], [UNKNOWN], [0]]])

    def handle_request(request: np.ndarray) -> tuple[np.ndarray, ...]:
        hashes, word_indices = request
        return word_indices, *words[1:].take(
            ngrams.find_key_indices(words[0, :-1], hashes), axis=1
        )

    return handle_request


def _count_ngrams(
    layout: ShardLayout, router: ShardRouter, grams: np.ndarray
) -> Columns:
    """Count each distinct n-gram and pack the counts by destination shard."""
    table = ngrams.sum_ngram_counts(grams, np.ones_like(grams[0]))
    indices, shards = layout.homes(table[:-1])
    return router.parcels(shards, table.take(indices, axis=1))


def _merge_shard_counts(
    layout: ShardLayout, group: tuple, rows: Iterable[Row]
) -> Iterator[Columns]:
    """Merge one shard's packed counts incrementally, so only its distinct n-grams stay in memory."""

    def merge_parts(parts: list[np.ndarray]) -> np.ndarray:
        table = np.hstack(parts)
        parts.clear()
        return ngrams.sum_ngram_counts(table[:-1], table[-1])

    parts, buffered_size = [], 0
    for row in rows:
        parts.append(ngrams.unpack(row["pack"]))
        buffered_size += parts[-1].size
        if buffered_size > _MERGED_AT_ONCE:
            parts, buffered_size = [merge_parts(parts)], 0
    table = merge_parts(parts)
    primary_counts = table[-1][layout.shard_of(table[:-1]) == group[0]]
    spectrum = np.bincount(np.minimum(primary_counts, 5), minlength=6)[1:5].tolist()
    yield {"shard": group, "pack": [ngrams.pack(*table)], "spectrum": [spectrum]}


def _count_continuations(
    layout: ShardLayout, router: ShardRouter, tables: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Count each lower-order n-gram once per distinct preceding word."""
    for row in iter_rows(tables):
        yield _count_ngrams(layout, router, ngrams.unpack(row["pack"])[1:-1])


def _compute_unigram_stats(
    bigrams: DataFrame, layout: ShardLayout, words: StagedData, num_rare_words: int
) -> tuple[StagedData, _UnigramStats]:
    """Return the vocabulary shards with each word's continuation count, and the unigram totals."""

    def count_predecessors(tables: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in iter_rows(tables):
            grams = ngrams.unpack(row["pack"])[:-1]
            last_word_ids = grams[-1][layout.shard_of(grams) == row["shard"]]
            ids, counts = np.unique(last_word_ids, return_counts=True)
            yield {"id": ids, "n": counts}

    partial_counts_df = map_batches(bigrams, count_predecessors, "id bigint, n bigint")
    n = F.col("n")
    spectrum = {f"n{count}": F.count_if(n == count) for count in (1, 2, 3, 4)}
    with stage_and_release_shuffle(
        partial_counts_df.groupBy("id").agg(F.sum(n).alias("n")),
        total=F.sum(n),
        more=F.count_if(n > 2),
        unknown=F.sum(F.when(F.col("id") == UNKNOWN, n)),
        end=F.sum(F.when(F.col("id") == END, n)),
        **spectrum,
    ) as continuation_counts:
        vocabulary = stage_and_release_shuffle(
            _pack_vocabulary(words.rows.drop("n").join(continuation_counts.rows, "id"))
        )
    metrics = {name: value or 0 for name, value in continuation_counts.measures.items()}
    discounts = estimate_discounts(metrics[name] for name in spectrum)
    total = metrics["total"]
    backoff_weight = (
        np.dot(discounts, [metrics["n1"], metrics["n2"], metrics["more"]]) / total
        if total
        else 1
    )
    # Exclude the START token, which is never predicted.
    uniform_share = backoff_weight / (words.count + FIRST_WORD_ID - 1)
    return vocabulary, _UnigramStats(
        discounts,
        total,
        uniform_share,
        metrics["unknown"],
        metrics["end"],
        num_rare_words,
    )


def _build_scoring_requests(
    layout: ShardLayout, router: ShardRouter, order: int, texts: _EncodedBatch
) -> Columns:
    """Build scoring requests holding each n-gram, its unigram count and the index of its text."""
    grams = ngrams.extract_ngrams(texts.ids, texts.n_tokens, order)
    counts = np.insert(texts.counts, np.cumsum(texts.n_tokens - 1), 0)
    text_indices = np.repeat(np.arange(len(texts.n_tokens)), texts.n_tokens)
    table = np.vstack([grams, counts, text_indices]).take(
        np.argsort(ngrams.compute_sort_keys(grams)), axis=1
    )
    shards = layout.shard_of(table[:order])
    return router.requests(texts.name, shards, table, texts.doc_ids, texts.n_tokens)


def _make_scoring_handler(
    id_limit: int,
    unigrams: _UnigramStats,
    discounts: dict[int, tuple],
    stored: Iterable[np.ndarray],
) -> RequestHandler:
    """Load one shard's counts and return a handler that sums the requested n-grams' loss per text."""
    levels = {
        len(table)
        - 1: _TrieLevel(table[:-1], table[-1], id_limit, discounts[len(table) - 1])
        for table in stored
    }

    def handle_request(request: np.ndarray) -> tuple[np.ndarray, ...]:
        grams, (counts, text_indices) = request[:-2], request[-2:]
        probability = unigrams.probabilities(grams[-1], counts)
        for order in sorted(levels):
            probability = levels[order].interpolate(grams[-order:], probability)
        nats = math.log1p(unigrams.rare_words) * (grams[-1] == UNKNOWN) - np.log(
            probability
        )
        losses = np.bincount(text_indices, np.rint(nats * _UNITS_PER_NAT)).astype(
            np.int64
        )
        nonzero_indices = np.flatnonzero(losses)
        return nonzero_indices, losses[nonzero_indices]

    return handle_request


def _sum_shard_responses(
    name: bytes, answers: Iterable, memos: Iterable
) -> Iterator[Columns]:
    """Sum the partial losses from all shards for one batch, or for batches with identical ids."""
    losses, n_tokens = np.zeros((1, 0), np.int64), 0
    for text_indices, partial_losses in answers:
        losses = _ensure_capacity(losses, text_indices)
        np.add.at(losses[0], text_indices, partial_losses)
    for doc_ids, lengths in memos:
        n_tokens = n_tokens + lengths
    all_indices = np.arange(len(doc_ids))
    yield {
        "doc_id": doc_ids,
        "n_tokens": n_tokens,
        "loss": _ensure_capacity(losses, all_indices)[0, all_indices],
    }


def _ensure_capacity(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Zero-pad ``table`` to fit the column ``indices``, at least doubling its width when it grows."""
    missing = indices.max(initial=-1) + 1 - table.shape[1]
    return (
        np.pad(table, [(0, 0), (0, max(missing, table.shape[1]))])
        if missing > 0
        else table
    )
