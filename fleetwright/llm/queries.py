"""Queries that apply the corpus operators to the tables in a data directory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import batched, cycle, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.times import EPOCH
from fleetwright.llm.batches import Columns, map_batches
from fleetwright.llm.chat import ChatTemplate, build_chat_windows
from fleetwright.llm.conversation_repair import (
    build_damage_report,
    repair_conversations,
    build_repaired_turns,
)
from fleetwright.llm.decontamination import MatchConfig, find_contamination
from fleetwright.llm.fill_in_middle import fill_in_middle, restored
from fleetwright.llm.licenses import scan_licenses
from fleetwright.llm.line_dedup import drop_repeated_lines
from fleetwright.llm.mixing import MixPlan, plan_mix
from fleetwright.llm.quality_classifier import (
    classify_quality,
    compute_held_out_perplexities,
    filter_trusted_documents,
)
from fleetwright.llm.quality_rules import (
    QualityThresholds,
    fit_language_profiles,
    evaluate_quality,
)
from fleetwright.llm.scratch import stage_and_release_shuffle
from fleetwright.llm.simhash import find_near_duplicate_groups
from fleetwright.llm.tables import read_table
from fleetwright.llm.token_files import (
    read_token_files,
    resolve_tokenizer_path,
    write_token_files,
)
from fleetwright.llm.url_filters import UrlRule, judge_urls
from fleetwright.llm.warc import read_warc, resolve_revisits, write_warc
from fleetwright.sources.staging import create_staging_folder

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2

_DIGESTS_AT_ONCE = 10_000


def simhash_groups(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def token_corpus(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    tokenizer: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Write the documents to token files and read back each document's offset and checksum."""
    return tokenize_and_check(
        read_table(spark, data_dir, "documents"), folder, tokenizer, end_id
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, *, max_edits: int = 1
) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from the documents."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents, max_edits)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document and report how restrictive they are."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def formatted_chats(
    spark: SparkSession,
    data_dir: str,
    *,
    budget: int = 2_048,
    history: int = 512,
    bytes_per_token: float = ChatTemplate.bytes_per_token,
    marker_tokens: int = ChatTemplate.marker_tokens,
) -> DataFrame:
    """Format the conversations as training windows with loss masks."""
    template = ChatTemplate(
        marker_tokens=marker_tokens, bytes_per_token=bytes_per_token
    )
    return build_chat_windows(
        read_table(spark, data_dir, "conversations"), budget, history, template
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, *, min_words: int = 50
) -> DataFrame:
    """Evaluate document quality using basic counts and divergence from the language profile."""
    documents = read_table(spark, data_dir, "documents")
    language_profiles = fit_language_profiles(documents, min_words=min_words)
    return evaluate_quality(
        documents, language_profiles, QualityThresholds(min_words=min_words)
    )


def perplexity_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    keep_quantile: float = 0.8,
    margin: float = 4.0,
) -> DataFrame:
    """Classify documents by perplexity under a trigram model trained on trusted documents."""
    documents = read_table(spark, data_dir, "documents")
    trusted = filter_trusted_documents(documents, read_table(spark, data_dir, "labels"))
    perplexities = compute_held_out_perplexities(documents, trusted)
    return classify_quality(
        documents, perplexities, keep_quantile, margin, trusted=trusted
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    allow: Sequence[str] = ALLOWED_URLS,
    block: Sequence[str] = BLOCKED_URLS,
) -> DataFrame:
    """Allow or block each page using host/path rules, falling back to host reputation."""
    rules = [UrlRule.parse("block", pattern) for pattern in block]
    rules += [UrlRule.parse("allow", pattern) for pattern in allow]
    return judge_urls(read_table(spark, data_dir, "pages"), rules)


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    seed: int = 0,
) -> DataFrame:
    """Mix sources by weight and report each document's word count, shards and shard positions."""
    mix = plan_round_robin_mix(read_table(spark, data_dir, "documents"), weights, seed)
    placements = F.sort_array(F.collect_list(F.struct("place", "shard"))).alias(
        "copies"
    )
    copies = F.coalesce("copies", F.array())
    return mix.members.join(
        mix.shuffled().groupBy("key").agg(placements), "key", "left"
    ).select(
        "key.document.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size(copies)).alias("taken"),
        "key.source",
        copies["shard"].alias("shards"),
        copies["place"].alias("places"),
    )


def benchmark_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    window_words: int = 10,
    min_containment: float = 1.0,
) -> DataFrame:
    """Count each document's words that match a benchmark window, and hash the matched item IDs."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        MatchConfig(
            window_words, min(window_words, MatchConfig.shingle_words), min_containment
        ),
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def warc_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    captured_at: datetime = EPOCH,
    min_revisit_bytes: int = 1_000,
) -> DataFrame:
    """Write the pages to WARC files and read back each payload size, digest and record type."""
    folder = folder or create_staging_folder(spark, "warc").path
    write_warc(
        read_table(spark, data_dir, "pages"), folder, captured_at, min_revisit_bytes
    )
    payload_size = F.octet_length("payload").cast("long").alias("size")
    archive = read_warc(
        spark, folder, content=[payload_size, F.sha1("payload").alias("digest")]
    )
    return resolve_revisits(archive.records, "page_id", "size", "digest").select(
        "page_id",
        F.col("original.size").alias("payload_bytes"),
        F.col("original.digest").alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


def warc_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all WARC files under a directory and return the quarantined byte ranges."""
    return read_warc(spark, data_dir, content=[]).gaps


def infilling_round_trip(
    spark: SparkSession, data_dir: str, *, unit: str = "character", seed: int = 1
) -> DataFrame:
    """Apply the fill-in-the-middle transform and hash both the transformed and restored text."""
    return fill_in_middle(
        read_table(spark, data_dir, "documents"), unit, seed=seed
    ).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation to a valid role sequence using minimum-cost edits."""
    return build_repaired_turns(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


def plan_round_robin_mix(
    documents: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, seed: int = 0
) -> MixPlan:
    """Plan a corpus-sized mix, assigning the weights to the sources round-robin."""
    return plan_mix(
        documents, lambda sources: dict(zip(sources, cycle(weights))), seed=seed
    )


def tokenize_and_check(
    documents: DataFrame,
    folder: str | None = None,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    keep_order: bool = False,
) -> DataFrame:
    """Write token files and read back ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    spark = documents.sparkSession
    folder = folder or create_staging_folder(spark, "tokens").path
    tokenizer = tokenizer or resolve_tokenizer_path(VOCABULARY)
    write_token_files(documents, folder, tokenizer, end_id, keep_order=keep_order)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def format_and_check(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Write chat windows, read them back and hash each conversation's turns and loss targets.

    Each digest covers a whole conversation, so unlike the formatting step, this check aggregates
    each conversation into a single row.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    def extract_new_turns(window: Column) -> Column:
        return F.filter(
            template.parse(window["text"]), lambda _, i: i >= window["n_repeated"]
        )

    def extract_targets(window: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start = span["start"].cast("int")
            end = span["end"].cast("int")
            return template.unescape(F.substr(window["text"], start + 1, end - start))

        return F.transform(window["loss_spans"], extract_span)

    windows = stage_and_release_shuffle(
        build_chat_windows(conversations, template=template)
    ).rows
    window_struct = F.struct("first_turn", "text", "n_repeated", "loss_spans")
    sorted_windows = F.sort_array(F.collect_list(window_struct))
    return (
        windows.groupBy("conv_id")
        .agg(
            sorted_windows.alias("windows"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
        .withColumns(
            {
                "turns": F.transform(
                    F.flatten(F.transform("windows", extract_new_turns)), serialize_turn
                ),
                "targets": F.array_join(
                    F.flatten(F.transform("windows", extract_targets)), ""
                ),
            }
        )
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
            F.length("targets").cast("long").alias("loss_chars"),
            F.sha2("targets", 256).alias("loss_sha256"),
            "formatted_chars",
            F.size("windows").cast("long").alias("n_windows"),
        )
    )


def repair_and_check(conversations: DataFrame) -> DataFrame:
    """Repair conversations and return the damage report, edit codes and digest for each.

    Each digest covers a whole conversation, so unlike the repair step, this check streams each
    conversation through a single task. Only the one-letter edit codes are buffered in memory.
    """

    def hash_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for conv_id, conv_rows in groupby(rows, itemgetter(0)):
            edit_codes = bytearray()
            digest = hashlib.sha256()
            separator = b""
            for _, edit, line in conv_rows:
                edit_codes += edit.encode()
                if line is not None:
                    digest.update(separator + line)
                    separator = b"\n"
            yield conv_id, edit_codes.decode(), digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in batched(hash_conversations(batches), _DIGESTS_AT_ONCE):
            yield dict(zip(("digested", "audit", "repaired_sha256"), zip(*chunk)))

    edits = repair_conversations(conversations)
    sorted_edits = (
        edits.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .select("conv_id", "edit", F.concat("role", F.lit(":"), "text").cast("binary"))
    )
    schema = "digested bigint, audit string, repaired_sha256 string"
    digests = map_batches(sorted_edits, hash_partition, schema)
    join_condition = F.expr("conv_id <=> digested")
    return build_damage_report(edits).join(digests, join_condition).drop("digested")
