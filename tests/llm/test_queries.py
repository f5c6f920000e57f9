"""Tests for the built-in corpus queries on the sample tables, and for the corpus pipeline."""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby

import pytest

import corpus_pipeline
from fleetwright import cli
from fleetwright.llm import queries, sql
from fleetwright.llm.mixing import plan_mix
from fleetwright.llm.tables import SCHEMAS, read_table
from fleetwright.registry import discover_queries
from fleetwright.sources.staging import stage
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    are_extra_columns_unchanged,
    generate_prose,
)
from tests.support import (
    assert_matches_sql,
    collect_rows,
    get_sample_data_dir,
    collect_values,
)


@pytest.fixture(scope="module")
def data_dir() -> str:
    return get_sample_data_dir("sf0.01")


def compute_keep_rate(spark, data_dir: str, result_df, label_filter: str) -> float:
    labeled_df = result_df.join(read_table(spark, data_dir, "labels"), "doc_id").filter(
        label_filter
    )
    return labeled_df.selectExpr("avg(int(kept))").first()[0]


def test_benchmark_overlap_matches_sql(spark, data_dir):
    overlap_df = queries.benchmark_overlap(spark, data_dir)
    assert_matches_sql(overlap_df, data_dir, sql.BENCHMARK_OVERLAP)
    assert not overlap_df.filter("contaminated").isEmpty()


def test_quality_verdicts_match_sql_and_labels(spark, data_dir):
    result_df = stage(queries.quality_verdicts(spark, data_dir)).rows
    assert_matches_sql(
        result_df.select(result_df.columns[:7]), data_dir, sql.BASE_QUALITY_COUNTS
    )
    assert (
        compute_keep_rate(spark, data_dir, result_df, "quality = 1 AND NOT base_failed")
        > 0.99
    )
    assert compute_keep_rate(spark, data_dir, result_df, "quality = 0") < 0.1


def test_perplexity_separates_held_out_prose_from_junk(spark, data_dir):
    result_df = queries.perplexity_verdicts(spark, data_dir)
    assert compute_keep_rate(spark, data_dir, result_df, "quality = 1") > 0.97
    assert compute_keep_rate(spark, data_dir, result_df, "quality = 0") < 0.45


def test_url_verdicts_match_sql(spark, data_dir):
    result_df = queries.url_verdicts(spark, data_dir)
    assert_matches_sql(
        result_df.select(result_df.columns[:4]), data_dir, sql.URL_RULE_MATCHES
    )
    rule_verdicts = set(
        collect_rows(result_df.filter("rule IS NOT NULL"), "rule", "verdict")
    )
    assert all(
        (rule in queries.BLOCKED_URLS) == (verdict == "block")
        for rule, verdict in rule_verdicts
    )


def test_source_mix_is_within_half_a_document_of_each_target(spark, data_dir):
    mixed_rows = sorted(
        queries.source_mix(spark, data_dir).collect(), key=lambda row: row.source
    )
    source_groups = [
        list(rows) for _, rows in groupby(mixed_rows, lambda row: row.source)
    ]
    assert sum(rows[0].target for rows in source_groups) == pytest.approx(
        sum(row.size for row in mixed_rows)
    )
    assert source_groups[1][0].target == pytest.approx(2 * source_groups[2][0].target)
    for rows in source_groups:
        deviation = sum(row.taken for row in rows) - rows[0].target
        assert abs(deviation) <= max(row.size for row in rows) / 2 + 1
        assert all(row.taken <= 3 * row.size for row in rows)


def test_fingerprints_are_formatted_as_16_hex_digits(spark, data_dir):
    fingerprints = collect_values(
        queries.simhash_groups(spark, data_dir), "fingerprint"
    )
    assert fingerprints and all(
        re.fullmatch("[0-9a-f]{16}", fingerprint) for fingerprint in fingerprints
    )


def test_cli_exposes_queries():
    parser = cli.build_parser(discover_queries(queries))
    assert parser.parse_args("source_mix data --weights 3 1".split()).weights == [
        3.0,
        1.0,
    ]


def test_each_pipeline_stage_produces_expected_documents(spark, tmp_path):
    benchmark_text = generate_prose(500, 12)
    documents(spark, [(1, benchmark_text)], SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    clean_rows = [
        (n, generate_prose(n, 100), "en", ["a", "b", None][n % 3], None)
        for n in range(24)
    ]
    # A corrupted text, a duplicate that differs only in whitespace, and a contaminated text.
    bad_texts = [
        generate_prose(90, 100).upper(),
        clean_rows[0][1].replace(" ", "  "),
        f"{generate_prose(92, 5_000)} {benchmark_text}",
    ]
    bad_rows = [
        (doc_id, text, None, "a", 0)
        for doc_id, text in [*enumerate(bad_texts, 90), *EDGE_CASE_ROWS]
    ]
    docs_df = documents(
        spark, [*clean_rows, clean_rows[1], *bad_rows], SCHEMAS["documents"]
    )

    columns, ids_by_stage = docs_df.columns, []
    for _, apply_stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns and are_extra_columns_unchanged(docs_df)
        input_df, docs_df = (
            docs_df,
            stage(apply_stage(spark, docs_df, str(tmp_path))).rows,
        )
        ids_by_stage.append(collect_values(docs_df, "doc_id"))
    assert ids_by_stage[:3] == [
        [0, 1, *range(1, 24), 91, 92],
        [*range(24), 92],
        [*range(24)],
    ]
    assert Counter(doc_id % 3 for doc_id in ids_by_stage[3]) == {0: 15, 1: 6, 2: 3}
    assert ids_by_stage[4] == ids_by_stage[3]
    files = sorted(input_df.inputFiles())
    ids_in_mix_order = [
        row.doc_id for file in files for row in spark.read.parquet(file).collect()
    ]
    assert (
        [doc_id for _, doc_id in collect_rows(docs_df, "start", "doc_id")]
        == ids_in_mix_order
        != ids_by_stage[3]
    )


def test_tokenize_preserves_mix_order_across_partition_counts(spark, tmp_path):
    session, offsets_by_run = spark.newSession(), []
    rows = [
        (n, generate_prose(n, 5 + n % 40), "en", "ab"[n % 2], None) for n in range(150)
    ]
    docs_df = documents(session, rows, SCHEMAS["documents"])
    mix = plan_mix(docs_df, {"a": 3, "b": 1}, block_size=50, shard_size=300)
    expected_ids = [
        row[1] for row in collect_rows(mix.shuffled(), "place", "key.document.doc_id")
    ]
    for num_partitions in (3, 7):
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        tokenized_df = corpus_pipeline.tokenize(
            session, stage(mix.apply(docs_df)).rows, str(tmp_path)
        )
        offsets_by_run.append(collect_rows(tokenized_df, "start", "doc_id"))
    assert mix.shards > 7 and offsets_by_run[0] == offsets_by_run[1]
    assert [doc_id for _, doc_id in offsets_by_run[0]] == expected_ids


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for name in ("documents", "benchmark"):
        documents(spark, [], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/tokens").isEmpty()
    assert (tmp_path / "tokens/manifest").is_dir()
