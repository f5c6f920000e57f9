from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from fleetwright.llm import elias_fano, token_files
from fleetwright.llm.queries import VOCABULARY, tokenize_and_check
from fleetwright.llm.token_files import TokenFile, resolve_tokenizer_path
from fleetwright.llm.tokenizing import BatchEncoder
from fleetwright.sources.staging import stage
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import collect_rows

FRAGMENTS = [*" \n\t\r\x1c\x85  　aZ9é漢🙂.,'", "'s", "'ll", "  ", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY))


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> bytes:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 2], "<u4").tobytes()


@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9), max_size=600))
@settings(deadline=None)
def test_elias_fano_round_trips_sorted_values(values):
    sequence = elias_fano.EliasFano(elias_fano.encode(sorted(values)))
    assert sequence.select(np.arange(len(values))[::-1]).tolist() == sorted(
        values, reverse=True
    )


def test_elias_fano_size_is_near_theoretical_minimum():
    boundaries = np.cumsum(np.random.default_rng(0).integers(1, 2_000, 50_000))
    encoded = elias_fano.encode(boundaries)
    assert 8 * len(encoded) / len(boundaries) < np.log2(1_000) + 2.5
    assert (elias_fano.EliasFano(encoded).select(np.arange(50_000)) == boundaries).all()


def test_elias_fano_rejects_unsorted_values_and_out_of_range_indices():
    with pytest.raises(ValueError, match="ascending"):
        elias_fano.encode([2, 1])
    with pytest.raises(IndexError):
        elias_fano.EliasFano(elias_fano.encode([1])).select([1])


@pytest.mark.parametrize("name", [VOCABULARY, "word_bpe_49k.json"])
@pytest.mark.parametrize("special_as_text", [False, True])
def test_batch_encoder_matches_whole_text_tokenization(name, special_as_text):
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    reference_tokenizer.encode_special_tokens = special_as_text
    encoder = BatchEncoder(reference_tokenizer.to_str(), special_as_text)
    rng = np.random.default_rng(0)
    for batch_size in (1, 400, 400):
        texts = ["".join(rng.choice(FRAGMENTS, i % 40)) for i in range(batch_size)]
        ids, end_offsets = encoder.encode(pa.array([text.encode() for text in texts]))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, end_offsets[:-1])
        ] == expected


def test_token_files_round_trip_all_rows_in_doc_id_order(
    spark, tmp_path, tokenizer, monkeypatch
):
    monkeypatch.setattr("fleetwright.llm.batches.SLICE_BYTES", 2_000)
    rows = [(3**n, generate_prose(n, 20 * n)) for n in range(39)] + [
        (0, generate_prose(0, 60_000)),
        *EDGE_CASE_ROWS,
    ]
    output_dir = str(tmp_path / "a corpus")
    token_files.write_token_files(
        documents(spark, rows), output_dir, resolve_tokenizer_path(VOCABULARY), 2, 999
    )

    actual = collect_rows(
        token_files.read_token_files(spark, output_dir), "start", "doc_id", "token_ids"
    )
    assert Counter(row[1:] for row in actual) == Counter(
        (n, encode_token_ids(tokenizer, t)) for n, t in rows
    )
    assert [row[1] for row in actual] == [
        None,
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    assert [row[0] for row in actual] == [
        0,
        *accumulate(len(row[2]) // 4 for row in actual[:-1]),
    ]

    manifest_rows = collect_rows(
        token_files.read_manifest(spark, output_dir), "first_doc", "file"
    )
    assert len(manifest_rows) > 10
    for first_doc, file_name in manifest_rows:
        with TokenFile(f"{output_dir}/{file_name}") as file:
            assert (
                file[0].dtype == "<u2"
                and file[0].astype("<u4").tobytes() == actual[first_doc][2]
            )


def test_keep_order_preserves_input_order(spark, tmp_path, tokenizer):
    rows = [(n * 7 % 11, generate_prose(n, n)) for n in range(30)] + EDGE_CASE_ROWS
    input_df = stage(documents(spark, rows)).rows
    tokenizer_path = resolve_tokenizer_path(VOCABULARY)
    token_files.write_token_files(
        input_df, str(tmp_path), tokenizer_path, 2, keep_order=True
    )

    tokens_df = token_files.read_token_files(spark, str(tmp_path))
    expected = [
        (row.doc_id, encode_token_ids(tokenizer, row.text))
        for row in input_df.collect()
    ]
    assert [
        row[1:] for row in collect_rows(tokens_df, "start", "doc_id", "token_ids")
    ] == expected


def test_task_retry_after_write_does_not_duplicate_rows(
    spark, tmp_path, tokenizer, monkeypatch
):
    write_file = token_files._write_file

    def write_and_fail_first_attempt(*args):
        manifest_entry = write_file(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("stopped on purpose")
        return manifest_entry

    monkeypatch.setattr(token_files, "_write_file", write_and_fail_first_attempt)
    token_bytes = encode_token_ids(tokenizer, "Only this.")
    result_df = tokenize_and_check(documents(spark, [(5, "Only this.")]), str(tmp_path))
    assert collect_rows(result_df) == [
        (5, 0, len(token_bytes) // 4, zlib.crc32(token_bytes))
    ]
    assert len(list(tmp_path.glob("*.bin"))) == 2


def test_token_ids_above_16_bits_use_wider_dtype(spark):
    result_df = tokenize_and_check(documents(spark, [(1, None)]), end_id=70_000)
    assert collect_rows(result_df) == [
        (1, 0, 1, zlib.crc32((70_000).to_bytes(4, "little")))
    ]


def test_empty_corpus_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    assert tokenize_and_check(documents(spark, []), str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        tokenize_and_check(documents(spark, []), str(tmp_path))


def test_rejects_truncated_file(tmp_path):
    (tmp_path / "cut.bin").write_bytes(bytes(100))
    with pytest.raises(ValueError, match="not a whole token file"):
        TokenFile(str(tmp_path / "cut.bin"))
