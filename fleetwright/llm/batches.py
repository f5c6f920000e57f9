"""Executor-side text processing with size-bounded Arrow batches and dictionary-encoded words."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetwright.llm.tables import null_to_empty

SLICE_BYTES = 2 << 20

Columns = Mapping[str, object]


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a table mapping each byte to the 1-based index of its first matching regex, or 0."""
    return bytes(
        next(
            (
                i
                for i, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


NON_WHITESPACE_TABLE = build_byte_class_table(rb"[^\x20\x09-\x0D]")


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to array-likes."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                _to_arrow_array(columns[field.name], field.type)
                for field in arrow_schema
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_text_batches(
    df: DataFrame,
    extra_cols: Iterable[Column | str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batch slices containing ``extra_cols`` and ``text`` as non-null bytes."""
    return map_batches(
        select_text_bytes(df, extra_cols),
        lambda batches: map(func, split_text_batches(batches)),
        schema,
    )


def select_text_bytes(df: DataFrame, extra_cols: Iterable[Column | str]) -> DataFrame:
    """Select ``extra_cols`` plus ``text`` as UTF-8 bytes, treating null text as empty."""
    return df.select(*extra_cols, null_to_empty().cast("binary").alias("text"))


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``SLICE_BYTES`` of text; longer texts are kept intact."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        slice_starts = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES, prepend=-1))
        for start, stop in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes, and each text's start offset followed by the end offset."""
    _, offset_buf, data = (large := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        large.offset : large.offset + len(large) + 1
    ]
    return bytes(data[offsets[0] : offsets[-1]]) if data else b"", offsets - offsets[0]


def split_at_offsets(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``data`` at the given start offsets into a zero-copy Arrow binary array."""
    offsets = np.append(starts, len(data)).astype(np.int64, copy=False)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    shifts = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(shifts, lengths) + np.arange(lengths.sum())


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts.

    The words of text ``i`` are ``spellings[codes[bounds[i]:bounds[i + 1]]]``.
    """

    spellings: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls,
        texts: pa.Array,
        class_table: bytes = NON_WHITESPACE_TABLE,
        lower: bool = False,
    ) -> TokenizedTexts:
        """Split texts into words: runs of bytes with the same nonzero class in ``class_table``.

        If ``lower`` is set, A-Z are lowercased first.
        """
        data, text_offsets = concat_texts(texts)
        data = data.lower() if lower else data
        byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
        in_word = byte_classes != 0
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[text_offsets] = True
        is_word_start = is_boundary[:-1] & in_word
        words = split_at_offsets(
            np.frombuffer(data, np.uint8)[in_word],
            np.flatnonzero(is_word_start[in_word]),
        )
        encoded = words.dictionary_encode()
        bounds = np.searchsorted(np.flatnonzero(is_word_start), text_offsets)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), bounds
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[self.bounds])

    def spelling_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, deterministic across tasks."""
        return np.fromiter(
            map(xxhash.xxh64_intdigest, to_bytes_array(self.spellings)), np.uint64
        )


def to_bytes_array(values: pa.Array) -> np.ndarray:
    """Convert an Arrow binary array to a NumPy array of Python ``bytes`` objects."""
    return values.to_numpy(zero_copy_only=False)


def _to_arrow_array(values: object, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
