"""Read and write a tokenized corpus as binary files with Elias-Fano encoded document boundaries.

A corpus folder contains token files and a Parquet ``manifest`` that lists them in order. Each file
has the following little-endian sections:

- the token ids of all its documents, as uint16 if the vocabulary fits and uint32 otherwise, so
  that this section can be memory-mapped directly;
- the document boundaries, followed by the sorted document ids, both Elias-Fano encoded;
- each document's rank in that sort order as uint32, omitted if the documents are already sorted;
- a footer with the sizes of the token, boundary and document id sections.

Every task attempt writes to unique file names, and Spark commits only the successful attempt's
manifest rows. A lost executor may therefore leave orphan files, but cannot corrupt the corpus.

Null text is treated as empty and encodes to just the end token. Rows are not deduplicated. When
sorting, null document ids come first and ties are broken by a hash of the text.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetwright.llm import elias_fano
from fleetwright.llm.batches import (
    Columns,
    map_batches,
    split_at_offsets,
    split_text_batches,
    select_text_bytes,
)
from fleetwright.llm.elias_fano import EliasFano
from fleetwright.llm.scratch import stage_and_release_shuffle
from fleetwright.llm.tokenizing import BatchEncoder
from fleetwright.operators.ordered import order_by_key, with_running_aggregates, total
from fleetwright.sources.locations import Location

# Byte sizes of the token, boundary and document id sections; bytes per token; magic bytes.
_FOOTER = "<QQQB7s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_MAGIC = b"TOKEF01"

_MOST_DOCUMENTS_PER_FILE = 1 << 20
_FILES_PER_PARTITION_BITS = 16
_TOKENS_READ_AT_ONCE = 1 << 20


class _EncodedDocuments(NamedTuple):
    """A batch of consecutive documents: their ids, concatenated tokens and token counts."""

    doc_ids: pa.Array
    tokens: np.ndarray
    lengths: np.ndarray


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file under the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 28,
    special_as_text: bool = False,
    keep_order: bool = False,
) -> None:
    """Tokenize each document, append ``end_id``, and write the corpus sorted by ``doc_id``.

    With ``keep_order``, rows are written in their existing partition order, without a shuffle.
    Use this for a data mixture, where sorting would make repeats of a document adjacent.

    ``folder`` must be new or empty, and on a filesystem PyArrow can also access. ``tokenizer_path``
    is read on the driver. The writer rolls to a new file shortly after ``file_tokens`` tokens.
    """
    spark = documents.sparkSession
    target = Location(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    uri = target.uri()
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoded = _encode_batches(
            batches, tokenizer_broadcast.value, special_as_text, end_id, dtype
        )
        for first_batch in encoded:
            yield _write_file(uri, chain([first_batch], encoded), file_tokens)

    sanitized_df = documents.select("doc_id", F.make_valid_utf8("text").alias("text"))
    texts_df = select_text_bytes(sanitized_df, ["doc_id"])
    ordered_df = texts_df if keep_order else texts_df.orderBy("doc_id", F.hash("text"))
    files_df = map_batches(
        ordered_df, write_partition, "file string, n_docs bigint, n_tokens bigint"
    )
    # Each task writes its files in order, and partitions hold consecutive ranges of the corpus.
    file_index = F.monotonically_increasing_id() % (1 << _FILES_PER_PARTITION_BITS)
    partition_offset = F.shiftleft(
        F.spark_partition_id().cast("long"), _FILES_PER_PARTITION_BITS
    )
    with stage_and_release_shuffle(
        files_df.withColumn("place", partition_offset + file_index)
    ) as staged:
        running_totals = {
            "first_doc": total(F.col("n_docs")),
            "start": total(F.col("n_tokens")),
        }
        manifest_df = with_running_aggregates(
            staged.rows, [], order_by_key("place"), **running_totals
        ).drop("place")
        manifest_df.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: each ``file``, its ``n_docs`` and ``n_tokens``, and its corpus offsets."""
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is a binary column of packed little-endian uint32 values.
    """
    uri = Location(spark, folder).uri()
    manifest_df = read_manifest(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(f"{uri}/{entry['file']}") as file:
                yield from _read_document_batches(file, entry["start"])

    partitioned_df = manifest_df.repartitionByRange(
        max(manifest_df.count(), 1), "start"
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    return map_batches(partitioned_df, read_files, schema)


class TokenFile:
    """Random-access reader for a token file at a URI or local path. Does not require Spark."""

    def __init__(self, uri: str):
        filesystem, path = FileSystem.from_uri(uri)
        self._file = filesystem.open_input_file(path)
        footer = self._file.read_at(
            _FOOTER_BYTES, max(self._file.size() - _FOOTER_BYTES, 0)
        )
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_MAGIC):
            self._file.close()
            raise ValueError(f"{uri} is not a whole token file")
        token_bytes, boundary_bytes, id_bytes, itemsize, _ = struct.unpack(
            _FOOTER, footer
        )
        self._dtype = np.dtype(f"<u{itemsize}")
        self._boundaries = EliasFano(self._file.read_at(boundary_bytes, token_bytes))
        self._doc_ids = EliasFano(
            self._file.read_at(id_bytes, token_bytes + boundary_bytes)
        )
        ranks_offset = token_bytes + boundary_bytes + id_bytes
        ranks = self._file.read_at(
            self._file.size() - _FOOTER_BYTES - ranks_offset, ranks_offset
        )
        self._ranks = np.frombuffer(ranks, "<u4").astype(np.int64)

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file.close()

    def __len__(self) -> int:
        return len(self._boundaries) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index``."""
        return self.tokens(*self.offsets([index, index + 1]))

    def offsets(self, indices: Iterable[int]) -> np.ndarray:
        """Return the token offset within this file of each document in ``indices``."""
        return self._boundaries.select(indices)

    def doc_ids(self, indices: np.ndarray) -> pa.Array:
        """Return the ``doc_id`` of each document in ``indices``, or null where it has none."""
        ranks = self._ranks[indices] if len(self._ranks) else np.asarray(indices)
        positions = ranks - (len(self) - len(self._doc_ids))
        ids = np.zeros(len(positions), np.int64)
        ids[positions >= 0] = self._doc_ids.select(positions[positions >= 0])
        return pa.array(ids, mask=positions < 0)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the slice ``[start, stop)`` of the concatenated token ids."""
        itemsize = self._dtype.itemsize
        return np.frombuffer(
            self._file.read_at((stop - start) * itemsize, start * itemsize), self._dtype
        )


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    tokenizer_json: str,
    special_as_text: bool,
    end_id: int,
    dtype: np.dtype,
) -> Iterator[_EncodedDocuments]:
    encoder = None
    for batch in split_text_batches(batches):
        encoder = encoder or BatchEncoder(tokenizer_json, special_as_text)
        tokens, end_offsets = encoder.encode(batch["text"])
        yield _EncodedDocuments(
            # Copy the ids, since a slice would keep the whole text batch in memory.
            batch["doc_id"].take(np.arange(len(batch))),
            np.insert(tokens.astype(dtype), end_offsets, end_id),
            np.diff(end_offsets, prepend=0) + 1,
        )


def _write_file(
    uri: str, parts: Iterable[_EncodedDocuments], file_tokens: int
) -> Columns:
    """Write ``parts`` to a new file until a size limit is reached, and return its manifest row."""
    name = f"tokens-{uuid.uuid4().hex}.bin"
    filesystem, folder = FileSystem.from_uri(uri)
    filesystem.create_dir(folder)
    doc_ids, lengths, n_docs, n_tokens = [], [], 0, 0
    with filesystem.open_output_stream(f"{folder}/{name}") as output:
        for part in parts:
            output.write(part.tokens)
            doc_ids.append(part.doc_ids)
            lengths.append(part.lengths)
            n_docs, n_tokens = n_docs + len(part.lengths), n_tokens + len(part.tokens)
            if n_tokens >= file_tokens or n_docs >= _MOST_DOCUMENTS_PER_FILE:
                break
        boundaries = elias_fano.encode(np.cumsum(np.concatenate([[0], *lengths])))
        encoded_ids, ranks = _encode_doc_ids(pa.concat_arrays(doc_ids))
        itemsize = part.tokens.itemsize
        footer = struct.pack(
            _FOOTER,
            n_tokens * itemsize,
            len(boundaries),
            len(encoded_ids),
            itemsize,
            _MAGIC,
        )
        output.write(boundaries + encoded_ids + ranks + footer)
    return {"file": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]}


def _encode_doc_ids(doc_ids: pa.Array) -> tuple[bytes, bytes]:
    """Encode the sorted non-null ids and each document's rank (nulls first, omitted if sorted)."""
    order = pc.array_sort_indices(doc_ids, null_placement="at_start").to_numpy()
    is_sorted = np.array_equal(order, np.arange(len(order)))
    ranks = b"" if is_sorted else np.argsort(order).astype("<u4").tobytes()
    return elias_fano.encode(doc_ids.take(order).drop_null().to_numpy()), ranks


def _read_document_batches(file: TokenFile, start: int) -> Iterator[Columns]:
    offsets = file.offsets(np.arange(len(file) + 1))
    batch_starts = np.flatnonzero(
        np.diff(offsets[:-1] // _TOKENS_READ_AT_ONCE, prepend=-1)
    )
    for start_doc, stop_doc in pairwise([*batch_starts, len(file)]):
        bounds = offsets[start_doc : stop_doc + 1]
        tokens = file.tokens(bounds[0], bounds[-1]).astype("<u4")
        yield {
            "doc_id": file.doc_ids(np.arange(start_doc, stop_doc)),
            "start": start + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "token_ids": split_at_offsets(
                tokens.view(np.uint8), (bounds[:-1] - bounds[0]) * 4
            ),
        }
