"""Batch text encoding with the ``tokenizers`` library.

A byte-level tokenizer never merges across a word boundary, so texts are split at those boundaries
and each distinct piece is encoded once and cached. This produces identical token ids several times
faster. All other tokenizers encode whole texts.
"""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fleetwright.llm.batches import to_bytes_array, concat_texts, split_at_offsets

_MAX_CACHE_BYTES = 16 << 20
_ENCODE_BATCH_SIZE = 256


class BatchEncoder:
    """Encodes texts without adding special tokens.

    With ``special_as_text``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._piecewise = _splits_after_words(config)
        self._token_bytes = _token_bytes(config) if self._piecewise else None
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 bytes; return the concatenated token ids and each text's end offset."""
        data, bounds = concat_texts(texts)
        data = np.frombuffer(data, np.uint8)
        is_boundary = (
            _find_word_ends(data) if self._piecewise else np.zeros(len(data) + 1, bool)
        )
        is_boundary[bounds] = True
        starts = np.flatnonzero(is_boundary[:-1])
        pieces = split_at_offsets(data, starts).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(starts, bounds[1:])],
        )

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        cache_indices = np.full(len(pieces), -1)
        piece_indices = (
            pc.index_in(self._known, value_set=pieces).fill_null(-1).to_numpy()
        )
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        uncached = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(uncached))
        all_ids = pa.concat_arrays([self._known_ids, self._encode_apart(uncached)])
        if self._known.nbytes + uncached.nbytes + all_ids.nbytes <= _MAX_CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, uncached]),
                all_ids,
            )
        return all_ids.take(cache_indices)

    def _encode_apart(self, pieces: pa.Array) -> pa.ListArray:
        if self._piecewise:
            # Encode pieces that join at a word boundary in one call, then split by byte length.
            joined, bounds = concat_texts(pieces)
            data = np.frombuffer(joined, np.uint8)
            starts = bounds[:-1]
            is_batch_start = ~_find_word_ends(data)[starts] | (
                np.arange(len(starts)) % _ENCODE_BATCH_SIZE == 0
            )
            ids, _ = self._encode_each(split_at_offsets(data, starts[is_batch_start]))
            offsets = np.searchsorted(
                np.cumsum(self._token_bytes[ids]), bounds, side="right"
            )
        else:
            ids, offsets = self._encode_each(pieces)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0].ids
            for text in to_bytes_array(texts)
        ]
        return np.fromiter(chain.from_iterable(ids_per_text), np.uint32), np.cumsum(
            [0, *map(len, ids_per_text)]
        )


def _splits_after_words(config: dict) -> bool:
    """Return whether every byte has a token and no token spans a word boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            any(map(token.get, ("lstrip", "rstrip", "single_word")))
            or _find_word_ends(np.frombuffer(token["content"].encode(), np.uint8)).any()
            for token in config["added_tokens"]
        )
    )


def _token_bytes(config: dict) -> np.ndarray:
    """Return the byte length of each token's text, indexed by token id."""
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Mark each space or newline after a visible character, and "." or "," after an ASCII letter."""
    after_visible, after_letter, is_word_end = np.zeros((3, len(data) + 1), bool)
    after_visible[1:] = (data > 0x20) & (data < 0x7F)
    # Include only two-byte characters from U+00C0 up; other non-ASCII characters may be whitespace.
    after_visible[2:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    after_letter[1:] = (data | 0x20) - np.uint8(ord("a")) < 26
    is_word_end[:-1] = after_visible[:-1] & ((data == ord(" ")) | (data == ord("\n")))
    is_word_end[:-1] |= after_letter[:-1] & ((data == ord(".")) | (data == ord(",")))
    return is_word_end
