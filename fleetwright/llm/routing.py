"""Route integer tables to shards and return the shards' responses to the senders.

A sender creates one pack (a serialized table) per destination. If every sender wrote to every
shard, the number of packs would grow quadratically with corpus size. With many shards, a sender
therefore writes to only sqrt(shards) intermediate hubs. Each hub merges packs from many senders
into bundles and then splits them among its own shards; responses follow the same route in reverse.
Each shard receives the same columns with either direct or hub routing.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.llm import ngrams
from fleetwright.llm.batches import Columns, map_batches

PACKS = "shard int, pack binary"
MESSAGES = f"{PACKS}, sender binary, kind int"

_MOST_DIRECT_SHARDS = 512
_BUNDLE_COLUMNS = 1 << 20

# Message kinds: stored shard table, request or response data, sender context, bundle manifest.
_STORED, _DATA, _MEMO, _MANIFEST = range(4)

Row = dict[str, Any]
RequestHandler = Callable[[np.ndarray], Sequence[np.ndarray]]
ResponseHandler = Callable[
    [bytes, Iterator[np.ndarray], Iterator[tuple]], Iterator[Columns]
]


@dataclass(frozen=True)
class ShardRouter:
    """Routes data to ``shards`` shards, directly if ``per_hub`` is 1 and through hubs otherwise."""

    shards: int
    per_hub: int
    bundle_columns: int

    @classmethod
    def to(cls, shards: int) -> ShardRouter:
        """Create a router, using hubs only when having fewer packs outweighs the extra shuffles."""
        per_hub = 1 if shards <= _MOST_DIRECT_SHARDS else math.isqrt(shards - 1) + 1
        return cls(shards, per_hub, _BUNDLE_COLUMNS)

    def parcels(self, shards: np.ndarray, table: np.ndarray) -> Columns:
        """Build ``PACKS`` rows for :meth:`deliver` that route each table column to its shard."""
        if self.per_hub == 1:
            return _pack_shard_columns(shards, table)
        return _pack_shard_columns(
            shards // self.per_hub, np.vstack([table, shards % self.per_hub])
        )

    def deliver(self, packs_df: DataFrame) -> DataFrame:
        """Route packs so that each returned ``PACKS`` row holds only its ``shard``'s columns."""
        if self.per_hub == 1:
            return packs_df

        def forward_to_shards(group: tuple, rows: Iterable[Row]) -> Iterator[Columns]:
            for _, tables in self._bundles(rows):
                yield self._from_hub(group[0], np.hstack(tables))

        salted_df = packs_df.withColumn("lane", F.spark_partition_id() % self.per_hub)
        return map_groups(salted_df, ["shard", "lane"], forward_to_shards, PACKS)

    def requests(
        self, sender: bytes, shards: np.ndarray, table: np.ndarray, *context: Any
    ) -> Columns:
        """Build ``MESSAGES`` rows for :meth:`ask`; ``context`` is returned with the responses.

        The table's last row holds zero-based request IDs, which responses use to refer to columns.
        """
        return self._signed(self.parcels(shards, table), sender, _MEMO, context)

    def ask(
        self,
        stored_df: DataFrame,
        requests_df: DataFrame,
        num_replicas: int,
        prepare: Callable[[Iterator[np.ndarray]], RequestHandler],
        receive: ResponseHandler,
        schema: str,
    ) -> DataFrame:
        """Join requests with the packs in ``stored_df``, using ``num_replicas`` replicas per shard.

        ``prepare`` builds a request handler from a shard's tables. The handler returns a table
        whose first row holds request IDs. ``receive`` is called with a sender, all its responses
        and its context tuples, which must be read after the responses. Senders with the same ID
        are handled in a single call.
        """
        if self.per_hub > 1:
            salt = F.pmod(F.xxhash64("sender"), F.lit(self.per_hub * num_replicas))
            # Sort deterministically so a retried task builds the same bundles as the first attempt.
            salted_df = requests_df.withColumn("lane", salt)
            order = ("kind", "sender", "pack")
            requests_df = map_groups(
                salted_df, ["shard", "lane"], self._bundled, MESSAGES, *order
            )
        replica_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(
            "copy"
        )
        messages_df = stored_df.select(
            "shard", "pack", F.lit(_STORED).alias("kind"), replica_id
        ).unionByName(
            requests_df.withColumn(
                "copy", F.pmod(F.hash("sender"), F.lit(num_replicas))
            ),
            allowMissingColumns=True,
        )
        responses_df = map_groups(
            messages_df,
            ["shard", "copy"],
            partial(_serve_requests, prepare),
            MESSAGES,
            "kind",
        )
        if self.per_hub > 1:
            responses_df = map_groups(
                responses_df, ["sender"], _split_bundled_responses, MESSAGES, "kind"
            )
        return map_groups(
            responses_df,
            ["sender"],
            partial(_handle_responses, receive),
            schema,
            "kind",
        )

    def _bundled(self, group: tuple, rows: Iterable[Row]) -> Iterator[Columns]:
        """Bundle requests under new IDs, with a manifest of their original senders and IDs."""
        for kind, kind_rows in groupby(rows, itemgetter("kind")):
            if kind == _MEMO:
                yield from map(_row_to_columns, kind_rows)
                continue
            for bundle_index, (senders, tables) in enumerate(self._bundles(kind_rows)):
                table = np.hstack(tables)
                widths = [t.shape[1] for t in tables]
                origins = np.stack(
                    [np.repeat(np.arange(len(tables)), widths), table[-2]]
                )
                _, first_indices, table[-2] = np.unique(
                    ngrams.compute_sort_keys(origins),
                    return_index=True,
                    return_inverse=True,
                )
                manifest = senders, ngrams.pack(*origins.take(first_indices, axis=1))
                bundle_id = xxhash.xxh128_digest(repr((group, bundle_index)).encode())
                yield self._signed(
                    self._from_hub(group[0], table), bundle_id, _MANIFEST, manifest
                )

    def _bundles(
        self, rows: Iterable[Row]
    ) -> Iterator[tuple[list[bytes], list[np.ndarray]]]:
        """Yield senders and tables in bundles, flushing once ``bundle_columns`` is reached."""
        senders, tables, num_columns = [], [], 0
        for row in rows:
            senders.append(row.get("sender"))
            tables.append(ngrams.unpack(row["pack"]))
            num_columns += tables[-1].shape[1]
            if num_columns >= self.bundle_columns:
                yield senders, tables
                senders, tables, num_columns = [], [], 0
        if tables:
            yield senders, tables

    def _from_hub(self, hub: int, table: np.ndarray) -> Columns:
        table = _sort_by_first_row(table)
        return _pack_shard_columns(hub * self.per_hub + table[-1], table[:-1])

    def _signed(self, packs: Columns, sender: bytes, kind: int, note: tuple) -> Columns:
        """Wrap packs as messages, plus a ``note`` metadata message that any shard can forward."""
        return {
            "shard": [*packs["shard"], int.from_bytes(sender) % self.shards],
            "pack": [*packs["pack"], pickle.dumps(note)],
            "sender": [sender] * (len(packs["pack"]) + 1),
            "kind": [*[_DATA] * len(packs["pack"]), kind],
        }


def map_groups(
    rows: DataFrame,
    keys: list[str],
    func: Callable[[tuple, Iterator[Row]], Iterator[Columns]],
    schema: str,
    *order: str,
) -> DataFrame:
    """Stream each group's sorted rows through ``func`` without materializing the whole group."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for group, group_rows in groupby(
            iter_rows(batches), lambda row: tuple(map(row.get, keys))
        ):
            yield from func(group, group_rows)

    sorted_df = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return map_batches(sorted_df, process_partition, schema)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
    """Yield rows as dicts, converting one at a time because each may hold a large pack."""
    for batch in batches:
        for values in zip(*batch.columns):
            yield {
                name: value.as_py() for name, value in zip(batch.schema.names, values)
            }


def _serve_requests(
    prepare: Callable[[Iterator[np.ndarray]], RequestHandler],
    group: tuple,
    rows: Iterable[Row],
) -> Iterator[Columns]:
    """Load one shard's tables, then serve its requests. Metadata messages pass through as is."""
    handler = prepare(iter(()))
    for kind, kind_rows in groupby(rows, itemgetter("kind")):
        if kind == _STORED:
            handler = prepare(ngrams.unpack(row["pack"]) for row in kind_rows)
            continue
        for row in kind_rows:
            if kind == _DATA:
                row["pack"] = ngrams.pack(*handler(ngrams.unpack(row["pack"])))
            yield _row_to_columns(row)


def _split_bundled_responses(group: tuple, rows: Iterable[Row]) -> Iterator[Columns]:
    """Split a bundle's responses by sender and restore the original request IDs."""
    responses = []
    for row in rows:
        if row["kind"] == _DATA:
            responses.append(ngrams.unpack(row["pack"]))
        elif row["kind"] == _MEMO:
            yield _row_to_columns(row)
        else:
            senders, origins = pickle.loads(row["pack"])
            table = _sort_by_first_row(np.hstack(responses))
            sender_indices, table[0] = ngrams.unpack(origins).take(table[0], axis=1)
            for sender_index, pack in ngrams.pack_by_shard(sender_indices, table):
                yield _row_to_columns(
                    row | {"pack": pack, "sender": senders[sender_index], "kind": _DATA}
                )


def _handle_responses(
    receive: ResponseHandler, group: tuple, rows: Iterator[Row]
) -> Iterator[Columns]:
    first_context_row = []

    def iter_responses() -> Iterator[np.ndarray]:
        for row in rows:
            if row["kind"] == _MEMO:
                first_context_row.append(row)
                return
            yield ngrams.unpack(row["pack"])

    contexts = (pickle.loads(row["pack"]) for row in chain(first_context_row, rows))
    return receive(group[0], iter_responses(), contexts)


def _pack_shard_columns(shards: np.ndarray, table: np.ndarray) -> Columns:
    packs = dict(ngrams.pack_by_shard(shards, table))
    return {"shard": list(packs), "pack": list(packs.values())}


def _sort_by_first_row(table: np.ndarray) -> np.ndarray:
    """Sort the columns by the first row, the order in which they compress best."""
    return table.take(np.argsort(table[0], kind="stable"), axis=1)


def _row_to_columns(row: Row) -> Columns:
    return {name: [value] for name, value in row.items()}
