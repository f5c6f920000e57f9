"""Two text feeds built from landed JSON responses, and a consumer that requires both.

Each producer run appends one numbered batch::

    ROOT/responses/N     responses in the batch
    ROOT/unusable/N      quarantined responses without a valid first item
    ROOT/FEED/N          output lines, per feed
    ROOT/signals/FEED/N  success marker, written after the feed's lines

A batch is committed once both markers exist. An incomplete batch is never read, and the next run
reprocesses its responses.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.concurrency import run_concurrently
from fleetwright.operators.keyed import union_all, union_with_origin
from fleetwright.operators.ordered import BlockOrdering, with_running_aggregates, total
from fleetwright.sources.formats import PARQUET, TEXT
from fleetwright.sources.locations import Location

# Sentence template and item fields for each feed, in the order the consumer reads the feeds.
SENTENCES = {
    "info": ("%s is a(n) %s cocktail from category %s.", ("name", "kind", "category")),
    "instructions": ("See how to prepare %s: %s", ("name", "instructions")),
}

RESPONSE_KEY = ["captured_at", "conn_id", "line_no"]

_ITEM_FIELDS = ("name", "category", "kind", "instructions")

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Capture groups: (1) everything up to the next number outside a string, (2) that number.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([-+.\deE]++)'


def first_items(collector_lines: DataFrame) -> DataFrame:
    """Parse the first ``item`` of each feed response; it is null if missing or invalid.

    Non-string fields are returned as JSON text, with numbers preserved exactly as written. If an
    object has duplicate keys, the first value is used.
    """
    sentinel = uuid.uuid4().hex

    def extract_path(path: str) -> Column:
        return F.get_json_object("guarded", f"$.items{path}")

    def extract_field(name: str) -> Column:
        return F.regexp_replace(
            extract_path(f"[0].{name}"), rf'\["{sentinel}([^"]+)"\]', "$1"
        ).alias(name)

    # Spark stops after the first JSON value, so validate the full line by checking that the parser
    # reaches a trailing sentinel. Spark would also round numbers, so escape them as tagged strings.
    wrapped_json = F.concat(F.lit("["), F.col("line"), F.lit(f',"{sentinel}"]'))
    is_valid_json = (
        F.get(F.from_json(wrapped_json, "array<string>", _STRICT_JSON), 1) == sentinel
    )
    escaped_json = F.when(
        is_valid_json, F.regexp_replace("line", _NEXT_NUMBER, f'$1["{sentinel}$2"]')
    )
    is_object = extract_path("[0]").startswith("{") & ~extract_path("[*]").rlike(
        r'^\[?"'
    )
    item = F.when(is_object, F.struct(*map(extract_field, _ITEM_FIELDS)))
    return (
        collector_lines.filter(F.col("kind") == "feed")
        .select(*RESPONSE_KEY, "line")
        .distinct()
        .withColumn("guarded", escaped_json)
        .select(*RESPONSE_KEY, "line", item.alias("item"))
    )


def sentence(feed: str) -> Column:
    """Format the ``item`` column as the feed's one-line sentence; null if a required field is null."""
    template, field_names = SENTENCES[feed]
    fields = [F.col("item")[name] for name in field_names]
    text = F.regexp_replace(F.format_string(template, *fields), r"[\r\n]+", " ")
    return F.when(F.concat(*fields).isNotNull(), text)


class FeedStore:
    """Reads and writes the feeds stored under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Location(spark, root)

    def produce(self, collector_lines: DataFrame, run_time: datetime) -> None:
        """Append sentences for all responses that are not yet in a committed batch."""
        responses_df = first_items(collector_lines)
        if committed_batches := self._complete():
            processed_df = PARQUET.read(
                self.spark,
                self._paths("responses", committed_batches),
                responses_df.schema,
            )
            responses_df = responses_df.join(processed_df, RESPONSE_KEY, "left_anti")

        started_batches = (self._root / "responses").names()
        batch_id = f"{int(started_batches[-1]) + 1 if started_batches else 1:010d}"
        path = (self._root / "responses" / batch_id).path
        responses_df.write.parquet(path)
        responses_df = PARQUET.read(self.spark, path, responses_df.schema)
        invalid_df = responses_df.filter(F.isnull("item")).drop("item")
        invalid_df.write.parquet((self._root / "unusable" / batch_id).path)

        def write_feed(feed: str) -> None:
            lines_df = responses_df.filter(sentence(feed).isNotNull()).orderBy(
                *RESPONSE_KEY
            )
            TEXT.writer(lines_df.select(sentence(feed))).save(
                (self._root / feed / batch_id).path
            )
            (self._root / "signals" / feed / batch_id).create_text(run_time.isoformat())

        run_concurrently(self.spark, [partial(write_feed, feed) for feed in SENTENCES])

    def lines(self) -> DataFrame:
        """Return every committed ``sentence`` with its ``feed``, in no particular order."""
        lines_df = union_with_origin(
            {feed: self._text(feed) for feed in SENTENCES}, "feed"
        )
        return lines_df.select("feed", "sentence")

    def unusable(self) -> DataFrame:
        """Return the responses quarantined for having no valid first item."""
        return self.spark.read.parquet(*self._paths("unusable", self._complete()))

    def consume(self) -> DataFrame:
        """Return the union of both feeds, with ``position`` numbering the lines in write order."""
        lines_df = union_all(self._placed_lines(feed) for feed in SENTENCES)
        ordering = BlockOrdering(
            ("line",), (F.col("output"), F.col("file"), F.col("split"))
        )
        return with_running_aggregates(
            lines_df, [], ordering, earlier=total(F.lit(1))
        ).select((F.col("earlier") + 1).alias("position"), "feed", "sentence")

    def _placed_lines(self, feed: str) -> DataFrame:
        def extract_path_number(pattern: str) -> Column:
            return F.regexp_extract("_metadata.file_path", pattern, 1).cast("long")

        def pack_sort_key(major: Column, minor: Column) -> Column:
            return F.shiftleft(major.cast("long"), 32) + minor

        batch_id = extract_path_number(r"/(\d+)/[^/]+\z")
        task_id = extract_path_number(r"/part-(\d+)[^/]+\z")
        file_index = extract_path_number(r"-c(\d+)\.[^/]+\z")
        # A single task reads each split sequentially, so the monotonic id preserves its line order.
        return self._text(feed).select(
            F.lit(feed).alias("feed"),
            "sentence",
            pack_sort_key(F.lit(list(SENTENCES).index(feed)), batch_id).alias("output"),
            pack_sort_key(task_id, file_index).alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("line"),
        )

    def _text(self, feed: str) -> DataFrame:
        return TEXT.read(
            self.spark, self._paths(feed, self._complete()), "sentence string"
        )

    def _complete(self) -> list[str]:
        markers_per_feed = [
            set((self._root / "signals" / feed).names()) for feed in SENTENCES
        ]
        return sorted(set.intersection(*markers_per_feed))

    def _paths(self, part: str, batch_ids: Sequence[str]) -> list[str]:
        if not batch_ids:
            raise FileNotFoundError(
                f"the feeds at {self._root.path} have not both been written"
            )
        return [f"{self._root.path}/{part}/{batch_id}" for batch_id in batch_ids]
