"""Incremental extraction of source rows based on a sync entry's watermarks.

Watermarks are passed as literals, so the filters are pushed down to the Parquet scan or database.
Sources must have one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.concurrency import run_concurrently
from fleetwright.functions.times import timestamp
from fleetwright.operators.keyed import union_all
from fleetwright.operators.ordered import order_by_key, with_running_aggregates, total
from fleetwright.operators.ranks import nth_lowest
from fleetwright.plans.mirroring.control import DEFAULT_TIME_WATERMARK, SyncEntry
from fleetwright.sources.databases import DatabaseTable
from fleetwright.sources.landing import LandedTable, literal_table
from fleetwright.sources.slices import Source, read_all_rows

DEFAULT_BATCH_LIMIT = 100_000

_PAGE_SCHEMA = (
    "state_id bigint, row_id bigint, changed_at timestamp_ntz, more_pending boolean"
)


def is_timestamp_column(df: DataFrame, column_name: str | None) -> bool:
    """Return whether the DataFrame has a timestamp column with the given name."""
    return dict(df.dtypes).get(column_name) in ("timestamp", "timestamp_ntz")


def change_time_column(source: DataFrame, entry: SyncEntry) -> Column:
    """Return the entry's change column, or null if the source has no such timestamp column."""
    if is_timestamp_column(source, entry.change_column):
        return F.col(entry.change_column).cast("timestamp_ntz")
    return timestamp(None)


def beyond_marks(
    source: DataFrame, entry: SyncEntry, overlap: timedelta = timedelta()
) -> Column:
    """Build a predicate that matches new or changed rows; treat a null result as false.

    Comparisons are strict. ``overlap`` is a lookback window before the time watermark, which
    captures changes that were timestamped before the last sync but committed after it.
    """
    if _is_full_load(entry):
        return F.lit(True)
    return _has_new_key(entry) | (
        change_time_column(source, entry) > timestamp(_delta_start_time(entry, overlap))
    )


def extract_delta(
    source: Source, entry: SyncEntry, overlap: timedelta = timedelta()
) -> DataFrame:
    """Return the source rows that the entry's next sync would copy.

    Database reads are split into even key ranges. A table partitioned by day on the change column
    is read in two disjoint scans, because a single "new or changed" filter would prevent data
    skipping: new keys use row group statistics, and the other changed rows use partition pruning.
    """
    source_df = read_all_rows(source)
    key_column = entry.key_column
    start_time = _delta_start_time(entry, overlap)
    if _is_full_load(entry):
        return (
            source.read(key_column) if isinstance(source, DatabaseTable) else source_df
        )
    if isinstance(source, DatabaseTable):
        time_bounds = (
            {entry.change_column: start_time}
            if is_timestamp_column(source_df, entry.change_column)
            else {}
        )
        return source.beyond(key_column, {key_column: entry.key_mark, **time_bounds})

    delta_filter = beyond_marks(source_df, entry, overlap)
    if (
        not isinstance(source, LandedTable)
        or entry.change_column not in source.folder_times
    ):
        return source_df.filter(delta_filter)
    changed_df = source.covering(entry.change_column, start_time, None).filter(
        delta_filter
    )
    if entry.key_mark is None:
        return changed_df
    is_new = _has_new_key(entry)
    return source_df.filter(is_new).union(
        changed_df.filter(F.isnull(key_column) | ~is_new)
    )


def extract_first_page(source: Source, entry: SyncEntry, cap: int) -> DataFrame:
    """Return the ``cap`` rows with the lowest keys from the entry's delta.

    The sort and limit are pushed down to database sources. Other sources are filtered by key
    range to avoid a sort.
    """
    key_column = entry.key_column
    if isinstance(source, DatabaseTable):
        return source.database.lowest(
            source.name, key_column, cap, beyond_marks(source.read(), entry)
        )
    delta_df = extract_delta(source, entry)
    last_key = nth_lowest(delta_df, key_column, cap)
    return (
        delta_df if last_key is None else delta_df.filter(F.col(key_column) <= last_key)
    )


def watermark_aggregates(batch_df: DataFrame, entry: SyncEntry) -> dict[str, Column]:
    """Build aggregates for a batch's maximum key and change time; each is null if there is none."""
    return {
        "key_mark": F.max(entry.key_column).cast("long"),
        "time_mark": F.max(change_time_column(batch_df, entry)),
    }


def list_delta_keys(source: Source, entry: SyncEntry) -> DataFrame:
    """Return the keys in the entry's delta and the reason each was selected."""
    return _select_delta_keys(extract_delta(source, entry), entry)


def list_page(
    source: Source, entry: SyncEntry, cap: int = DEFAULT_BATCH_LIMIT
) -> DataFrame:
    """Return up to ``cap`` keys of the entry's next batch, flagging whether more are pending."""
    if isinstance(source, DatabaseTable):
        page_df = extract_first_page(source, entry, cap)
        more_pending = extract_first_page(source, entry, cap + 1).count() > cap
    else:
        page_df = extract_delta(source, entry)
        next_page_key = nth_lowest(page_df, entry.key_column, cap + 1)
        if more_pending := next_page_key is not None:
            page_df = page_df.filter(F.col(entry.key_column) < next_page_key)
    keys_df = _select_delta_keys(page_df, entry).select(
        "state_id", "row_id", "changed_at"
    )
    return keys_df.withColumn("more_pending", F.lit(more_pending))


def list_page_keys(
    spark: SparkSession,
    syncs: Sequence[tuple[Source, SyncEntry]],
    cap: int = DEFAULT_BATCH_LIMIT,
) -> DataFrame:
    """Return the next page of keys, with row numbers, for each (source, entry) pair."""
    page_dfs = run_concurrently(
        spark, [partial(list_page, *sync, cap) for sync in syncs]
    )
    return number_page_rows(
        union_all(page_dfs or [literal_table(spark, [], _PAGE_SCHEMA)])
    )


def number_page_rows(pages_df: DataFrame) -> DataFrame:
    """Add ``place``, the 1-based row number within each entry's page, ordered by key."""
    ranked_df = with_running_aggregates(
        pages_df, ["state_id"], order_by_key("row_id"), earlier=total(F.lit(1))
    )
    row_number = (F.col("earlier") + 1).cast("int").alias("place")
    return ranked_df.select(
        "state_id", "row_id", row_number, "changed_at", "more_pending"
    )


def _select_delta_keys(delta_df: DataFrame, entry: SyncEntry) -> DataFrame:
    reason = F.when(_has_new_key(entry), "new_key").otherwise("changed")
    return delta_df.select(
        F.lit(entry.id).cast("long").alias("state_id"),
        F.col(entry.key_column).cast("long").alias("row_id"),
        F.lit(entry.source_table).alias("source_table"),
        change_time_column(delta_df, entry).alias("changed_at"),
        (F.lit("full") if _is_full_load(entry) else reason).alias("reason"),
    )


def _delta_start_time(entry: SyncEntry, overlap: timedelta) -> datetime:
    return (entry.time_mark or DEFAULT_TIME_WATERMARK) - overlap


def _is_full_load(entry: SyncEntry) -> bool:
    return entry.key_mark is None and (entry.time_mark is None or entry.always_by_key)


def _has_new_key(entry: SyncEntry) -> Column:
    return F.col(entry.key_column) > F.lit(entry.key_mark)
