"""Table exports to hourly CSV partitions and document collections."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.numbers import floor_div
from fleetwright.functions.times import (
    HOUR,
    LOCAL_OFFSET,
    format_folder_timestamp,
    parse_folder_timestamp,
    period_start,
    require_aligned,
    in_time_range,
)
from fleetwright.operators.keyed import deduplicate_by_partition
from fleetwright.sources.connectors import ConnectorTable
from fleetwright.sources.databases import DatabaseTable
from fleetwright.sources.formats import JSON_LINES, FileFormat, make_csv_format
from fleetwright.sources.slices import Source, read_time_range
from fleetwright.sources.tables import (
    KEYS_PER_RANGE,
    AppendTable,
    Partitioning,
    SnapshotTable,
    partition_by_key_range,
    input_partition_value,
)

DEFAULT_KEY_STEP = 1_000

DocumentCollection = AppendTable | ConnectorTable


def export_hourly_csv(
    source: Source,
    time_column: str,
    start_utc: datetime | None,
    end_utc: datetime | None,
    export_path: str,
    utc_offset: timedelta = LOCAL_OFFSET,
    repeats_by: str | None = "id",
) -> SnapshotTable:
    """Write one CSV partition per local hour in a UTC range; a ``None`` bound is open-ended.

    ``time_column`` is in local time. Each interval includes both bounds, so a row exactly on the
    hour belongs to two partitions. Partitions are named after their interval, and a rerun
    overwrites only those in its range. Rows are deduplicated on the key ``repeats_by``; pass
    ``None`` if the source has no duplicates.
    """
    start, end = (bound and bound + utc_offset for bound in (start_utc, end_utc))
    require_aligned(HOUR, start, end)

    hour = period_start(F.col(time_column), HOUR)
    hours = F.array_compact(
        F.array(hour, F.when(F.col(time_column) == hour, hour - F.lit(HOUR)))
    )
    interval_start = F.col("interval")
    interval_name = F.concat_ws(
        "_",
        format_folder_timestamp(interval_start),
        format_folder_timestamp(interval_start + F.lit(HOUR)),
    )
    source_df = read_time_range(source, time_column, start, end, closed="both")
    export_df = (
        source_df.withColumn("interval", F.explode(hours))
        .filter(in_time_range(interval_start, start, end))
        .withColumn("interval", interval_name)
    )
    if repeats_by:
        export_df = deduplicate_by_partition(export_df, repeats_by, F.col("interval"))

    partitioning = Partitioning(
        "interval", "`interval`", share=None if repeats_by else "0"
    )
    export_table = SnapshotTable(
        source_df.sparkSession, export_path, partitioning, make_csv_format(",")
    )
    partitions_to_replace = [
        name
        for name in export_table.partitions()
        if _interval_starts_within(name, start, end)
    ]
    export_table.replace_partitions(export_df, partitions_to_replace)
    return export_table


def read_hourly_exports(export_table: SnapshotTable) -> DataFrame:
    """Read the hourly exports, adding ``interval_start`` parsed from each row's partition name."""
    interval_start = parse_folder_timestamp(
        F.substring_index(input_partition_value(), "_", 1)
    )
    return export_table.read().select(interval_start.alias("interval_start"), "*")


def load_documents(
    table: DataFrame | DatabaseTable,
    key_column: str,
    min_key: int | None,
    max_key: int | None,
    collection_path: str | None,
    step: int = DEFAULT_KEY_STEP,
    writer: FileFormat = JSON_LINES,
) -> DocumentCollection:
    """Load the rows with keys from ``min_key`` to ``max_key`` as documents keyed by ``_id``.

    ``writer`` specifies the format and its options. With ``collection_path``, each partition holds
    whole ranges of ``step`` keys; without it, the options must identify the collection, as they do
    for a document store connector. Existing documents are skipped, so a restart fills in missing
    or partially loaded ranges. For database sources, the key filter is pushed down and the read is
    split evenly across connections.
    """
    if isinstance(table, DatabaseTable):
        table = table.covering(key_column, min_key, max_key)
    if min_key is not None:
        table = table.filter(F.col(key_column) >= min_key)
    if max_key is not None:
        table = table.filter(F.col(key_column) <= max_key)
    spark = table.sparkSession
    documents_df = table.withColumnRenamed(key_column, "_id")
    if collection_path is None:
        collection = ConnectorTable(spark, writer, documents_df.schema)
    else:
        partitioning = partition_by_key_range(
            "_id", step * max(KEYS_PER_RANGE // step, 1)
        )
        collection = AppendTable(spark, collection_path, partitioning, writer)
    collection.append_new(documents_df, ["_id"])
    return collection


def read_documents(collection: DocumentCollection, key_column: str) -> DataFrame:
    """Read a collection's documents, renaming ``_id`` back to the source table's key column."""
    return collection.read().withColumnRenamed("_id", key_column)


def with_key_range(
    df: DataFrame, key_column: str, step: int = DEFAULT_KEY_STEP, origin: int = 0
) -> DataFrame:
    """Add ``range_no``, where range n covers ``step`` keys starting at ``origin + n * step``."""
    # Subtracting the origin first could overflow a 64-bit integer.
    range_offset, remainder = divmod(origin, step)
    is_below_remainder = (F.pmod(key_column, F.lit(step)) < remainder).cast("long")
    return df.withColumn(
        "range_no",
        floor_div(F.col(key_column), step) - range_offset - is_below_remainder,
    )


def summarize_key_ranges(
    collection: DocumentCollection, step: int = DEFAULT_KEY_STEP, origin: int = 0
) -> DataFrame:
    """Return the document count and the minimum and maximum id of each key range."""
    return (
        with_key_range(collection.read(), "_id", step, origin)
        .groupBy("range_no")
        .agg(
            F.count("*").alias("documents"),
            F.min("_id").alias("first_id"),
            F.max("_id").alias("last_id"),
        )
    )


def _interval_starts_within(
    interval_name: str, start: datetime | None, end: datetime | None
) -> bool:
    interval_start = datetime.strptime(
        interval_name.partition("_")[0], "%Y-%m-%dT%H-%M-%S"
    )
    return (start or datetime.min) <= interval_start < (end or datetime.max)
