"""Streaming data movement jobs: a keyed mirror, time-partitioned exports and a two-stream join."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.numbers import row_hash
from fleetwright.functions.times import (
    HOUR,
    format_folder_timestamp,
    parse_folder_timestamp,
    period_start,
)
from fleetwright.operators.joins import salted_join
from fleetwright.operators.keyed import union_with_origin
from fleetwright.plans.movement.ledger import with_payments
from fleetwright.sources.formats import make_csv_format
from fleetwright.sources.staging import stage
from fleetwright.sources.tables import (
    AppendTable,
    Partitioning,
    SnapshotTable,
    partition_by_key_range,
    input_partition_value,
)
from fleetwright.streaming.inbox import (
    StreamSource,
    combine_sources,
    get_source_session,
)
from fleetwright.streaming.jobs import (
    StreamJob,
    create_foreach_batch_job,
    keep_greatest,
)

UNDATED_SLICE = "undated"

_BOOKING_COLUMNS = ["id", "subscriber_id", "trn_no", "trn_date", "payment_id"]


def mirror_latest_versions(
    streams: Mapping[str, StreamSource],
    key: str,
    change_column: str,
    job_dir: str,
    layout: Partitioning | None = None,
) -> StreamJob:
    """Upsert the latest version of each row, with the name of its source stream as ``origin``.

    Null change timestamps rank lowest. Ties go to the stream listed later and, within a stream, are
    broken by row hash, so the result is independent of arrival order. Rows are never deleted.
    ``layout`` overrides the default key-range partitioning when the mirror is first created.
    """

    def union_sources(*source_dfs: DataFrame) -> DataFrame:
        return union_with_origin(dict(zip(streams, source_dfs, strict=True)), "origin")

    def process_batch(batch_df: DataFrame) -> None:
        precedence = F.array_position(F.lit(list(streams)), F.col("origin"))
        rank = F.struct(change_column, precedence, row_hash(batch_df.columns))
        keep_greatest(mirror_table, batch_df, [key], rank)

    source = combine_sources(list(streams.values()), union_sources)
    mirror_table = SnapshotTable(
        get_source_session(source),
        f"{job_dir}/mirror",
        layout or partition_by_key_range(key),
    )
    return create_foreach_batch_job(source, process_batch, mirror_table, job_dir)


def export_slices(
    stream_df: DataFrame, time_column: str, job_dir: str, interval: timedelta = HOUR
) -> StreamJob:
    """Write rows as CSV partitioned by event-time slice, regardless of how late they arrive.

    Rows with a null timestamp go to ``slice=undated``. Spark's file sink logs the files of each
    batch, so replaying a batch does not produce duplicates.
    """
    csv_format = make_csv_format(",")
    path = f"{job_dir}/slices"
    slice_name = F.coalesce(
        format_folder_timestamp(period_start(F.col(time_column), interval)),
        F.lit(UNDATED_SLICE),
    )
    writer = (
        stream_df.withColumn("slice", slice_name)
        .hint("rebalance", "slice")
        .writeStream.format(csv_format.name)
        .options(
            **csv_format.write_options,
            path=path,
            checkpointLocation=f"{job_dir}/progress",
        )
        .partitionBy("slice")
    )

    def read_result() -> DataFrame:
        exported_df = csv_format.read(stream_df.sparkSession, path, stream_df.schema)
        slice_start = parse_folder_timestamp(input_partition_value()).alias(
            "slice_start"
        )
        return exported_df.select(slice_start, *stream_df.columns).filter(
            F.isnotnull(time_column)
        )

    return StreamJob(writer, read_result)


def join_payments(
    ledger: StreamSource, payments: StreamSource, job_dir: str
) -> StreamJob:
    """Incrementally left join bookings to their payments, whichever side arrives first.

    Payments and pending (unmatched) bookings are partitioned by payment ID range. Each batch reads
    only the partitions that contain its payment IDs.
    """
    spark = get_source_session(ledger)
    joined_table = SnapshotTable(
        spark, f"{job_dir}/joined", partition_by_key_range("id")
    )
    payments_table = AppendTable(
        spark, f"{job_dir}/payments", partition_by_key_range("payment_id")
    )
    pending_table = SnapshotTable(
        spark, f"{job_dir}/waiting", partition_by_key_range("payment_id")
    )

    def union_sources(ledger_df: DataFrame, payments_df: DataFrame) -> DataFrame:
        payment = F.struct(F.col("id").alias("payment_id"), "payment_date").alias(
            "payment"
        )
        bookings_df = ledger_df.select(F.struct(*_BOOKING_COLUMNS).alias("booking"))
        return bookings_df.unionByName(
            payments_df.select(payment), allowMissingColumns=True
        )

    def process_batch(batch_df: DataFrame) -> None:
        with stage(batch_df) as staged_batch:
            new_payments_df = staged_batch.rows.filter(F.isnotnull("payment")).select(
                "payment.*"
            )
            payments_table.append(new_payments_df)
            bookings_df = staged_batch.rows.filter(F.isnotnull("booking")).select(
                "booking.*"
            )
            if pending_table.exists():
                pending_df = pending_table.read(
                    pending_table.partitions_of(new_payments_df)
                )
                newly_matched_df = salted_join(
                    pending_df, new_payments_df, ["payment_id"], "left_semi"
                )
                bookings_df = bookings_df.unionByName(newly_matched_df)
            join_and_upsert(bookings_df)

    def join_and_upsert(bookings_df: DataFrame) -> None:
        payments_df = payments_table.read(
            payments_table.partitions_of(bookings_df)
        ).withColumnRenamed("payment_id", "id")
        with stage(
            with_payments(bookings_df.distinct(), payments_df.distinct())
        ) as staged_join:
            # Store the match before removing the pending booking, so a replayed batch retries it.
            joined_table.upsert(staged_join.rows, ["id"])
            payable_df = staged_join.rows.filter(F.isnotnull("payment_id"))
            unmatched_df = payable_df.filter(~F.col("matched")).select(
                *_BOOKING_COLUMNS
            )
            pending_table.upsert(
                unmatched_df, ["payment_id", "id"], replacing=payable_df
            )

    return create_foreach_batch_job(
        combine_sources([ledger, payments], union_sources),
        process_batch,
        joined_table,
        job_dir,
    )
