"""Shared building blocks for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetwright.functions.times import MICROSECOND, epoch_micros
from fleetwright.operators.keyed import max_row_per_key, semi_join_null_safe
from fleetwright.sources.landing import literal_table
from fleetwright.sources.staging import stage
from fleetwright.sources.tables import AppendTable, SnapshotTable, by_day
from fleetwright.streaming.inbox import (
    StreamSource,
    FileInbox,
    FileIngestor,
    get_source_session,
)


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a function that reads its current output."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    intake: FileIngestor | None = None

    def start(self, every: timedelta) -> StreamingQuery:
        """Start a long-running query with ``every`` as its trigger interval."""
        if ingestor := self.intake:
            self.writer.foreachBatch(
                lambda files_df, _: ingestor.take_and_sweep(files_df.collect())
            )
        return self.writer.trigger(
            processingTime=f"{every.total_seconds()} seconds"
        ).start()

    def drain(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        if self.intake:
            self.intake.sweep()
        return self.result()


def create_foreach_batch_job(
    source: StreamSource,
    process_batch: Callable[[DataFrame], None],
    table: SnapshotTable,
    folder: str,
    mode: str = "append",
) -> StreamJob:
    """Create a job that calls ``process_batch`` on each micro-batch to update ``table``."""
    if isinstance(source, FileInbox):
        ingestor, make_empty_df = FileIngestor(
            source, process_batch, f"{folder}/absorbed"
        ), partial(source.read, [])
        writer = source.arrivals().writeStream
        writer.foreachBatch(lambda files_df, _: ingestor.take(files_df.collect()))
    else:
        ingestor, make_empty_df = None, partial(
            literal_table, source.sparkSession, [], source.schema
        )
        writer = source.writeStream.foreachBatch(
            lambda batch_df, _: process_batch(batch_df)
        )

    def read_result() -> DataFrame:
        if not table.exists():
            process_batch(make_empty_df())
        return table.read()

    writer.outputMode(mode).option("checkpointLocation", f"{folder}/progress")
    return StreamJob(writer, read_result, ingestor)


def add_event_time_watermark(
    stream_df: DataFrame, time_column: str, lateness: timedelta
) -> DataFrame:
    """Derive ``event_time`` from a timezone-naive column and watermark it by ``lateness``."""
    events_df = stream_df.withColumn(
        "event_time", F.timestamp_micros(epoch_micros(F.col(time_column)))
    )
    return events_df.withWatermark(
        "event_time", f"{lateness // MICROSECOND} microseconds"
    )


def keep_greatest(
    table: SnapshotTable, rows: DataFrame, keys: Sequence[str], rank: Column
) -> None:
    """Upsert the row with the highest ``rank`` for each key, if it outranks the stored row.

    ``rows`` is evaluated once, and only partitions with inserts or updates are rewritten.
    """
    incoming_df = max_row_per_key(rows, keys, rank)
    if table.create(incoming_df):
        return
    with stage(incoming_df, partitions=F.collect_set(table.partition())) as batch:
        existing_df = semi_join_null_safe(
            table.read(batch.measures["partitions"]), batch.rows, keys
        )
        candidates_df = existing_df.withColumn("_held", F.lit(True)).unionByName(
            batch.rows.withColumn("_held", F.lit(False))
        )
        top_ranked_df = max_row_per_key(candidates_df, keys, F.struct(rank, "_held"))
        with stage(top_ranked_df.filter(~F.col("_held")).drop("_held")) as updates:
            if updates.count:
                table.upsert(updates.rows, keys)


class PeriodSummary:
    """Maintains a narrow fact table and re-aggregates each period that receives new facts.

    The fact and summary tables both have a timestamp or date column ``period`` and are partitioned
    by its day. A replayed batch appends its facts again, so duplicates must not affect the result
    of ``aggregate``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        aggregate: Callable[[DataFrame], DataFrame],
    ):
        partitioning = replace(by_day("period"), order="period")
        self.table = SnapshotTable(spark, f"{folder}/summary", partitioning)
        self._facts = AppendTable(spark, f"{folder}/facts", partitioning)
        self._summarise = aggregate

    def absorb(self, facts_df: DataFrame) -> list[str]:
        """Append the facts, re-aggregate their periods, and return the affected day partitions."""
        measures = {
            "days": F.collect_set(self._facts.partition()),
            "periods": F.collect_set(F.col("period").cast("string")),
        }
        with stage(facts_df, **measures) as batch:
            days = batch.measures["days"]
            period_type = facts_df.schema["period"].dataType
            if days or not self.table.exists():
                self._facts.append(batch.rows)
                periods = [
                    F.lit(period).cast(period_type)
                    for period in batch.measures["periods"]
                ]
                is_affected = F.col("period").isin(periods)
                summary_df = self._summarise(self._facts.read(days).filter(is_affected))
                if self.table.exists():
                    summary_df = summary_df.unionByName(
                        self.table.read(days).filter(~is_affected)
                    )
                self.table.replace_partitions(summary_df, days)
        return days


def create_period_summary_job(
    source: StreamSource,
    extract_facts: Callable[[DataFrame], DataFrame],
    aggregate: Callable[[DataFrame], DataFrame],
    folder: str,
) -> StreamJob:
    """Create a job that updates a :class:`PeriodSummary` with the facts from each micro-batch."""
    summary = PeriodSummary(get_source_session(source), folder, aggregate)
    job = create_foreach_batch_job(
        source,
        lambda batch_df: summary.absorb(extract_facts(batch_df)),
        summary.table,
        folder,
    )
    return replace(job, result=lambda: job.result().drop("period"))
