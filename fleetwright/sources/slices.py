"""Time-range reads, with partition pruning or predicate pushdown where the source supports it."""

from __future__ import annotations

from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.times import MICROSECOND, in_time_range
from fleetwright.sources.databases import DatabaseTable
from fleetwright.sources.landing import LandedTable

Source = DataFrame | LandedTable | DatabaseTable


def read_all_rows(source: Source) -> DataFrame:
    """Read the entire source as a DataFrame."""
    return source if isinstance(source, DataFrame) else source.read()


def read_time_range(
    source: Source,
    time_column: str,
    start: datetime | None,
    end: datetime | None,
    closed: Literal["left", "both"] = "left",
) -> DataFrame:
    """Read the rows whose ``time_column`` is in the range; ``None`` leaves that side unbounded.

    Landing tables scan only the matching day partitions. Database tables push the filter down and
    read over parallel connections.
    """
    inclusive_end = end - MICROSECOND if end and closed == "left" else end
    pruned_df = (
        source
        if isinstance(source, DataFrame)
        else source.covering(time_column, start, inclusive_end)
    )
    return pruned_df.filter(in_time_range(F.col(time_column), start, end, closed))
