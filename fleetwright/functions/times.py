"""Column expressions for timezone-naive (``timestamp_ntz``) timestamps.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone,
which shifts values that fall in a daylight-saving gap. These helpers use interval arithmetic
instead, so their results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwright.functions.numbers import floor_div

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

EPOCH = datetime(1970, 1, 1)

# UTC offset of the fleet's local time.
LOCAL_OFFSET = timedelta(hours=7)


def timestamp(value: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal; ``F.lit`` would apply the system time zone."""
    if value is not None and value.tzinfo is not None:
        raise ValueError(f"expected a time without a zone, got {value}")
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in microseconds."""
    return F.call_function("div", end - start, F.lit(MICROSECOND))


def epoch_micros(moment: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(timestamp(EPOCH), moment)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return timestamp(EPOCH) + F.lit(MICROSECOND) * micros


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, rounded down."""
    return floor_div(micros_between(start, end), SECOND // MICROSECOND)


def period_index(moment: Column, period: timedelta) -> Column:
    """Return the index of the epoch-aligned period that contains ``moment``."""
    return floor_div(epoch_micros(moment), period // MICROSECOND)


def period_start(moment: Column, period: timedelta) -> Column:
    """Return the start of the epoch-aligned period that contains ``moment``."""
    return timestamp(EPOCH) + F.lit(period) * period_index(moment, period)


def floor_to_period(moment: datetime, period: timedelta) -> datetime:
    """Round a Python datetime down to the start of its period, like :func:`period_start`."""
    return moment - (moment - EPOCH) % period


def require_aligned(period: timedelta, *bounds: datetime | None) -> None:
    """Raise ``ValueError`` if any bound is not on an epoch-aligned period boundary."""
    for moment in bounds:
        if moment is not None and floor_to_period(moment, period) != moment:
            raise ValueError(f"{moment} does not begin a period of {period}")


def in_time_range(
    moment: Column,
    start: datetime | None,
    end: datetime | None,
    closed: Literal["left", "both"] = "left",
) -> Column:
    """Check whether ``moment`` is in the range; ``None`` means unbounded, and nulls never match."""
    in_range = moment.isNotNull()
    if start is not None:
        in_range &= moment >= timestamp(start)
    if end is not None:
        in_range &= (
            moment <= timestamp(end) if closed == "both" else moment < timestamp(end)
        )
    return in_range


def to_local(moment: Column, offset: timedelta = LOCAL_OFFSET) -> Column:
    """Convert a UTC timestamp to local time."""
    return moment + F.lit(offset)


def time_of_day_between(moment: Column, start_time: time, end_time: time) -> Column:
    """Check whether the time of day is in the inclusive range, which may cross midnight."""
    time_of_day = timestamp(EPOCH) + (moment - period_start(moment, DAY))
    after_start = time_of_day >= timestamp(datetime.combine(EPOCH, start_time))
    before_end = time_of_day <= timestamp(datetime.combine(EPOCH, end_time))
    return (
        after_start & before_end if start_time <= end_time else after_start | before_end
    )


def clock_text(moment: Column) -> Column:
    """Format a timestamp for reports, e.g. ``2023-08-01, 07:05:00``, truncated to seconds."""
    truncated = F.substring_index(moment.cast("string"), ".", 1)
    return F.replace(truncated, F.lit(" "), F.lit(", "))


def local_columns(moment: Column) -> dict[str, Column]:
    """Derive ``local_text``, ``local_date`` and ``local_minute`` from a UTC timestamp."""
    local_ts = to_local(moment)
    return {
        "local_text": clock_text(local_ts),
        "local_date": F.to_date(local_ts),
        "local_minute": F.minute(local_ts),
    }


def format_folder_timestamp(moment: Column) -> Column:
    """Format a timestamp as a sortable folder name, e.g. ``2023-08-01T07-05-00``."""
    iso_text = F.replace(moment.cast("string"), F.lit(" "), F.lit("T"))
    return F.replace(iso_text, F.lit(":"), F.lit("-"))


def parse_folder_timestamp(folder_name: Column) -> Column:
    """Parse a folder name from :func:`format_folder_timestamp`, returning null if it is invalid."""
    text = F.regexp_replace(folder_name, r"T(\d\d)-(\d\d)-", " $1:$2:")
    return text.try_cast("timestamp_ntz")


def duration_text(seconds: Column) -> Column:
    """Format seconds as ``H:MM:SS``, prefixed with ``1 day, `` or ``N days, `` for whole days."""
    days = floor_div(seconds, 86_400)
    remainder = F.pmod(seconds, F.lit(86_400))
    hms = F.format_string(
        "%d:%02d:%02d",
        floor_div(remainder, 3_600),
        floor_div(remainder % 3_600, 60),
        remainder % 60,
    )
    unit = F.when(F.abs(days) == 1, " day, ").otherwise(" days, ")
    return F.when(days == 0, hms).otherwise(F.concat(days.cast("string"), unit, hms))


# Capture groups: time of day, UTC offset.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?:T| |, )((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)"
    r"([+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?\z"
)


def parse_utc(text: Column) -> Column:
    """Parse an ISO-like timestamp to UTC, returning null if it is malformed or not a valid date.

    Date and time may be separated by ``T``, a space, or a comma and a space. Fractional seconds
    and a ``+HH:MM`` offset of up to 18 hours are optional; without an offset, UTC is assumed.
    """
    time_part, offset = (
        F.regexp_extract(text, _TIMESTAMP_PATTERN, group) for group in (1, 2)
    )
    naive_ts = F.concat_ws(" ", F.left(text, F.lit(10)), time_part).try_cast(
        "timestamp_ntz"
    )
    utc_ts = F.convert_timezone(F.concat(F.lit("UTC"), offset), F.lit("UTC"), naive_ts)
    return F.when(time_part != "", utc_ts)
