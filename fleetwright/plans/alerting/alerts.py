"""The common alert schema: kind, subject, time, a measure and an HTML message."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.text import html
from fleetwright.sources.tables import AppendTable, append_by_day


def append_mentions(message: Column, mentions: Sequence[str]) -> Column:
    """Append a line to the message asking the users in ``mentions``, if any, to investigate."""
    if not mentions:
        return message
    return F.concat(message, html("\nPlease check, %s.", F.lit(", ".join(mentions))))


def build_alerts(
    findings: DataFrame,
    *,
    kind: str,
    subject: str,
    time: str,
    measure: str,
    message: Column,
    mention: Column | bool = False,
    mentions: Sequence[str] = (),
) -> DataFrame:
    """Map findings to the alert schema, appending ``mentions`` where ``mention`` is true."""
    full_message = F.when(F.lit(mention), append_mentions(message, mentions)).otherwise(
        message
    )
    return findings.select(
        F.lit(kind).alias("kind"),
        F.col(subject).alias("subject"),
        F.col(time).alias("alert_ts"),
        F.col(measure).cast("double").alias("measure"),
        F.lit(mention).alias("mention"),
        full_message.alias("message"),
    )


def write_alerts(alerts: DataFrame, alerts_path: str) -> AppendTable:
    """Append the alerts that are not already in the table."""
    return append_by_day(alerts, alerts_path, "alert_ts", ["kind", "subject"])
