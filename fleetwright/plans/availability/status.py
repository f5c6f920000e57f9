"""Classify connection probes, record their status history and alert on failures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.concurrency import run_concurrently
from fleetwright.functions.text import html, starts_with_any
from fleetwright.functions.times import clock_text, to_local
from fleetwright.plans.alerting.alerts import build_alerts, write_alerts
from fleetwright.sources.tables import AppendTable, append_by_day

# Status values for successful probes, known error codes and errors without a message.
CONNECTED = "Connected"
KNOWN_ERRORS = {
    1045: "Something is wrong with your user name or password",
    1049: "Database does not exist",
}
UNKNOWN_ERROR = "Unknown error"

LOW_PRIORITY_PREFIXES = ("standby-",)


def has_failed() -> Column:
    """Return a predicate that is true for failed probes."""
    return F.isnotnull("errno")


def get_probe_outcomes(probes: DataFrame) -> DataFrame:
    """Return deduplicated probes with only their server, timestamp and error code."""
    return probes.select("server", "probe_ts", "errno").distinct()


def classify(
    probes: DataFrame, low_priority: Sequence[str] = LOW_PRIORITY_PREFIXES
) -> DataFrame:
    """Deduplicate probes and add their ``status`` and the ``alert`` and ``mention`` flags.

    Servers whose name starts with a ``low_priority`` prefix alert only on the hour and never
    trigger mentions.
    """
    status = F.when(~has_failed(), CONNECTED)
    for errno, error_message in KNOWN_ERRORS.items():
        status = status.when(F.col("errno") == errno, error_message)
    local_ts = to_local(F.col("probe_ts"))
    is_urgent = ~starts_with_any(F.col("server"), low_priority)
    return probes.distinct().select(
        "server",
        "probe_ts",
        "errno",
        status.otherwise(F.coalesce("error_text", F.lit(UNKNOWN_ERROR))).alias(
            "status"
        ),
        F.lit("Y").alias("valid"),
        "address",
        local_ts.alias("local_ts"),
        (has_failed() & (is_urgent | (F.minute(local_ts) == 0))).alias("alert"),
        (has_failed() & is_urgent).alias("mention"),
    )


def outage_alerts(
    classified_probes: DataFrame, mentions: Sequence[str] = ()
) -> DataFrame:
    """Map the probes flagged with ``alert`` to the alert schema."""
    message = html(
        "<b>[%s]</b> Database outage at %s (address %s): %s",
        F.col("server"),
        clock_text(F.col("local_ts")),
        F.col("address"),
        F.col("status"),
    )
    return build_alerts(
        classified_probes.filter("alert"),
        kind="outage",
        subject="server",
        time="probe_ts",
        measure="errno",
        message=message,
        mention=F.col("mention"),
        mentions=mentions,
    )


def append_history(classified_probes: DataFrame, history_path: str) -> AppendTable:
    """Append all probes, successful or failed, that are not already in the status history."""
    return append_by_day(
        classified_probes.drop("errno"), history_path, "probe_ts", ["server"]
    )


def monitor_status(
    probes: DataFrame,
    history_path: str,
    alerts_path: str,
    low_priority: Sequence[str] = LOW_PRIORITY_PREFIXES,
    mentions: Sequence[str] = (),
) -> AppendTable:
    """Append the probes to the status history and their alerts to the alert table."""
    classified_probes = classify(probes, low_priority)
    history, _ = run_concurrently(
        probes.sparkSession,
        [
            lambda: append_history(classified_probes, history_path),
            lambda: write_alerts(
                outage_alerts(classified_probes, mentions), alerts_path
            ),
        ],
    )
    return history
