"""Disk usage monitoring: ``df -h`` parsing, alert rules, breach episodes and forecasts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.concurrency import run_concurrently
from fleetwright.functions.text import decode_base64, html, tokens
from fleetwright.functions.times import DAY, MICROSECOND, micros_between, timestamp
from fleetwright.operators.joins import salted_join
from fleetwright.operators.ordered import order_by_time, with_episode, with_lag
from fleetwright.plans.alerting.alerts import append_mentions
from fleetwright.plans.hosts.captures import (
    CAPTURE_KEY,
    LINE_KEY,
    host_label,
    select_lines_by_kind,
)
from fleetwright.sources.staging import stage
from fleetwright.sources.tables import AppendTable, append_by_day

MOUNT_KEY = ["conn_id", "mount"]

# Regex groups: device, usage percentage (after three size fields) and, in a full reading, mount.
_USAGE_PREFIX_PATTERN = r"(?s)\A\s*(\S+)\s+(?:\S+\s+){3}(\d{1,3})%(?!\S)"
_READING_PATTERN = _USAGE_PREFIX_PATTERN + r"\s++(.*\S)"
_HEADER_PATTERN = r"\A\s*Filesystem\s"

# Binary size suffixes, in increasing powers of 1024.
_SIZE_UNITS = "KMGTP"
_SIZE_PATTERN = rf"\A\d+(?:\.\d+)?[{_SIZE_UNITS}]?\z"

# Forecast thresholds: slopes in percent per day, usage in percent.
_FLAT_SLOPE_TOLERANCE = 1e-6
_MIN_GROWTH_RATE = 0.01
_FULL_USE_PCT = 99.999


@dataclass(frozen=True)
class MountSelector:
    """Selects readings by mount or device, including or excluding hosts by name prefix."""

    mount: str | None = None
    device: str | None = None
    hosts: str = ""
    except_hosts: str | None = None

    def selects(self) -> Column:
        """Return a predicate for readings that match this selector."""
        predicate = F.col("conn_id").startswith(self.hosts)
        if self.except_hosts is not None:
            predicate &= ~F.col("conn_id").startswith(self.except_hosts)
        if self.mount is not None:
            predicate &= F.col("mount") == self.mount
        if self.device is not None:
            predicate &= F.col("device") == self.device
        return predicate


@dataclass(frozen=True)
class DiskRule:
    """Mount selectors and an alert threshold; ``host_thresholds`` overrides by host name prefix."""

    watches: Sequence[MountSelector]
    threshold: int
    host_thresholds: Mapping[str, int] = field(default_factory=dict)
    inclusive: bool = False

    def selects(self) -> Column:
        """Return a predicate for readings that match any of the rule's selectors."""
        return reduce(
            or_, [selector.selects() for selector in self.watches], F.lit(False)
        )

    def limit(self) -> Column:
        """Return the threshold for a reading's host, using the longest matching prefix."""
        threshold = F.lit(self.threshold)
        for prefix in sorted(self.host_thresholds, key=len):
            matches = F.col("conn_id").startswith(prefix)
            threshold = F.when(matches, self.host_thresholds[prefix]).otherwise(
                threshold
            )
        return threshold

    def is_breached(self) -> Column:
        """Return a predicate for readings that breach their host's threshold."""
        use_pct = F.col("use_pct")
        return use_pct >= self.limit() if self.inclusive else use_pct > self.limit()


_VAULTS, _REPORTS = "ssh-vault-", "ssh-report-"
_FIRST_DISK_OR_BACKUP = (
    MountSelector(device="/dev/sda1", except_hosts=_VAULTS),
    MountSelector(mount="/backup", hosts=_VAULTS),
)

# The four versions of the fleet's disk rule, oldest first.
RULE_HISTORY = (
    DiskRule([MountSelector(device="/dev/sda1")], 70),
    DiskRule(_FIRST_DISK_OR_BACKUP, 70),
    DiskRule(_FIRST_DISK_OR_BACKUP, 85, {_VAULTS: 90}),
    DiskRule(
        [
            MountSelector("/"),
            MountSelector("/scratch", hosts=_REPORTS),
            MountSelector("/backup", hosts=_VAULTS),
        ],
        80,
        {_VAULTS: 90},
        inclusive=True,
    ),
)
CURRENT_RULE = RULE_HISTORY[-1]


def parse_readings(collector_lines: DataFrame) -> DataFrame:
    """Parse each valid ``df`` line into a typed row, skipping headers and malformed lines."""
    line, fields = F.col("line"), F.col("tokens")
    return (
        select_lines_by_kind(collector_lines, "df")
        .filter(line.rlike(_READING_PATTERN))
        .withColumn("tokens", tokens(line))
        .select(
            *LINE_KEY,
            "address",
            F.regexp_extract(line, _READING_PATTERN, 1).alias("device"),
            F.regexp_replace(
                F.regexp_extract(line, _READING_PATTERN, 3), r"\s+", " "
            ).alias("mount"),
            F.regexp_extract(line, _READING_PATTERN, 2)
            .try_cast("int")
            .alias("use_pct"),
            _parse_bytes(F.get(fields, 1)).alias("size_bytes"),
            _parse_bytes(F.get(fields, 2)).alias("used_bytes"),
            _parse_bytes(F.get(fields, 3)).alias("avail_bytes"),
        )
    )


def find_malformed_lines(collector_lines: DataFrame) -> DataFrame:
    """Return the ``df`` lines that are neither readings nor headers."""
    is_valid = F.col("line").rlike(f"{_READING_PATTERN}|{_HEADER_PATTERN}")
    return select_lines_by_kind(collector_lines, "df").filter(
        F.isnull("line") | ~is_valid
    )


def store_readings(
    collector_lines: DataFrame, readings_path: str, quarantine_path: str
) -> AppendTable:
    """Append new readings to the readings table and quarantine malformed lines."""
    readings_table, _ = run_concurrently(
        collector_lines.sparkSession,
        [
            lambda: _append_lines(
                parse_readings(collector_lines).drop("address"), readings_path
            ),
            lambda: _append_lines(
                find_malformed_lines(collector_lines), quarantine_path
            ),
        ],
    )
    return readings_table


def breaches(readings: DataFrame, rule: DiskRule = CURRENT_RULE) -> DataFrame:
    """Return the monitored readings that breach the rule, with the applicable ``threshold``."""
    return readings.filter(rule.selects() & rule.is_breached()).select(
        *LINE_KEY,
        "address",
        "device",
        "mount",
        "use_pct",
        rule.limit().alias("threshold"),
    )


def build_cumulative_alerts(
    breaching_readings: DataFrame, mentions: Sequence[str] = ()
) -> DataFrame:
    """Build one alert per breach; its message includes earlier breaches from the same capture."""
    running_window = Window.partitionBy(*CAPTURE_KEY).orderBy("line_no")
    line = html(
        "\n<b>%s</b> (%s) is %s%% full", *map(F.col, ("mount", "device", "use_pct"))
    )
    message = F.concat(
        html("<b>[%s]</b> Disk space is running out:", host_label()),
        F.array_join(F.collect_list(line).over(running_window), ""),
    )
    return breaching_readings.withColumns(
        {
            "host_label": host_label(),
            "breaches": F.collect_list("mount").over(running_window),
            "message": append_mentions(message, mentions),
        }
    ).drop("address")


def monitor_disks(
    collector_lines: DataFrame,
    alerts_path: str,
    rule: DiskRule = CURRENT_RULE,
    mentions: Sequence[str] = (),
) -> AppendTable:
    """Append an alert for each new breach of the rule."""
    alerts = build_cumulative_alerts(
        breaches(parse_readings(collector_lines), rule), mentions
    )
    return _append_lines(alerts, alerts_path)


def check_encoded(
    collector_lines: DataFrame, threshold: int = RULE_HISTORY[0].threshold
) -> DataFrame:
    """Parse the first device of each base64 result and set ``alert`` if it exceeds ``threshold``.

    Malformed results are kept, with a null device and ``alert`` set to false.
    """
    decoded = decode_base64(F.col("line"))
    use_pct = F.regexp_extract("text", _USAGE_PREFIX_PATTERN, 2).try_cast("int")
    return (
        select_lines_by_kind(collector_lines, "df_base64")
        .withColumn("text", F.when(decoded.rlike(_USAGE_PREFIX_PATTERN), decoded))
        .select(
            *LINE_KEY,
            F.regexp_extract("text", _USAGE_PREFIX_PATTERN, 1).alias("device"),
            use_pct.alias("use_pct"),
            F.coalesce(use_pct > threshold, F.lit(False)).alias("alert"),
        )
    )


def monitor_encoded(
    collector_lines: DataFrame,
    alerts_path: str,
    threshold: int = RULE_HISTORY[0].threshold,
) -> DataFrame:
    """Append new alerts from :func:`check_encoded`, and return all check results."""
    checks = check_encoded(collector_lines, threshold)
    _append_lines(checks.filter("alert").drop("alert"), alerts_path)
    return checks


def compare_rules(
    readings: DataFrame, rules: Sequence[DiskRule] = RULE_HISTORY
) -> DataFrame:
    """Count how often each rule (numbered from 1) would have fired per host, in a single pass."""
    rule_results = [
        F.when(
            rule.selects(),
            F.struct(
                F.lit(rule_no).alias("rule_no"), rule.is_breached().alias("fired")
            ),
        )
        for rule_no, rule in enumerate(rules, start=1)
    ]
    return (
        readings.select(*CAPTURE_KEY, F.inline(F.array_compact(F.array(*rule_results))))
        .groupBy("rule_no", "conn_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_if("fired").alias("alerts"),
            F.min(F.when(F.col("fired"), F.col("captured_at"))).alias("first_alert_at"),
        )
    )


def find_breach_episodes(
    readings: DataFrame, rule: DiskRule = CURRENT_RULE
) -> DataFrame:
    """Group each mount's consecutive breaches into episodes, with the time each one cleared."""
    points = _max_usage_per_capture(readings.filter(rule.selects()))
    breached_at = F.when(rule.is_breached(), F.col("captured_at"))
    return (
        with_episode(
            points,
            MOUNT_KEY,
            order_by_time("captured_at", block=DAY),
            rule.is_breached(),
        )
        .groupBy(*MOUNT_KEY, "episode")
        .agg(
            F.min(breached_at).alias("started_at"),
            F.max(breached_at).alias("last_seen_at"),
            F.count(breached_at).alias("readings"),
            F.max("use_pct").alias("peak_pct"),
            F.max(F.when(~rule.is_breached(), F.col("captured_at"))).alias(
                "cleared_at"
            ),
        )
        .drop("episode")
    )


def forecast_fill(
    readings: DataFrame, run_time: datetime, cleanup_drop: int = 10
) -> DataFrame:
    """Forecast days until each mount is full by linear regression on usage since its last cleanup.

    A cleanup is a drop of at least ``cleanup_drop`` percentage points. A fit requires at least
    three captures.
    """
    points = stage(_max_usage_per_capture(readings)).rows
    last_cleanups = (
        with_lag(
            points,
            MOUNT_KEY,
            order_by_time("captured_at", block=DAY),
            "use_pct",
            "previous",
        )
        .filter(F.col("previous") - F.col("use_pct") >= cleanup_drop)
        .groupBy(*MOUNT_KEY)
        .agg(F.max("captured_at").alias("cleaned_at"))
    )
    offset_days = micros_between(timestamp(run_time), F.col("captured_at")) / (
        DAY // MICROSECOND
    )
    raw_slope = F.regr_slope("use_pct", offset_days)
    slope = F.col("slope_per_day")
    intercept = F.col("level_now")
    days_to_full = F.when(intercept > _FULL_USE_PCT, 0.0).otherwise(
        (100 - intercept) / slope
    )
    return (
        salted_join(points, last_cleanups, MOUNT_KEY, "left")
        .filter(F.isnull("cleaned_at") | (F.col("captured_at") >= F.col("cleaned_at")))
        .groupBy(*MOUNT_KEY)
        .agg(
            F.count("*").alias("points"),
            F.when(F.abs(raw_slope) < _FLAT_SLOPE_TOLERANCE, 0.0)
            .otherwise(raw_slope)
            .alias("slope_per_day"),
            F.regr_intercept("use_pct", offset_days).alias("level_now"),
        )
        .filter(F.col("points") >= 3)
        .withColumn("days_to_full", F.when(slope >= _MIN_GROWTH_RATE, days_to_full))
    )


def _max_usage_per_capture(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*MOUNT_KEY, "captured_at").agg(
        F.max("use_pct").alias("use_pct")
    )


def _append_lines(df: DataFrame, path: str) -> AppendTable:
    return append_by_day(df, path, "captured_at", ["conn_id", "line_no"])


def _parse_bytes(token: Column) -> Column:
    number = F.btrim(token, F.lit(_SIZE_UNITS)).try_cast("double")
    exponent = F.instr(F.lit(_SIZE_UNITS), F.right(token, F.lit(1)))
    return F.when(token.rlike(_SIZE_PATTERN), number * F.pow(1024, exponent))
