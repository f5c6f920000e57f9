"""Memory monitoring based on ``ps`` output: time, pid, user, parent, command, memory %, CPU %."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.functions.text import html, tokens
from fleetwright.functions.times import clock_text, time_of_day_between, to_local
from fleetwright.plans.alerting.alerts import build_alerts, write_alerts
from fleetwright.plans.hosts.captures import CAPTURE_KEY, LINE_KEY, select_lines_by_kind

_NUMBER_PATTERN = r"\d+(?:\.\d+)?"
_PROCESS_PATTERN = rf"(?s)\A\s*\S+\s+\d{{1,18}}\s+\S+\s+\S+\s+\S.*\s{_NUMBER_PATTERN}\s+{_NUMBER_PATTERN}\s*\z"

_DETAIL_COLUMNS = ["pid", "user_name", "command", "mem_pct", "cpu_pct"]


@dataclass(frozen=True)
class MemoryRule:
    """Alert when a process uses at least ``threshold`` percent of memory in a local time window."""

    threshold: float = 60
    earliest: time = time(4, 45)
    latest: time = time(5, 15)


def parse_processes(collector_lines: DataFrame) -> DataFrame:
    """Parse one typed row per process.

    Memory and CPU fields are indexed from the end because commands can contain spaces.
    """
    fields = F.col("tokens")
    command = F.slice(fields, 5, F.greatest(F.size(fields) - 6, F.lit(0)))
    return (
        select_lines_by_kind(collector_lines, "ps")
        .filter(F.col("line").rlike(_PROCESS_PATTERN))
        .withColumn("tokens", tokens(F.col("line")))
        .select(
            *LINE_KEY,
            F.get(fields, 1).try_cast("bigint").alias("pid"),
            F.get(fields, 2).alias("user_name"),
            F.array_join(command, " ").alias("command"),
            F.try_element_at(fields, F.lit(-2)).try_cast("double").alias("mem_pct"),
            F.try_element_at(fields, F.lit(-1)).try_cast("double").alias("cpu_pct"),
        )
    )


def get_top_processes(processes: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top N processes by memory per capture; Spark limits rows before the shuffle."""
    rank_window = Window.partitionBy(*CAPTURE_KEY).orderBy(
        F.desc("mem_pct"), "pid", "line_no"
    )
    ranked = processes.select(
        *CAPTURE_KEY, F.row_number().over(rank_window).alias("place"), *_DETAIL_COLUMNS
    )
    return ranked.filter(F.col("place") <= top_n)


def find_memory_breaches(
    processes: DataFrame, rule: MemoryRule = MemoryRule()
) -> DataFrame:
    """Return the top processes by memory for each capture that breaches the rule."""
    local_ts = to_local(F.col("captured_at"))
    monitored = processes.filter(
        time_of_day_between(local_ts, rule.earliest, rule.latest)
    )
    return (
        get_top_processes(monitored)
        .withColumn("largest", F.max("mem_pct").over(Window.partitionBy(*CAPTURE_KEY)))
        .filter(F.col("largest") >= rule.threshold)
        .select(*CAPTURE_KEY, "place", local_ts.alias("local_ts"), *_DETAIL_COLUMNS)
    )


def memory_alerts(breaches: DataFrame) -> DataFrame:
    """Build one alert row per breaching capture, listing its top processes."""
    message_columns = map(F.col, ("mem_pct", "pid", "user_name", "command"))
    entry = F.struct(
        "place",
        html("\n%s%%: process %s of %s, <code>%s</code>", *message_columns).alias(
            "text"
        ),
    )
    captures = breaches.groupBy(*CAPTURE_KEY, "local_ts").agg(
        F.max("mem_pct").alias("largest"),
        F.sort_array(F.collect_list(entry)).alias("entries"),
    )
    heading = html(
        "<b>[%s]</b> High memory use at %s:",
        F.col("conn_id"),
        clock_text(F.col("local_ts")),
    )
    return build_alerts(
        captures,
        kind="memory",
        subject="conn_id",
        time="captured_at",
        measure="largest",
        message=F.concat(heading, F.array_join("entries.text", "")),
    )


def monitor_memory(
    collector_lines: DataFrame, alerts_path: str, rule: MemoryRule = MemoryRule()
) -> DataFrame:
    """Append an alert per new breaching capture, and return the top processes of all breaches."""
    breaches = find_memory_breaches(parse_processes(collector_lines), rule)
    write_alerts(memory_alerts(breaches), alerts_path)
    return breaches
