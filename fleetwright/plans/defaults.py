"""Default run time, working directory and output table for the built-in queries."""

from __future__ import annotations

import secrets
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import SparkSession

from fleetwright.sources.named_tables import CatalogTable
from fleetwright.sources.staging import create_staging_folder

# Jobs never read the system clock, so runs are reproducible. Scheduled runs pass their own time.
RUN_TIME = datetime(2023, 8, 20)


def resolve_work_dir(spark: SparkSession, work_dir: str | None) -> str:
    """Return ``work_dir`` to resume from existing tables, or a new staging directory if unset."""
    return work_dir or create_staging_folder(spark, "work").path


def resolve_output_table(
    spark: SparkSession, name: str | None, default_name: str, work_dir: str | None
) -> CatalogTable:
    """Return a query's output table, with a random suffix if no name or ``work_dir`` is given."""
    name = name or (
        default_name if work_dir else f"{default_name}_{secrets.token_hex(4)}"
    )
    return CatalogTable(spark, name, f"{resolve_work_dir(spark, work_dir)}/{name}")


def parse_settings(settings: Iterable[str]) -> dict[str, str]:
    """Parse ``NAME=VALUE`` strings into a dictionary."""
    pairs = [setting.partition("=") for setting in settings]
    if not all(separator for _, separator, _ in pairs):
        raise ValueError("every setting must be written as NAME=VALUE")
    return {name: value for name, _, value in pairs}
