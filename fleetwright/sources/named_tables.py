"""Catalog tables that SQL users query by name, with all-or-nothing replacement."""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetwright.sources.locations import Location

_VERSION_PATTERN = re.compile(r"version-[0-9a-f]{32}")


class CatalogTable:
    """An external Parquet table in the Spark catalog, with version directories under ``path``.

    Overwriting with ``saveAsTable`` drops the old table before writing the new one. This class
    writes each version to its own directory first, and only then updates the catalog entry.
    """

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark = spark
        self.name = name
        self._root = Location(spark, path)

    def exists(self) -> bool:
        """Return whether the table is registered in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table from the catalog."""
        return self.spark.table(self.name)

    def replace(self, df: DataFrame) -> None:
        """Create or replace the table with ``df``, which may be derived from the table itself.

        Other sessions see the old version until they refresh the table. New trailing columns are
        added in place and are null until the location is switched. Any other schema change drops
        and re-registers the table; if that fails, the old version is restored.
        """
        old_metadata = self._description() if self.exists() else None
        if old_metadata and (
            old_metadata.get("type") != "EXTERNAL"
            or not _VERSION_PATTERN.search(old_metadata["location"])
        ):
            raise ValueError(
                f"{self.name} was not published in versions, so it is not replaced"
            )
        version_path = (self._root / f"version-{uuid.uuid4().hex}").qualified()
        df.write.parquet(version_path)
        if old_metadata is None:
            self._register(version_path, df.schema)
        elif (old_dtypes := self.read().dtypes) == df.dtypes[: len(old_dtypes)]:
            if new_columns := df.schema[len(old_dtypes) :].toNullable():
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD COLUMNS ({new_columns.toDDL()})"
                )
            escaped_path = re.sub(r"(['\\])", r"\\\1", version_path)
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{escaped_path}'")
        else:
            old_schema = self.read().schema
            self.spark.sql(f"DROP TABLE {self.name}")
            try:
                self._register(version_path, df.schema)
            except BaseException:
                self._register(old_metadata["location"], old_schema)
                raise

    def superseded(self) -> list[str]:
        """Return the directories of previous and failed versions, for cleanup."""
        current_path = self._description()["location"] if self.exists() else ""
        versions = filter(_VERSION_PATTERN.fullmatch, self._root.names())
        return [
            (self._root / name).path for name in versions if name not in current_path
        ]

    def _description(self) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )

    def _register(self, path: str, schema: StructType) -> None:
        self.spark.catalog.createTable(self.name, path, "parquet", schema)
