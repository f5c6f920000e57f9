"""Data stores addressed only through Spark connector options, such as document databases."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwright.operators.keyed import anti_join_null_safe
from fleetwright.sources.formats import FileFormat
from fleetwright.sources.staging import stage


@dataclass(frozen=True)
class ConnectorTable:
    """A collection with a fixed schema. The connector must read a missing collection as empty."""

    spark: SparkSession = field(repr=False)
    connector: FileFormat = field(repr=False)
    schema: StructType

    def read(self) -> DataFrame:
        """Read the collection with its declared schema."""
        reader = self.spark.read.format(self.connector.name).options(
            **self.connector.read_options
        )
        return reader.schema(self.schema).load()

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose key is not in the collection, so reruns are idempotent.

        The lookup of existing rows is limited to the batch's range of the first key column.
        """
        first_key = F.col(keys[0])
        with stage(df, low=F.min(first_key), high=F.max(first_key)) as batch:
            low = batch.measures["low"]
            high = batch.measures["high"]
            in_range = first_key.isNull() | first_key.between(low, high)
            # Stage the anti join too, since the write changes what a retried task would read.
            with stage(
                anti_join_null_safe(batch.rows, self.read().filter(in_range), keys)
            ) as new:
                self.connector.writer(new.rows).mode("append").save()
