"""File formats, with read and write options that preserve values on a round trip."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with its read and write options."""

    name: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self,
        spark: SparkSession,
        paths: str | Sequence[str],
        schema: StructType | str | None,
    ) -> DataFrame:
        """Read files with a declared schema; ``None`` infers it at the cost of an extra pass."""
        reader = spark.read.format(self.name).options(**self.read_options)
        reader = (
            reader.option("inferSchema", True)
            if schema is None
            else reader.schema(schema)
        )
        return reader.load(paths if isinstance(paths, str) else list(paths))

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for ``df`` configured for this format."""
        return df.write.format(self.name).options(**self.write_options)


PARQUET = FileFormat("parquet")

TEXT = FileFormat(
    "text", read_options={"lineSep": "\n"}, write_options={"lineSep": "\n"}
)

JSON_LINES = FileFormat(
    "json",
    read_options={"mode": "FAILFAST"},
    write_options={
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
)

# Directory-based formats and their default options.
FOLDER_FORMATS = {
    "json": JSON_LINES,
    "parquet": PARQUET,
    "orc": FileFormat("orc"),
    "avro": FileFormat("avro"),
}


def make_file_format(name: str, options: Mapping[str, str]) -> FileFormat:
    """Build a format for any Spark data source, applying ``options`` to both reads and writes."""
    base = FOLDER_FORMATS.get(name, FileFormat(name))
    return FileFormat(
        name, {**base.read_options, **options}, {**base.write_options, **options}
    )


def make_csv_format(delimiter: str = ",") -> FileFormat:
    """Build a CSV format with a header row and RFC 4180 quoting.

    Nulls and empty strings are both written as empty fields and read back as null. All other
    values are preserved, including leading and trailing whitespace and line breaks, which Spark's
    defaults would alter.
    """
    dialect = {
        "sep": delimiter,
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return FileFormat(
        "csv",
        read_options={
            **dialect,
            "multiLine": "true",
            "mode": "FAILFAST",
            "enforceSchema": "false",
        },
        write_options={
            **dialect,
            "emptyValue": "",
            # Multiline CSV files are not splittable, so each one is read by a single task.
            "maxRecordsPerFile": "500000",
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        },
    )
