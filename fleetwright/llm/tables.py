"""Corpus table schemas and helpers for reading and filtering rows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def restore_file_order(df: DataFrame) -> DataFrame:
    """Sort rows read from a Parquet directory into file order; return other input unchanged.

    By default, Spark reads the largest files first.
    """
    try:
        file_metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return df
    return df.orderBy(
        F.length(file_metadata["file_name"]),
        file_metadata["file_name"],
        file_metadata["row_index"],
    )


def null_to_empty(column: str = "text") -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(column, F.lit(""))


def row_key() -> Column:
    """Return a non-null composite key of document ID and text hash that sorts by ID.

    The key distinguishes rows with duplicate or null IDs, unless their texts are also equal.
    """
    return F.struct("doc_id", F.hash("text").alias("text_hash"))


def among(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Semi-join: keep the rows whose ``key`` is in the single-column DataFrame ``keys``."""
    return _filter_by_keys(df, key, keys, "left_semi")


def anti_join_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Anti-join: keep the rows whose ``key`` is not in the single-column DataFrame ``keys``."""
    return _filter_by_keys(df, key, keys, "left_anti")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _filter_by_keys(df: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    join_key_name = unique_column_name(df, "wanted")
    return df.join(keys.toDF(join_key_name), key == F.col(join_key_name), how)
