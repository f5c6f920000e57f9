"""Corpus pipeline from raw text to token files: filter, deduplicate, decontaminate, mix, tokenize.

Each stage reads the full output of the previous stage and writes its result as Parquet to shared
storage, so losing an executor recomputes at most part of one stage. All stages except the last
preserve their input columns, regardless of name. In every stage, a long text is loaded in full by
a single task, and an empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwright.llm.decontamination import drop_contaminated
from fleetwright.llm.quality_rules import drop_low_quality, fit_language_profiles
from fleetwright.llm.queries import plan_round_robin_mix, tokenize_and_check
from fleetwright.llm.scratch import stage_and_release_shuffle
from fleetwright.llm.simhash import drop_near_duplicates
from fleetwright.llm.tables import restore_file_order, read_table

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or diverge from their language profile.

    Null and empty texts count as short. Duplicate rows are kept or dropped together.
    """
    _use_small_batches(spark)
    return drop_low_quality(docs, fit_language_profiles(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each cluster connected by a SimHash Hamming distance of 2 or less.

    Null and empty texts form a single cluster. Duplicate rows are reduced to one.
    """
    _use_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    _use_small_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights; upsampled documents appear multiple times.

    Null is treated as a regular source. Texts without words are dropped, and duplicate rows are
    sampled together.
    """
    return plan_round_robin_mix(docs).apply(docs)


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token files in the mixed order, then read back each document's position and checksum.

    Every row is written, including duplicates. A null or empty text produces only the EOS token.
    """
    _use_small_batches(spark)
    return tokenize_and_check(restore_file_order(docs), folder, keep_order=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_files", tokenize),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Token files are written to ``token_folder``, or by default to a new folder in shared storage.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_staged = None
    for _, apply_stage in STAGES:
        options = {"folder": token_folder} if apply_stage is tokenize else {}
        staged = stage_and_release_shuffle(apply_stage(spark, docs, sf_dir, **options))
        if previous_staged:
            previous_staged.discard()
        docs, previous_staged = staged.rows, staged
    return docs


def _use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MiB, unless the session already sets a limit.

    The operators process slices of half that size. Larger batches only leave larger buffers
    allocated on the executors, where they accumulate across stages.
    """
    spark.conf.set(_MAX_BATCH_BYTES_CONF, spark.conf.get(_MAX_BATCH_BYTES_CONF, "4m"))
