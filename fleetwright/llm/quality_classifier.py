"""Classify documents by their perplexity under a model trained on trusted text.

Perplexities are only comparable within a language, so thresholds are per-language quantiles over
distinct texts. The quantiles are exact for log perplexities rounded to 0.001. They are computed
from a histogram, which avoids sorting a whole language in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.kneser_ney import KneserNeyModel
from fleetwright.llm.scratch import (
    broadcast_if_small,
    stage_and_release_shuffle,
    skew_join,
)
from fleetwright.llm.tables import among
from fleetwright.operators.keyed import union_all
from fleetwright.operators.ordered import BlockOrdering, with_running_aggregates, total
from fleetwright.sources.staging import staging_only_the_result

_STEPS_PER_NAT = 1_000
_STEPS_PER_BLOCK_BITS = 7


def filter_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents with a label that marks them as high quality and not as toxic."""
    trusted_ids_df = labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")
    return among(
        documents,
        F.col("doc_id"),
        broadcast_if_small(stage_and_release_shuffle(trusted_ids_df)),
    )


def compute_held_out_perplexities(
    documents: DataFrame,
    trusted: DataFrame,
    num_folds: int = 2,
    waves: int = 2,
    **train_kwargs: int,
) -> DataFrame:
    """Score each fold of documents with a model trained on the other folds' trusted documents.

    A model memorizes its training data, so use this when ``documents`` includes the training texts.
    Otherwise, train a single :class:`KneserNeyModel` and call its ``perplexities`` method.

    Folds are assigned by text hash, so no document is scored by a model trained on a duplicate of
    it. As a result, an id with several different texts may produce a row in several folds.
    """
    if num_folds < 2:
        raise ValueError("holding documents out takes at least two folds")
    fold_expr = F.pmod(F.hash("text"), F.lit(num_folds))
    scored_dfs = []
    for fold_id in range(num_folds):
        with KneserNeyModel.train(
            trusted.filter(fold_expr != fold_id), **train_kwargs
        ) as model:
            scored_dfs.append(
                model.perplexities(documents.filter(fold_expr == fold_id), waves)
            )
    return union_all(scored_dfs)


@staging_only_the_result
def classify_quality(
    documents: DataFrame,
    perplexities: DataFrame,
    keep_quantile: float = 0.8,
    margin: float = 4.0,
    min_tokens: int = 50,
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Return each ``doc_id`` with its ``lang``, ``n_tokens``, ``perplexity`` and classification.

    A document is ``kept`` if its perplexity is at or below its language's ``threshold``. The
    threshold is ``margin`` times the ``keep_quantile`` perplexity of the language's ``trusted``
    documents, which should have held-out scores. This retains all of a clean corpus and removes
    low-quality text regardless of its volume. A language without trusted documents falls back to
    that quantile over all its texts. ``bucket`` is the document's tercile within its language:
    ``head``, ``middle`` or ``tail``. The perplexity of a short text is sensitive to a few rare
    words, so below ``min_tokens``, ``margin - 1`` is scaled like a standard error, by the square
    root of ``min_tokens / n_tokens``. Texts of all lengths are classified.

    Duplicate texts count once in the quantiles. Null text is treated as empty, and a null language
    forms its own group. Rows with the same id, including null, are aggregated into one row covering
    all their tokens, using the minimum ``lang``. A model with no training data gives all texts the
    same perplexity, so all are kept. Empty input produces an empty result.
    """
    if not 0 < keep_quantile <= 1 or margin < 1:
        raise ValueError(
            "keep_quantile must be above 0 and at most 1, and margin at least 1"
        )
    mean_loss = F.sum(F.log("perplexity") * F.col("n_tokens")) / F.sum("n_tokens")
    trusted_ids_df = (trusted or documents.limit(0)).select(
        "doc_id", F.lit(True).alias("trusted")
    )
    staged_scores = stage_and_release_shuffle(
        perplexities.unionByName(
            documents.select("doc_id", "lang"), allowMissingColumns=True
        )
        .unionByName(trusted_ids_df, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.struct(F.min("lang").alias("lang")).alias("language"),
            F.sum("n_tokens").alias("n_tokens"),
            F.exp(mean_loss).alias("perplexity"),
            F.bool_or("trusted").alias("trusted"),
        )
        .filter(F.isnotnull("perplexity") | F.isnull("trusted"))
        .withColumn("step", F.ceil(F.log("perplexity") * _STEPS_PER_NAT))
    )
    thresholds_df = _compute_thresholds(staged_scores.rows, keep_quantile)
    margin_scale = F.sqrt(F.greatest(min_tokens / F.col("n_tokens"), F.lit(1)))
    max_step = F.col("usual") + F.log(1 + (margin - 1) * margin_scale) * _STEPS_PER_NAT
    step = F.col("step")
    bucket = F.when(step <= F.col("head"), "head").when(
        step <= F.col("middle"), "middle"
    )
    return skew_join(
        staged_scores, stage_and_release_shuffle(thresholds_df).rows, ["language"]
    ).select(
        "doc_id",
        "language.lang",
        "n_tokens",
        "perplexity",
        F.exp(max_step / _STEPS_PER_NAT).alias("threshold"),
        bucket.otherwise("tail").alias("bucket"),
        (step <= max_step).alias("kept"),
    )


def _compute_thresholds(scores_df: DataFrame, keep_quantile: float) -> DataFrame:
    """Return each language's tercile (``head``, ``middle``) and ``keep_quantile`` (``usual``) steps."""

    def step_at_quantile(quantile: float, count_col: str) -> Column:
        cumulative_fraction = F.try_divide(
            F.col(f"{count_col}_below") + F.col(count_col), f"{count_col}_in_all"
        )
        return F.min(F.when(cumulative_fraction >= quantile, F.col("step")))

    # Duplicates have identical length and perplexity, so deduplicate without rereading the texts.
    distinct_df = scores_df.groupBy("language", "step", "n_tokens", "perplexity").agg(
        F.bool_or("trusted").alias("trusted")
    )
    counts = {"texts": F.count("*"), "trusted": F.count_if("trusted")}
    step_counts_df = distinct_df.groupBy("language", "step").agg(
        *[counts[name].alias(name) for name in counts]
    )
    histogram_df = stage_and_release_shuffle(step_counts_df).rows
    totals_df = histogram_df.groupBy("language").agg(
        *[F.sum(name).alias(f"{name}_in_all") for name in counts]
    )
    ordering = BlockOrdering(("step",), (F.shiftright("step", _STEPS_PER_BLOCK_BITS),))
    running_totals = {f"{name}_below": total(F.col(name)) for name in counts}
    return (
        with_running_aggregates(histogram_df, ["language"], ordering, **running_totals)
        .join(stage_and_release_shuffle(totals_df).rows, "language")
        .groupBy("language")
        .agg(
            step_at_quantile(1 / 3, "texts").alias("head"),
            step_at_quantile(2 / 3, "texts").alias("middle"),
            F.coalesce(
                step_at_quantile(keep_quantile, "trusted"),
                step_at_quantile(keep_quantile, "texts"),
            ).alias("usual"),
        )
    )
