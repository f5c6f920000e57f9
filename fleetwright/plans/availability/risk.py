"""Predict from process-list snapshots how likely a server is to fail a probe soon."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.concurrency import run_concurrently
from fleetwright.functions.times import EPOCH, MINUTE, timestamp
from fleetwright.operators.joins import with_nearest_time
from fleetwright.operators.ordered import BlockOrdering, with_running_aggregates, total
from fleetwright.plans.availability.status import has_failed
from fleetwright.plans.sessions.load import compute_snapshot_load
from fleetwright.plans.sessions.snapshots import SNAPSHOT_KEY
from fleetwright.sources.landing import literal_table
from fleetwright.sources.staging import stage
from fleetwright.sources.tables import SnapshotTable

PREDICTION_HORIZON = 15 * MINUTE

# Feature expressions per snapshot. The ratios make servers of different sizes comparable.
FEATURES = {
    "log_sessions": "ln(sessions)",
    "log_active": "log1p(active_sessions)",
    "log_lock_waits": "log1p(lock_waits)",
    "active_share": "active_sessions / sessions",
    "lock_share": "lock_waits / sessions",
}

_REG_PARAM = 0.02

# Floating-point summation order varies between runs; weights are rounded well above that noise.
_WEIGHT_DIGITS = 6

# Risk scores are ranked in blocks, this many per natural-log unit, so no task sorts them all.
_BLOCKS_PER_LOG_UNIT = 1_000


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression model over :data:`FEATURES`."""

    intercept: float
    weights: Mapping[str, float]

    def risk(self) -> Column:
        """Return the outage probability for a row of ``compute_snapshot_load``."""
        terms = [
            F.expr(FEATURES[name]) * weight
            for name, weight in sorted(self.weights.items())
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row table."""
        row = (self.intercept, list(self.weights.items()))
        schema = "intercept double, weights map<string, double>"
        SnapshotTable(spark, path).replace(literal_table(spark, [row], schema))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        """Load the latest model saved at ``path``."""
        return cls(*SnapshotTable(spark, path).read().first())


def label_snapshots(
    sessions: DataFrame, probes: DataFrame, horizon: timedelta = PREDICTION_HORIZON
) -> DataFrame:
    """Label each snapshot's load with whether its server ``went_down`` within ``horizon``."""
    failures = probes.filter(has_failed())
    load_with_next_failure = with_nearest_time(
        compute_snapshot_load(sessions),
        "snapshot_ts",
        failures,
        "probe_ts",
        ["server"],
        "after",
        horizon,
    )
    return load_with_next_failure.withColumn("went_down", F.isnotnull("probe_ts")).drop(
        "probe_ts"
    )


def train(examples: DataFrame) -> RiskModel:
    """Fit the model, falling back to a smoothed base rate if either class is missing."""
    num_positive, num_negative = examples.agg(
        F.count_if("went_down"), F.count_if(~F.col("went_down"))
    ).first()
    if not num_positive or not num_negative:
        return RiskModel(math.log((num_positive + 1) / (num_negative + 1)), {})
    features_df = examples.select(
        F.col("went_down").cast("double").alias("label"),
        *[F.expr(expression).alias(name) for name, expression in FEATURES.items()],
    )
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(features_df)
    lr_model = LogisticRegression(regParam=_REG_PARAM).fit(assembled_df)
    weights = [
        round(float(weight), _WEIGHT_DIGITS)
        for weight in lr_model.coefficients.toArray()
    ]
    return RiskModel(
        round(lr_model.intercept, _WEIGHT_DIGITS), dict(zip(FEATURES, weights))
    )


def quality(scored: DataFrame) -> DataFrame:
    """Return one row with the example count, outage count and area under the ROC curve."""
    counts_by_score = scored.groupBy("risk").agg(
        F.count_if("went_down").alias("down"),
        F.count_if(~F.col("went_down")).alias("up"),
    )
    block = F.floor(
        F.log(F.greatest("risk", F.lit(math.ulp(0)))) * _BLOCKS_PER_LOG_UNIT
    )
    ranked = with_running_aggregates(
        counts_by_score,
        [],
        BlockOrdering(("risk",), (block,)),
        lower=total(F.col("up")),
    )
    outranked_negatives = F.col("lower") + F.col("up") / 2
    num_pairs = F.sum("down").cast("double") * F.sum("up")
    return ranked.withColumn("outranked", outranked_negatives).agg(
        F.zeroifnull(F.sum("down") + F.sum("up")).alias("examples"),
        F.zeroifnull(F.sum("down")).alias("outages"),
        F.try_divide(F.sum(F.col("down") * F.col("outranked")), num_pairs).alias(
            "area_under_roc"
        ),
    )


def train_and_score(
    sessions: DataFrame,
    probes: DataFrame,
    model_path: str,
    quality_path: str,
    horizon: timedelta = PREDICTION_HORIZON,
) -> DataFrame:
    """Train on the first half of the history, score the second, and save the model and metrics.

    The training set ends one horizon before the midpoint to avoid leakage from the second half.
    """
    spark = sessions.sparkSession
    snapshot_ts = F.col("snapshot_ts")
    examples = stage(
        label_snapshots(sessions, probes, horizon),
        first=F.min(snapshot_ts),
        last=F.max(snapshot_ts),
    )
    first_ts, last_ts = (
        examples.measures[bound] or EPOCH for bound in ("first", "last")
    )
    split_ts = first_ts + (last_ts - first_ts) // 2

    model = train(examples.rows.filter(snapshot_ts <= timestamp(split_ts - horizon)))
    scored = examples.rows.filter(snapshot_ts > timestamp(split_ts)).select(
        *SNAPSHOT_KEY, "sessions", "went_down", model.risk().alias("risk")
    )
    run_concurrently(
        spark,
        [
            lambda: model.save(spark, model_path),
            lambda: SnapshotTable(spark, quality_path).replace(quality(scored)),
        ],
    )
    return scored
