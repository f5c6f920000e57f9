"""Iterative mass propagation over a graph with Anderson acceleration (Anderson, 1965).

Each iteration produces an estimate of every node's accumulated mass (``held``) and residual mass
(``moving``). Any weighted mean of estimates is also a valid estimate, so the next iteration starts
from the mean of recent estimates that minimizes the residual. The weights are derived from dot
products collected as observed metrics while an iteration is written. Only the latest iteration's
staged output is retained.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.scratch import stage_and_release_shuffle
from fleetwright.sources.staging import StagedData

_ESTIMATES_KEPT = 10

# Regularization keeps the weights, and so rounding errors, small for nearly collinear estimates.
_RIDGE = 1e-13


def compute_total_mass(
    initial: DataFrame,
    node: Sequence[str],
    step: Callable[[DataFrame], DataFrame],
    size: Callable[[Column], Column],
    tolerance: float,
) -> DataFrame:
    """Compute each node's ``mass`` in ``initial + step(initial) + step(step(initial)) + ...``.

    ``node`` lists the key columns. ``step`` must be linear and a contraction under the norm
    ``size``, an aggregate over absolute masses. Iteration stops once the residual norm is at most
    ``tolerance``. The weighted mean is used only if it lowers that norm, so each iteration shrinks
    it by at least the contraction factor of ``step``.
    """
    initial_estimate = initial.withColumns(
        {"held_0": F.lit(0.0), "moving_0": F.col("mass").cast("double")}
    )
    iterations = [0]
    estimates = _gathered(initial_estimate, node, iterations)
    while True:
        accumulated, residual, residual_norm = _select_best_estimate(
            estimates, iterations, size
        )
        if residual_norm <= tolerance:
            return estimates.rows.select(*node, (accumulated + residual).alias("mass"))
        next_iteration = iterations[-1] + 1
        propagated = step(
            estimates.rows.select(*node, residual.alias("mass")).filter("mass != 0")
        )
        combined = estimates.rows.withColumn(
            f"held_{next_iteration}", accumulated + residual
        ).unionByName(
            propagated.withColumnRenamed("mass", f"moving_{next_iteration}"),
            allowMissingColumns=True,
        )
        iterations = [*iterations, next_iteration][-_ESTIMATES_KEPT:]
        with estimates:
            estimates = _gathered(combined, node, iterations)


def _gathered(parts: DataFrame, node: Sequence[str], numbers: list[int]) -> StagedData:
    """Sum the given iterations' estimates per node and stage them, observing residual dot products."""
    col_names = [
        f"{prefix}_{iteration}"
        for iteration in numbers
        for prefix in ("held", "moving")
    ]
    pairs = combinations_with_replacement(numbers, 2)
    dot_products_sql = ", ".join(f"sum(moving_{i} * moving_{j})" for i, j in pairs)
    sums = [F.expr(f"zeroifnull(sum({name})) AS {name}") for name in col_names]
    return stage_and_release_shuffle(
        parts.groupBy(*node).agg(*sums), products=F.expr(f"array({dot_products_sql})")
    )


def _select_best_estimate(
    estimates: StagedData, numbers: list[int], size: Callable[[Column], Column]
) -> tuple[Column, Column, float]:
    """Choose the latest estimate or the weighted mean, whichever has the smaller residual norm.

    Returns its accumulated mass, residual mass and residual norm.
    """

    def weighted_mean(prefix: str, weights: np.ndarray) -> Column:
        terms = [
            f"{weight:.17e} * {prefix}_{iteration}"
            for weight, iteration in zip(weights, numbers)
        ]
        return F.expr(" + ".join(terms))

    candidates = [np.eye(len(numbers))[-1]]
    dot_products = np.zeros((len(numbers), len(numbers)))
    if estimates.count:
        dot_products[np.triu_indices(len(numbers))] = estimates.measures["products"]
    if (l2_norms := np.sqrt(dot_products.diagonal())).all():
        cosines = (dot_products + np.triu(dot_products, 1).T) / np.outer(
            l2_norms, l2_norms
        )
        weights = (
            np.linalg.solve(cosines + _RIDGE * np.eye(len(numbers)), 1 / l2_norms)
            / l2_norms
        )
        candidates.append(weights / weights.sum())
    residual_norms = estimates.rows.agg(
        *[size(F.abs(weighted_mean("moving", candidate))) for candidate in candidates]
    ).first()
    best_weights = candidates[np.argmin(residual_norms)]
    return (
        weighted_mean("held", best_weights),
        weighted_mean("moving", best_weights),
        min(residual_norms),
    )
