"""Deterministic k-means for a small number of features in the range [0, 1].

Spark ML's k-means depends on how the rows are partitioned and may leave clusters empty. This
version initializes centroids from a coarse, fixed-size grid and computes means from exact decimal
sums, so the same rows always give the same clusters. With that initialization, a few passes over
the data are enough to converge.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Point = tuple[float, ...]

_GRID_CELLS = 2**15
_GUESSES = 8
_MOST_STEPS = 100

# Convergence tolerance: the maximum fraction of points that may be closer to another cluster's mean.
_UNSETTLED_SHARE = 0.01


def fit_centroids(points: DataFrame, features: Sequence[str], k: int) -> list[Point]:
    """Return the sorted centroids of ``k`` non-empty clusters, or fewer if distinct points run out.

    Stops once at least 99 percent of the points are nearest to their own cluster's mean, and
    raises if it does not converge. ``points`` is scanned several times, so stage it first.
    """
    bins_per_axis = int(_GRID_CELLS ** (1 / len(features)))
    bin_cols = [
        F.width_bucket(name, F.lit(0.0), F.lit(1.0), bins_per_axis) for name in features
    ]
    centroids = _guess(_compute_cluster_means(points, features, bin_cols), k)
    for _ in range(_MOST_STEPS):
        while len(centroids) < k and (
            outlier := _find_farthest_point(points, features, centroids)
        ):
            centroids = sorted([*centroids, outlier])
        means = list(
            _compute_cluster_means(
                points, features, [nearest_centroid(features, centroids)]
            )
        )
        if means == centroids or _has_converged(points, features, centroids, means):
            return centroids
        centroids = sorted(means)
    raise RuntimeError(f"the clusters have not settled after {_MOST_STEPS} steps")


def nearest_centroid(features: Sequence[str], centroids: Sequence[Point]) -> Column:
    """Return the index of the centroid nearest to each row, breaking ties by lowest index."""
    distances = _squared_distances(features, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _has_converged(
    points: DataFrame,
    features: Sequence[str],
    centroids: list[Point],
    means: list[Point],
) -> bool:
    if len(means) < len(centroids):
        return False
    is_reassigned = nearest_centroid(features, centroids) != nearest_centroid(
        features, means
    )
    return points.agg(F.avg(is_reassigned.cast("int"))).first()[0] <= _UNSETTLED_SHARE


def _compute_cluster_means(
    points: DataFrame, features: Sequence[str], group_cols: list[Column]
) -> dict[Point, int]:
    """Map each group's mean point to its row count, ordered by group key."""
    sums = F.array(*[F.sum(F.col(name).cast("decimal(28,18)")) for name in features])
    rows = (
        points.groupBy(*group_cols)
        .agg(F.count("*").alias("size"), sums.alias("sums"))
        .collect()
    )
    rows.sort()
    return {
        tuple(float(total / row["size"]) for total in row["sums"]): row["size"]
        for row in rows
    }


def _guess(cells: dict[Point, int], k: int) -> list[Point]:
    """Pick initial centroids: the lowest-inertia of several weighted k-means++ runs on the grid."""
    if len(cells) <= k:
        return sorted(cells)
    cell_means, weights = map(np.array, zip(*sorted(cells.items()), strict=True))
    rng = np.random.default_rng(0)

    def squared_distances(centroids: list[np.ndarray]) -> np.ndarray:
        return ((cell_means[:, None, :] - np.array(centroids)) ** 2).sum(axis=2)

    def run_kmeans() -> list[np.ndarray]:
        centroids, sampling_weights = [], weights
        while len(centroids) < k:
            centroids.append(
                rng.choice(cell_means, p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_MOST_STEPS):
            assignments = squared_distances(centroids).argmin(axis=1)
            cluster_masks = [
                assignments == cluster_id for cluster_id in np.unique(assignments)
            ]
            means = [
                np.average(cell_means[mask], axis=0, weights=weights[mask])
                for mask in cluster_masks
            ]
            if np.array_equal(means, centroids):
                break
            centroids = means
        return centroids

    runs = [run_kmeans() for _ in range(_GUESSES)]
    best = min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )
    return sorted(tuple(centroid.tolist()) for centroid in best)


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], centroids: Sequence[Point]
) -> Point | None:
    distance = F.array_min(_squared_distances(features, centroids))
    candidates = points.filter(distance > 0).orderBy(distance.desc(), *features)
    farthest = candidates.select(*features).first()
    return farthest and tuple(farthest)


def _squared_distances(features: Sequence[str], centroids: Sequence[Point]) -> Column:
    def squared_distance(centroid: Point) -> Column:
        diffs = [
            F.col(name) - value for name, value in zip(features, centroid, strict=True)
        ]
        return sum(diff * diff for diff in diffs)

    return F.array(*map(squared_distance, centroids)).cast("array<double>")
