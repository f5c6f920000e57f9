from __future__ import annotations

import numpy as np
import pytest

from fleetwright.operators import clustering
from fleetwright.operators.clustering import fit_centroids, nearest_centroid
from fleetwright.sources.landing import literal_table

FEATURES = ["x", "y"]
SCHEMA = "x double, y double"


def test_finds_separated_clusters_regardless_of_partitioning(spark):
    rng = np.random.default_rng(1)
    size_by_centre = {(0.1, 0.1): 400, (0.2, 0.8): 30, (0.6, 0.5): 100, (0.9, 0.1): 10}
    clusters = [
        rng.normal(centre, 0.02, (size, 2)) for centre, size in size_by_centre.items()
    ]
    points = literal_table(spark, np.vstack(clusters).tolist(), SCHEMA)

    centroids = fit_centroids(points, FEATURES, 4)

    assert np.allclose(centroids, [cluster.mean(axis=0) for cluster in clusters])
    assert fit_centroids(points.repartition(7), FEATURES, 4) == centroids


@pytest.mark.parametrize("distinct", [0, 1, 3, 9])
def test_no_empty_clusters_for_nearly_identical_points(spark, distinct):
    rows = [(0.51 + step * 1e-6, 1 / 3) for step in range(distinct)] * 3
    points = literal_table(spark, rows, SCHEMA)
    assignments = points.select(
        nearest_centroid(FEATURES, fit_centroids(points, FEATURES, 4))
    ).collect()
    assert {row[0] for row in assignments} == set(range(min(distinct, 4)))


def test_raises_when_centroids_do_not_converge(spark, monkeypatch):
    points = literal_table(spark, [(step / 100, 0.0) for step in range(100)], SCHEMA)
    monkeypatch.setattr(
        clustering, "_guess", lambda cells, k: [(0.0, 0.0), (0.01, 0.0)]
    )
    assert np.allclose(
        fit_centroids(points, FEATURES, 2), [(0.25, 0), (0.75, 0)], atol=0.04
    )
    monkeypatch.setattr(clustering, "_MOST_STEPS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        fit_centroids(points, FEATURES, 2)
