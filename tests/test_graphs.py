"""Tests for the graph algorithms, using breadth-first search as the reference implementation."""

from __future__ import annotations

import random
from collections import defaultdict, deque
from functools import cache
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from fleetwright.operators import graphs
from fleetwright.sources.landing import literal_table
from tests.support import collect_rows


def tangle() -> list[tuple[int, int]]:
    rng = random.Random(1)
    sparse = [(rng.randrange(60), rng.randrange(60)) for _ in range(75)]
    acyclic = [tuple(sorted(rng.sample(range(100, 125), 2))) for _ in range(50)]
    bridged_cycles = list(pairwise([200, 201, 202, 200, 203, 204, 205, 206, 205, 207]))
    hub = [(300, node) for node in range(301, 330)] + [
        (node, 300) for node in range(320, 350)
    ]
    edges = sparse + acyclic + bridged_cycles * 2 + hub
    return [(src, dst) for src, dst in edges if src != dst]


def chain_into_ring() -> list[tuple[int, int]]:
    nodes = random.Random(2).sample(range(10_000), 500)
    return [*pairwise(nodes), (nodes[449], nodes[200])]


def compute_hop_distances(
    edges: list[tuple[int, int]], start_nodes: list[int]
) -> dict[int, int]:
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    hops = dict.fromkeys(start_nodes, 0)
    queue = deque(start_nodes)
    while queue:
        node = queue.popleft()
        for neighbor in adjacency[node]:
            if neighbor not in hops:
                hops[neighbor] = hops[node] + 1
                queue.append(neighbor)
    return hops


@pytest.fixture(params=[tangle, chain_into_ring])
def edges(request, monkeypatch) -> list[tuple[int, int]]:
    if request.param is tangle:
        # Lower the threshold so that this graph's hub node is salted.
        monkeypatch.setattr(graphs, "PIECE_ROWS", 10)
    return request.param()


@pytest.fixture
def nodes(edges) -> list[int]:
    return sorted({node for edge in edges for node in edge})


@pytest.fixture
def table(spark, edges):
    return literal_table(spark, edges, "src int, dst int")


@pytest.fixture(autouse=True)
def few_passes(monkeypatch):
    """Assert fewer than 60 staging calls per test, even for paths with hundreds of edges."""
    staged_dfs, original_stage = [], graphs.stage

    def counting_stage(df, **metrics):
        staged_dfs.append(df)
        assert len(staged_dfs) < 60
        return original_stage(df, **metrics)

    monkeypatch.setattr(graphs, "stage", counting_stage)


def test_connected_components(table, edges, nodes):
    undirected_edges = edges + [edge[::-1] for edge in edges]
    labels = dict(graphs.connected_components(table).collect())
    assert sorted(labels) == nodes
    for label in set(labels.values()):
        assert {node for node in nodes if labels[node] == label} == {
            *compute_hop_distances(undirected_edges, [label])
        }


def test_shortest_paths(table, edges, nodes):
    expected = [
        (src, dst, hops)
        for src in nodes
        for dst, hops in compute_hop_distances(edges, [src]).items()
        if hops
    ]
    assert collect_rows(graphs.shortest_paths(table)) == sorted(expected)


def test_distances_from_multiple_start_nodes(spark, table, edges):
    origins = {
        "first": [edges[0][0]],
        "several": [edge[0] for edge in edges[5::70]],
        "apart": [-1],
    }
    start_rows = [(origin, node) for origin, nodes in origins.items() for node in nodes]
    result_df = graphs.distances_from(
        literal_table(spark, start_rows, "origin string, node int"), table
    )
    assert collect_rows(result_df) == sorted(
        (origin, *node_hops)
        for origin in origins
        for node_hops in compute_hop_distances(edges, origins[origin]).items()
    )


def test_dependency_levels_and_cycle_detection(table, edges, nodes):
    cyclic_nodes = {
        src for src, dst in edges if src in compute_hop_distances(edges, [dst])
    }
    blocked_nodes = compute_hop_distances(edges, list(cyclic_nodes))

    @cache
    def compute_level(node: int) -> int:
        return max(
            [compute_level(src) + 1 for src, dst in edges if dst == node], default=0
        )

    result_df = graphs.dependency_levels(table.withColumn("length", F.lit(1)))
    assert collect_rows(result_df) == [
        (
            node,
            None if node in blocked_nodes else compute_level(node),
            node in cyclic_nodes,
        )
        for node in nodes
    ]


def test_hub_node_is_salted_and_intermediate_staging_is_cleaned_up(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(
        "fleetwright.sources.staging.shared_folder", lambda _: str(tmp_path)
    )
    monkeypatch.setattr(graphs, "PIECE_ROWS", 50)
    original_join = graphs.Salting.join
    max_salt_buckets = defaultdict(int)

    def recording_join(salting, df, lookup_df, keys, *args):
        max_salt_buckets[keys[0]] = max(
            [max_salt_buckets[keys[0]], *salting.pieces.values()]
        )
        return original_join(salting, df, lookup_df, keys, *args)

    monkeypatch.setattr(graphs.Salting, "join", recording_join)
    edges = [*pairwise(range(6)), *[(5, leaf) for leaf in range(6, 1_000)]]
    edges_df = literal_table(session, edges, "src int, dst int")
    starts_df = literal_table(session, [("first", 0)], "origin string, node int")

    labels_df = graphs.connected_components(edges_df)
    distances_df = graphs.distances_from(starts_df, edges_df)
    assert collect_rows(labels_df.groupBy("label").count(), "count") == [(1_000,)]
    assert dict(collect_rows(distances_df, "node", "hops")) == compute_hop_distances(
        edges, [0]
    )
    assert max_salt_buckets["label"] >= 19 and max_salt_buckets["via"] >= 19
    assert len(list(tmp_path.iterdir())) == 2
