"""Graph algorithms over DataFrames of directed edges with the columns ``src`` and ``dst``.

Each algorithm iterates to a fixed point, so paths may have any length, and covers more hops with
each iteration, so a long chain needs a logarithmic number of iterations. An iteration is a join and
an aggregation whose result is staged until the algorithm ends. The edges of high-degree nodes are
salted in the join, pre-aggregated before the shuffle, and never collected into a list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.operators.joins import PIECE_ROWS, Salting, SeenKeys
from fleetwright.operators.keyed import union_all
from fleetwright.sources.staging import StagedData, stage, staging_only_the_result

# Number of hops a value is propagated per iteration, before the result is staged.
_STEPS_PER_PASS = 3

# Cap on path lengths, which double every iteration around a cycle. No real path is this long.
_ENDLESS = 1 << 48

# Visited pairs are partitioned and cached once they fill this many tasks.
_LOOSE_PIECES = 10

_EDGE = ["src", "dst"]

PropagateFn = Callable[[Column, Column], Column]


@staging_only_the_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each non-isolated ``node`` a ``label``: a representative of its connected component.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    nearby node with the smallest hash, which shrinks the graph by a constant factor per iteration.
    """
    contractions = []
    graph = stage(_to_undirected(edges.select("src", "dst")))
    while graph.count or not contractions:
        salting = _plan_edge_salting(graph)
        ranks = _nodes(graph.rows).withColumn(
            "value", _random_rank(F.col("node"), seed=len(contractions))
        )
        min_ranks = _run_propagation_round(
            ranks,
            graph.rows.withColumn("length", F.lit(1)),
            _propagate_unchanged,
            salting,
        )
        contractions.append(
            stage(min_ranks.select("node", F.col("value.node").alias("label")))
        )
        labeled_edges = _join_endpoint_labels(
            graph.rows, contractions[-1].rows, salting
        )
        contracted_edges = labeled_edges.select("src_label", "dst_label").toDF(
            "src", "dst"
        )
        graph = _stage_iteration(graph, _to_undirected(contracted_edges))

    labels = contractions.pop().rows
    for contraction in reversed(contractions):
        final_labels = labels.toDF("label", "final")
        joined = _crowded(contraction, "label").join(
            contraction.rows, final_labels, ["label"], "left"
        )
        labels = joined.select("node", F.coalesce("final", "label").alias("label"))
    return labels


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``src``, ``dst`` and the minimum ``hops`` for every reachable pair of distinct nodes.

    Each iteration extends only the frontier, the longest paths found so far. A small frontier is
    extended by whole paths, which doubles the search depth. Once it fans out it is extended by
    single edges, because whole paths would produce many duplicates of each pair. Each iteration
    writes only new pairs, found by shuffling the candidates to the visited pairs, which keep their
    partitioning.
    """
    one_hop = stage(_drop_self_loops(edges).distinct().withColumn("hops", F.lit(1)))
    path_batches = [one_hop]
    depth = 1
    frontier_size = one_hop.count
    edge_salting = _crowded(one_hop, "src")
    with closing(SeenKeys(_EDGE, _LOOSE_PIECES * PIECE_ROWS)) as visited:
        while frontier_size:
            visited.add(path_batches[-1].rows, path_batches[-1].count)
            suffixes, stride, salting = one_hop.rows, 1, edge_salting
            if depth > 1 and frontier_size <= 2 * one_hop.count:
                suffixes, stride = (
                    union_all(batch.rows for batch in path_batches),
                    depth,
                )
                if sum(batch.count for batch in path_batches) > PIECE_ROWS:
                    salting = Salting.measure(suffixes, ["src"], PIECE_ROWS)
            frontier = path_batches[-1].rows.filter(F.col("hops") == depth)
            prefixes = frontier.select("src", F.col("dst").alias("via"))
            joined = salting.join(
                suffixes.withColumnRenamed("src", "via"), prefixes, ["via"]
            )
            candidates = _drop_self_loops(joined).groupBy("src", "dst")
            new_paths = visited.unseen(
                candidates.agg((F.min("hops") + depth).alias("hops"))
            )
            depth += stride
            path_batches.append(
                stage(new_paths, longest=F.count_if(F.col("hops") == depth))
            )
            frontier_size = path_batches[-1].measures["longest"]
    return union_all(batch.rows for batch in path_batches)


@staging_only_the_result
def distances_from(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``origin``'s start nodes to every reachable ``node``."""
    distances = _propagate_min(
        starts.select("origin", "node", F.lit(0).cast("long").alias("value")),
        edges,
        lambda value, length: value + length,
    )
    return distances.select("origin", "node", F.col("value").cast("int").alias("hops"))


@staging_only_the_result
def dependency_levels(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``level`` and an ``in_cycle`` flag.

    The level is the maximum total edge ``length`` of any path that ends at the node. It is null if
    unbounded, that is, in or downstream of a cycle. ``edges`` must not contain self-loops.
    """
    graph = stage(edges)
    depths = (
        _longest_paths(_with_reversed_edges(graph.rows))
        .groupBy(F.col("node.id").alias("node"))
        .agg(
            F.max(F.when(F.col("node.forward"), F.col("length"))).alias("level"),
            (F.count("length") == 0).alias("between_cycles"),
        )
    )
    # A node can only be on a cycle if it has a cycle both upstream and downstream.
    candidate_nodes = depths.filter("between_cycles").select(
        "node", F.lit(True).alias("label")
    )
    candidate_edges = _join_endpoint_labels(
        graph.rows, candidate_nodes, _plan_edge_salting(graph)
    ).select("src", "dst")
    cycle_nodes = _find_cycle_nodes(_stage_iteration(graph, candidate_edges))
    return depths.join(
        cycle_nodes.withColumn("in_cycle", F.lit(True)), "node", "left"
    ).select("node", "level", F.col("in_cycle").isNotNull().alias("in_cycle"))


def _longest_paths(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``length`` of the longest path to it, or null if unbounded.

    A row with a null ``src`` holds the longest path to ``dst`` found so far. Each iteration
    bypasses nodes with at most one unresolved predecessor, which halves chains and removes resolved
    nodes. Once no resolved node has an outgoing edge, all unresolved nodes are in or downstream of
    a cycle.
    """
    initial_lengths = (
        _nodes(edges).toDF("dst").withColumn("length", F.lit(0).cast("long"))
    )
    graph = stage(edges.unionByName(initial_lengths, allowMissingColumns=True))
    is_pending = F.isnotnull("src")
    is_resolved = F.col("waits_for") == 0
    incoming_aggs = [
        F.count("src").alias("waits_for"),
        F.max(F.when(~is_pending, F.col("length"))).alias("so_far"),
        F.max(F.when(is_pending, F.struct("src", "length"))).alias("parent"),
    ]
    rewired_edge = F.when(
        F.col("waits_for") > 1, _edge_struct(F.col("src"), F.col("length"))
    ).otherwise(
        _edge_struct(
            F.col("parent.src"), F.zeroifnull("parent.length") + F.col("length")
        )
    )
    replacement_edges = F.inline(
        F.array(
            _edge_struct(F.lit(None), F.col("so_far") + F.col("length")), rewired_edge
        )
    )

    partial_lengths, resolved_count = [], graph.count
    while resolved_count:
        partial_lengths.append(
            graph.rows.filter(~is_pending).select("src", "dst", "length")
        )
        incoming = (
            graph.rows.groupBy("dst")
            .agg(*incoming_aggs)
            .withColumnRenamed("dst", "src")
        )
        pending_edges = _plan_edge_salting(graph).join(graph.rows, incoming, ["src"])
        active_lengths = partial_lengths[-1].join(
            _edge_endpoints(graph.rows.filter(is_pending)).toDF("dst"),
            "dst",
            "left_semi",
        )
        graph = stage(
            pending_edges.select("dst", is_resolved.alias("freed"), replacement_edges)
            .unionByName(active_lengths, allowMissingColumns=True)
            .groupBy("src", "dst")
            .agg(F.max("length").alias("length"), F.bool_or("freed").alias("freed")),
            freed=F.count_if("freed"),
        )
        resolved_count = graph.measures["freed"]
    return (
        union_all([*partial_lengths, graph.rows.drop("freed")])
        .groupBy(F.col("dst").alias("node"))
        .agg(F.when(F.count("src") == 0, F.max("length")).alias("length"))
    )


def _find_cycle_nodes(graph: StagedData) -> DataFrame:
    """Return each ``node`` that lies on a cycle.

    Every node is labeled with its minimum-rank ancestor and minimum-rank descendant. The endpoints
    of an edge on a cycle share both, so all other edges are dropped. If the ancestor and descendant
    are the same node, the cycle is confirmed. The remaining edges are retried with new ranks.
    """
    cycle_edges = [graph.rows.limit(0)]
    salting = _plan_edge_salting(graph)
    remaining_edges = graph.rows
    remaining_count = graph.count
    while remaining_count:
        both_directions = _with_reversed_edges(remaining_edges)
        ranks = _nodes(both_directions).withColumn(
            "value", _random_rank(F.col("node.id"), seed=len(cycle_edges))
        )
        min_ranks = _propagate_min(ranks, both_directions, _propagate_unchanged)
        is_forward = F.col("node.forward")
        labels = min_ranks.groupBy(F.col("node.id").alias("node")).agg(
            F.struct(
                F.max(F.when(is_forward, F.col("value"))).alias("before"),
                F.max(F.when(~is_forward, F.col("value"))).alias("after"),
            ).alias("label")
        )
        is_on_cycle = F.col("src_label.before") == F.col("src_label.after")
        same_label_edges = stage(
            _join_endpoint_labels(remaining_edges, labels, salting)
            .filter(F.col("src_label") == F.col("dst_label"))
            .select("src", "dst", is_on_cycle.alias("closed")),
            open=F.count_if(~F.col("closed")),
        )
        cycle_edges.append(same_label_edges.rows.filter("closed").drop("closed"))
        remaining_edges = same_label_edges.rows.filter(~F.col("closed")).drop("closed")
        remaining_count = same_label_edges.measures["open"]
    return _nodes(union_all(cycle_edges))


def _propagate_min(
    values: DataFrame, edges: DataFrame, propagate_fn: PropagateFn
) -> DataFrame:
    """Propagate each node's ``value`` along the edges until every node converges to its minimum.

    ``propagate_fn`` computes the value after a path of a given length. Columns other than ``node``
    and ``value`` are grouping keys that separate independent computations.
    """
    improved_count = F.count_if("improved")
    unit_edges = (
        _drop_self_loops(edges).distinct().withColumn("length", F.lit(1).cast("long"))
    )
    steps = stage(unit_edges)
    salting = _plan_edge_salting(steps)
    with steps, closing(_iter_shortcut_edges(steps)) as shortcuts:
        state = stage(
            _run_propagation_round(values, steps.rows, propagate_fn, salting),
            improved=improved_count,
        )
        while state.measures["improved"]:
            augmented_edges = steps.rows.unionByName(next(shortcuts))
            state = _stage_iteration(
                state,
                _run_propagation_round(
                    state.rows, augmented_edges, propagate_fn, salting
                ),
                improved=improved_count,
            )
    return state.rows.drop("improved")


def _run_propagation_round(
    values: DataFrame, edges: DataFrame, propagate_fn: PropagateFn, salting: Salting
) -> DataFrame:
    """Propagate minimum values for a few hops, flagging those that the last hop ``improved``."""
    group_cols = [
        name for name in values.columns if name not in ("node", "value", "improved")
    ]
    current = F.struct("node", "value", F.lit(False).alias("improved"))
    candidate = F.struct(
        F.col("dst").alias("node"),
        propagate_fn(F.col("value"), F.col("length")).alias("value"),
        F.lit(True).alias("improved"),
    )
    for _ in range(_STEPS_PER_PASS):
        values = (
            salting.join(
                edges.withColumnRenamed("src", "node"), values, ["node"], "right"
            )
            .select(*group_cols, F.inline(F.array(current, candidate)))
            .filter(F.isnotnull("node"))
            .groupBy(*group_cols, "node")
            .agg(F.min(F.struct("value", "improved")).alias("least"))
            .select(*group_cols, "node", "least.*")
        )
    return values


def _iter_shortcut_edges(steps: StagedData) -> Iterator[DataFrame]:
    """Yield shortcut edges for paths of 4, 16, 64, ... hops, with at most one into each node.

    When no paths remain, or they are so long that they must contain a cycle, the sequence restarts
    with a new seed.
    """

    def double_paths(paths: DataFrame) -> DataFrame:
        # Each node has at most one incoming path but any number of outgoing ones, which can skew.
        first_half = paths.select("src", F.col("dst").alias("via"))
        second_half = paths.withColumnRenamed("src", "via")
        is_small = steps.count <= PIECE_ROWS
        salting = (
            Salting() if is_small else Salting.measure(second_half, ["via"], PIECE_ROWS)
        )
        joined = salting.join(second_half, first_half, ["via"])
        return joined.select("src", "dst", (F.col("length") * 2).alias("length"))

    for seed in count():
        parents = steps.rows.groupBy("dst", "length").agg(
            F.min(_random_rank(F.col("src"), seed))["node"].alias("src")
        )
        paths, length = stage(double_paths(double_paths(parents))), 4
        try:
            yield paths.rows
            while paths.count and length < steps.count:
                paths, length = (
                    _stage_iteration(paths, double_paths(double_paths(paths.rows))),
                    length * 4,
                )
                yield paths.rows
        finally:
            paths.discard()


def _propagate_unchanged(value: Column, length: Column) -> Column:
    return value


def _stage_iteration(
    previous: StagedData, df: DataFrame, **measures: Column
) -> StagedData:
    with previous:
        return stage(df, **measures)


def _plan_edge_salting(graph: StagedData) -> Salting:
    """Plan salting for a join on either edge endpoint. Small graphs skip the skew measurement."""
    if graph.count <= PIECE_ROWS:
        return Salting()
    return Salting.measure(_edge_endpoints(graph.rows).dropna(), ["node"], PIECE_ROWS)


def _crowded(table: StagedData, column: str) -> Salting:
    """Plan salting for a join on a single column."""
    if table.count <= PIECE_ROWS:
        return Salting()
    return Salting.measure(table.rows, [column], PIECE_ROWS)


def _join_endpoint_labels(
    edges: DataFrame, labels: DataFrame, salting: Salting
) -> DataFrame:
    for endpoint in ("src", "dst"):
        endpoint_labels = labels.select(
            F.col("node").alias(endpoint), F.col("label").alias(f"{endpoint}_label")
        )
        edges = salting.join(edges, endpoint_labels, [endpoint])
    return edges


def _with_reversed_edges(edges: DataFrame) -> DataFrame:
    """Union the graph with its reverse, tagging nodes with ``forward``, so one run covers both."""

    def orient_edges(forward: bool, src: str, dst: str) -> DataFrame:
        direction = F.lit(forward).alias("forward")
        endpoints = {"src": src, "dst": dst}
        return edges.withColumns(
            {
                endpoint: F.struct(direction, F.col(name).alias("id"))
                for endpoint, name in endpoints.items()
            }
        )

    return orient_edges(True, "src", "dst").union(orient_edges(False, "dst", "src"))


def _to_undirected(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    both_directions = _drop_self_loops(edges).select(
        F.inline(F.array(F.struct("src", "dst"), reversed_edge))
    )
    return both_directions.distinct()


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("src") != F.col("dst"))


def _edge_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("src", "dst")).alias("node"))


def _nodes(edges: DataFrame) -> DataFrame:
    return _edge_endpoints(edges).distinct()


def _random_rank(node: Column, seed: int) -> Column:
    """Return a deterministic pseudorandom sort key, using the node ID to break hash collisions."""
    return F.struct(F.xxhash64(F.lit(seed), node).alias("hash"), node.alias("node"))


def _edge_struct(src: Column, length: Column) -> Column:
    return F.struct(src.alias("src"), F.least(length, F.lit(_ENDLESS)).alias("length"))
