"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the lowest-hashed node among itself and its neighbours, which removes a
constant fraction of the nodes regardless of the graph's shape or diameter. The merge target is chosen by partial
aggregation, so the edges of a high-degree node are never gathered in one task. Once the contracted graph has at most
``SINGLE_TASK_ROWS`` edges, a single task solves it, which avoids many iterations over very little data.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerrisk.functions.sql import exprs
from ledgerrisk.operators.skew import hot_keys, shuffle_strategy, skew_join
from ledgerrisk.session import SINGLE_TASK_ROWS
from ledgerrisk.sources.scratch import (
    release_staged,
    stage,
    stage_with_count,
    stage_measured,
)


def connected_components(pairs: DataFrame) -> DataFrame:
    """Find the connected components of the edge list ``pairs``, which has two columns of the same type.

    Returns ``node`` and ``root``, an arbitrary member of the node's component. Nodes that have only
    self-loops are omitted.
    """
    max_local_edges = SINGLE_TASK_ROWS.get(pairs.sparkSession)
    edges, edge_count = stage_with_count(_distinct_edges(pairs.toDF("a", "b")))
    contractions = []
    while edge_count > max_local_edges:
        merge_targets = stage(_select_merge_targets(edges, len(contractions)))
        contractions.append(merge_targets)
        previous_edges = edges
        edges, edge_count = stage_with_count(
            _contract_edges(previous_edges, merge_targets)
        )
        release_staged(previous_edges)

    roots = stage(
        edges.coalesce(1).mapInArrow(
            _solve_components_locally, edges.toDF("node", "root").schema
        )
    )
    release_staged(edges)
    for merge_targets in reversed(contractions):
        previous_roots = roots
        target_roots = previous_roots.withColumnRenamed("node", "leader")
        joined = skew_join(
            merge_targets,
            target_roots,
            "leader",
            "left",
            strategy=shuffle_strategy(previous_roots),
        )
        roots = stage(joined.selectExpr("node", "coalesce(root, leader) AS root"))
        release_staged(merge_targets, previous_roots)
    return roots


def group_by_shared_values(
    memberships: DataFrame, member_col: str, value_col: str
) -> DataFrame:
    """Cluster members linked directly or transitively by shared values, returning ``member_col`` and ``cluster``.

    ``memberships`` must be materialized. Member pairs are never generated: each member is mapped to its smallest
    value, and only members with multiple values add edges, which keeps the initial graph small.
    """
    member_nodes = memberships.groupBy(member_col).agg(
        *exprs(f"min({value_col}) AS node", "count(*) AS values")
    )
    member_nodes, max_counts = stage_measured(
        member_nodes, per_member="coalesce(max(values), 0)"
    )
    strategy = shuffle_strategy(member_nodes)
    hot_members = hot_keys(memberships, member_col, max_counts["per_member"])
    edges = skew_join(
        memberships,
        member_nodes.filter("values > 1"),
        member_col,
        hot_left=hot_members,
        strategy=strategy,
    )
    with_roots = skew_join(
        member_nodes,
        connected_components(edges.select(value_col, "node")),
        "node",
        "left",
        strategy=strategy,
    )
    return with_roots.selectExpr(member_col, "coalesce(root, node) AS cluster")


def union_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each node's root after linking ``a`` to ``b``, using in-memory union-find with hooking and pointer jumping."""
    root = root.copy()
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _distinct_edges(pairs: DataFrame) -> DataFrame:
    return (
        pairs.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Select the node that each node merges into in the given iteration.

    On odd iterations, a degree-1 node merges into its neighbour regardless of hash, which collapses the star graph
    around a public IP in one step. Doing so on every iteration would make an isolated pair of nodes swap indefinitely.
    """
    neighbors = (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbor)")
        .groupBy("node")
        .agg(
            *exprs(
                f"min_by(neighbor, xxhash64({iteration}, neighbor)) AS lowest",
                "count(*) AS degree",
            )
        )
    )
    should_merge = f"xxhash64({iteration}, lowest) < xxhash64({iteration}, node) OR (degree = 1 AND {iteration} % 2 = 1)"
    return neighbors.selectExpr("node", f"if({should_merge}, lowest, node) AS leader")


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    joined = edges
    for endpoint in edges.columns:
        endpoint_targets = merge_targets.toDF(endpoint, f"{endpoint}_leader")
        joined = skew_join(
            joined,
            endpoint_targets,
            endpoint,
            hot_left=hot_keys(edges, endpoint),
            strategy=shuffle_strategy(merge_targets),
        )
    return _distinct_edges(joined.selectExpr("a_leader AS a", "b_leader AS b"))


def _solve_components_locally(batches):
    """Compute the connected components of an edge list that is known to fit in one task."""
    endpoint_arrays = [column for batch in batches for column in batch.columns]
    if not endpoint_arrays:
        return
    nodes = pa.concat_arrays(
        endpoint_arrays[0::2] + endpoint_arrays[1::2]
    ).dictionary_encode()
    root = union_roots(
        np.arange(len(nodes.dictionary)), *nodes.indices.to_numpy().reshape(2, -1)
    )
    yield pa.record_batch(
        {"node": nodes.dictionary, "root": nodes.dictionary.take(root)}
    )
