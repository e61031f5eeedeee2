"""Strongly connected components (SCCs): groups of mutually reachable nodes in a directed graph.

The graph is contracted first: source and sink nodes are trimmed, and nodes with a single predecessor or successor are
bypassed, which shortens the long paths that trimming reduces only slowly. Each remaining node is then labelled with
its lowest-hashed ancestor and descendant (Schudy, SPAA 2008). Where the two labels are equal, they identify the
node's component, so a giant component is resolved in one step. The members of any other component share both labels,
and edges between nodes with different labels cannot be on a cycle. Dropping those edges splits the graph into subgraphs.
Those with at most ``SINGLE_TASK_ROWS`` edges are solved within a task, and larger ones are split again with new hash seeds.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerrisk.functions.sql import exprs, union_all
from ledgerrisk.operators.skew import hot_keys, shuffle_strategy, skew_join
from ledgerrisk.session import SINGLE_TASK_ROWS, run_concurrently
from ledgerrisk.sources.scratch import release_staged, stage, stage_measured

# Contraction repeats while at most this fraction of edges remains, bounding its cost to a fixed multiple of the first pass.
_SHRINK_RATIO_THRESHOLD = 0.9


def strong_components(links: DataFrame, link_count: float = math.inf) -> DataFrame:
    """Find the SCCs of ``links``, a materialized edge list directed from its first column to its second.

    Returns ``node`` and ``root``, an arbitrary member of the node's component. Duplicate edges, self-loops and edges
    with a null endpoint are ignored, and single-node components are omitted. Contraction is skipped if
    ``link_count`` shows that the graph fits in one task.
    """
    max_local_edges = SINGLE_TASK_ROWS.get(links.sparkSession)
    edges = links.toDF("a", "b").filter("a != b")
    return (
        _solve_components_locally(edges, "0")
        if link_count <= max_local_edges
        else _find_components(edges, max_local_edges, count())
    )


def _find_components(
    edges: DataFrame, max_local_edges: int, seeds: Iterator[int]
) -> DataFrame:
    """Contract the graph, solve the remainder and restore the bypassed nodes. Each iteration uses a new hash seed."""
    contractions, size = [], math.inf
    while True:
        previous_size, (edges, size) = size, _contract_graph(edges, next(seeds))
        contractions.append(edges)
        edges = edges.filter("a_end != b_end").selectExpr("a_end AS a", "b_end AS b")
        if size <= max_local_edges or size > _SHRINK_RATIO_THRESHOLD * previous_size:
            break
    members = (
        _solve_components_locally(edges, "0")
        if size <= max_local_edges
        else _solve_by_subgraph(stage(edges.distinct()), size, max_local_edges, seeds)
    )
    for contraction in reversed(contractions):
        previous_members = members
        members = stage(_restore_bypassed_nodes(members, contraction))
        release_staged(previous_members, contraction)
    return members


def _contract_graph(edges: DataFrame, number: int) -> tuple[DataFrame, int]:
    """Return the edges between nodes with both incoming and outgoing edges, and the count still to be solved.

    A node with a single predecessor or successor may transfer its other edges to that neighbour, so the edge from ``a``
    to ``b`` is remapped to ``a_end`` and ``b_end``. A hash seeded with ``number`` ensures that this neighbour is retained.
    Reachability among retained nodes is preserved. The edge to that neighbour is dropped, so equal endpoints indicate a cycle.
    """

    def is_retained_sql(node: str) -> str:
        return f"xxhash64({number}, {node}) < 0"

    def can_bypass_sql(neighbor_col: str) -> str:
        return f"NOT {is_retained_sql('node')} AND min({neighbor_col}) = max({neighbor_col}) AND {is_retained_sql(f'min({neighbor_col})')}"

    neighbors = (
        edges.selectExpr("stack(2, a, NULL, b, b, a, NULL) AS (node, source, target)")
        .groupBy("node")
        .agg(
            *exprs(
                f"if({can_bypass_sql('source')}, min(source), NULL) AS back",
                f"if({can_bypass_sql('target')} AND NOT ({can_bypass_sql('source')}), min(target), NULL) AS ahead",
                "count(source) > 0 AND count(target) > 0 AS passable",
            )
        )
    )
    nodes = stage(neighbors.filter("passable").drop("passable"))
    joined = edges
    for endpoint in "ab":
        merge_targets = nodes.toDF(endpoint, f"{endpoint}_back", f"{endpoint}_ahead")
        joined = skew_join(
            joined,
            merge_targets,
            endpoint,
            hot_left=hot_keys(edges, endpoint),
            strategy=shuffle_strategy(nodes),
        )
    retained_edges = joined.filter("a_ahead IS NULL AND b_back IS NULL")
    contraction, metrics = stage_measured(
        retained_edges.selectExpr(
            "a", "b", "coalesce(a_back, a) AS a_end", "coalesce(b_ahead, b) AS b_end"
        ).distinct(),
        remaining="count_if(a_end != b_end)",
    )
    release_staged(nodes)
    return contraction, metrics["remaining"]


def _restore_bypassed_nodes(members: DataFrame, contraction: DataFrame) -> DataFrame:
    """Add to ``members`` each bypassed node with an edge whose remapped endpoints are in the same component."""
    remapped_edges = contraction.filter("a != a_end OR b != b_end")
    strategy = shuffle_strategy(members)
    for endpoint in ("a_end", "b_end"):
        roots = members.toDF(endpoint, f"{endpoint}_root")
        remapped_edges = skew_join(
            remapped_edges,
            roots,
            endpoint,
            "left",
            hot_keys(contraction, endpoint),
            strategy=strategy,
        )
    cycle_edges = remapped_edges.filter("a_end = b_end OR a_end_root = b_end_root")
    restored = cycle_edges.selectExpr(
        "explode(array(a, b, a_end)) AS node", "coalesce(a_end_root, a_end) AS root"
    )
    return members.union(restored).distinct()


def _solve_by_subgraph(
    edges: DataFrame, size: int, max_local_edges: int, seeds: Iterator[int]
) -> DataFrame:
    """Find the SCCs of a materialized graph with at most ``size`` edges by splitting it into subgraphs."""
    labelled = stage(_split_into_subgraphs(edges, next(seeds)))
    components = [
        labelled.filter("part.first = part.last")
        .selectExpr("a AS node", "part.first AS root")
        .distinct()
    ]
    unsolved = labelled.filter("part.first != part.last").selectExpr(
        "a", "b", "xxhash64(part) AS part"
    )
    with_counts, metrics = stage_measured(
        skew_join(unsolved, unsolved.groupBy("part").count(), "part"),
        largest="coalesce(max(count), 0)",
    )
    components.append(
        _solve_components_locally(
            with_counts.filter(f"count <= {max_local_edges}"),
            f"pmod(part, {math.ceil(size / max_local_edges)})",
        )
    )
    if metrics["largest"] > max_local_edges:
        components.append(
            _find_components(
                with_counts.filter(f"count > {max_local_edges}").select("a", "b"),
                max_local_edges,
                seeds,
            )
        )
    members = stage(union_all(components))
    release_staged(edges, labelled, with_counts, *components)
    return members


def _split_into_subgraphs(edges: DataFrame, number: int) -> DataFrame:
    """Keep the edges whose endpoints have the same ``part``: their lowest-hashed ancestor and descendant."""
    directed_graphs = edges, edges.selectExpr("b AS a", "a AS b")
    forward_labels, backward_labels = run_concurrently(
        edges.sparkSession,
        *(partial(_lowest_reaching, graph, number) for graph in directed_graphs),
    )
    labels = forward_labels.toDF("node", "first").join(
        backward_labels.toDF("node", "last"), "node"
    )
    labels = stage(labels.selectExpr("node", "struct(first, last) AS part"))
    joined = edges
    for endpoint in "ab":
        endpoint_labels = labels.toDF(endpoint, f"{endpoint}_part")
        joined = skew_join(
            joined,
            endpoint_labels,
            endpoint,
            hot_left=hot_keys(edges, endpoint),
            strategy=shuffle_strategy(labels),
        )
    return joined.filter("a_part = b_part").selectExpr("a", "b", "a_part AS part")


def _lowest_reaching(edges: DataFrame, number: int) -> DataFrame:
    """Label each node with the lowest-hashed node among itself and its ancestors.

    Each iteration propagates changed labels along the edges and applies pointer jumping, which covers a long path
    in a logarithmic number of iterations. The labels are shuffled even when Spark would broadcast them,
    since broadcasting would send them through the driver on every iteration.
    """
    nodes = edges.selectExpr("explode(array(a, b)) AS node").distinct()
    hot_sources = hot_keys(edges, "a")
    labels = stage(
        nodes.selectExpr(
            "node",
            f"struct(xxhash64({number}, node), node) AS lowest",
            "true AS changed",
        )
    )
    while True:
        hinted_labels = labels.hint("merge")
        propagated = skew_join(
            edges,
            hinted_labels.filter("changed").selectExpr("node AS a", "lowest"),
            "a",
            hot_left=hot_sources,
        )
        pointer_jumps = skew_join(
            labels.selectExpr("node AS b", "lowest.node"),
            hinted_labels.drop("changed"),
            "node",
        )
        candidates = [
            updates.selectExpr("b AS node", "lowest")
            for updates in (propagated, pointer_jumps)
        ]
        grouped = union_all(
            [labels.selectExpr("node", "lowest", "lowest AS known"), *candidates]
        ).groupBy("node")
        previous_labels, (labels, metrics) = labels, stage_measured(
            grouped.agg(
                *exprs("min(lowest) AS lowest", "min(lowest) < min(known) AS changed")
            ),
            changes="any(changed)",
        )
        release_staged(previous_labels)
        if not metrics["changes"]:
            return labels.select("node", "lowest.node")


def _solve_components_locally(edges: DataFrame, group_key_expr: str) -> DataFrame:
    grouped = edges.selectExpr("a", "b", f"{group_key_expr} AS task").groupBy("task")
    return stage(
        grouped.applyInArrow(
            _components_in_task, edges.selectExpr("a AS node", "b AS root").schema
        )
    )


def _components_in_task(edges: pa.Table) -> pa.Table:
    nodes = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    adjacency = [[] for _ in range(len(nodes.dictionary))]
    for a, b in zip(*nodes.indices.to_numpy().reshape(2, -1).tolist()):
        adjacency[a].append(b)
    member_roots = [
        (member, members[0])
        for members in _tarjan_scc(adjacency)
        if len(members) > 1
        for member in members
    ]
    members, roots = np.array(member_roots, int).reshape(-1, 2).T
    return pa.table(
        {"node": nodes.dictionary.take(members), "root": nodes.dictionary.take(roots)}
    )


def _tarjan_scc(adjacency: list[list[int]]) -> Iterator[list[int]]:
    """Yield the SCCs of a small graph using an iterative depth-first search (Tarjan, 1972)."""
    lowlink = {}
    scc_stack = []
    dfs_stack = []
    index_counter = count()

    def visit(node: int) -> None:
        lowlink[node] = next(index_counter)
        dfs_stack.append((node, lowlink[node], len(scc_stack), iter(adjacency[node])))
        scc_stack.append(node)

    for start in range(len(adjacency)):
        if start not in lowlink:
            visit(start)
        while dfs_stack:
            node, discovery_index, stack_offset, successors = dfs_stack[-1]
            if (
                unvisited := next(
                    (successor for successor in successors if successor not in lowlink),
                    None,
                )
            ) is not None:
                visit(unvisited)
                continue
            dfs_stack.pop()
            lowlink[node] = min(
                [
                    discovery_index,
                    *(lowlink[successor] for successor in adjacency[node]),
                ]
            )
            if lowlink[node] == discovery_index:
                yield scc_stack[stack_offset:]
                lowlink.update(dict.fromkeys(scc_stack[stack_offset:], math.inf))
                del scc_stack[stack_offset:]
