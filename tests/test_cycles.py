import math
import random
from collections import defaultdict

from ledgerrisk.operators import cycles
from ledgerrisk.operators.structure import label_cycle_components, transaction_structure
from ledgerrisk.session import SINGLE_TASK_ROWS
from ledgerrisk.sources.scratch import stage, stage_measured
from tests import brute_force
from tests.support import make_df, settings, stage_figures

EDGE_SCHEMA = "txid1 string, txid2 string"


def brute_force_sccs(links) -> set[tuple]:
    successors = defaultdict(set, {node: set() for link in links for node in link})
    for src, dst in links:
        successors[src].add(dst)
    reachable = {
        node: brute_force.bfs_distances(successors, node) for node in successors
    }
    scc_by_node = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in successors
    }
    return {
        (node, min(scc), len(scc)) for node, scc in scc_by_node.items() if len(scc) > 1
    }


def random_edges(seed: int, nodes: int, links: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (f"{seed}/{rng.randrange(nodes)}", f"{seed}/{rng.randrange(nodes)}")
        for _ in range(links)
    ]


def test_single_task_sccs_match_brute_force_on_random_graphs(spark):
    links = [
        link
        for seed in range(200)
        for link in random_edges(seed, nodes=15, links=10 + seed % 25)
    ]
    assert set(
        label_cycle_components(stage(make_df(spark, EDGE_SCHEMA, links))).collect()
    ) == brute_force_sccs(links)


def test_large_graph_is_partitioned_until_subgraphs_fit_in_one_task(spark, at_scale):
    chained_cycles = [(f"p{i}", f"p{i + 1}") for i in range(40)] + [
        (f"p{i + 1}", f"p{i}") for i in range(0, 40, 2)
    ]
    star = [
        link
        for i in range(20)
        for link in (("", f"ray{i}"), (f"ray{i}", "" if i % 2 else "p0"))
    ]
    links = [
        *chained_cycles,
        *star,
        *star,
        *random_edges(1, nodes=40, links=70),
        *random_edges(2, nodes=8, links=14),
    ]
    with settings(spark, {SINGLE_TASK_ROWS.key: 8}):
        assert set(
            label_cycle_components(stage(make_df(spark, EDGE_SCHEMA, links))).collect()
        ) == brute_force_sccs(links)


def test_min_label_propagates_around_long_cycle_in_logarithmic_iterations(
    spark, monkeypatch
):
    stage_calls = []

    def spy_stage_measured(df, **aggregates):
        stage_calls.append(df)
        return stage_measured(df, **aggregates)

    monkeypatch.setattr(cycles, "stage_measured", spy_stage_measured)
    min_labels = cycles._lowest_reaching(
        stage(spark.range(2000).selectExpr("id AS a", "(id + 1) % 2000 AS b")), 0
    )
    assert len({label for _, label in min_labels.collect()}) == 1 and len(
        stage_calls
    ) < 4 * math.log2(2000)


def test_structure_counts_distinct_values_and_includes_every_txid(spark):
    inputs = make_df(
        spark,
        "input_address string, txid string",
        [("a", "t"), ("a", "t"), ("", "t"), (None, "bare")],
    )
    outputs = make_df(
        spark,
        "txid string, output_address string",
        [("t", "A"), (None, "b"), ("", "b")],
    )
    links = [
        ("t", "é"),
        ("t", "é"),
        ("é", ""),
        ("", "t"),
        ("t", "out"),
        ("self", "self"),
        ("half", None),
        (None, None),
    ]
    assert sorted(
        transaction_structure(
            inputs, outputs, make_df(spark, EDGE_SCHEMA, links)
        ).collect()
    ) == [
        ("", 0, 1, 1, 1, 1, "", 3),
        ("bare", 0, 0, 0, 0, 0, None, None),
        ("half", 0, 0, 0, 0, 0, None, None),
        ("out", 0, 0, 1, 0, 0, None, None),
        ("self", 0, 0, 0, 0, 0, None, None),
        ("t", 2, 1, 1, 2, 1, "", 3),
        ("é", 0, 0, 1, 1, 1, "", 3),
    ]
    assert transaction_structure(
        inputs.limit(0), outputs.limit(0), make_df(spark, EDGE_SCHEMA, [])
    ).isEmpty()


def test_long_paths_and_cycles_skip_label_propagation(spark, monkeypatch):
    monkeypatch.setattr(cycles, "_lowest_reaching", None)
    ring = [(f"r{i}", f"r{(i + 1) % 300}") for i in range(300)]
    path = [(f"p{i}", f"p{i + 1}") for i in range(300)]
    links = [
        *ring,
        *path,
        ("r7", "p0"),
        ("p20", "p19"),
        ("p90", "p60"),
        *random_edges(3, nodes=60, links=75),
    ]
    with settings(spark, {SINGLE_TASK_ROWS.key: 150}):
        assert set(
            label_cycle_components(stage(make_df(spark, EDGE_SCHEMA, links))).collect()
        ) == brute_force_sccs(links)


def test_labels_are_not_collected_to_driver(spark):
    star = stage(
        spark.range(1, 30_000).selectExpr("'centre' AS a", "md5(string(id)) AS b")
    )
    with stage_figures(spark, "resultSize") as result_sizes:
        cycles._lowest_reaching(star, 0)
    assert max(result_sizes) < 200_000
