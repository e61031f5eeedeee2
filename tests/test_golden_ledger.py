"""Golden tests on seven synthetic payments with hand-computed expected results."""

import pytest

from ledgerrisk.operators import clusters, graph, network, shared_ips, traversal
from ledgerrisk.plans.analysis import Analysis
from ledgerrisk.plans.investigate import create_lookups
from tests.support import (
    index_by_key,
    make_payment,
    make_raw_tables,
    collect_records,
    write_raw,
)

FIELDS = "fee_btc", "src_ip", "dst_ip", "country", "asn", "tx_class"
LEDGER = [
    ("t1", 0, "A", "B", 10.0, 0.1, "ip1", "ip2", "US", "AS1", 1),
    (
        "t2",
        3600,
        "B",
        "C",
        10.5,
        0.2,
        "ip2",
        "ip3",
        "DE",
        "AS2",
        2,
    ),  # exactly 5% more than t1
    (
        "t3",
        3600,
        "C",
        "A",
        9.0,
        0.3,
        "ip3",
        "ip1",
        "NL",
        "AS3",
        3,
    ),  # same timestamp as t2; closes a cycle
    (
        "t4",
        86400,
        "A",
        "D",
        2.0,
        0.3,
        "ip1",
        "ip3",
        "US",
        "AS1",
        1,
    ),  # exactly a day after t1
    (
        "t5",
        172801,
        "A",
        "B",
        20.0,
        0.2,
        "ip4",
        "ip2",
        "US",
        "AS4",
        2,
    ),  # a day and a second after t4
    ("t6", 259200, "E", "E", 5.0, 0.0, "ip1", "ip1", "US", "AS1", 2),
    ("t7", 345600, "F", "G", 1.0, 0.1, "ip5", "ip6", "SG", "AS5", 1),
]


@pytest.fixture(scope="module")
def analysis(spark, tmp_path_factory):
    tables = make_raw_tables(
        [make_payment(*row[:5], **dict(zip(FIELDS, row[5:]))) for row in LEDGER]
    )
    tables["wallets"] = [(2, "A", 2), (1, "A", 1), (3, "B", 3), (4, "D", 1)]
    return Analysis(spark, write_raw(tmp_path_factory.mktemp("golden"), tables))


def test_features_and_labels(analysis):
    days = 172801 / 86400
    expected = {
        "A": (1, 2, 41, 4, 10.25, days, 3, 2, 0.6667, 1, 2, 0.2, 1),
        "B": (1, 1, 40.5, 3, 13.5, days, 3, 1, 0, 1, 1, 0.2, 3),
        "C": (1, 1, 19.5, 2, 9.75, 0, 2, 1, 0, 1, 1, 0.3, 3),
        "D": (1, 0, 2, 1, 2, 0, 0, 0, 0, 0, 0, 0, 1),
        "E": (1, 1, 10, 2, 5, 0, 1, 2, 0, 1, 1, 0, 2),
        "F": (0, 1, 1, 1, 1, 0, 1, 1, 0, 1, 1, 0.1, 1),
        "G": (1, 0, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0, 3),
    }
    assert {
        row[0]: pytest.approx(row[1:]) for row in analysis.features.collect()
    } == expected


def test_red_flags(analysis):
    flags = index_by_key(
        network.with_redflags(analysis.features), "wallet", "network_redflags"
    )
    assert flags == pytest.approx(
        {"A": 0.8889, "B": 1 / 3, "C": 1 / 3, "D": 0, "E": 0.5, "F": 1 / 3, "G": 0}
    )


def test_constant_feature_scales_to_zero(analysis):
    constant_features_df = analysis.features.filter("wallet IN ('B', 'C', 'F')")
    assert set(
        index_by_key(
            network.with_redflags(constant_features_df), "wallet", "network_redflags"
        ).values()
    ) == {0.0}


def test_graph_size(analysis):
    sizes = graph.graph_size(graph.vertices(analysis.payments), analysis.edges)
    assert {(row.element, row.kind): row.n for row in sizes.collect()} == {
        ("vertex", "wallet"): 7,
        ("vertex", "transaction"): 7,
        ("vertex", "ip"): 6,
        ("vertex", "all"): 20,
        ("edge", "SENT"): 14,
        ("edge", "USED_IP"): 14,
        ("edge", "all"): 28,
    }


def test_components_and_cluster_risk(analysis):
    components = index_by_key(
        clusters.label_components(analysis.clusters), "wallet", "component"
    )
    assert components == dict(zip("ABCDEFG", "ABCCAFG"))
    risk = index_by_key(
        clusters.with_cluster_risk(analysis.labels, analysis.clusters),
        "wallet",
        "cluster_risk",
    )
    assert risk == {"A": 0, "B": 0, "C": 1, "D": 0, "E": 1, "F": 0, "G": 0}


def test_cluster_risk_ignores_labels_excluded_by_voters_filter(analysis):
    risk = clusters.with_cluster_risk(
        analysis.labels, analysis.clusters, voters="wallet != 'A'"
    )
    assert [row.wallet for row in risk.filter("cluster_risk > 0").collect()] == ["C"]


def test_shared_ip_neighbors_include_receivers(spark, analysis):
    result_df = shared_ips.shared_ip_neighbors(
        create_lookups(spark, ["C", "nobody"]), analysis.ip_uses
    )
    assert collect_records(result_df) == [
        {"lookup_id": 1, "wallet": "C", "neighbor": "D", "shared_ips": 1}
    ]


def test_shortest_paths(spark, analysis):
    paths = traversal.shortest_paths(
        create_lookups(spark, ["E", "F", "A", "a"], "A"), analysis.adjacency
    )
    assert index_by_key(paths, "wallet", "path") == {
        "E": ["wallet::E", "ip::ip1", "wallet::A"],
        "F": None,
        "A": ["wallet::A"],
        "a": None,
    }


def test_ego_subgraph_counts_parallel_ip_edges_and_merges_self_payment_edges(
    spark, analysis
):
    ego_df = traversal.ego_subgraphs(
        create_lookups(spark, ["A", "E"], radius=1), analysis.adjacency
    )
    assert {
        (row.lookup_id, row.node_count, row.edge_count) for row in ego_df.collect()
    } == {(1, 7, 8), (2, 3, 3)}
