import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerrisk.operators import bitmaps, graph, shared_ips, traversal
from ledgerrisk.operators.components import connected_components
from ledgerrisk.queries import graph as queries
from ledgerrisk.queries import graph_sql
from ledgerrisk.schemas import RAW_TABLES
from ledgerrisk.session import SHARD_ROWS
from ledgerrisk.sources.scratch import stage, stage_with_count
from tests import brute_force
from tests.support import (
    assert_same_rows,
    index_by_key,
    bytes_read,
    make_df,
    make_payment,
    make_payments_df,
    random_payments,
    make_raw_tables,
    run_sql,
    settings,
    shuffled_rows,
    uncompressed_shuffle_bytes,
    write_raw,
)

# A random graph with a hub wallet, a linear chain attached to the hub, and a disconnected component.
LEDGER = [
    *random_payments(5, 70, wallets=70, ips=25),
    *(
        make_payment(f"tail{i}", i, f"tail{i}", f"tail{i - 1}" if i else "hub")
        for i in range(4)
    ),
    make_payment("island", 0, "island", "reef"),
]
NEIGHBORS = brute_force.payment_graph(LEDGER)
WALLETS = sorted({row[col] for row in LEDGER for col in ("src_wallet", "dst_wallet")})


def adjacency(spark, ledger=LEDGER):
    return traversal.Adjacency.of(graph.edges(make_payments_df(spark, ledger)))


def test_components_of_paths_stars_and_random_graphs(spark, at_any_scale):
    rng = random.Random(6)
    edges = [(f"path{i}", f"path{i + 1}") for i in range(40)] + [
        ("star", f"ray{i}") for i in range(30)
    ]
    edges += [
        (f"n{rng.randrange(150)}", f"m{rng.randrange(150)}") for _ in range(140)
    ] + [("", "x"), ("x", "")]
    roots = index_by_key(
        connected_components(
            make_df(spark, "a string, b string", [*edges, ("loop", "loop")])
        ),
        "node",
        "root",
    )
    components = defaultdict(set)
    for node, root in roots.items():
        components[root].add(node)
    neighbors = brute_force.adjacency(edges)
    assert roots.keys() == neighbors.keys()
    assert all(
        members == brute_force.bfs_distances(neighbors, root).keys()
        for root, members in components.items()
    )


def test_graph_with_only_self_loops_has_no_components(spark):
    assert connected_components(
        make_df(spark, "a string, b string", [("a", "a")])
    ).isEmpty()


@pytest.mark.parametrize("counted_ips", [1, 3, 6])
def test_shared_ip_degrees_count_distinct_neighbors(spark, at_scale, counted_ips):
    rng = random.Random(7)
    ips = {
        f"w{i}": {f"ip{int(rng.paretovariate(0.4))}" for _ in range(rng.randint(1, 12))}
        for i in range(120)
    }
    ips |= {
        "roamer": {f"ip{i}" for i in range(4, 90)},
        "twin": {f"ip{i}" for i in range(30, 99)},
        "alone": {""},
    }
    ip_uses = stage(
        make_df(
            spark,
            "wallet string, ip string",
            [(wallet, ip) for wallet in ips for ip in ips[wallet]],
        )
    )
    expected = [
        {
            "wallet": wallet,
            "ips": len(wallet_ips),
            "neighbors": sum(bool(wallet_ips & other_ips) for other_ips in ips.values())
            - 1,
        }
        for wallet, wallet_ips in ips.items()
    ]
    assert_same_rows(shared_ips.shared_ip_degrees(ip_uses, counted_ips), expected)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.graph_vertices, graph_sql.VERTICES),
        (queries.shared_ip_neighbors, graph_sql.IP_NEIGHBORS),
        (queries.shared_ip_transfers, graph_sql.IP_TRANSFERS),
        (queries.ego_subgraph, graph_sql.EGO_SUBGRAPHS),
        (queries.ip_cluster_summary, graph_sql.CLUSTER_SUMMARY),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_queries_match_reference_sql_with_high_degree_vertices(
    spark, tmp_path, at_scale, query, statement
):
    requests = [
        (wallet, None, radius)
        for wallet in ("hub", "", "tail3", "HUB", None)
        for radius in (None, 0, 2, 5)
    ]
    tables = make_raw_tables(LEDGER) | {
        "wallet_lookups": [(i, *request) for i, request in enumerate(requests)]
    }
    raw_dir = write_raw(tmp_path, tables)
    assert_same_rows(query(spark, raw_dir), run_sql(statement, raw_dir))


def test_paths_are_valid_and_shortest(spark, at_any_scale):
    """Bidirectional BFS expands both frontiers together, or alternates if there are high-degree vertices."""
    pairs = [
        (src, dst)
        for src in ("tail3", "hub", "island", "w9", None)
        for dst in (*WALLETS, "unknown", None)
    ]
    lookups = make_df(
        spark,
        RAW_TABLES["wallet_lookups"].columns,
        [(i, *pair) for i, pair in enumerate(pairs)],
    )
    results = index_by_key(
        traversal.shortest_paths(lookups, adjacency(spark)), "lookup_id"
    )
    for lookup_id, (src, dst) in enumerate(pairs):
        hops, path = results[lookup_id]["hops"], results[lookup_id]["path"]
        assert hops == brute_force.bfs_distances(NEIGHBORS, f"wallet::{src}").get(
            f"wallet::{dst}"
        )
        if hops is None:
            assert path is None
        else:
            assert (path[0], path[-1], len(path)) == (
                f"wallet::{src}",
                f"wallet::{dst}",
                hops + 1,
            )
            assert all(
                next_node in NEIGHBORS[node] for node, next_node in zip(path, path[1:])
            )


@pytest.mark.parametrize(
    "illicit", [{"tail3", "w9", "w20", "", "island"}, set()], ids=["some", "none"]
)
def test_illicit_proximity_excludes_the_wallet_itself(spark, at_scale, illicit):
    labels = make_df(
        spark,
        "wallet string, wallet_label int",
        [(w, 1 if w in illicit else 3) for w in WALLETS],
    )
    results = index_by_key(
        traversal.illicit_proximity(labels, adjacency(spark)), "wallet"
    )
    for wallet in WALLETS:
        distances = brute_force.bfs_distances(NEIGHBORS, f"wallet::{wallet}")
        illicit_distances = {
            w: distances[f"wallet::{w}"]
            for w in illicit - {wallet}
            if f"wallet::{w}" in distances
        }
        assert results[wallet]["hops"] == min(illicit_distances.values(), default=None)
        assert results[wallet]["hops"] == illicit_distances.get(
            results[wallet]["nearest_illicit"]
        )


def test_top_ip_reuser_may_have_no_neighbors(spark):
    payments = make_payments_df(spark, [make_payment("t", 0, "b", "a")])
    [row] = shared_ips.top_ip_reuser(
        payments, stage(graph.ip_uses(graph.edges(payments)))
    ).collect()
    assert row == ("b", 1, 0, None, None)


def test_degrees_on_shared_ip_pools_avoid_enumerating_wallet_pairs(spark):
    """Any two wallets in a pool share an IP, giving five billion pairs per pool. Some pairs share an extra IP."""
    wallets = spark.range(100_000)
    sampled_ips_expr = "slice(sort_array(transform(sequence(1, 12), n -> struct(xxhash64(id, n), n))).n, 1, 8)"
    fixed_pool_df = wallets.selectExpr(
        "id AS wallet", "explode(sequence(-8L, -1L)) AS ip"
    )
    sampled_pool_df = wallets.selectExpr(
        "-1 - id", f"explode(array_append({sampled_ips_expr}, int(100 + id DIV 2)))"
    )
    ip_uses = stage(
        fixed_pool_df.union(sampled_pool_df).selectExpr("string(wallet)", "string(ip)")
    )
    degrees = (
        shared_ips.shared_ip_degrees(ip_uses)
        .groupBy("ips", "neighbors")
        .count()
        .collect()
    )
    assert sorted(degrees) == [(8, 99_999, 100_000), (9, 99_999, 100_000)]


def test_step_shuffles_only_the_frontier(spark, at_any_scale):
    adj = adjacency(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        neighbors_df = adj.step(make_df(spark, "id string", [("wallet::island",)]))
        with shuffled_rows(spark) as shuffle_counts:
            assert {row.neighbor for row in neighbors_df.collect()} == NEIGHBORS[
                "wallet::island"
            ]
    assert max(shuffle_counts) < adj.links.count() / 4


def test_copartitioned_rows_are_grouped_and_expanded_in_one_shuffle(spark):
    adj = adjacency(spark)
    visits = make_df(spark, "lookup_id int, id string", [(1, "wallet::island")] * 2)

    def count_shuffles(df):
        neighbors_df = adj.step(df.groupBy("lookup_id", "id").count())
        return (
            neighbors_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange hashpartitioning")
        )

    assert (count_shuffles(visits), count_shuffles(adj.beside_links(visits))) == (2, 1)


def test_empty_ledger_has_no_paths(spark):
    lookups = make_df(
        spark, RAW_TABLES["wallet_lookups"].columns, [(1, "a", "b"), (2, "a", "a")]
    )
    assert index_by_key(
        traversal.shortest_paths(lookups, adjacency(spark, [])), "lookup_id", "hops"
    ) == {1: None, 2: None}


@pytest.mark.slow
def test_frontier_size_stays_bounded_on_100_wallet_chain(spark, monkeypatch):
    chain = adjacency(
        spark, [make_payment(f"t{i}", i, f"w{i}", f"w{i + 1}") for i in range(99)]
    )
    labels = make_df(
        spark,
        "wallet string, wallet_label int",
        [(f"w{i}", 3 if i % 99 else 1) for i in range(100)],
    )
    hops = index_by_key(traversal.illicit_proximity(labels, chain), "wallet", "hops")
    assert hops == {f"w{i}": 2 * (min(i, 99 - i) or 99) for i in range(100)}

    staged_row_counts = []

    def spy_stage(df):
        staged_df, row_count = stage_with_count(df)
        staged_row_counts.append(row_count)
        return staged_df

    monkeypatch.setattr(traversal, "stage", spy_stage)
    lookups = make_df(spark, RAW_TABLES["wallet_lookups"].columns, [(1, "w0", "w99")])
    [result] = traversal.shortest_paths(lookups, chain).collect()
    assert result.path[::2] == [f"wallet::w{i}" for i in range(100)]
    # One iteration per two of the 99 payments; backtracking then stages both path halves every eight parent pointers.
    assert len(staged_row_counts) == 50 + 6 and max(staged_row_counts) <= 8


def test_search_with_small_frontier_reads_only_matching_shards(spark):
    payments = spark.range(150_000).selectExpr(
        "md5(string(id)) AS txid",
        "NULL AS timestamp",
        "id AS src_wallet",
        "id + 1 AS dst_wallet",
    )
    edges = graph.edges(
        payments.selectExpr(
            "*", "md5(string(src_wallet)) src_ip", "md5(string(dst_wallet)) dst_ip"
        )
    )
    lookups = make_df(spark, RAW_TABLES["wallet_lookups"].columns, [(1, "500", "504")])
    with settings(spark, {SHARD_ROWS.key: 4000}):
        adj = traversal.Adjacency.of(edges)
        full_scan_df = adj.step(
            make_df(spark, "id string", [(f"wallet::{n}",) for n in range(5000)])
        )
    with bytes_read(spark) as full_scan_bytes:
        full_scan_df.collect()
    with bytes_read(spark) as search_bytes:
        [result] = traversal.shortest_paths(lookups, adj).collect()
    assert result.path[::2] == [f"wallet::{n}" for n in range(500, 505)]
    assert sum(search_bytes) < sum(full_scan_bytes) / 10


@pytest.mark.parametrize(
    "broadcast_bitmaps, longest_list", [(0, 0), (3, 0), (100, 0), (3, 1), (3, 32)]
)
def test_union_sizes_match_python_sets_across_blocks(
    spark, monkeypatch, broadcast_bitmaps, longest_list
):
    monkeypatch.setattr(bitmaps, "_LONGEST_LIST", longest_list)
    monkeypatch.setattr(bitmaps, "_BROADCAST_BITMAPS", broadcast_bitmaps)
    rng = random.Random(9)
    boundary_bits = [1, 2, 32_767, 32_768, 32_769, 65_536, 65_537, 2**33 + 1, 2**40]
    sets = {f"s{n}": set(rng.sample(boundary_bits, n % 6)) for n in range(12)}
    owner_sets = [
        (owner, name, rng.random() < 0.3)
        for owner in range(40)
        for name in rng.sample(sorted(sets), 4)
    ]
    unions = defaultdict(set)
    for owner, name, is_excluded in owner_sets:
        unions[owner, is_excluded] |= sets[name]
    result_df = bitmaps.union_sizes(
        make_df(
            spark,
            "set string, bit long",
            [(name, bit) for name in sets for bit in sets[name]],
        ),
        make_df(spark, "owner int, set string, is_excluded boolean", owner_sets),
    )
    expected = {
        owner: len(unions[owner, False] - unions[owner, True])
        for owner in range(40)
        if unions[owner, False]
    }
    assert index_by_key(result_df, "owner", "size") == expected


def test_union_sizes_deduplicate_members_across_lists_and_bitmaps(spark):
    rng = random.Random(10)
    bits = [*range(1, 200), *range(32_700, 32_900)]
    sets = {
        f"s{n}": set(rng.sample(bits, rng.choice([1, 5, 40, 200]))) for n in range(30)
    }
    set_names_by_owner = {owner: rng.sample(sorted(sets), 6) for owner in range(100)}
    owner_sets = [
        (owner, name, name in names[4:])
        for owner, names in set_names_by_owner.items()
        for name in names
    ]
    result_df = bitmaps.union_sizes(
        make_df(
            spark,
            "set string, bit long",
            [(name, bit) for name in sets for bit in sets[name]],
        ),
        make_df(spark, "owner int, set string, is_excluded boolean", owner_sets),
    )
    assert index_by_key(result_df, "owner", "size") == {
        owner: len(
            set().union(*map(sets.get, names[:4])).difference(*map(sets.get, names[4:]))
        )
        for owner, names in set_names_by_owner.items()
    }


def test_small_sets_and_copies_of_hot_sets_are_not_shuffled_as_bitmaps(spark):
    owners = spark.range(20_000)
    members = owners.selectExpr(
        "explode(array(string(id DIV 2), concat('half', id % 2))) AS set",
        "id + 1 AS bit",
    )
    owner_sets = members.selectExpr("bit AS owner", "set", "false AS is_excluded")
    result_df = bitmaps.union_sizes(members, owner_sets)
    assert Counter(row.size for row in result_df.collect()) == {10_001: 20_000}
    assert (
        0
        < uncompressed_shuffle_bytes(result_df)
        < 20_000 * bitmaps.BITMAP_BITS / 8 / 10
    )


@pytest.mark.slow
def test_degrees_when_each_wallet_uses_20_of_40_hot_ips(spark):
    """Two wallets are neighbors unless their IP sets are complementary, as they are for 1,000 constructed pairs."""
    permuted_ips_expr = "sort_array(transform(sequence(1, 40), n -> struct(xxhash64(if(id < 2000, id DIV 2, id), n), n))).n"
    sampled_ips_expr = (
        f"explode(slice({permuted_ips_expr}, if(id % 2 = 0, 1, 21), 20)) AS ip"
    )
    ip_uses = stage(
        spark.range(100_000)
        .selectExpr("id AS wallet", sampled_ips_expr)
        .selectExpr("string(wallet)", "string(ip)")
    )
    masks = dict(
        ip_uses.groupBy("wallet")
        .agg(F.expr("bit_or(shiftleft(1L, int(ip) - 1))"))
        .collect()
    )
    mask_counts = Counter(masks.values())
    with shuffled_rows(spark) as shuffle_counts:
        actual = index_by_key(
            shared_ips.shared_ip_degrees(ip_uses), "wallet", "neighbors"
        )
    assert actual == {
        wallet: 99_999 - mask_counts[mask ^ (2**40 - 1)]
        for wallet, mask in masks.items()
    }
    assert min(actual.values()) < 99_999 and max(shuffle_counts) < 500 * 100_000
