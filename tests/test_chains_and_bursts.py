import random
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from functools import cache

import numpy as np
import pytest

from ledgerrisk.functions.numbers import round_fraction
from ledgerrisk.functions.sql import union_all
from ledgerrisk.operators import peel_chains
from ledgerrisk.operators.bursts import burst_ratios
from ledgerrisk.operators.link_chains import link_chain_depths
from ledgerrisk.operators.peel_chains import peel_chain_depths, peel_chain_traces
from ledgerrisk.operators.skew import HotKeys
from ledgerrisk.plans.analysis import Analysis
from ledgerrisk.session import HUB_HANDOFFS, SINGLE_TASK_ROWS
from ledgerrisk.sources.scratch import stage, stage_measured
from tests import brute_force
from tests.support import (
    assert_same_rows,
    index_by_key,
    make_df,
    make_payment,
    make_payments_df,
    random_payments,
    collect_records,
    settings,
    stage_figures,
)


def compute_depths(spark, ledger, **options):
    return index_by_key(
        peel_chain_depths(stage(make_payments_df(spark, ledger)), **options),
        "wallet",
        "peel_chain_depth",
    )


def make_disjoint_ledgers(count, payments, wallets, hours):
    """Concatenate small, disjoint random ledgers so that a single job can check them all."""
    id_cols = "txid", "src_wallet", "dst_wallet"
    return [
        row | {col: f"{seed}/{row[col]}" for col in id_cols}
        for seed in range(count)
        for row in random_payments(seed, payments, wallets, hours=hours)
    ]


@pytest.mark.parametrize("hours", [2, 100], ids=["many equal times", "few equal times"])
def test_peel_depths_match_brute_force(spark, at_any_scale, hours):
    ledger = make_disjoint_ledgers(40, payments=40, wallets=9, hours=hours)
    assert compute_depths(spark, ledger) == brute_force.peel_depths(ledger)


def test_chains_can_be_filtered_by_last_payment(spark, at_any_scale):
    ledger = make_disjoint_ledgers(20, payments=40, wallets=9, hours=10)
    actual = compute_depths(spark, ledger, last_payment="tx_class = 1")
    expected = brute_force.peel_depths(
        ledger, lambda last_payment: last_payment["tx_class"] == 1
    )
    assert {wallet: actual.get(wallet, 0) for wallet in expected} == expected


def test_peel_depths_scale_to_long_chains_and_exponentially_many_paths(spark):
    chain = [make_payment(f"c{i}", i, f"c{i}", f"c{i + 1}") for i in range(300)]
    layered_dag = [
        make_payment(f"{a}{b}{i}", i, f"{a}{i}", f"{b}{i + 1}")
        for i in range(60)
        for a in "xy"
        for b in "xy"
    ]
    expected = {f"c{i}": 300 - i for i in range(300)} | {
        f"{a}{i}": 60 - i for i in range(60) for a in "xy"
    }
    assert compute_depths(spark, chain + layered_dag) == expected


def test_hub_avoids_cross_join_of_incoming_and_outgoing_payments(spark):
    """Enumerating this hub's 2.5 billion incoming/outgoing payment pairs would not finish."""
    deposits = spark.range(50_000).selectExpr(
        "id AS second", "concat('in', id) AS src_wallet", "'hub' AS dst_wallet"
    )
    payouts = spark.range(50_000).selectExpr("id + 49000", "'hub'", "concat('out', id)")
    ledger = deposits.union(payouts).selectExpr(
        "*",
        "concat(src_wallet, dst_wallet) AS txid",
        "timestamp_seconds(second) AS timestamp",
        "1D AS amount_btc",
    )
    assert dict(
        peel_chain_depths(stage(ledger)).groupBy("peel_chain_depth").count().collect()
    ) == {2: 50_000, 1: 1}


def make_ring_payments(name, wallets, payments):
    """Generate equal-amount payments between random wallet pairs, one per minute."""
    rng = random.Random(name)
    pairs = (rng.sample(range(wallets), 2) for _ in range(payments))
    return [
        make_payment(f"{name}/t{i}", 60 * i, f"{name}/{src}", f"{name}/{dst}")
        for i, (src, dst) in enumerate(pairs)
    ]


def expected_ring_depths(ledger):
    """Compute depths by bitmask DP over each wallet's feasible sender sets, in reverse time order."""
    wallet_bits = {
        wallet: 1 << index
        for index, wallet in enumerate({row["src_wallet"] for row in ledger})
    }
    masks = np.arange(2 ** len(wallet_bits))
    feasible = defaultdict(lambda: masks == 0)
    for row in reversed(ledger):
        bit = wallet_bits[row["src_wallet"]]
        feasible[row["src_wallet"]].reshape(-1, 2, bit)[:, 1] |= feasible[
            row["dst_wallet"]
        ].reshape(-1, 2, bit)[:, 0]
    sender_counts = sum((masks & bit) > 0 for bit in wallet_bits.values())
    return {wallet: sender_counts[feasible[wallet]].max() for wallet in wallet_bits}


def test_small_rings_with_external_payments_match_brute_force(spark):
    ledger = [
        *make_ring_payments("a", 8, 70),
        *make_ring_payments("b", 10, 70),
        *make_disjoint_ledgers(5, payments=40, wallets=9, hours=2),
    ]
    ledger += [
        make_payment("in", -2, "far", "near"),
        make_payment("join", -1, "near", "a/0"),
        make_payment("out", 9999, "a/3", "far"),
    ]
    with settings(spark, {HUB_HANDOFFS.key: 120}):
        assert compute_depths(spark, ledger) == brute_force.peel_depths(ledger)


@pytest.mark.slow
def test_depths_are_exact_for_ring_of_20_wallets_and_400_payments(spark):
    ledger = make_ring_payments("ring", 20, 400)
    assert compute_depths(spark, ledger) == expected_ring_depths(ledger)


def test_ring_search_restarts_without_reprocessing_rest_of_ledger(
    spark, data_root, monkeypatch
):
    ledger = Analysis(spark, str(data_root / "sf0.1")).payments
    staged_dfs = []
    [top_sender, _] = (
        ledger.groupBy("src_wallet").count().orderBy("count", ascending=False).first()
    )
    ring_payments = [
        *make_ring_payments("ring", 8, 260),
        make_payment("cash out", 10**5, "ring/0", top_sender),
    ]

    def spy_stage_measured(df, **aggregates):
        staged_df, metrics = stage_measured(df, **aggregates)
        if "depth" in staged_df.columns:
            staged_dfs.append(
                staged_df.selectExpr("startswith(wallet, 'ring/') AS in_ring", "depth")
            )
        return staged_df, metrics

    def run_search(payments):
        staged_dfs.clear()
        depths = index_by_key(
            peel_chain_depths(stage(payments)), "wallet", "peel_chain_depth"
        )
        return depths, Counter(union_all(staged_dfs).collect())

    monkeypatch.setattr(peel_chains, "stage_measured", spy_stage_measured)
    (base_depths, base_counts), (combined_depths, combined_counts) = run_search(
        ledger
    ), run_search(ledger.union(make_payments_df(spark, ring_payments)))
    assert combined_counts[True, 1] >= 2 * len(
        ring_payments
    ), "the ring should be crowded enough to start over"
    assert {
        key: count for key, count in combined_counts.items() if not key.in_ring
    } == base_counts
    assert combined_depths.items() >= base_depths.items() and all(
        combined_depths[f"ring/{n}"] >= 8 for n in range(8)
    )


def test_visited_senders_are_dropped_when_chain_leaves_their_scc(spark):
    """Thirty consecutive small cycles would otherwise produce a billion distinct sender sets."""
    edges = [(f"gate{i}", f"{side}{i}") for i in range(30) for side in "xy"]
    edges += [
        (f"{side}{i}", f"gate{i + step}")
        for i in range(30)
        for side in "xy"
        for step in (0, 1)
    ]
    depths = compute_depths(
        spark, [make_payment(f"{src}-{dst}", 0, src, dst) for src, dst in edges]
    )
    assert [depths[f"gate{i}"] for i in range(30)] == list(range(60, 0, -2))
    assert [depths[f"x{i}"] for i in range(30)] == list(range(61, 1, -2))


def test_acyclic_paths_are_merged_even_with_equal_timestamps(spark):
    layered_dag = [
        make_payment(f"{a}{b}{i}", 0, f"{a}{i}", f"{b}{i + 1}")
        for i in range(26)
        for a in "xyz"
        for b in "xyz"
    ]
    assert compute_depths(spark, layered_dag) == {
        f"{a}{i}": 26 - i for i in range(26) for a in "xyz"
    }


def test_large_ledger_of_short_chains_skips_scc_detection(spark, monkeypatch):
    monkeypatch.setattr(peel_chains, "strong_components", None)
    ledger = make_disjoint_ledgers(20, payments=14, wallets=9, hours=2)
    with settings(spark, {SINGLE_TASK_ROWS.key: 4}):
        assert compute_depths(spark, ledger) == brute_force.peel_depths(ledger)


@pytest.mark.parametrize(
    ("lanes", "hops"), [("xyz", 10), ("x", 150)], ids=["many routes", "many senders"]
)
def test_scc_detection_runs_once_when_search_state_grows(
    spark, monkeypatch, lanes, hops
):
    scc_calls = []
    original_strong_components = peel_chains.strong_components

    def spy_strong_components(links, count):
        scc_calls.append(count)
        return original_strong_components(links, 0)

    monkeypatch.setattr(peel_chains, "strong_components", spy_strong_components)
    layered_dag = [
        make_payment(f"{a}{b}{i}", 0, f"{a}{i}", f"{b}{i + 1}")
        for i in range(hops)
        for a in lanes
        for b in lanes
    ]
    with settings(spark, {SINGLE_TASK_ROWS.key: 4}):
        assert compute_depths(spark, layered_dag) == {
            f"{a}{i}": hops - i for i in range(hops) for a in lanes
        }
    assert len(scc_calls) == 1


def make_disjoint_chains(spark, num_chains, hops):
    """Build ``num_chains`` disjoint chains, each with ``hops`` equal-amount payments."""
    return spark.range(num_chains * hops).selectExpr(
        "string(id) AS txid",
        f"timestamp_seconds(id % {hops}) AS timestamp",
        f"md5(concat(id DIV {hops}, '/', id % {hops})) AS src_wallet",
        f"md5(concat(id DIV {hops}, '/', id % {hops} + 1)) AS dst_wallet",
        "1D AS amount_btc",
    )


def test_long_chain_iterations_do_not_rescan_short_chains(spark):
    def count_rows_read(hops):
        chain_df = make_payments_df(
            spark, [make_payment(f"c{i}", i, f"c{i}", f"c{i + 1}") for i in range(hops)]
        )
        short_chains_df = make_disjoint_chains(spark, 10_000, 2)
        ledger = stage(short_chains_df.union(chain_df.select(*short_chains_df.columns)))
        with settings(spark, {SINGLE_TASK_ROWS.key: 5_000}), stage_figures(
            spark, "inputRecords"
        ) as input_counts:
            depths = peel_chain_depths(ledger)
        expected = Counter({1: 10_000, 2: 10_000}) + Counter(range(1, hops + 1))
        assert dict(depths.groupBy("peel_chain_depth").count().collect()) == expected
        return sum(input_counts)

    assert count_rows_read(60) - count_rows_read(4) < 10_000


def test_large_iteration_does_not_collect_wallets_to_driver(spark):
    ledger = stage(make_disjoint_chains(spark, 20_000, 3))
    conf = {
        SINGLE_TASK_ROWS.key: 5_000,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, conf), stage_figures(spark, "resultSize") as result_sizes:
        depths = peel_chain_depths(ledger)
    assert dict(depths.groupBy("peel_chain_depth").count().collect()) == {
        1: 20_000,
        2: 20_000,
        3: 20_000,
    }
    assert max(result_sizes) < 300_000


def test_chains_converging_on_one_wallet_are_salted(spark, monkeypatch):
    senders = spark.range(200_000).selectExpr(
        "0 AS second", "string(id) AS src_wallet", "concat('c', id % 100)"
    )
    collectors = spark.range(100).selectExpr("1", "concat('c', id)", "'neck'")
    ledger = senders.union(collectors).union(
        spark.range(1).selectExpr("2", "'neck'", "'out'")
    )
    ledger = ledger.toDF("second", "src_wallet", "dst_wallet").selectExpr(
        "*",
        "src_wallet AS txid",
        "timestamp_seconds(second) AS timestamp",
        "1D AS amount_btc",
    )
    salt_bucket_sizes = []
    original_sliced = HotKeys.sliced

    def spy_sliced(hot_keys, df, key, salt_col):
        salted_df = original_sliced(hot_keys, df, key, salt_col)
        salt_bucket_sizes.extend(
            size
            for _, size in salted_df.filter(f"{key} = 'neck'")
            .groupBy(salt_col)
            .count()
            .collect()
        )
        return salted_df

    monkeypatch.setattr(HotKeys, "sliced", spy_sliced)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        depth_counts = dict(
            peel_chain_depths(stage(ledger))
            .groupBy("peel_chain_depth")
            .count()
            .collect()
        )
    assert depth_counts == {3: 200_000, 2: 100, 1: 1}
    assert sum(salt_bucket_sizes) == 200_000 and max(salt_bucket_sizes) < 5000


def test_traces_through_hubs_are_valid_longest_chains(spark):
    ledger = make_disjoint_ledgers(10, payments=40, wallets=9, hours=10)
    staged_df = stage(make_payments_df(spark, ledger))
    depths = brute_force.peel_depths(ledger)
    with settings(spark, {HUB_HANDOFFS.key: 15}):
        hops = collect_records(
            peel_chain_traces(
                staged_df, staged_df.selectExpr("src_wallet AS wallet")
            ).orderBy("hop")
        )
    for wallet, depth in depths.items():
        chain = [row for row in hops if row["wallet"] == wallet]
        assert [row["hop"] for row in chain] == list(range(1, depth + 1))
        assert all(row["src_wallet"] == wallet for row in chain[:1])
        assert all(map(brute_force.may_follow, chain, chain[1:]))
        assert len({row["src_wallet"] for row in chain}) == depth


def test_link_depths_match_longest_path(spark, at_any_scale):
    rng = random.Random(3)
    ledger = random_payments(3, 150, wallets=9, hours=30) + [
        make_payment(f"c{i}", i, "a", "b") for i in range(70)
    ]
    txids = [None, "unknown", *["t0"] * 20, *(row["txid"] for row in ledger[:160])]
    links = [tuple(rng.choices(txids, k=2)) for _ in range(700)] + [
        (f"c{i}", f"c{i + 1}") for i in range(70)
    ] * 2
    payments_with_amount = {
        row["txid"]: row for row in ledger if row["amount_btc"] is not None
    }

    @cache
    def expected_depth(txid):
        if txid not in payments_with_amount:
            return 0
        current = payments_with_amount[txid]
        successors = [
            payments_with_amount[dst]
            for src, dst in links
            if src == txid and dst in payments_with_amount
        ]
        later_payments = [
            row for row in successors if row["timestamp"] > current["timestamp"]
        ]
        return 1 + max(
            (
                expected_depth(r["txid"])
                for r in later_payments
                if r["amount_btc"] <= current["amount_btc"] * 1.05
            ),
            default=0,
        )

    result_df = link_chain_depths(
        make_payments_df(spark, ledger),
        make_df(spark, "txid1 string, txid2 string", links),
    )
    assert index_by_key(result_df, "txid", "chain_depth") == {
        row["txid"]: expected_depth(row["txid"]) for row in ledger
    }


def test_burst_ratios_match_brute_force_window_counts(spark, at_any_scale):
    rng = random.Random(4)
    seconds_by_wallet = {
        "single": [0],
        "closed": [0, 86400],
        "just missed": [0, 86400.000001],
        "hot and closed": [5.5, 5.5, 86405.5, 86405.5, 86405.500001, 300_000],
        "before 1970": [-1_767_225_600 + rng.uniform(-2e5, 2e5) for _ in range(60)],
    }
    ledger = random_payments(4, 400, wallets=60) + [
        make_payment(f"{wallet}{i}", second, wallet, "x")
        for wallet in seconds_by_wallet
        for i, second in enumerate(seconds_by_wallet[wallet])
    ]
    expected = []
    for wallet in {row["src_wallet"] for row in ledger}:
        times = sorted(
            row["timestamp"] for row in ledger if row["src_wallet"] == wallet
        )
        counts = [
            sum(start <= time <= start + timedelta(days=1) for time in times)
            for start in times
        ]
        expected.append(
            {
                "wallet": wallet,
                "sends": len(times),
                "busiest_sends": max(counts),
                "busiest_start": times[counts.index(max(counts))],
                "burst_ratio": (
                    float(round(Fraction(max(counts), len(times)), 4))
                    if len(times) > 1
                    else 0.0
                ),
            }
        )
    assert_same_rows(burst_ratios(make_payments_df(spark, ledger)), expected)


def test_round_fraction_uses_exact_half_even_rounding(spark):
    fractions = [
        (numerator, denominator)
        for denominator in (1, 3, 32, 160, 800, 4000)
        for numerator in range(denominator + 1)
    ]
    result_df = make_df(spark, "part bigint, whole bigint", fractions).selectExpr(
        "*", round_fraction("part", "whole", 4)
    )
    assert all(
        value == float(round(Fraction(numerator, denominator), 4))
        for numerator, denominator, value in result_df.collect()
    )
