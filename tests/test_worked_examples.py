"""Test reports and summaries on small datasets against hand-calculated values."""

import math
from datetime import timedelta

import pytest
from ledgerrisk.operators import (
    activity,
    clusters,
    graph,
    network,
    profiles,
    reports,
    shared_ips,
    subsets,
)
from ledgerrisk.queries import features, ingest
from ledgerrisk.schemas import FEATURE_TABLE, FEATURES, RISK, SCORES
from ledgerrisk.sources.scratch import stage
from tests.support import (
    START,
    index_by_key,
    make_df,
    make_payment,
    make_payments_df,
    make_raw_tables,
    collect_records,
    write_raw,
)

# Wallets a and b share the IP "home", b has a self-transfer, and c only receives.
LEDGER = [
    make_payment("t1", 0, "a", "b", 4.0, src_ip="home", dst_ip="home"),
    make_payment("t2", 10, "a", "b", None, src_ip="home", dst_ip="cafe"),
    make_payment("t3", 20, "a", "c", 1.5, src_ip="", country="XB"),
    make_payment("t4", 30, "b", "b", 2.0, src_ip="home", dst_ip="home", country="XC"),
    make_payment("t5", 30, "b", "c", 0.5, src_ip="home", country="XD", tx_class=1),
]


def collect_row_set(df, *columns) -> set[tuple]:
    rows = [tuple(row.values()) for row in collect_records(df.select(*columns or "*"))]
    assert len(set(rows)) == len(rows)
    return set(rows)


def at(seconds):
    return START + timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def payments(spark):
    return stage(make_payments_df(spark, LEDGER))


@pytest.fixture(scope="module")
def uses(payments):
    return stage(graph.ip_uses(graph.edges(payments)))


@pytest.fixture(scope="module")
def risk(spark):
    # The third address begins with the Kelvin sign, and the fourth ends with a Cyrillic letter.
    wallets = [
        ("Ka", 1, 1.0),
        ("xkA", 1, 0.7),
        ("Ka", 2, 0.75),
        ("kа", 3, 0.05),
        ("odd", 4, 0.0),
    ]
    ranks = 1, 3, 2, 4, 5
    rows = [
        {"risk_rank": rank, "wallet": wallet, "wallet_label": label}
        | dict.fromkeys(SCORES, score)
        for rank, (wallet, label, score) in zip(ranks, wallets)
    ]
    return stage(make_df(spark, RISK, rows))


def test_flow_stats(payments):
    assert collect_row_set(activity.flow_stats(payments)) == {
        ("a", "sent", 3, 5.5, 2, at(0), at(20)),
        ("b", "sent", 2, 2.5, 2, at(30), at(30)),
        ("b", "received", 3, 6.0, 2, at(0), at(30)),
        ("c", "received", 2, 2.0, 2, at(20), at(30)),
    }


def test_senders_per_ip(payments):
    assert collect_row_set(network.senders_per_ip(payments)) == {
        ("home", 2, 4),
        ("", 1, 1),
    }


def test_vertex_attributes(payments):
    vertices = index_by_key(graph.vertices(payments), "id")
    non_null_attrs = {
        key: [value for value in row.values() if value is not None][1:]
        for key, row in vertices.items()
    }
    assert len(vertices) == 3 + 5 + 4
    assert non_null_attrs["wallet::c"] == ["wallet", "c"]
    assert non_null_attrs["tx::t5"] == ["transaction", "t5", 0.5, at(30), 1]
    assert non_null_attrs["ip::home"] == ["ip", "home", "XD", "AS64500"]
    assert non_null_attrs["ip::"] == ["ip", "", "XB", "AS64500"]


def test_shared_ip_transfers(payments, uses):
    assert collect_row_set(shared_ips.shared_ip_transfers(payments, uses)) == {
        ("a", "b", 1, 2, 4.0)
    }


def test_cluster_summary(spark, payments, uses):
    labels_df = make_df(
        spark, "wallet string, wallet_label int", [("a", 1), ("b", 2), ("c", 4)]
    )
    assert collect_row_set(
        clusters.cluster_summary(payments, uses, clusters.ip_clusters(uses), labels_df)
    ) == {
        ("a", 2, 3, 2, 1, 6.0, 0.0, 2.0, at(0), at(30)),
        ("c", 1, 1, 0, 0, 0.0, 2.0, 0.0, at(20), at(30)),
    }


def test_class_balance_labels_unknown_codes(spark):
    codes_df = make_df(
        spark, "code int", [(code,) for code in (0, 1, 2, 2, 2, 2, 3, 4)]
    )
    assert collect_row_set(profiles.class_balance(codes_df, "code")) == {
        (0, "Unknown (0)", 1, 0.125),
        (1, "Known illicit", 1, 0.125),
        (2, "Known licit", 4, 0.5),
        (3, "Unlabeled", 1, 0.125),
        (4, "Unknown (4)", 1, 0.125),
    }


def test_null_profile_counts_nan_but_not_empty_strings(spark):
    df = make_df(
        spark,
        "text string, number double, count int",
        [("", None, 1), ("x", math.nan, None), ("", 0.0, 0)],
    )
    assert collect_row_set(profiles.null_profile({"t": df})) == {
        ("t", "number", 2, 3),
        ("t", "count", 1, 3),
    }


def test_feature_summaries(spark):
    wallets = [
        {"wallet_label": label} | dict.fromkeys(FEATURES, value)
        for label, value in [(1, 1), (1, 2), (0, 9)]
    ]
    features_df = make_df(spark, FEATURE_TABLE, wallets)
    assert collect_row_set(
        profiles.column_summary(features_df, ["fan_in", "fee_btc"])
    ) == {("fan_in", 4, 1, 9), ("fee_btc", 4, 1, 9)}
    assert collect_row_set(profiles.means_by_label(features_df)) == {
        (1, 2, *[1.5] * 5),
        (0, 1, *[9.0] * 5),
    }


def test_score_by_label(risk):
    means_df = profiles.means_by_label(risk, ["final_score"])
    assert collect_row_set(means_df) == {
        (1, 2, 0.85),
        (2, 1, 0.75),
        (3, 1, 0.05),
        (4, 1, 0.0),
    }


def test_overview_and_hit_rate(risk):
    assert collect_row_set(reports.overview(risk, k=2)) == {
        (5, 3, 2, 2, 1, 0.5, 0.0, 1.0, 0.0, 1.0, 4)
    }
    assert collect_row_set(reports.overview(risk), "k", "hit_rate") == {(5, 0.4)}


def test_histogram_bins_are_left_inclusive_and_last_bin_includes_one(risk):
    histogram_df = reports.score_histogram(risk)
    assert histogram_df.count() == 60
    assert collect_row_set(histogram_df.filter("wallets > 0")) == {
        (1, 20, 0.95, 1.0, 1),
        (1, 15, 0.7, 0.75, 1),
        (2, 16, 0.75, 0.8, 1),
        (3, 2, 0.05, 0.1, 1),
    }


def test_search_ignores_ascii_case_but_distinguishes_homoglyphs(risk):
    matches_df = reports.search(risk, ["ka", "^K.$", "absent"])
    assert collect_row_set(matches_df, "pattern", "wallet", "result_rank") == {
        ("ka", "Ka", 1),
        ("ka", "xkA", 2),
        ("^K.$", "Ka", 1),
        ("^K.$", "kа", 2),
    }


def test_rankings_and_wallet_profiles_include_feature_values(spark, risk):
    features_df = make_df(
        spark, FEATURE_TABLE, [("xkA", *range(12), 1), ("odd", *[0] * 12, 4)]
    )
    top_wallets_df = reports.with_feature_values(
        risk.filter("risk_rank <= 3"), features_df
    )
    assert collect_row_set(top_wallets_df) == {
        (3, "xkA", "Known illicit", *[0.7] * 5, *range(12))
    }
    lookups_df = make_df(
        spark,
        "lookup_id bigint, wallet string",
        [(1, "xkA"), (2, "odd"), (3, "XKA"), (4, None)],
    )
    assert collect_row_set(reports.wallet_profiles(lookups_df, risk, features_df)) == {
        (1, "xkA", True, "Known illicit", 3, *[0.7] * 5, *range(12)),
        (2, "odd", True, "Unknown (4)", 5, *[0] * 17),
        (3, "XKA", False, *[None] * 19),
        (4, None, False, *[None] * 19),
    }


def test_score_at_threshold_is_not_high_risk(spark, risk):
    vertex_rows = [
        ("wallet::xkA", "wallet", 0),
        ("ip::Ka", "ip", 1),
        ("wallet::Ka", "wallet", 2),
        ("wallet::", "wallet", 2),
    ]
    vertices_df = make_df(
        spark, "id string, type string, hops int, lookup_id bigint", vertex_rows
    )
    assert collect_row_set(
        reports.neighborhood_risk(vertices_df, risk),
        "id",
        "is_center",
        "final_score",
        "high_risk",
    ) == {
        ("wallet::xkA", True, 0.7, False),
        ("ip::Ka", False, None, False),
        ("wallet::Ka", False, 1.0, True),
        ("wallet::", False, None, False),
    }


def test_wallet_transaction_counts_are_deduplicated_per_direction(spark):
    inputs = [
        (1, "t1", "a"),
        (2, "t1", "a"),
        (3, "t2", "a"),
        (4, "t1", None),
        (5, "t3", "b"),
    ]
    wallet_counts_df = subsets.touched_wallets(
        make_df(spark, "ord bigint, txid string, input_address string", inputs),
        make_df(
            spark,
            "ord bigint, txid string, output_address string",
            [(1, "t1", "a"), (2, "t2", ""), (3, None, "c")],
        ),
        make_df(spark, "txid string", [("t1",), ("t2",)]),
    )
    assert collect_row_set(wallet_counts_df) == {("a", 2, 1), ("", 0, 1)}


def test_feature_means_exclude_missing_values_and_rows_dropped_by_ingest(
    spark, tmp_path
):
    tables = make_raw_tables(LEDGER)
    for row, size, ratio in zip(
        tables["txs_features"],
        [100, None, 200, None, None],
        [math.nan, 0.5, 1.0, 0.25, None],
    ):
        row |= {"tx_size_bytes": size, "self_change_ratio": ratio}
    tables["txs_features"] += [
        {"ord": 1, "txid": "t1", "fee_btc": -1.0, "tx_size_bytes": 7}
    ]
    means_df = features.named_feature_means(spark, write_raw(tmp_path, tables))
    assert collect_row_set(
        means_df, "wallet", "total_btc_transacted", "tx_size_bytes", "self_change_ratio"
    ) == {
        ("a", 2.75, 150.0, 0.75),
        ("b", 1.25, None, 0.25),
    }


def test_imputes_amounts_from_wallet_means_and_drops_negative_results(spark, tmp_path):
    tables = make_raw_tables(
        [
            make_payment(sender, 0, sender, "shop")
            for sender in ("mixed", "negative", "nan", "absent")
        ]
    )
    means = [
        ("mixed", -1.0),
        ("mixed", 4.0),
        ("mixed", None),
        ("negative", -0.5),
        ("nan", math.nan),
    ]
    tables |= {
        "txs_features_anon": tables["txs_features"],
        "wallets": [(0, wallet, 3, mean) for wallet, mean in means],
    }
    imputed_df = ingest.ingest_anonymized_transactions(
        spark, write_raw(tmp_path, tables)
    )
    assert collect_row_set(imputed_df, "txid", "amount_btc", "fee_btc") == {
        ("mixed", 1.5, 0),
        ("nan", 0, 0),
        ("absent", 0, 0),
    }


def test_time_step_is_one_week_with_exclusive_end(spark, tmp_path):
    week_seconds = 604_800
    cases = {
        "start": (1, week_seconds),
        "last": (1, 2 * week_seconds - 0.5),
        "end": (1, 2 * week_seconds),
        "early": (49, 49 * week_seconds - 1),
    }
    cases |= {"zero": (0, 0), "fifty": (50, 50 * week_seconds)}
    tables = make_raw_tables(
        [
            make_payment(txid, offset, "a", "b", local_time_step=step)
            for txid, (step, offset) in cases.items()
        ]
    )
    aligned_df = ingest.align_timestamps(
        spark, write_raw(tmp_path, tables | {"txs_features_anon": []})
    )
    assert collect_row_set(
        aligned_df, "txid", "step_start", "lag_seconds", "within_step"
    ) == {
        ("start", at(week_seconds), 0.0, True),
        ("last", at(week_seconds), 604_799.5, True),
        ("end", at(week_seconds), 604_800.0, False),
        ("early", at(49 * week_seconds), -1.0, False),
        ("zero", None, None, None),
        ("fifty", None, None, None),
    }
