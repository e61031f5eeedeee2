from datetime import timedelta

import pytest

from ledgerrisk.errors import ConfigurationError
from ledgerrisk.models import blend
from ledgerrisk.operators import graph
from ledgerrisk.operators.clusters import ip_clusters
from ledgerrisk.operators.features import wallet_features
from ledgerrisk.operators.peel_chains import peel_chain_depths
from ledgerrisk.plans.analysis import Analysis
from ledgerrisk.plans.backtest import backtest, hit_rates
from ledgerrisk.session import HOT_KEY_ROWS, HUB_HANDOFFS
from ledgerrisk.sources.ledger import empty_label_directory
from ledgerrisk.sources.scratch import stage
from tests import brute_force
from tests.support import (
    START,
    assert_same_rows,
    index_by_key,
    make_df,
    make_payment,
    make_payments_df,
    random_payments,
    settings,
    stage_figures,
    unrelated_payments,
)

CUTOFF = START + timedelta(hours=100)
PAST_PAYMENTS = random_payments(21, 60, wallets=40, ips=6, hours=100)


@pytest.fixture(scope="module")
def models(spark, data_root):
    analysis = Analysis(spark, str(data_root / "sf0.001"))
    return analysis.classifier, analysis.forest


def test_future_payments_only_affect_later_send_counts(spark, models):
    future_payments = [
        make_payment("at the cutoff", 100 * 3600, "hub", "hub", None, tx_class=1),
        make_payment("after", 200 * 3600, "hub", "newcomer", tx_class=2),
        make_payment(
            "stranger", 200 * 3600, "newcomer", "hub", tx_class=1, src_ip="ip-hub"
        ),
    ]
    cutoffs = [CUTOFF, START, CUTOFF.replace(tzinfo=None)]
    backtest_df = backtest(
        stage(make_payments_df(spark, PAST_PAYMENTS + future_payments)),
        *models,
        cutoffs,
    )
    past_only_df = backtest(
        stage(make_payments_df(spark, PAST_PAYMENTS)), *models, [CUTOFF]
    )
    count_cols = "later_sends", "later_illicit_sends"
    assert_same_rows(backtest_df.drop(*count_cols), past_only_df.drop(*count_cols))
    assert index_by_key(past_only_df, "wallet").keys() == {
        row[col] for row in PAST_PAYMENTS for col in ("src_wallet", "dst_wallet")
    }
    assert backtest_df.filter("later_sends > 0").select(
        "wallet", *count_cols
    ).collect() == [("hub", 2, 1)]


def test_scores_use_only_payments_before_each_cutoff(spark, models):
    edge_cases = [
        PAST_PAYMENTS[0],
        make_payment("no sender", 0, None, "hub"),
        make_payment("no ip", 0, "w1", "w2", src_ip=None, dst_ip=None),
    ]
    null_timestamp_payment = make_payment(
        "no time", 0, "hub", "nobody else", timestamp=None
    )
    cutoffs = [START + timedelta(hours=50), CUTOFF]
    backtest_df = backtest(
        stage(
            make_payments_df(
                spark, [*PAST_PAYMENTS, *edge_cases, null_timestamp_payment]
            )
        ),
        *models,
        cutoffs,
    )
    for cutoff in cutoffs:
        past_df = stage(
            make_payments_df(
                spark,
                [
                    row
                    for row in PAST_PAYMENTS + edge_cases
                    if row["timestamp"] < cutoff
                ],
            )
        )
        features = wallet_features(past_df, empty_label_directory(spark))
        clusters = ip_clusters(graph.ip_uses(graph.edges(past_df)))
        expected_df = blend.rank_by_risk(
            blend.compute_risk_scores(features, clusters, *models)
        )
        assert_same_rows(
            backtest_df.filter(backtest_df.cutoff == cutoff).select(
                *expected_df.columns
            ),
            expected_df,
        )


@pytest.mark.parametrize(
    "limits",
    [{}, {HUB_HANDOFFS.key: 40, HOT_KEY_ROWS.key: 8}],
    ids=["no hub", "a hot hub"],
)
def test_single_search_returns_peel_depths_as_of_each_period_end(spark, limits):
    payments = stage(
        make_payments_df(spark, PAST_PAYMENTS).selectExpr(
            "*", "day(timestamp) AS period"
        )
    )
    with settings(spark, limits):
        depths = (
            peel_chain_depths(payments, by_period=True)
            .orderBy("peel_chain_depth")
            .collect()
        )
    for day in range(1, 6):
        max_depths = {
            wallet: depth for wallet, period, depth in depths if period <= day
        }
        assert max_depths == brute_force.peel_depths(
            [row for row in PAST_PAYMENTS if row["timestamp"].day <= day]
        )


def test_future_payments_are_scanned_only_for_splitting_and_counting(spark, models):
    payments = stage(unrelated_payments(spark, 10_000))
    with stage_figures(spark, "inputRecords") as input_counts:
        backtest_df = backtest(payments, *models, [START + timedelta(seconds=10)])
    assert backtest_df.count() == 20 and sum(input_counts) < 3 * 10_000


def test_backtest_returns_no_rows_for_empty_input(spark, models):
    assert backtest(stage(make_payments_df(spark, [])), *models, [CUTOFF]).isEmpty()


def test_hit_rates_compare_top_k_with_all_wallets(spark):
    rows = [
        (1, rank, sends) for rank, sends in enumerate([3, 0, 0, 0, 0, 0, 0, 1], start=1)
    ] + [(2, 1, 0)]
    rates = hit_rates(
        make_df(spark, "cutoff int, risk_rank long, later_illicit_sends long", rows),
        k=2,
    )
    assert sorted(rates.collect()) == [(1, 8, 0.5, 0.25, 2.0), (2, 1, 0.0, 0.0, None)]


def test_backtest_requires_at_least_one_cutoff(spark, models):
    with pytest.raises(ConfigurationError):
        backtest(make_payments_df(spark, PAST_PAYMENTS), *models, [])
