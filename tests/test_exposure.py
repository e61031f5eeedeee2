"""Test illicit fund exposure against hand-computed values and a sequential reference implementation."""

import pytest

from ledgerrisk.operators import exposure
from ledgerrisk.operators.exposure import fund_exposure
from tests import brute_force
from tests.support import (
    assert_same_rows,
    index_by_key,
    make_payment,
    make_payments_df,
    random_payments,
)


def test_taint_is_diluted_and_propagates_strictly_forward_in_time(spark):
    ledger = [
        make_payment("stolen", 0, "thief", "mixer", 1.0, tx_class=1),
        make_payment("same instant", 0, "mixer", "early", 5.0),
        make_payment("honest", 1, "shop", "mixer", 3.0, tx_class=2),
        make_payment("to itself", 1, "mixer", "mixer", 100.0, tx_class=1),
        make_payment("no amount", 1, "ghost", "mixer", None, tx_class=1),
        make_payment("first spend", 1.000001, "mixer", "late", 8.0),
        make_payment("second spend", 2, "mixer", "late", 8.0, tx_class=2),
    ]
    rows = index_by_key(fund_exposure(make_payments_df(spark, ledger)), "wallet")
    assert {wallet: tuple(row.values())[1:] for wallet, row in rows.items()} == {
        "mixer": (4, 1, 0, 0.25),
        "early": (5, 0, 0, 0),
        "late": (16, 0, 4, 0.25),
    } | dict.fromkeys(["thief", "shop", "ghost"], (0, 0, 0, 0))


def test_exposure_matches_brute_force_when_equal_timestamps_span_slots(spark, at_scale):
    ledger = random_payments(5, 120, wallets=12, hours=4)
    assert_same_rows(
        fund_exposure(make_payments_df(spark, ledger)),
        brute_force.fund_exposure(ledger),
    )


def test_long_chain_iterations_are_bounded_by_default_parallelism(spark, monkeypatch):
    ledger = [
        make_payment("stolen", -1, "thief", "w0", tx_class=1),
        make_payment("honest", -1, "shop", "w1", 9.0),
    ]
    ledger += [
        make_payment(f"t{hop}", hop, f"w{hop % 7}", f"w{(hop + 1) % 7}")
        for hop in range(3000)
    ]
    calls, propagate_taint = [], exposure._handed_on
    monkeypatch.setattr(
        exposure,
        "_handed_on",
        lambda *args: calls.append(args) or propagate_taint(*args),
    )
    assert_same_rows(
        fund_exposure(make_payments_df(spark, ledger)),
        brute_force.fund_exposure(ledger),
    )
    assert len(calls) <= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize(
    "ledger",
    [[], [make_payment("t", 0, "a", "b", 0.0, tx_class=1)]],
    ids=["empty", "no coin"],
)
def test_empty_or_zero_amount_ledger_has_no_exposure(spark, ledger):
    assert_same_rows(
        fund_exposure(make_payments_df(spark, ledger)),
        brute_force.fund_exposure(ledger),
    )
