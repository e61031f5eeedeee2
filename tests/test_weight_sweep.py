"""Compare the top-k alert lists for every weight combination against a full sort of all wallets."""

import random
from itertools import product

import pytest

from ledgerrisk.models.weight_sweep import weight_sweep
from tests.support import make_df, collect_records

SCORE_SCHEMA = "wallet string, wallet_label int, iso_score double, gbt_prob double, cluster_risk double, network_redflags double"


def alert_list(wallets, weight_tenths, k):
    def sort_key(row):
        return (
            -round(
                sum(weight * signal for weight, signal in zip(weight_tenths, row[2:]))
                / 10,
                9,
            ),
            row[0],
        )

    return set(sorted(wallets, key=sort_key)[:k])


@pytest.mark.parametrize("count", [0, 5, 300])
def test_top_k_matches_full_sort_including_rounding_ties(spark, count):
    rng = random.Random(count)
    score_values = (0.0, 0.25, 0.5, 1 - 1e-11, 1.0)
    k_values = (3, 10)
    wallets = [
        (f"w{i}", rng.randrange(5), *rng.choices(score_values, k=3), 0.0)
        for i in range(count)
    ]
    expected = []
    for *weight_tenths, k in product(*[range(11)] * 4, k_values):
        if sum(weight_tenths) == 10:
            top_k = alert_list(wallets, weight_tenths, k)
            illicit_count, licit_count = (
                sum(row[1] == label for row in top_k) for label in (1, 2)
            )
            baseline_overlap = len(top_k & alert_list(wallets, (3, 4, 2, 1), k))
            expected.append(
                (
                    *weight_tenths,
                    k,
                    len(top_k),
                    illicit_count,
                    licit_count,
                    illicit_count / max(len(top_k), 1),
                    baseline_overlap,
                )
            )
    actual = collect_records(
        weight_sweep(make_df(spark, SCORE_SCHEMA, wallets), k_values)
    )
    assert sorted(tuple(row.values()) for row in actual) == expected
