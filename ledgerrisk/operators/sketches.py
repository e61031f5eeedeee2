"""Approximate aggregates from mergeable sketches, where exact ones would shuffle or materialize too much data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerrisk.functions.sql import exprs
from ledgerrisk.operators.activity import payment_legs
from ledgerrisk.operators.graph import vertex_key
from ledgerrisk.operators.traversal import Adjacency
from ledgerrisk.schemas import FEATURES

# 2^13 registers: a standard error of 1.2% in at most 8 kB. Small sets are nearly exact and use less memory.
_PRECISION = 13
# Neighborhood sketches are copied along edges, so they trade accuracy (2.3% error) for a quarter of the size.
_NEIGHBORHOOD_PRECISION = 11
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def _hll_sketch_sql(column: str, precision: int = _PRECISION) -> str:
    """Build a HyperLogLog aggregate of a string column, hashed first because the sketch skips empty strings."""
    return f"hll_sketch_agg(xxhash64({column}), {precision})"


def estimated_fans(payments: DataFrame) -> DataFrame:
    """Compute each wallet's payment count and approximate distinct payers and payees in one shuffle."""
    return (
        payment_legs(payments)
        .groupBy("wallet")
        .agg(
            *exprs(
                "count(*) AS num_tx_total",
                f"hll_sketch_estimate({_hll_sketch_sql('counterparty')} FILTER (WHERE NOT sent)) AS fan_in_estimate",
                f"hll_sketch_estimate({_hll_sketch_sql('counterparty')} FILTER (WHERE sent)) AS fan_out_estimate",
            )
        )
    )


def monthly_sender_sketches(payments: DataFrame) -> DataFrame:
    """Compute the payment count and a sketch of the senders per source IP and UTC month."""
    utc_day = "date_from_unix_date(int(floor(unix_seconds(timestamp) / 86400)))"
    return payments.groupBy(
        *exprs("src_ip AS ip", f"left(string({utc_day}), 7) AS period")
    ).agg(*exprs("count(*) AS payments", f"{_hll_sketch_sql('src_wallet')} AS senders"))


def estimated_senders(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct senders per IP for each month and for 'all', using only ``monthly_sender_sketches``."""
    overall_sketches = monthly_sketches.groupBy("ip").agg(
        *exprs(
            "'all' AS period",
            "sum(payments) AS payments",
            "hll_union_agg(senders) AS senders",
        )
    )
    return monthly_sketches.unionByName(overall_sketches).selectExpr(
        "ip", "period", "payments", "hll_sketch_estimate(senders) AS senders_estimate"
    )


def feature_quantiles(
    features: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate percentiles of each feature per label. Every estimate is a value from the data."""
    percentiles_sql = f"array({', '.join(map(str, percentiles))})"
    quantiles_sql = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    estimates = (
        f"percentile_approx(double({name}), {quantiles_sql}, {_QUANTILE_ACCURACY}) AS {name}"
        for name in FEATURES
    )
    wide = features.groupBy("wallet_label").agg(
        *exprs("count(*) AS wallets", *estimates)
    )
    return (
        wide.unpivot(
            ["wallet_label", "wallets"], list(FEATURES), "feature", "estimates"
        )
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .selectExpr(
            "wallet_label",
            "feature",
            f"{percentiles_sql}[place] AS percentile",
            "wallets",
            "estimate",
        )
    )


def neighborhood_sizes(graph: Adjacency) -> DataFrame:
    """Estimate the number of vertices within 1, 2 and 3 hops of every wallet.

    Sketches are merged along the edges as in HyperANF (Boldi, Rosa and Vigna, 2011), so the cost is
    linear in the edge count regardless of neighborhood size. The graph is bipartite, with wallets at even
    distances and other vertices at odd ones, so the two are counted separately and radius 1 is exact.
    """
    one_hop_sketches = graph.links.groupBy("wallet_id").agg(
        *exprs(f"{_hll_sketch_sql('other_id', _NEIGHBORHOOD_PRECISION)} AS others")
    )
    two_hop_sketches = (
        graph.from_wallets(one_hop_sketches)
        .groupBy("other_id")
        .agg(
            *exprs(
                f"{_hll_sketch_sql('wallet_id', _NEIGHBORHOOD_PRECISION)} AS wallets",
                "hll_union_agg(others) AS others",
            )
        )
    )
    wallet_estimates = (
        graph.to_wallets(two_hop_sketches)
        .groupBy("wallet_id")
        .agg(
            *exprs(
                "count(*) AS degree",
                "hll_sketch_estimate(hll_union_agg(wallets)) AS wallets",
                "hll_sketch_estimate(hll_union_agg(others)) AS others",
            )
        )
    )
    return wallet_estimates.selectExpr(
        f"{vertex_key('wallet', 'wallet_id')} AS wallet",
        "stack(3, 1, 1 + degree, 2, wallets + degree, 3, wallets + others) AS (radius, nodes_estimate)",
    )
