"""Detect peel chains along transaction-to-transaction links.

Peel links go strictly forward in time, so they form a DAG in which each chain is a path.
Each iteration resolves links to finished transactions and applies pointer jumping to those with one successor.
Neither step increases the row count, and a long linear chain takes a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame

from ledgerrisk.defaults import PEEL_TOLERANCE
from ledgerrisk.functions.sql import double, exprs, union_all
from ledgerrisk.operators.skew import hot_keys, skew_join
from ledgerrisk.sources.scratch import stage_measured


def peel_links(
    payments: DataFrame, links: DataFrame, tolerance: float = PEEL_TOLERANCE
) -> DataFrame:
    """Return the distinct links to a strictly later payment of at most ``tolerance`` times the earlier amount."""
    payments_with_amount = payments.filter("amount_btc IS NOT NULL")
    joined = links.select("txid1", "txid2").distinct()
    for join_key, alias in (("txid1", "earlier"), ("txid2", "later")):
        details = payments_with_amount.selectExpr(
            f"txid AS {join_key}", f"struct(timestamp, amount_btc) AS {alias}"
        )
        joined = skew_join(
            joined, details, join_key, hot_left=hot_keys(links, join_key)
        )
    return joined.filter(
        f"later.timestamp > earlier.timestamp AND later.amount_btc <= earlier.amount_btc * {double(tolerance)}"
    ).select("txid1", "txid2")


def link_chain_depths(
    payments: DataFrame, links: DataFrame, tolerance: float = PEEL_TOLERANCE
) -> DataFrame:
    """Count the payments on the longest peel chain starting at each payment, or return 0 if its amount is null."""
    # Each row is a path of `hops` links from `txid` to `next`. A null `next` marks a completed path.
    pending = peel_links(payments, links, tolerance).selectExpr(
        "txid1 AS txid", "txid2 AS next", "1L AS hops"
    )
    completed = [payments.selectExpr("txid", "if(amount_btc IS NULL, -1L, 0L) AS hops")]
    while True:
        paths, counts = stage_measured(pending, unfinished="count(next)")
        completed.append(paths.filter("next IS NULL").select("txid", "hops"))
        if not counts["unfinished"]:
            return (
                union_all(completed)
                .groupBy("txid")
                .agg(*exprs("max(hops) + 1 AS chain_depth"))
            )
        pending = _advance_paths(paths)


def _advance_paths(paths: DataFrame) -> DataFrame:
    successor_stats = paths.groupBy("txid").agg(
        *exprs(
            "max(if(next IS NULL, hops, 0)) AS ended_hops",
            "count(next) AS ways_on",
            "max(if(next IS NULL, NULL, struct(next, hops))) AS way_on",
        )
    )
    unfinished = paths.filter("next IS NOT NULL")
    joined = skew_join(
        unfinished, successor_stats.withColumnRenamed("txid", "next"), "next", "left"
    )
    # The third row retains the longest completed path from `next`, for paths that jump to it in this iteration.
    advanced = joined.selectExpr("""stack(3,
               txid, string(NULL), hops + coalesce(ended_hops, 0),
               txid, if(ways_on > 1, next, way_on.next), hops + if(ways_on > 1, 0, way_on.hops),
               next, string(NULL), ended_hops) AS (txid, next, hops)""")
    return (
        advanced.filter("hops > 0")
        .groupBy("txid", "next")
        .agg(*exprs("max(hops) AS hops"))
    )
