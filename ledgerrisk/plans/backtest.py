"""Backtest the risk ranking by scoring wallets as of past dates and comparing with their later activity.

Features, clusters, labels and scaling use only payments before the cutoff. The wallet directory is undated and would
leak future information, so labels come from a majority vote over those payments. The saved models are not retrained.

The cutoffs partition the history into periods, and each cutoff reads only the preceding ones. Peel chains are computed
once for all cutoffs: a chain is time-ordered, so it precedes a cutoff if and only if its last payment does.
"""

from collections.abc import Iterable
from datetime import UTC, datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame

from ledgerrisk.defaults import BLEND_WEIGHTS, TOP_K, BlendWeights
from ledgerrisk.errors import ConfigurationError
from ledgerrisk.functions.sql import exprs, union_all
from ledgerrisk.models import blend
from ledgerrisk.models.trees import Tree
from ledgerrisk.operators import graph
from ledgerrisk.operators.clusters import ip_clusters
from ledgerrisk.operators.features import wallet_features
from ledgerrisk.operators.peel_chains import peel_chain_depths
from ledgerrisk.plans.refresh import paid_since
from ledgerrisk.plans.stages import report
from ledgerrisk.schemas import ILLICIT, SCORES
from ledgerrisk.session import run_concurrently
from ledgerrisk.sources.ledger import empty_label_directory
from ledgerrisk.sources.scratch import release_staged, stage_outcome, stage_partitions

_MAX_CONCURRENT_CUTOFFS = 3


def backtest(
    payments: DataFrame,
    classifier: list[Tree],
    forest: list[Tree],
    cutoffs: Iterable[datetime],
    weights: BlendWeights = BLEND_WEIGHTS,
    k: int = TOP_K,
) -> DataFrame:
    """Return each wallet's rank, label and scores as of each cutoff, with counts of the payments it sent afterwards.

    Only wallets in the stored ``payments`` before a cutoff are included, so a cutoff before all payments has no rows.
    Naive cutoffs are treated as UTC and duplicates are ignored. Logs the ``hit_rates`` of the top ``k``.
    """
    dates = sorted(
        {cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=UTC) for cutoff in cutoffs}
    )
    if not dates:
        raise ConfigurationError("a backtest needs at least one cutoff")
    spark, results = payments.sparkSession, []
    history = _stage_by_period(payments, dates)
    depths = stage_outcome(spark, partial(peel_chain_depths, history, by_period=True))
    score_as_of = partial(
        _backtest_cutoff, payments, history, depths, classifier, forest, weights
    )
    tasks = [
        partial(stage_outcome, spark, partial(score_as_of, period, date))
        for period, date in enumerate(dates)
    ]
    for start in range(0, len(tasks), _MAX_CONCURRENT_CUTOFFS):
        results += run_concurrently(
            spark, *tasks[start : start + _MAX_CONCURRENT_CUTOFFS]
        )
    release_staged(history, depths)
    report("Backtest", hit_rates(union_all(results), k).orderBy("cutoff"))
    return union_all(results)


def hit_rates(results: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return, per cutoff, the share of top ``k`` and of all wallets that later sent an illicit payment, and the lift."""
    is_hit = "int(later_illicit_sends > 0)"
    share_exprs = (
        f"avg(if(risk_rank <= {k}, {is_hit}, NULL)) AS top_share",
        f"avg({is_hit}) AS overall_share",
    )
    rates = results.groupBy("cutoff").agg(*exprs("count(*) AS wallets", *share_exprs))
    return rates.selectExpr("*", "try_divide(top_share, overall_share) AS lift")


def _stage_by_period(payments: DataFrame, dates: list[datetime]) -> DataFrame:
    """Stage the payments before the last of the sorted ``dates``, partitioned by ``period``.

    A payment's period is the index of the first date after it.
    """
    range_filters = (
        f"{paid_since(start)} AND NOT {paid_since(end)}"
        for start, end in pairwise(dates)
    )
    filters = f"NOT {paid_since(dates[0])}", *range_filters
    return stage_partitions(
        [
            payments.drop("src_port", "dst_port").filter(condition)
            for condition in filters
        ],
        "period",
    )


def _backtest_cutoff(
    payments: DataFrame,
    history: DataFrame,
    depths: DataFrame,
    classifier: list[Tree],
    forest: list[Tree],
    weights: BlendWeights,
    period: int,
    cutoff: datetime,
) -> DataFrame:
    spark = payments.sparkSession
    is_past = f"period <= {period}"
    past_payments = history.filter(is_past)
    past_depths = (
        depths.filter(is_past)
        .groupBy("wallet")
        .agg(*exprs("max(peel_chain_depth) AS peel_chain_depth"))
    )
    features, clusters = run_concurrently(
        spark,
        lambda: wallet_features(
            past_payments, empty_label_directory(spark), known_depths=past_depths
        ),
        lambda: ip_clusters(graph.ip_uses(graph.edges(past_payments))),
    )
    later_sends = payments.filter(paid_since(cutoff)).groupBy(
        *exprs("src_wallet AS wallet")
    )
    outcomes = later_sends.agg(
        *exprs(
            "count(*) AS later_sends",
            f"count_if(tx_class = {ILLICIT}) AS later_illicit_sends",
        )
    )
    ranked = blend.rank_by_risk(
        blend.compute_risk_scores(features, clusters, classifier, forest, weights)
    )
    count_columns = outcomes.columns[1:]
    return (
        ranked.join(outcomes, "wallet", "left")
        .fillna(0, count_columns)
        .selectExpr(
            f"TIMESTAMP '{cutoff.isoformat()}' AS cutoff",
            "wallet",
            "risk_rank",
            "wallet_label",
            *SCORES,
            *count_columns,
        )
    )
