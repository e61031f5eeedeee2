"""Evaluate the alert lists produced by alternative blend weights.

To avoid ranking every wallet once per weighting, the top wallets by each signal are scored first. They are enough to
fill every list, so their k-th highest score is a lower bound on the true cutoff. A single scan prunes wallets whose
signals are all too low to reach any bound, then keeps those that reach each weighting's bound. Each task truncates
its candidates to the list length before the shuffle, regardless of how many wallets tie.
"""

from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerrisk.defaults import ALERT_LIST_LENGTHS, BLEND_WEIGHTS
from ledgerrisk.functions.numbers import COMPARISON_DECIMALS, ranking_order
from ledgerrisk.functions.sql import double, exprs, safe_divide, union_all
from ledgerrisk.schemas import ILLICIT, LICIT
from ledgerrisk.sources.scratch import stage

Weighting = tuple[int, ...]

# Maps each weight column to the signal it applies to.
_SIGNAL_BY_WEIGHT_COLUMN = dict(
    zip(
        ("iso_tenths", "gbt_tenths", "cluster_tenths", "redflag_tenths"),
        BLEND_WEIGHTS._fields,
    )
)
_WEIGHTINGS = [
    tenths
    for tenths in product(range(11), repeat=len(_SIGNAL_BY_WEIGHT_COLUMN))
    if sum(tenths) == 10
]
_DEFAULT_WEIGHTING = tuple(round(10 * weight) for weight in BLEND_WEIGHTS)
# Scores within this tolerance of each other may tie after rounding.
_ROUNDING_TOLERANCE = 2 * 10.0**-COMPARISON_DECIMALS


def weight_sweep(
    scores: DataFrame, lengths: Sequence[int] = ALERT_LIST_LENGTHS
) -> DataFrame:
    """Return one row per weighting of the four signals (in tenths) and alert list length ``top_k``.

    Each row counts the alerts by label and their overlap with the default blend. Unlabelled wallets
    count as misses in ``hit_rate``. If the input is empty, every count is 0.
    """
    wallets = stage(
        scores.select("wallet", "wallet_label", *_SIGNAL_BY_WEIGHT_COLUMN.values())
    )
    max_length = max(lengths)
    alerts = stage(
        _build_alert_lists(
            wallets, _score_lower_bounds(wallets, max_length), max_length
        )
    )
    default_alerts = alerts.where(
        f"array({', '.join(_SIGNAL_BY_WEIGHT_COLUMN)}) = array{_DEFAULT_WEIGHTING}"
    ).selectExpr("wallet", "place AS usual_place")
    placeholders = scores.sparkSession.range(1).selectExpr(
        _explode_weightings_sql(dict.fromkeys(_WEIGHTINGS, 0.0))
    )
    entries = union_all([alerts.join(default_alerts, "wallet", "left"), placeholders])
    entries_by_length = entries.withColumn(
        "top_k", F.explode(F.lit(sorted(set(lengths))))
    )
    counts = entries_by_length.groupBy(*_SIGNAL_BY_WEIGHT_COLUMN, "top_k").agg(
        *exprs(
            "count_if(place <= top_k) AS alerts",
            f"count_if(place <= top_k AND wallet_label = {ILLICIT}) AS illicit_alerts",
            f"count_if(place <= top_k AND wallet_label = {LICIT}) AS licit_alerts",
            "count_if(place <= top_k AND usual_place <= top_k) AS shared_with_default",
        )
    )
    hit_rate = f"{safe_divide('illicit_alerts', 'alerts')} AS hit_rate"
    return counts.selectExpr(
        "* EXCEPT (shared_with_default)", hit_rate, "shared_with_default"
    )


def _score_lower_bounds(wallets: DataFrame, k: int) -> dict[Weighting, float]:
    """Return a lower bound on the top ``k`` scores of each weighting. Collects five top-k lists to the driver."""
    sort_exprs = *_SIGNAL_BY_WEIGHT_COLUMN.values(), " + ".join(
        _SIGNAL_BY_WEIGHT_COLUMN.values()
    )
    top_wallets = union_all(
        wallets.orderBy(F.expr(sort_expr).desc(), "wallet").limit(k)
        for sort_expr in sort_exprs
    )
    signals = (
        top_wallets.distinct()
        .select(*_SIGNAL_BY_WEIGHT_COLUMN.values())
        .toPandas()
        .to_numpy(float)
    )
    if len(signals) < k:
        return dict.fromkeys(
            _WEIGHTINGS, signals.min(initial=0.0) - _ROUNDING_TOLERANCE
        )
    blended = _WEIGHTINGS @ signals.T / 10
    blended.sort()
    return dict(zip(_WEIGHTINGS, blended[:, -k] - _ROUNDING_TOLERANCE))


def _explode_weightings_sql(lower_bounds: Mapping[Weighting, float]) -> str:
    rows = (
        f"struct({', '.join(map(str, tenths))}, {double(bound)})"
        for tenths, bound in lower_bounds.items()
    )
    return f"inline(array({', '.join(rows)})) AS ({', '.join(_SIGNAL_BY_WEIGHT_COLUMN)}, floor)"


def _candidate_filter_sql(lower_bounds: Mapping[Weighting, float]) -> str:
    """Build a SQL predicate that holds for every wallet that reaches at least one lower bound.

    The four single-signal bounds are lowered by a common margin until no weighted sum of them exceeds its weighting's
    bound. Weights are non-negative, so a wallet below all four thresholds is below every bound.
    """
    weights = np.array(list(lower_bounds)) / 10
    bounds = np.array(list(lower_bounds.values()))
    signal_bounds = bounds[weights.argmax(axis=0)]
    thresholds = (
        signal_bounds - (weights @ signal_bounds - bounds).max() - _ROUNDING_TOLERANCE
    )
    conditions = (
        f"{signal} < {double(threshold)}"
        for signal, threshold in zip(_SIGNAL_BY_WEIGHT_COLUMN.values(), thresholds)
    )
    return (
        f"NOT ({' AND '.join(conditions)})" if np.isfinite(thresholds).all() else "true"
    )


def _build_alert_lists(
    wallets: DataFrame, lower_bounds: Mapping[Weighting, float], k: int
) -> DataFrame:
    score_sql = f"({' + '.join(f'{weight_col} * {signal}' for weight_col, signal in _SIGNAL_BY_WEIGHT_COLUMN.items())}) / 10 AS score"
    weighted = wallets.where(_candidate_filter_sql(lower_bounds)).selectExpr(
        "*", _explode_weightings_sql(lower_bounds)
    )
    candidates = weighted.selectExpr("*", score_sql).where("score >= floor")
    rank = F.row_number().over(
        Window.partitionBy(*_SIGNAL_BY_WEIGHT_COLUMN).orderBy(*ranking_order("score"))
    )
    return candidates.select(
        *_SIGNAL_BY_WEIGHT_COLUMN, "wallet", "wallet_label", rank.alias("place")
    ).where(f"place <= {k}")
