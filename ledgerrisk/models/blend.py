"""The final risk score: a weighted sum of anomaly, classifier, cluster and red-flag signals."""

from pyspark.sql import DataFrame

from ledgerrisk.defaults import BLEND_WEIGHTS, BlendWeights
from ledgerrisk.functions.numbers import ranking_order
from ledgerrisk.functions.sql import double
from ledgerrisk.models.boosting import PROBABILITY_SQL
from ledgerrisk.models.isolation import (
    ANOMALY_RANGE,
    raw_anomaly_score,
    scaled_anomaly_score,
)
from ledgerrisk.models.trees import Tree, leaf_value_sum
from ledgerrisk.operators.clusters import with_cluster_risk
from ledgerrisk.operators.network import REDFLAG_RANGES, with_redflags
from ledgerrisk.operators.ranking import top_ranked, with_rank
from ledgerrisk.schemas import FEATURES, SCORES
from ledgerrisk.sources.scratch import stage_measured


def compute_risk_scores(
    features: DataFrame,
    clusters: DataFrame,
    classifier: list[Tree],
    forest: list[Tree],
    weights: BlendWeights = BLEND_WEIGHTS,
    label_filter: str = "true",
) -> DataFrame:
    """Replace the twelve feature columns with the four signals and their blend, keeping all other columns.

    Both models run in a single pass, which also collects the ranges used to scale two of the signals.
    ``label_filter`` is a SQL predicate selecting the wallets whose labels count towards cluster risk.
    """
    passthrough_cols = [name for name in features.columns if name not in FEATURES]
    predictions = features.select(
        *passthrough_cols,
        "ip_reuse_score",
        "burst_ratio",
        "geo_asn_diversity",
        leaf_value_sum(classifier).alias("log_odds"),
        raw_anomaly_score(forest).alias("raw_score"),
    )
    signals, ranges = stage_measured(
        with_cluster_risk(predictions, clusters, label_filter),
        **ANOMALY_RANGE,
        **REDFLAG_RANGES,
    )
    blend_sql = " + ".join(
        f"{double(weight)} * {signal}" for signal, weight in weights._asdict().items()
    )
    return (
        with_redflags(signals, ranges)
        .selectExpr(
            "*",
            scaled_anomaly_score(ranges),
            PROBABILITY_SQL,
            f"{blend_sql} AS final_score",
        )
        .select(*passthrough_cols, *SCORES)
    )


def rank_by_risk(scores: DataFrame) -> DataFrame:
    """Rank all scored wallets by descending risk and add ``risk_rank``."""
    return with_rank(scores, ranking_order("final_score"), "risk_rank")


def riskiest(scores: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows of ``rank_by_risk`` without a full sort."""
    if "risk_rank" in scores.columns:
        return scores.filter(f"risk_rank <= {k}").limit(k)
    return top_ranked(scores, ranking_order("final_score"), k, "risk_rank")
