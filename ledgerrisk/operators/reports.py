"""Investigator-facing reports and lookups on scored wallets.

``scores`` has one row per wallet with its label and five scores; ``risk`` also has the ``risk_rank``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerrisk.defaults import HIGH_RISK_SCORE, TOP_K
from ledgerrisk.functions.numbers import COMPARISON_DECIMALS, ranking_order
from ledgerrisk.functions.sql import double, exprs
from ledgerrisk.functions.wording import label_name
from ledgerrisk.operators.graph import vertex_id
from ledgerrisk.operators.labels import IS_ILLICIT, IS_LABELED
from ledgerrisk.operators.ranking import with_rank
from ledgerrisk.operators.skew import skew_join
from ledgerrisk.schemas import FEATURES, ILLICIT, LICIT, SCORES, UNKNOWN


def overview(risk: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return summary metrics for a scoring run. Unlabeled wallets among the top ``k`` count as misses."""
    return risk.selectExpr(
        "count(*) AS wallets_scored",
        f"count_if({IS_LABELED}) AS labeled_wallets",
        f"count_if({IS_ILLICIT}) AS illicit_wallets",
        f"least(count(*), {k}) AS k",
        f"count_if({IS_ILLICIT} AND risk_rank <= {k}) AS illicit_in_top_k",
        "try_divide(illicit_in_top_k, k) AS hit_rate",
        "min(iso_score) AS min_iso_score",
        "max(iso_score) AS max_iso_score",
        "min(cluster_risk) AS min_cluster_risk",
        "max(cluster_risk) AS max_cluster_risk",
        "count_if(cluster_risk > 0) AS wallets_with_cluster_risk",
    )


def score_histogram(scores: DataFrame, bins: int = 20) -> DataFrame:
    """Wallets per label and equal bin of the final score, empty bins included."""
    labels = ILLICIT, LICIT, UNKNOWN
    binned = scores.filter(f"wallet_label IN {labels}").selectExpr(
        "wallet_label",
        f"int(least(floor({bins} * round(final_score, {COMPARISON_DECIMALS})) + 1, {bins})) AS bin",
        "1 AS wallets",
    )
    empty_bins = scores.sparkSession.range(1, bins + 1, numPartitions=1).selectExpr(
        f"explode(array{labels})", "int(id)", "0"
    )
    return (
        binned.union(empty_bins)
        .groupBy("wallet_label", "bin")
        .agg(
            *exprs(
                f"(bin - 1) / {bins} AS bin_low",
                f"bin / {bins} AS bin_high",
                "sum(wallets) AS wallets",
            )
        )
    )


def search(scores: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return the wallets whose address matches each regex, ignoring ASCII case, ranked by descending risk."""
    patterns = list(dict.fromkeys(patterns))
    match_exprs = [
        F.when(F.col("wallet").rlike(f"(?id){pattern}"), pattern)
        for pattern in patterns
    ]
    matches = scores.select(
        F.explode(F.array_compact(F.array(*match_exprs))).alias("pattern"),
        "wallet",
        "wallet_label",
        "final_score",
    )
    # Use one global sort for all patterns: a window partitioned by pattern would sort every wallet in one task.
    ranked = with_rank(matches, ["pattern", *ranking_order("final_score")], "place")
    first_ranks = ranked.groupBy("pattern").agg(*exprs("min(place) AS first_place"))
    return ranked.join(
        F.broadcast(first_ranks.limit(len(patterns))), "pattern"
    ).selectExpr(
        "pattern",
        "wallet",
        "place - first_place + 1 AS result_rank",
        "wallet_label",
        "final_score",
    )


def with_feature_values(risk: DataFrame, features: DataFrame) -> DataFrame:
    """Join ranked wallets to their feature values and add a human-readable label."""
    return risk.join(features.drop("wallet_label"), "wallet").selectExpr(
        "risk_rank",
        "wallet",
        f"{label_name('wallet_label')} AS label_text",
        *SCORES,
        *FEATURES,
    )


def wallet_profiles(
    lookups: DataFrame, risk: DataFrame, features: DataFrame
) -> DataFrame:
    """Return the label, rank, scores and features for each lookup; all null if its wallet was not scored."""
    requests = lookups.select("lookup_id", "wallet")
    wallet_keys = requests.select("wallet").distinct()
    profiles = with_feature_values(
        *(table.join(wallet_keys, "wallet", "left_semi") for table in (risk, features))
    )
    return skew_join(requests, profiles, "wallet", "left").selectExpr(
        "lookup_id",
        "wallet",
        "risk_rank IS NOT NULL AS found",
        "label_text",
        "risk_rank",
        *SCORES,
        *FEATURES,
    )


def neighborhood_risk(
    ego_vertices: DataFrame, scores: DataFrame, threshold: float = HIGH_RISK_SCORE
) -> DataFrame:
    """Join risk scores onto materialized ego network vertices. Only wallet vertices have a score."""
    vertex_scores = scores.selectExpr(
        f"{vertex_id('wallet', 'wallet')} AS id", "final_score"
    )
    return skew_join(ego_vertices, vertex_scores, "id", "left").selectExpr(
        "lookup_id",
        "id",
        "type",
        "hops",
        "hops = 0 AS is_center",
        "final_score",
        f"coalesce(final_score > {double(threshold)}, false) AS high_risk",
    )
