"""The reports over scored wallets as DuckDB SQL."""

from ledgerrisk.queries.graph_sql import EGO_VERTICES
from ledgerrisk.queries.ingest_sql import LABEL_NAME, PAYMENTS
from ledgerrisk.queries.scoring_sql import RANKED_WALLETS
from ledgerrisk.queries.statements import Statement
from ledgerrisk.schemas import FEATURES, SCORES

_LABEL_TEXT = LABEL_NAME.format("r.wallet_label") + " AS label_text"
_SCORES_AND_FEATURES = ", ".join([*SCORES, *FEATURES])

RISKIEST_WALLETS = Statement(
    "riskiest_wallets",
    f"""
    SELECT risk_rank, wallet, {_LABEL_TEXT}, {_SCORES_AND_FEATURES}
    FROM ranked_wallets r JOIN wallet_features USING (wallet) WHERE risk_rank <= 20
    """,
    RANKED_WALLETS,
)

WALLET_PROFILES = Statement(
    "wallet_profiles",
    f"""
    SELECT lookup_id, wallet, risk_rank IS NOT NULL AS found, {_LABEL_TEXT}, risk_rank, {_SCORES_AND_FEATURES}
    FROM wallet_lookups LEFT JOIN ranked_wallets r USING (wallet) LEFT JOIN wallet_features USING (wallet)
    """,
    RANKED_WALLETS,
)

OVERVIEW = Statement(
    "overview",
    """
    SELECT count(*) AS wallets_scored, count(*) FILTER (wallet_label IN (1, 2)) AS labeled_wallets,
           count(*) FILTER (wallet_label = 1) AS illicit_wallets, count(*) FILTER (risk_rank <= 20) AS k,
           count(*) FILTER (wallet_label = 1 AND risk_rank <= 20) AS illicit_in_top_k,
           avg((wallet_label = 1)::INT) FILTER (risk_rank <= 20) AS hit_rate,
           min(iso_score) AS min_iso_score, max(iso_score) AS max_iso_score,
           min(cluster_risk) AS min_cluster_risk, max(cluster_risk) AS max_cluster_risk,
           count(*) FILTER (cluster_risk > 0) AS wallets_with_cluster_risk
    FROM ranked_wallets
    """,
    RANKED_WALLETS,
)

SCORES_BY_LABEL = Statement(
    "scores_by_label",
    """
    SELECT wallet_label, count(*) AS wallets, avg(final_score) AS mean_final_score
    FROM ranked_wallets GROUP BY wallet_label
    """,
    RANKED_WALLETS,
)

SIGNAL_SEPARATION = Statement(
    "signal_separation",
    f"""
    WITH signals AS (SELECT wallet, wallet_label, signal, round(score, 9) AS score
                     FROM ranked_wallets UNPIVOT (score FOR signal IN ({", ".join(SCORES)})))
    SELECT signal, count(DISTINCT a.wallet) AS illicit_wallets, count(DISTINCT b.wallet) AS licit_wallets,
           avg((1 + sign(a.score - b.score)) / 2) AS roc_auc
    FROM (FROM signals WHERE wallet_label = 1) a FULL JOIN (FROM signals WHERE wallet_label = 2) b USING (signal)
    GROUP BY signal
    """,
    RANKED_WALLETS,
)

ALERT_RANKS = Statement(
    "alert_places",
    """
    SELECT i, g, c, r, wallet, wallet_label, row_number() OVER (PARTITION BY i, g, c, r ORDER BY
               round((i * iso_score + g * gbt_prob + c * cluster_risk + r * network_redflags) / 10, 9) DESC, wallet)
               AS place
    FROM (FROM range(11) a(i), range(11) b(g), range(11) d(c), range(11) e(r) WHERE i + g + c + r = 10)
    LEFT JOIN ranked_wallets ON true
    """,
    RANKED_WALLETS,
)

WEIGHT_SWEEP = Statement(
    "weight_sweep",
    """
    SELECT i::INT AS iso_tenths, g::INT AS gbt_tenths, c::INT AS cluster_tenths, r::INT AS redflag_tenths, top_k,
           count(wallet) AS alerts, count(*) FILTER (wallet_label = 1) AS illicit_alerts,
           count(*) FILTER (wallet_label = 2) AS licit_alerts, illicit_alerts / greatest(alerts, 1) AS hit_rate,
           count(*) FILTER (usual_place <= top_k) AS shared_with_default
    FROM alert_places JOIN (VALUES (20), (100), (1000)) lengths(top_k) ON place <= top_k
    LEFT JOIN (SELECT wallet, place AS usual_place FROM alert_places WHERE [i, g, c, r] = [3, 4, 2, 1]) USING (wallet)
    GROUP BY i, g, c, r, top_k
    """,
    ALERT_RANKS,
)

SCORE_HISTOGRAM = Statement(
    "score_histogram",
    """
    SELECT code::INT AS wallet_label, bin::INT AS bin, (bin - 1) / 20 AS bin_low, bin / 20 AS bin_high,
           (SELECT count(*) FROM ranked_wallets r
            WHERE r.wallet_label = code AND least(floor(20 * round(final_score, 9)) + 1, 20) = bins.bin)
               AS wallets
    FROM generate_series(1, 3) codes(code), generate_series(1, 20) bins(bin)
    """,
    RANKED_WALLETS,
)

SEARCH_RESULTS = Statement(
    "search_results",
    """
    SELECT pattern, wallet, row_number() OVER (PARTITION BY pattern ORDER BY risk_rank) AS result_rank,
           wallet_label, final_score
    FROM (SELECT unnest(['aB', '^ADDR_[x-z].*7', '']) AS pattern)
    JOIN ranked_wallets ON regexp_matches(wallet, pattern, 'i')
    """,
    RANKED_WALLETS,
)

NEIGHBORHOOD_RISK = Statement(
    "neighborhood_risk",
    """
    SELECT lookup_id, id, type, hops, hops = 0 AS is_center, final_score,
           (final_score > 0.7) IS TRUE AS high_risk
    FROM ego_vertices JOIN vertices USING (id) LEFT JOIN ranked_wallets ON wallet = address
    """,
    EGO_VERTICES,
    RANKED_WALLETS,
)

_EMPTY_LABEL_DIRECTORY = "SELECT 0 AS ord, '' AS address, 0 AS wallet_class WHERE false"
_HISTORICAL_RANKINGS = " UNION ALL ".join(
    f"SELECT {cutoff} AS cutoff, * FROM "
    + RANKED_WALLETS.narrowed(
        "payments", f'"timestamp" < {cutoff}', wallets=_EMPTY_LABEL_DIRECTORY
    )
    for cutoff in (
        "TIMESTAMP '2026-04-01'",
        "TIMESTAMP '2026-07-01'",
        "TIMESTAMP '2026-10-01'",
    )
)

BACKTEST = f"""
    SELECT cutoff, wallet, risk_rank, wallet_label, iso_score, gbt_prob, cluster_risk, network_redflags, final_score,
           count(txid) AS later_sends, count(*) FILTER (tx_class = 1) AS later_illicit_sends
    FROM ({_HISTORICAL_RANKINGS}) LEFT JOIN ({PAYMENTS}) ON src_wallet = wallet AND "timestamp" >= cutoff
    GROUP BY ALL
"""
