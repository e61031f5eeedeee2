"""The feature queries as DuckDB SQL. Time windows and chains are computed by brute force."""

from ledgerrisk.queries.ingest_sql import PAYMENTS, RESOLVED_LABELS
from ledgerrisk.queries.statements import Statement
from ledgerrisk.schemas import FEATURES, NAMED_TX_FEATURES

FLOW_STATS = Statement(
    "flow_stats",
    """
    SELECT wallet, role, count(*) AS num_tx, coalesce(sum(amount_btc), 0) AS total_btc,
           count(DISTINCT other) AS counterparties,
           min("timestamp") AS first_seen, max("timestamp") AS last_seen
    FROM (SELECT src_wallet AS wallet, 'sent' AS role, dst_wallet AS other, * FROM payments
          UNION ALL SELECT dst_wallet, 'received', src_wallet, * FROM payments)
    GROUP BY wallet, role
    """,
    PAYMENTS,
)

WALLET_ACTIVITY = Statement(
    "wallet_activity",
    """
    SELECT wallet, max(if(role = 'received', counterparties, 0)) AS fan_in,
           max(if(role = 'sent', counterparties, 0)) AS fan_out,
           sum(total_btc) AS total_btc_volume, sum(num_tx)::BIGINT AS num_tx_total,
           sum(total_btc) / sum(num_tx) AS avg_tx_value,
           (epoch_us(max(last_seen)) - epoch_us(min(first_seen))) / 86400e6 AS active_lifespan_days
    FROM flow_stats GROUP BY wallet
    """,
    FLOW_STATS,
)

SENDERS_PER_IP = Statement(
    "senders_per_ip",
    "SELECT src_ip AS ip, count(DISTINCT src_wallet) AS senders, count(*) AS payments FROM payments GROUP BY 1",
    PAYMENTS,
)

BURST_RATIOS = Statement(
    "burst_ratios",
    """
    SELECT wallet, sends, inside AS busiest_sends, opened AS busiest_start,
           if(sends = 1, 0, round_even(inside * 10000 / sends, 0) / 10000) AS burst_ratio
    FROM (SELECT src_wallet AS wallet, "timestamp" AS opened,
                 count(*) OVER (PARTITION BY src_wallet) AS sends,
                 count(*) OVER (PARTITION BY src_wallet ORDER BY epoch_us("timestamp")
                                RANGE BETWEEN CURRENT ROW AND 86400000000 FOLLOWING) AS inside
          FROM payments)
    QUALIFY row_number() OVER (PARTITION BY wallet ORDER BY inside DESC, opened) = 1
    """,
    PAYMENTS,
)

SENDER_ORIGINS = Statement(
    "sender_origins",
    """
    SELECT src_wallet AS wallet, max(senders) AS ip_reuse_score,
           count(DISTINCT country) AS geo_country_diversity, count(DISTINCT asn) AS geo_asn_diversity
    FROM payments JOIN senders_per_ip ON ip = src_ip GROUP BY src_wallet
    """,
    SENDERS_PER_IP,
)

NETWORK_FEATURES = Statement(
    "network_features",
    """
    SELECT wallet, ip_reuse_score, burst_ratio, geo_country_diversity, geo_asn_diversity
    FROM sender_origins JOIN burst_ratios USING (wallet)
    """,
    SENDER_ORIGINS,
    BURST_RATIOS,
)

PEEL_CHAINS = Statement(
    "peel_chains",
    """
    SELECT [src_wallet] AS senders, dst_wallet, "timestamp", amount_btc
    FROM payments WHERE amount_btc IS NOT NULL
    UNION ALL
    SELECT list_append(c.senders, p.src_wallet), p.dst_wallet, p."timestamp", p.amount_btc
    FROM peel_chains c JOIN payments p ON p.src_wallet = c.dst_wallet
    WHERE p."timestamp" >= c."timestamp" AND p.amount_btc <= c.amount_btc * 1.05::DOUBLE
      AND NOT list_contains(c.senders, p.src_wallet)
    """,
    PAYMENTS,
)

PEEL_DEPTHS = Statement(
    "peel_depths",
    """
    SELECT wallet, max(depth) AS peel_chain_depth
    FROM (SELECT senders[1] AS wallet, len(senders) AS depth FROM peel_chains
          UNION ALL SELECT src_wallet, 0 FROM payments)
    GROUP BY wallet
    """,
    PEEL_CHAINS,
)

LINK_CHAINS = Statement(
    "link_chains",
    """
    SELECT txid, "timestamp", amount_btc, if(amount_btc IS NULL, 0, 1)::BIGINT AS depth FROM payments
    UNION
    SELECT p.txid, p."timestamp", p.amount_btc, c.depth + 1
    FROM link_chains c JOIN txs_edgelist ON txid2 = c.txid JOIN payments p ON p.txid = txid1
    WHERE c."timestamp" > p."timestamp" AND c.amount_btc <= p.amount_btc * 1.05::DOUBLE
    """,
    PAYMENTS,
)

LINK_DEPTHS = Statement(
    "link_depths",
    "SELECT txid, max(depth) AS chain_depth FROM link_chains GROUP BY txid",
    LINK_CHAINS,
)

_METRIC_MEAN_EXPRS = ", ".join(
    f"avg(e.{name}) FILTER (NOT isnan(e.{name})) AS {name}"
    for name in NAMED_TX_FEATURES
)

EXPORT_METRIC_MEANS = Statement(
    "figure_means",
    f"SELECT src_wallet AS wallet, {_METRIC_MEAN_EXPRS} FROM payments JOIN first_entries e USING (txid) GROUP BY 1",
    PAYMENTS,
)

WALLET_FEATURES = Statement(
    "wallet_features",
    f"""
    SELECT wallet, {", ".join(f"coalesce({name}, 0) AS {name}" for name in FEATURES)}, wallet_label
    FROM wallet_activity
    JOIN resolved_labels USING (wallet)
    LEFT JOIN peel_depths USING (wallet)
    LEFT JOIN network_features USING (wallet)
    LEFT JOIN (SELECT src_wallet AS wallet, avg(fee_btc) AS fee_btc FROM payments GROUP BY 1) USING (wallet)
    """,
    WALLET_ACTIVITY,
    RESOLVED_LABELS,
    PEEL_DEPTHS,
    NETWORK_FEATURES,
)

FEATURE_SUMMARY = Statement(
    "feature_summary",
    """
    SELECT column_name, avg(x) AS mean_value, min(x) AS min_value, max(x) AS max_value
    FROM wallet_features UNPIVOT (x FOR column_name IN (COLUMNS(* EXCLUDE wallet)))
    GROUP BY column_name
    """,
    WALLET_FEATURES,
)

FEATURES_BY_LABEL = Statement(
    "features_by_label",
    """
    SELECT wallet_label, count(*) AS wallets, avg(fan_in) AS mean_fan_in, avg(fan_out) AS mean_fan_out,
           avg(ip_reuse_score) AS mean_ip_reuse_score, avg(burst_ratio) AS mean_burst_ratio,
           avg(geo_asn_diversity) AS mean_geo_asn_diversity
    FROM wallet_features GROUP BY wallet_label
    """,
    WALLET_FEATURES,
)

MIN_MAX_SCALED = """if(max({0}) OVER () - min({0}) OVER () < 1e-9, 0,
                       ({0} - min({0}) OVER ()) / (max({0}) OVER () - min({0}) OVER ()))"""

REDFLAGS = Statement(
    "redflags",
    f"""
    SELECT *, (ip_reuse_scaled + burst_ratio + asn_diversity_scaled) / 3 AS network_redflags
    FROM (SELECT wallet, {MIN_MAX_SCALED.format("ip_reuse_score")} AS ip_reuse_scaled, burst_ratio,
                 {MIN_MAX_SCALED.format("geo_asn_diversity")} AS asn_diversity_scaled
          FROM wallet_features)
    """,
    WALLET_FEATURES,
)

TOP_REDFLAGS = Statement(
    "top_redflags",
    """
    SELECT row_number() OVER (ORDER BY round(network_redflags, 9) DESC, wallet) AS redflag_rank, wallet,
           network_redflags, ip_reuse_score, f.burst_ratio, geo_asn_diversity, num_tx_total, total_btc_volume
    FROM redflags JOIN wallet_features f USING (wallet)
    QUALIFY redflag_rank <= 20
    """,
    REDFLAGS,
)
