"""The graph queries as DuckDB SQL. Wallet pairs are fully enumerated, which is only feasible for small ledgers."""

from ledgerrisk.queries.ingest_sql import PAYMENTS, RESOLVED_LABELS
from ledgerrisk.queries.statements import Statement

VERTICES = Statement(
    "vertices",
    """
    SELECT id, type, address, txid, amount_btc, "timestamp", tx_class, ip, country, asn FROM (
        SELECT DISTINCT 'wallet::' || address AS id, 'wallet' AS type, address
        FROM (SELECT unnest([src_wallet, dst_wallet]) AS address FROM payments)
        UNION ALL BY NAME
        SELECT 'tx::' || txid AS id, 'transaction' AS type, txid, amount_btc, "timestamp", tx_class
        FROM payments
        UNION ALL BY NAME
        SELECT 'ip::' || ip AS id, 'ip' AS type, ip, country, asn
        FROM (SELECT unnest([src_ip, dst_ip]) AS ip, * FROM payments)
        QUALIFY row_number() OVER (PARTITION BY ip ORDER BY "timestamp" DESC, txid DESC) = 1)
    """,
    PAYMENTS,
)

EDGES = Statement(
    "edges",
    """
    SELECT * FROM (
        SELECT 'wallet::' || src_wallet AS src, 'tx::' || txid AS dst, 'SENT' AS relation, "timestamp"
        FROM payments
        UNION ALL SELECT 'tx::' || txid, 'wallet::' || dst_wallet, 'SENT', "timestamp" FROM payments
        UNION ALL SELECT 'wallet::' || src_wallet, 'ip::' || src_ip, 'USED_IP', NULL FROM payments
        UNION ALL SELECT 'wallet::' || dst_wallet, 'ip::' || dst_ip, 'USED_IP', NULL FROM payments)
    """,
    PAYMENTS,
)

GRAPH_SIZE = Statement(
    "graph_size",
    """
    SELECT 'vertex' AS element, kind, (SELECT count(*) FROM vertices WHERE kind IN (type, 'all')) AS n
    FROM (SELECT unnest(['wallet', 'transaction', 'ip', 'all']) AS kind)
    UNION ALL
    SELECT 'edge', kind, (SELECT count(*) FROM edges WHERE kind IN (relation, 'all'))
    FROM (SELECT unnest(['SENT', 'USED_IP', 'all']) AS kind)
    """,
    VERTICES,
    EDGES,
)

IP_USES = Statement(
    "ip_uses",
    """
    SELECT DISTINCT unnest([src_wallet, dst_wallet]) AS wallet, unnest([src_ip, dst_ip]) AS ip FROM payments
    """,
    PAYMENTS,
)

IP_PAIRS = Statement(
    "ip_pairs",
    """
    SELECT a.wallet, b.wallet AS neighbor, count(*) AS shared_ips
    FROM ip_uses a JOIN ip_uses b ON a.ip = b.ip AND a.wallet != b.wallet GROUP BY ALL
    """,
    IP_USES,
)

IP_NEIGHBORS = Statement(
    "ip_neighbors",
    "SELECT lookup_id, wallet, neighbor, shared_ips FROM wallet_lookups JOIN ip_pairs USING (wallet)",
    IP_PAIRS,
)

IP_DEGREES = Statement(
    "ip_degrees",
    """
    SELECT wallet, count(*) AS ips, (SELECT count(*) FROM ip_pairs p WHERE p.wallet = u.wallet) AS neighbors
    FROM ip_uses u GROUP BY wallet
    """,
    IP_PAIRS,
)

IP_TRANSFERS = Statement(
    "ip_transfers",
    """
    SELECT src_wallet, dst_wallet, shared_ips, count(*) AS payments, coalesce(sum(amount_btc), 0) AS total_btc
    FROM payments JOIN ip_pairs ON wallet = src_wallet AND neighbor = dst_wallet GROUP BY ALL
    """,
    IP_PAIRS,
)

LINKS = Statement(
    "links",
    """
    SELECT if(src LIKE 'tx::%', dst, src) AS wallet_id, if(src LIKE 'tx::%', src, dst) AS other_id, relation,
           if(relation = 'SENT', 1, count(*)) AS multiplicity
    FROM edges GROUP BY 1, 2, 3
    """,
    EDGES,
)

EGO_WALKS = Statement(
    "ego_walks",
    """
    SELECT lookup_id, least(greatest(coalesce(radius, 2), 1), 3) AS radius, id, 0 AS hops
    FROM wallet_lookups JOIN vertices ON address = wallet
    UNION
    SELECT lookup_id, radius, b, hops + 1
    FROM ego_walks JOIN (SELECT unnest([src, dst]) AS a, unnest([dst, src]) AS b FROM edges) ON a = id
    WHERE hops < radius
    """,
    VERTICES,
    EDGES,
)

EGO_VERTICES = Statement(
    "ego_vertices",
    "SELECT lookup_id, id, min(hops) AS hops FROM ego_walks GROUP BY ALL",
    EGO_WALKS,
)

EGO_SUBGRAPHS = Statement(
    "ego_subgraphs",
    """
    SELECT a.lookup_id, links.*,
           (SELECT count(*) FROM ego_vertices v WHERE v.lookup_id = a.lookup_id) AS node_count,
           (sum(multiplicity) OVER (PARTITION BY a.lookup_id))::BIGINT AS edge_count
    FROM ego_vertices a JOIN links ON wallet_id = a.id
    SEMI JOIN ego_vertices b ON b.lookup_id = a.lookup_id AND b.id = other_id
    """,
    EGO_VERTICES,
    LINKS,
)

SMALLER_MEMBERS = Statement(
    "smaller_members",
    """
    SELECT wallet, wallet AS member FROM ip_uses
    WHERE wallet NOT IN (SELECT wallet FROM ip_pairs WHERE neighbor < wallet)
    UNION
    SELECT neighbor, member FROM smaller_members JOIN ip_pairs USING (wallet) WHERE member < neighbor
    """,
    IP_PAIRS,
)

IP_COMPONENTS = Statement(
    "ip_components",
    """
    SELECT wallet, min(member) AS component, count(*) OVER (PARTITION BY min(member)) AS component_size
    FROM smaller_members GROUP BY wallet
    """,
    SMALLER_MEMBERS,
)

CLUSTER_RISKS = Statement(
    "cluster_risks",
    """
    SELECT wallet, wallet_label,
           count(*) FILTER (wallet_label IN (1, 2)) OVER others AS other_labeled,
           count(*) FILTER (wallet_label = 1) OVER others AS other_illicit,
           if(other_labeled = 0, 0, other_illicit / other_labeled) AS cluster_risk
    FROM ip_components JOIN resolved_labels USING (wallet)
    WINDOW others AS (PARTITION BY component
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
    """,
    IP_COMPONENTS,
    RESOLVED_LABELS,
)

CLUSTER_SUMMARY = Statement(
    "cluster_summary",
    """
    SELECT * FROM (
        SELECT component, count(DISTINCT wallet) AS wallets, count(DISTINCT ip) AS ips,
               count(DISTINCT wallet) FILTER (wallet_label IN (1, 2)) AS labeled_wallets,
               count(DISTINCT wallet) FILTER (wallet_label = 1) AS illicit_wallets
        FROM ip_components JOIN resolved_labels USING (wallet) JOIN ip_uses USING (wallet) GROUP BY component)
    JOIN (
        SELECT component, coalesce(sum(amount_btc) FILTER (origin = target), 0) AS btc_internal,
               coalesce(sum(amount_btc) FILTER (origin != component), 0) AS btc_in,
               coalesce(sum(amount_btc) FILTER (target != component), 0) AS btc_out,
               min("timestamp") AS first_seen, max("timestamp") AS last_seen
        FROM (SELECT s.component AS origin, d.component AS target, amount_btc, "timestamp",
                     unnest(list_distinct([s.component, d.component])) AS component
              FROM payments JOIN ip_components s ON s.wallet = src_wallet
              JOIN ip_components d ON d.wallet = dst_wallet)
        GROUP BY component) USING (component)
    """,
    IP_COMPONENTS,
    RESOLVED_LABELS,
)

FUNDING_LINKS = Statement(
    "funding_links",
    "SELECT DISTINCT txid1, txid2 FROM txs_edgelist WHERE txid1 != txid2",
)

FUNDING_PATHS = Statement(
    "funding_paths",
    """
    SELECT txid1 AS source, txid2 AS target FROM funding_links
    UNION SELECT source, txid2 FROM funding_paths JOIN funding_links ON txid1 = target
    """,
    FUNDING_LINKS,
)

TRANSACTION_STRUCTURE = Statement(
    "transaction_structure",
    """
    SELECT txid,
           (SELECT count(DISTINCT input_address) FROM addr_tx i WHERE i.txid = t.txid) AS num_input_addresses,
           (SELECT count(DISTINCT output_address) FROM tx_addr o WHERE o.txid = t.txid) AS num_output_addresses,
           (SELECT count(*) FROM funding_links WHERE txid2 = t.txid) AS in_degree,
           (SELECT count(*) FROM funding_links WHERE txid1 = t.txid) AS out_degree,
           (loop_id IS NOT NULL)::INT AS loop_flag, loop_id, loop_size
    FROM (SELECT txid FROM addr_tx UNION SELECT txid FROM tx_addr
          UNION SELECT unnest([txid1, txid2]) FROM txs_edgelist) t
    LEFT JOIN (SELECT there.source AS txid, min(there.target) AS loop_id, count(*) AS loop_size
               FROM funding_paths there
               JOIN funding_paths back ON back.source = there.target AND back.target = there.source
               GROUP BY there.source) USING (txid)
    WHERE txid IS NOT NULL
    """,
    FUNDING_PATHS,
)
