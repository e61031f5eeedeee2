"""Build the vertex and edge tables for the graph of wallets, transactions and IPs.

Every edge has a wallet at one end, so two wallets linked by a payment or a shared IP are two hops apart.
"""

from pyspark.sql import DataFrame

from ledgerrisk.functions.sql import exprs, union_all
from ledgerrisk.schemas import VERTICES

# Vertex type -> id prefix.
ID_PREFIXES = {"wallet": "wallet::", "transaction": "tx::", "ip": "ip::"}
SENT, USED_IP = "SENT", "USED_IP"


def vertex_id(kind: str, key_expr: str) -> str:
    """Return SQL that builds a vertex id from an address, txid or IP."""
    return f"concat('{ID_PREFIXES[kind]}', {key_expr})"


def vertex_key(kind: str, id_expr: str) -> str:
    """Return SQL that extracts the address, txid or IP from a vertex id."""
    return f"substring({id_expr}, {len(ID_PREFIXES[kind]) + 1})"


def vertex_type(id_expr: str) -> str:
    """Return SQL that derives the vertex type from an id's prefix."""
    cases = (
        f"WHEN startswith({id_expr}, '{prefix}') THEN '{kind}'"
        for kind, prefix in ID_PREFIXES.items()
    )
    return f"CASE {' '.join(cases)} END"


def vertices(payments: DataFrame) -> DataFrame:
    """Return one row per vertex. Each IP takes its location from the latest payment it appears in."""
    wallets = payments.selectExpr(
        "explode(array(src_wallet, dst_wallet)) AS address"
    ).distinct()
    transactions = payments.select("txid", "amount_btc", "timestamp", "tx_class")
    ips = (
        payments.selectExpr("*", "explode(array(src_ip, dst_ip)) AS ip")
        .groupBy("ip")
        .agg(*exprs("max(struct(timestamp, txid, country, asn)) AS latest"))
        .select("ip", "latest.country", "latest.asn")
    )
    return union_all(
        df.selectExpr(
            f"{vertex_id(kind, df.columns[0])} AS id", f"'{kind}' AS type", "*"
        )
        for kind, df in {
            "wallet": wallets,
            "transaction": transactions,
            "ip": ips,
        }.items()
    ).select(*VERTICES)


def edges(payments: DataFrame) -> DataFrame:
    """Return four directed edges per payment: sender -> transaction -> receiver, and each wallet -> its IP."""
    sender = vertex_id("wallet", "src_wallet")
    receiver = vertex_id("wallet", "dst_wallet")
    transaction = vertex_id("transaction", "txid")
    sent_edges = payments.selectExpr(
        f"stack(2, {sender}, {transaction}, {transaction}, {receiver}) AS (src, dst)",
        f"'{SENT}' AS relation",
        "timestamp",
    )
    ip_edges = payments.selectExpr(
        f"stack(2, {sender}, {vertex_id('ip', 'src_ip')}, {receiver}, {vertex_id('ip', 'dst_ip')}) AS (src, dst)",
        f"'{USED_IP}' AS relation",
    )
    return union_all([sent_edges, ip_edges])


def graph_size(vertex_table: DataFrame, edge_table: DataFrame) -> DataFrame:
    """Count vertices by type and edges by relation, with an 'all' total row for each."""

    def count_by_kind(
        element: str, df: DataFrame, column: str, kinds: list[str]
    ) -> DataFrame:
        counts = [f"count_if({column} = '{kind}') AS `{kind}`" for kind in kinds]
        wide = df.selectExpr(f"'{element}' AS element", *counts, "count(*) AS `all`")
        return wide.unpivot("element", None, "kind", "n")

    return count_by_kind("vertex", vertex_table, "type", list(ID_PREFIXES)).union(
        count_by_kind("edge", edge_table, "relation", [SENT, USED_IP])
    )


def undirected_links(edge_table: DataFrame) -> DataFrame:
    """Return one row per pair of adjacent vertices, with the wallet first.

    ``multiplicity`` counts how often the wallet used an IP. The two edges of a self-payment are deduplicated.
    """
    src_is_wallet = f"startswith(src, '{ID_PREFIXES['wallet']}')"
    endpoints = (
        f"if({src_is_wallet}, src, dst) AS wallet_id",
        f"if({src_is_wallet}, dst, src) AS other_id",
    )
    return edge_table.groupBy(*exprs(*endpoints, "relation")).agg(
        *exprs(f"if(relation = '{SENT}', 1, count(*)) AS multiplicity")
    )


def ip_uses(edge_table: DataFrame) -> DataFrame:
    """Return the distinct (wallet, ip) pairs for both senders and receivers."""
    ip_edges = edge_table.filter(f"relation = '{USED_IP}'")
    pairs = ip_edges.selectExpr(
        f"{vertex_key('wallet', 'src')} AS wallet", f"{vertex_key('ip', 'dst')} AS ip"
    )
    return pairs.distinct()
