"""Cluster wallets that share IPs and may therefore belong to the same operator."""

from pyspark.sql import DataFrame

from ledgerrisk.functions.sql import exprs, safe_divide, union_all
from ledgerrisk.operators.components import group_by_shared_values
from ledgerrisk.operators.labels import IS_ILLICIT, IS_LABELED
from ledgerrisk.operators.skew import hot_keys, shuffle_strategy, skew_join
from ledgerrisk.sources.scratch import stage


def ip_clusters(wallet_ips: DataFrame) -> DataFrame:
    """Assign an opaque ``cluster`` ID to every wallet in the distinct (wallet, ip) pairs and stage the result."""
    return stage(group_by_shared_values(stage(wallet_ips), "wallet", "ip"))


def co_spend_clusters(inputs: DataFrame) -> DataFrame:
    """Cluster addresses that fund the same transaction, which implies a common signer. Output is as in ``ip_clusters``."""
    spends = inputs.selectExpr("input_address AS wallet", "txid").dropna().distinct()
    return stage(group_by_shared_values(stage(spends), "wallet", "txid"))


def label_components(clusters: DataFrame) -> DataFrame:
    """Replace the opaque cluster ID with the cluster's smallest address, and add the cluster size."""
    components = clusters.groupBy("cluster").agg(
        *exprs("min(wallet) AS component", "count(*) AS component_size")
    )
    return skew_join(clusters, components, "cluster").drop("cluster")


def with_cluster_risk(
    wallets: DataFrame, clusters: DataFrame, voters: str = "true"
) -> DataFrame:
    """Add the illicit fraction among the *other* labeled wallets in each wallet's cluster.

    A wallet's own label is excluded to prevent target leakage. ``voters`` is a SQL predicate
    that restricts which wallets' labels count, for instance to the training split.
    """
    is_eligible = f"coalesce({voters}, false)"
    labeled_flag = f"int({is_eligible} AND {IS_LABELED})"
    illicit_flag = f"int({is_eligible} AND {IS_ILLICIT})"
    strategy = shuffle_strategy(clusters)
    members = wallets.join(clusters.hint(strategy), "wallet")
    label_counts = members.groupBy("cluster").agg(
        *exprs(f"sum({labeled_flag}) AS labeled", f"sum({illicit_flag}) AS illicit")
    )
    return skew_join(
        members,
        label_counts,
        "cluster",
        hot_left=hot_keys(clusters, "cluster"),
        strategy=strategy,
    ).selectExpr(
        *wallets.columns,
        f"labeled - {labeled_flag} AS other_labeled",
        f"illicit - {illicit_flag} AS other_illicit",
        f"{safe_divide('other_illicit', 'other_labeled')} AS cluster_risk",
    )


def cluster_summary(
    payments: DataFrame, wallet_ips: DataFrame, clusters: DataFrame, labels: DataFrame
) -> DataFrame:
    """Summarize each cluster's wallet, IP and label counts and its internal, inbound and outbound BTC volume."""
    members = clusters.join(labels, "wallet").select(
        "cluster", "wallet", "wallet_label"
    )
    # All wallets that share an IP are in the same cluster, so any of them can represent that IP.
    ip_representatives = wallet_ips.groupBy("ip").agg(*exprs("min(wallet) AS wallet"))
    ip_counts = (
        ip_representatives.groupBy("wallet")
        .agg(*exprs("count(*) AS ips"))
        .join(clusters, "wallet")
        .drop("wallet")
    )
    totals = (
        union_all([members, ip_counts, _cluster_flows(payments, clusters)])
        .groupBy("cluster")
        .agg(
            *exprs(
                "min(wallet) AS component",
                "count(wallet) AS wallets",
                "sum(ips) AS ips",
                f"count_if({IS_LABELED}) AS labeled_wallets",
                f"count_if({IS_ILLICIT}) AS illicit_wallets",
                "coalesce(sum(if(internal AND sent, amount_btc, NULL)), 0D) AS btc_internal",
                "coalesce(sum(if(NOT internal AND NOT sent, amount_btc, NULL)), 0D) AS btc_in",
                "coalesce(sum(if(NOT internal AND sent, amount_btc, NULL)), 0D) AS btc_out",
                "min(timestamp) AS first_seen",
                "max(timestamp) AS last_seen",
            )
        )
    )
    return totals.drop("cluster")


def _cluster_flows(payments: DataFrame, clusters: DataFrame) -> DataFrame:
    """Emit two rows per payment: one for the sender's cluster and one for the receiver's."""
    flows = payments.select(
        "txid", "src_wallet", "dst_wallet", "amount_btc", "timestamp"
    )
    for endpoint in ("src", "dst"):
        membership = clusters.selectExpr(
            f"wallet AS {endpoint}_wallet", f"cluster AS {endpoint}_cluster"
        )
        flows = skew_join(
            flows,
            membership,
            f"{endpoint}_wallet",
            hot_left=hot_keys(payments, f"{endpoint}_wallet"),
        )
    return flows.selectExpr(
        "stack(2, src_cluster, true, dst_cluster, false) AS (cluster, sent)",
        "src_cluster = dst_cluster AS internal",
        "amount_btc",
        "timestamp",
    )
