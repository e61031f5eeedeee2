"""Queries over the graph of wallets, transactions and IPs."""

from pyspark.sql import DataFrame, SparkSession

from ledgerrisk.models.embedding import embedding_clusters, index_recall
from ledgerrisk.operators import (
    clusters,
    exposure,
    graph,
    shared_ips,
    structure,
    traversal,
)
from ledgerrisk.plans import prepare
from ledgerrisk.plans.analysis import Analysis
from ledgerrisk.sources.ledger import RawFolder
from ledgerrisk.sources.outputs import OutputFolder


def build_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the payments and the graph built from them, and return the vertex and edge counts."""
    output_folder = OutputFolder.at(spark, output)
    output_folder.write("payments", Analysis(spark, data_dir).ingest_plan)
    return prepare.build_graph(output_folder)


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wallet, transaction and IP vertices with their attributes."""
    return graph.vertices(Analysis(spark, data_dir).payments)


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SENT edges between wallets and transactions, and the USED_IP edges from wallets to IPs."""
    return Analysis(spark, data_dir).edges


def shared_ip_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the other wallets that share an IP with each requested wallet."""
    analysis = Analysis(spark, data_dir)
    return shared_ips.shared_ip_neighbors(analysis.lookups, analysis.ip_uses)


def shared_ip_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other wallets that each wallet shares an IP with."""
    return shared_ips.shared_ip_degrees(Analysis(spark, data_dir).ip_uses)


def shared_ip_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments between wallets that share an IP, a sign of one operator moving its own funds."""
    analysis = Analysis(spark, data_dir)
    return shared_ips.shared_ip_transfers(analysis.payments, analysis.ip_uses)


def top_ip_reuser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check the graph against the features: the top IP reuser must have neighbors and a path."""
    analysis = Analysis(spark, data_dir)
    return shared_ips.top_ip_reuser(analysis.payments, analysis.ip_uses)


def shortest_link_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a shortest path through payments and shared IPs between each requested pair of wallets."""
    analysis = Analysis(spark, data_dir)
    return traversal.shortest_paths(analysis.lookups, analysis.adjacency)


def ego_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ego subgraph of each requested wallet, with its vertex and edge counts."""
    analysis = Analysis(spark, data_dir)
    return traversal.ego_subgraphs(analysis.lookups, analysis.adjacency)


def illicit_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's distance to the nearest other known-illicit wallet."""
    analysis = Analysis(spark, data_dir)
    return traversal.illicit_proximity(analysis.labels, analysis.adjacency)


def illicit_fund_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each wallet's inflow comes from known-illicit payments, directly or via other wallets."""
    return exposure.fund_exposure(Analysis(spark, data_dir).payments)


def ip_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group wallets into connected components by shared IPs."""
    return clusters.label_components(Analysis(spark, data_dir).clusters)


def co_spend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses by co-spending, as on-chain evidence to compare with the shared-IP clusters."""
    return clusters.label_components(
        clusters.co_spend_clusters(RawFolder(spark, data_dir).table("addr_tx"))
    )


def cluster_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the illicit share among the other labeled wallets in each wallet's cluster."""
    analysis = Analysis(spark, data_dir)
    return clusters.with_cluster_risk(analysis.labels, analysis.clusters)


def ip_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each shared-IP cluster (a possible operator): size, labels, and inbound, outbound and internal BTC."""
    analysis = Analysis(spark, data_dir)
    return clusters.cluster_summary(
        analysis.payments, analysis.ip_uses, analysis.clusters, analysis.labels
    )


def wallet_embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a random-walk embedding per wallet and cluster the embeddings by density."""
    return embedding_clusters(Analysis(spark, data_dir).adjacency.links)


def embedding_index_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the clustering index's recall of neighboring wallet pairs against an exact search."""
    return index_recall(Analysis(spark, data_dir).adjacency.links)


def transaction_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each transaction's address counts, degrees and cycle membership, unnamed in the anonymized export."""
    return structure.transaction_structure(
        *RawFolder(spark, data_dir).tables("addr_tx", "tx_addr", "txs_edgelist")
    )
