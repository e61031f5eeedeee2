"""Queries for wallet behavior features, by feature group and as the full feature table."""

from pyspark.sql import DataFrame, SparkSession

from ledgerrisk.defaults import TOP_K
from ledgerrisk.functions.numbers import ranking_order
from ledgerrisk.operators import (
    activity,
    bursts,
    ingest,
    labels,
    link_chains,
    network,
    peel_chains,
    profiles,
)
from ledgerrisk.operators.ranking import top_ranked
from ledgerrisk.plans import prepare
from ledgerrisk.plans.analysis import Analysis
from ledgerrisk.schemas import FEATURES, NAMED_TX_FEATURES
from ledgerrisk.sources.ledger import RawFolder
from ledgerrisk.sources.outputs import OutputFolder
from ledgerrisk.sources.scratch import new_checkpoint_path


def build_wallet_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the payments, then build and store the model input: twelve features and a label per wallet."""
    analysis = Analysis(spark, data_dir)
    folder = OutputFolder.at(spark, output)
    folder.write("payments", analysis.ingest_plan)
    return prepare.build_features(folder, analysis.directory)


def wallet_flow_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each wallet's sent and received payments: count, amount, counterparties, first and last timestamp."""
    return activity.flow_stats(Analysis(spark, data_dir).ingest_plan)


def wallet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's fan-in, fan-out, volume, payment count, average value and lifespan."""
    return activity.wallet_activity(Analysis(spark, data_dir).ingest_plan)


def wallets_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct senders per source IP."""
    return network.senders_per_ip(Analysis(spark, data_dir).ingest_plan)


def burst_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sender's busiest 24-hour window and the share of its payments sent in that window."""
    return bursts.burst_ratios(Analysis(spark, data_dir).payments)


def network_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sender's IP reuse, burst ratio, and number of countries and ASNs."""
    return network.network_features(Analysis(spark, data_dir).payments)


def peel_chain_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length of each sender's longest time-ordered payment chain with roughly non-increasing amounts."""
    return peel_chains.peel_chain_depths(Analysis(spark, data_dir).payments)


def peel_chain_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments in a longest peel chain from each illicit wallet, as evidence for its depth."""
    analysis = Analysis(spark, data_dir)
    return peel_chains.peel_chain_traces(
        analysis.payments, analysis.labels.filter(labels.IS_ILLICIT)
    )


def link_peel_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peel chain depth per payment, following the transaction edge list instead of wallets."""
    analysis = Analysis(spark, data_dir)
    return link_chains.link_chain_depths(
        analysis.payments, analysis.raw.table("txs_edgelist")
    )


def named_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-sender means of the named transaction features present in the export."""
    ledger, observations = RawFolder(spark, data_dir).ledger_and_observations()
    available_features = [
        name for name in NAMED_TX_FEATURES if name in ledger.transactions.columns
    ]
    return activity.export_metric_means(
        ingest.payments(ledger, observations, figures=available_features)
    )


def resolve_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one label per wallet with its source: the directory, a majority vote or neither."""
    analysis = Analysis(spark, data_dir)
    return labels.resolve_labels(analysis.ingest_plan, analysis.directory).drop(
        "votes", "sends"
    )


def majority_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label wallets by majority vote over their own payments, without a label directory."""
    without_directory = RawFolder(
        spark, data_dir, locations={"wallets": new_checkpoint_path(spark, "nothing")}
    )
    payments = ingest.payments(*without_directory.ledger_and_observations())
    return labels.resolve_labels(payments, without_directory.label_directory()).drop(
        "label_source"
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum of each numeric column in the feature table."""
    return profiles.column_summary(
        Analysis(spark, data_dir).features, [*FEATURES, "wallet_label"]
    )


def features_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-label means of the key risk features, to compare illicit wallets with the rest."""
    analysis = Analysis(spark, data_dir)
    return profiles.means_by_label(
        _activity_and_network_features(analysis.payments).join(
            analysis.labels, "wallet"
        )
    )


def network_redflags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a heuristic score per wallet: the mean of scaled IP reuse, burst ratio and scaled network diversity."""
    payments = Analysis(spark, data_dir).payments
    wallets = activity.payment_legs(payments).select("wallet").distinct()
    scored = network.with_redflags(
        wallets.join(network.network_features(payments), "wallet", "left").fillna(0)
    )
    return scored.select(
        "wallet",
        "ip_reuse_scaled",
        "burst_ratio",
        "asn_diversity_scaled",
        "network_redflags",
    )


def top_redflag_wallets(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` wallets by network red flag score, for quick triage directly from the raw tables."""
    scored = network.with_redflags(
        _activity_and_network_features(Analysis(spark, data_dir).payments)
    ).select(
        "wallet",
        "network_redflags",
        "ip_reuse_score",
        "burst_ratio",
        "geo_asn_diversity",
        "num_tx_total",
        "total_btc_volume",
    )
    return top_ranked(scored, ranking_order("network_redflags"), k, "redflag_rank")


def _activity_and_network_features(payments: DataFrame) -> DataFrame:
    return (
        activity.wallet_activity(payments)
        .join(network.network_features(payments), "wallet", "left")
        .fillna(0)
    )
