"""Low-cost approximate queries for ledgers skewed by a few very large wallets or IPs."""

from pyspark.sql import DataFrame, SparkSession

from ledgerrisk.operators import sketches
from ledgerrisk.plans.analysis import Analysis
from ledgerrisk.sources.outputs import OutputFolder


def approx_wallet_fans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fan-in and fan-out of each wallet."""
    return sketches.estimated_fans(Analysis(spark, data_dir).ingest_plan)


def approx_wallets_per_ip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct senders per source IP, by month and overall."""
    monthly_sketches = sketches.monthly_sender_sketches(
        Analysis(spark, data_dir).ingest_plan
    )
    return sketches.estimated_senders(
        OutputFolder.at(spark, output).write("sender_sketches", monthly_sketches)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper tail of each feature per label, since a few very large wallets skew means."""
    return sketches.feature_quantiles(Analysis(spark, data_dir).features)


def approx_neighborhood_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of each wallet's neighborhood at radius 1, 2 and 3."""
    return sketches.neighborhood_sizes(Analysis(spark, data_dir).adjacency)
