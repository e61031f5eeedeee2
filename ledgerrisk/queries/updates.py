"""Incremental updates to the stored features and clusters from the latest period of payments."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerrisk.defaults import CALENDAR_ORIGIN, DAYS_PER_STEP, LAST_STEP
from ledgerrisk.plans.analysis import Analysis
from ledgerrisk.plans.refresh import StoredClusters, StoredFeatures, paid_since
from ledgerrisk.sources.outputs import OutputFolder

LATEST_WEEK_START = datetime.fromisoformat(CALENDAR_ORIGIN) + timedelta(
    days=DAYS_PER_STEP * LAST_STEP
)


def refresh_wallet_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime = LATEST_WEEK_START,
) -> DataFrame:
    """Store features for payments before ``since``, apply the rest incrementally, and report which wallets changed."""
    payments_df, label_directory_df = Analysis(spark, data_dir).gather(
        "payments", "directory"
    )
    feature_store = StoredFeatures(
        spark, OutputFolder.at(spark, output).location("feature_updates")
    )
    feature_store.load(
        payments_df.filter(f"NOT {paid_since(since)}"), label_directory_df
    )
    feature_store.update(payments_df, since)
    return feature_store.changes(since)


def incremental_ip_components(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime = LATEST_WEEK_START,
) -> DataFrame:
    """Store clusters for payments before ``since``, apply the rest incrementally, and report which clusters merged."""
    payments_df = Analysis(spark, data_dir).payments
    cluster_store = StoredClusters(
        spark, OutputFolder.at(spark, output).location("cluster_updates")
    )
    cluster_store.load(payments_df.filter(f"NOT {paid_since(since)}"))
    cluster_store.update(payments_df.filter(paid_since(since)), since)
    return cluster_store.changes(since)
