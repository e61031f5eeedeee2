"""Reports and lookups over wallets scored with the saved models."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerrisk.defaults import TOP_K
from ledgerrisk.models import blend
from ledgerrisk.models.evaluation import separation
from ledgerrisk.models.weight_sweep import weight_sweep
from ledgerrisk.operators import profiles, reports
from ledgerrisk.operators.labels import labeled_wallets
from ledgerrisk.operators.traversal import ego_vertices
from ledgerrisk.plans.analysis import Analysis
from ledgerrisk.plans.backtest import backtest
from ledgerrisk.plans.score import store_risk
from ledgerrisk.schemas import SCORES
from ledgerrisk.session import run_concurrently
from ledgerrisk.sources.outputs import OutputFolder
from ledgerrisk.sources.scratch import stage

# A substring, an anchored regex, and the empty pattern, which matches every wallet.
EXAMPLE_SEARCHES = ("aB", "^ADDR_[x-z].*7", "")
QUARTER_STARTS = tuple(datetime(2026, month, 1, tzinfo=UTC) for month in (4, 7, 10))


def top_risk_wallets(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` riskiest wallets with their component scores and feature values."""
    analysis = Analysis(spark, data_dir)
    return reports.with_feature_values(
        blend.riskiest(analysis.scores, k), analysis.features
    )


def risk_overview(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the risk table and compute the run's summary metrics from it."""
    output_folder = OutputFolder.at(spark, output)
    store_risk(Analysis(spark, data_dir).scores, output_folder)
    return reports.overview(output_folder.read("risk"))


def score_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wallet count and mean final score per label, to check class separation."""
    return profiles.means_by_label(Analysis(spark, data_dir).scores, ["final_score"])


def signal_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the illicit-vs-licit ROC AUC of each signal and of the blended score, to justify the weights."""
    return separation(labeled_wallets(Analysis(spark, data_dir).scores), list(SCORES))


def blend_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep the signal weights in steps of 0.1, reporting alert hit rates and overlap with the default alerts."""
    return weight_sweep(Analysis(spark, data_dir).scores)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of the final score for illicit, licit and unlabeled wallets."""
    return reports.score_histogram(Analysis(spark, data_dir).scores)


def search_wallets(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = EXAMPLE_SEARCHES
) -> DataFrame:
    """Search the scored wallets by case-insensitive address regex, ranking the riskiest first."""
    return reports.search(Analysis(spark, data_dir).scores, patterns)


def wallet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, rank, scores and feature values of each requested wallet."""
    analysis = Analysis(spark, data_dir)
    return reports.wallet_profiles(
        analysis.lookups, blend.rank_by_risk(analysis.scores), analysis.features
    )


def ego_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices in each requested wallet's ego subgraph with their scores and high-risk flags."""
    analysis = Analysis(spark, data_dir)
    [lookups] = analysis.gather("lookups")
    neighborhoods, scores = run_concurrently(
        spark,
        lambda: stage(ego_vertices(lookups, analysis.adjacency)),
        lambda: analysis.scores,
    )
    return reports.neighborhood_risk(neighborhoods, scores)


def risk_backtest(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = QUARTER_STARTS
) -> DataFrame:
    """Compute the point-in-time risk ranking at each cutoff, with counts of the payments each wallet sent later."""
    return backtest(
        *Analysis(spark, data_dir).gather("payments", "classifier", "forest"), cutoffs
    )
