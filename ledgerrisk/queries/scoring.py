"""Scoring, evaluation and explanation queries that use the pretrained models in ``model_trees``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerrisk.models import attribution, evaluation
from ledgerrisk.models.boosting import with_probability
from ledgerrisk.models.isolation import anomaly_scores
from ledgerrisk.models.trees import BOOSTED, split_counts, with_gains
from ledgerrisk.operators.labels import labeled_wallets
from ledgerrisk.plans import score
from ledgerrisk.plans.analysis import Analysis
from ledgerrisk.schemas import QUALITY
from ledgerrisk.session import run_concurrently
from ledgerrisk.sources.outputs import OutputFolder


def illicit_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved classifier's log-odds and probability that each wallet is illicit."""
    scored_df = with_probability(
        *Analysis(spark, data_dir).gather("features", "classifier")
    )
    return scored_df.select("wallet", "log_odds", "gbt_prob")


def saved_anomaly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's anomaly score from the saved isolation forest."""
    return anomaly_scores(*Analysis(spark, data_dir).gather("features", "forest"))


def rank_wallets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank all wallets by ensemble risk score and write the risk table."""
    return score.store_risk(
        Analysis(spark, data_dir).scores, OutputFolder.at(spark, output)
    )


def classifier_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the saved classifier on all labeled wallets, none of which were in its training set."""
    analysis = Analysis(spark, data_dir)
    metrics_df = score.record_quality(
        _score_labeled_wallets(analysis),
        analysis.model_trees,
        OutputFolder.at(spark, output),
    )
    return metrics_df.select(*QUALITY)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved classifier's per-class precision, recall, F1 and support, plus accuracy and averages."""
    return evaluation.class_report(_score_labeled_wallets(Analysis(spark, data_dir)))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their split count in the saved classifier."""
    return split_counts(Analysis(spark, data_dir).model_trees)


def feature_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each wallet's log-odds into one exact Shapley value per feature."""
    return attribution.explode_attributions(
        *Analysis(spark, data_dir).gather("features", "classifier")
    )


def wallet_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features that raise each wallet's score most, with a one-sentence explanation."""
    explanations_df = attribution.with_reasons(
        *Analysis(spark, data_dir).gather("features", "classifier")
    )
    return explanations_df.select("wallet", "drivers", "reason")


def feature_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's attributions between illicit and licit wallets."""
    return attribution.summarize_attributions_by_label(
        *Analysis(spark, data_dir).gather("features", "classifier")
    )


def explain_top_wallets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a reason and an alert line for each of the highest-risk wallets."""
    output_folder = _prepare_scored_output(Analysis(spark, data_dir), output)
    return score.explain_top(output_folder).drop("base_value", "attributions")


def explain_wallets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Explain each requested wallet, reusing stored reasons for top alerts and computing the rest on demand."""
    analysis = Analysis(spark, data_dir)
    output_folder = _prepare_scored_output(analysis, output)
    score.explain_top(output_folder)
    return score.explain_requested(analysis.lookups, output_folder)


def _score_labeled_wallets(analysis: Analysis) -> DataFrame:
    features_df, classifier = analysis.gather("features", "classifier")
    return with_probability(labeled_wallets(features_df), classifier)


def _prepare_scored_output(analysis: Analysis, output: str | None) -> OutputFolder:
    output_folder = OutputFolder.at(analysis.spark, output)
    scores_df = analysis.scores
    run_concurrently(
        analysis.spark,
        lambda: score.store_risk(scores_df, output_folder),
        lambda: output_folder.write("features", analysis.features),
        lambda: output_folder.write(
            "classifier",
            with_gains(analysis.model_trees).filter(f"model_name = '{BOOSTED}'"),
        ),
    )
    return output_folder
