"""Read-only investigation queries over a scored output folder."""

from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerrisk.defaults import TOP_K
from ledgerrisk.models.blend import riskiest
from ledgerrisk.models.trees import split_counts, split_gains
from ledgerrisk.operators import graph, profiles, reports, shared_ips, traversal
from ledgerrisk.plans.score import explain_requested
from ledgerrisk.sources.outputs import OutputFolder
from ledgerrisk.sources.scratch import stage


def create_lookups(
    spark: SparkSession,
    wallets: Sequence[str],
    other_wallet: str | None = None,
    radius: int | None = None,
) -> DataFrame:
    """Build lookup requests from a short list of addresses. Large batches can use any table with the same schema."""
    requests = {
        "lookup_id": pa.array(range(1, len(wallets) + 1), pa.int64()),
        "wallet": pa.array(wallets, pa.string()),
        "other_wallet": pa.array([other_wallet] * len(wallets), pa.string()),
        "radius": pa.array([radius] * len(wallets), pa.int32()),
    }
    return spark.createDataFrame(pa.table(requests))


class Investigation:
    """Queries over the output of ``prepare`` and a scoring job. Construction reports any missing required tables."""

    def __init__(self, output: OutputFolder):
        output.require("features", "edges", "classifier", "risk")
        self._output = output
        self._risk = output.read("risk")
        self._features = output.read("features")

    def overview(self) -> DataFrame:
        """Return summary statistics for the scoring run."""
        return reports.overview(self._risk)

    def label_mix(self) -> DataFrame:
        """Return the count and share of wallets per label."""
        return profiles.class_balance(self._risk, "wallet_label")

    def histogram(self, bins: int = 20) -> DataFrame:
        """Return the distribution of the final score per label."""
        return reports.score_histogram(self._risk, bins).orderBy("wallet_label", "bin")

    def riskiest(self, k: int = TOP_K) -> DataFrame:
        """Return the ``k`` highest-risk wallets with their feature values."""
        return reports.with_feature_values(
            riskiest(self._risk, k), self._features
        ).orderBy("risk_rank")

    def search(self, *patterns: str) -> DataFrame:
        """Find wallets whose address matches a regular expression, highest risk first."""
        return reports.search(self._risk, patterns)

    def profiles(self, lookups: DataFrame) -> DataFrame:
        """Return the label, rank, scores and features of each requested wallet."""
        return reports.wallet_profiles(lookups, self._risk, self._features)

    def reasons(self, lookups: DataFrame) -> DataFrame:
        """Explain the score of each requested wallet."""
        return explain_requested(lookups, self._output)

    def ip_neighbors(self, lookups: DataFrame) -> DataFrame:
        """Find the wallets that share an IP with each requested wallet."""
        return shared_ips.shared_ip_neighbors(
            lookups, stage(graph.ip_uses(self._output.read("edges")))
        )

    def neighborhoods(self, lookups: DataFrame) -> DataFrame:
        """Return the vertices of each requested wallet's ego network, with scores and high-risk flags."""
        return reports.neighborhood_risk(
            stage(traversal.ego_vertices(lookups, self._adjacency)), self._risk
        )

    def subgraphs(self, lookups: DataFrame) -> DataFrame:
        """Return the edges of each requested wallet's ego network."""
        return traversal.ego_subgraphs(lookups, self._adjacency)

    def paths(self, lookups: DataFrame) -> DataFrame:
        """Find a shortest path from each requested wallet to its ``other_wallet``."""
        return traversal.shortest_paths(lookups, self._adjacency)

    def metrics(self) -> DataFrame:
        """Return the classifier's metrics on held-out wallets, or an empty DataFrame if none are stored."""
        return self._output.read_optional("metrics")

    def feature_importance(self) -> DataFrame:
        """Rank features by how often the classifier splits on them."""
        return split_counts(self._output.read("classifier"))

    def feature_gains(self) -> DataFrame:
        """Rank features by their split gain in the classifier."""
        return split_gains(self._output.read("classifier"))

    @cached_property
    def _adjacency(self) -> traversal.Adjacency:
        return traversal.Adjacency.of(self._output.read("edges"))
