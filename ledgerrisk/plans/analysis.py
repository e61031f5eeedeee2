"""Lazily computed tables and models derived from a raw data directory."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from ledgerrisk.models import blend
from ledgerrisk.models.trees import BOOSTED, ISOLATION, Tree, load_trees
from ledgerrisk.operators import graph, ingest
from ledgerrisk.operators.clusters import ip_clusters
from ledgerrisk.operators.features import wallet_features
from ledgerrisk.operators.labels import resolve_labels
from ledgerrisk.operators.traversal import Adjacency
from ledgerrisk.session import run_concurrently
from ledgerrisk.sources.ledger import RawFolder
from ledgerrisk.sources.scratch import stage, stage_outcome


class Analysis:
    """Run multiple queries on one raw data directory without recomputation or an output directory.

    Tables that are read more than once are staged in the checkpoint directory. Scoring uses the saved models
    in the raw ``model_trees`` table.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.raw = RawFolder(spark, str(data_dir))

    @cached_property
    def ingest_plan(self) -> DataFrame:
        """The payments as an unexecuted plan, which is cheaper than staging them for a single pass."""
        return ingest.payments(*self.raw.ledger_and_observations())

    @cached_property
    def payments(self) -> DataFrame:
        return stage(self.ingest_plan)

    @cached_property
    def directory(self) -> DataFrame:
        return self.raw.label_directory()

    @cached_property
    def lookups(self) -> DataFrame:
        return self.raw.table("wallet_lookups")

    @cached_property
    def labels(self) -> DataFrame:
        return resolve_labels(self.payments, self.directory).select(
            "wallet", "wallet_label"
        )

    @cached_property
    def features(self) -> DataFrame:
        return stage_outcome(
            self.spark, partial(wallet_features, self.payments, self.directory)
        )

    @cached_property
    def edges(self) -> DataFrame:
        return graph.edges(self.payments)

    @cached_property
    def adjacency(self) -> Adjacency:
        return Adjacency.of(self.edges)

    @cached_property
    def ip_uses(self) -> DataFrame:
        return stage(graph.ip_uses(self.edges))

    @cached_property
    def clusters(self) -> DataFrame:
        return ip_clusters(self.ip_uses)

    @cached_property
    def model_trees(self) -> DataFrame:
        return self.raw.table("model_trees")

    @cached_property
    def classifier(self) -> list[Tree]:
        return load_trees(self.model_trees, BOOSTED)

    @cached_property
    def forest(self) -> list[Tree]:
        return load_trees(self.model_trees, ISOLATION)

    @cached_property
    def scores(self) -> DataFrame:
        """Every wallet's label and five scores, unranked."""
        return blend.compute_risk_scores(
            *self.gather("features", "clusters", "classifier", "forest")
        )

    def gather(self, *property_names: str) -> list:
        """Compute the named properties concurrently. They may share only ``payments`` and ``directory``."""
        run_concurrently(self.spark, lambda: self.payments, lambda: self.directory)
        return run_concurrently(
            self.spark, *(partial(getattr, self, name) for name in property_names)
        )
