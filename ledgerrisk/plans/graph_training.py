"""Train the graph network on the stored features and graph, and save the model and its scores."""

from pyspark.sql import DataFrame

from ledgerrisk.models.evaluation import quality
from ledgerrisk.models.graph_network import (
    convolved_inputs,
    fit_network,
    load_network,
    with_graph_probability,
)
from ledgerrisk.operators.labels import labeled_wallets
from ledgerrisk.operators.sampling import stratified_split
from ledgerrisk.plans.score import Tuning
from ledgerrisk.plans.stages import report
from ledgerrisk.session import run_concurrently
from ledgerrisk.sources.outputs import OutputFolder
from ledgerrisk.sources.scratch import scratch_scope, stage


def train_graph_network(output: OutputFolder, tuning: Tuning = Tuning()) -> DataFrame:
    """Fit and save the network, overwrite ``graph_scores`` using the reloaded model, and log test set metrics."""
    output.require("features", "edges")
    features = output.read("features")
    with scratch_scope(output.spark):
        split, inputs = run_concurrently(
            output.spark,
            lambda: stratified_split(features, tuning.test_share, tuning.seed),
            lambda: stage(convolved_inputs(features, output.read("edges"))),
        )
        model = fit_network(
            inputs, split, training_wallets=tuning.training_wallets, seed=tuning.seed
        )
        predictions = with_graph_probability(
            inputs, load_network(output.write("graph_network", model))
        )
        scores = output.write(
            "graph_scores",
            predictions.join(features, "wallet").join(split, "wallet", "left"),
        )
    test_scores = labeled_wallets(scores).filter("split = 'test'")
    report(
        "Graph network on test wallets",
        quality(test_scores, tuning.k, score="graph_prob"),
    )
    return scores
