"""Isolation forest (Liu, Ting and Zhou, ICDM 2008): anomalous wallets take fewer random splits to isolate.

MLlib has no implementation. Spark draws each tree's sample and grows the trees in parallel, one small group per tree.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerrisk.defaults import ISOLATION_SAMPLE, ISOLATION_TREES, SEED
from ledgerrisk.errors import UnusableDataError
from ledgerrisk.functions.numbers import min_max_scale
from ledgerrisk.models.trees import ISOLATION, Tree, leaf_value_sum, tree_table_schema
from ledgerrisk.operators.ranking import with_rank
from ledgerrisk.schemas import FEATURES, MODEL_TREES, to_ddl
from ledgerrisk.sources.scratch import stage, stage_measured

_EULER_GAMMA = 0.5772156649

# Global aggregates used to min-max scale the raw scores.
ANOMALY_RANGE = {"least_odd": "min(raw_score)", "most_odd": "max(raw_score)"}


def tree_samples(
    features: DataFrame, trees: int, sample_size: int, seed: int = SEED
) -> DataFrame:
    """Draw an independent uniform sample without replacement per ``tree_id`` from a materialized feature table."""
    spark = features.sparkSession
    num_wallets = features.count()
    if not num_wallets:
        raise UnusableDataError("there are no wallets to fit an isolation forest on")
    size = min(sample_size, num_wallets)
    rng = np.random.default_rng([seed, trees])
    row_numbers = np.concatenate(
        [rng.choice(num_wallets, size, replace=False) + 1 for _ in range(trees)]
    )
    assignments = spark.createDataFrame(
        pa.table({"tree_id": np.arange(trees).repeat(size), "place": row_numbers})
    )
    numbered = with_rank(features.select("wallet"), ["wallet"], "place")
    return features.join(
        stage(numbered.join(assignments, "place").drop("place")), "wallet"
    )


def fit_forest(
    features: DataFrame,
    trees: int = ISOLATION_TREES,
    sample_size: int = ISOLATION_SAMPLE,
    seed: int = SEED,
) -> DataFrame:
    """Fit an isolation forest on a materialized feature table and return it as a staged tree table."""
    schema = tree_table_schema()

    def fit_tree(key, sample):
        tree_id = key[0].as_py()
        sorted_sample = sample.sort_by("wallet")
        values = np.column_stack([sorted_sample[name].to_numpy() for name in FEATURES])
        nodes = _grow_tree(values, np.random.default_rng([seed, tree_id]))
        return pa.table(
            {"tree_id": [tree_id], "model_name": [ISOLATION], "nodes": [nodes]}, schema
        )

    samples = tree_samples(
        features.select("wallet", *FEATURES), trees, sample_size, seed
    )
    repartitioned = samples.repartition(
        min(trees, features.sparkSession.sparkContext.defaultParallelism), "tree_id"
    )
    return stage(
        repartitioned.groupBy("tree_id").applyInArrow(fit_tree, to_ddl(MODEL_TREES))
    )


def _grow_tree(sample: np.ndarray, rng: np.random.Generator) -> list[dict]:
    """Split on random non-constant features at random thresholds, up to the depth of a balanced tree."""
    feature_names = list(FEATURES)
    max_depth = math.ceil(math.log2(len(sample)))
    nodes, queue = [], [(sample, 0)]
    for rows, depth in queue:
        nodes.append({"cover": len(rows)})
        low, high = rows.min(axis=0), rows.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == max_depth or not len(splittable_features):
            continue
        feature = splittable_features[rng.integers(len(splittable_features))]
        threshold = min(
            rng.uniform(low[feature], high[feature]),
            np.nextafter(high[feature], -np.inf),
        )
        nodes[-1].update(
            feature=feature_names[feature],
            threshold=threshold,
            left_child=len(queue),
            right_child=len(queue) + 1,
        )
        left_mask = rows[:, feature] <= threshold
        queue += [(rows[left_mask], depth + 1), (rows[~left_mask], depth + 1)]
    return nodes


def expected_path_length(num_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_rows`` rows."""
    if num_rows <= 2:
        return num_rows - 1.0
    return 2 * (math.log(num_rows - 1) + _EULER_GAMMA) - 2 * (num_rows - 1) / num_rows


def raw_anomaly_score(forest: list[Tree]) -> Column:
    """Return an anomaly score in (0, 1]. A shorter mean path length gives a higher score."""

    def with_path_lengths(tree: Tree) -> Tree:
        lengths = np.zeros(len(tree.feature))
        for *ancestors, leaf in tree.paths():
            lengths[leaf] = len(ancestors) + expected_path_length(tree.cover[leaf])
        return tree._replace(leaf_value=lengths)

    mean_length = leaf_value_sum([with_path_lengths(tree) for tree in forest]) / len(
        forest
    )
    expected_length = float(expected_path_length(forest[0].cover[0])) or 1.0
    return F.pow(2.0, -mean_length / expected_length)


def scaled_anomaly_score(ranges: dict[str, float]) -> str:
    """Build the SQL for ``iso_score`` from the computed ``ANOMALY_RANGE`` aggregates."""
    return f"{min_max_scale('raw_score', ranges['least_odd'], ranges['most_odd'])} AS iso_score"


def anomaly_scores(features: DataFrame, forest: list[Tree]) -> DataFrame:
    """Return each wallet's anomaly score, both raw and min-max scaled across all wallets."""
    raw_scores = features.select("wallet", raw_anomaly_score(forest).alias("raw_score"))
    staged_scores, ranges = stage_measured(raw_scores, **ANOMALY_RANGE)
    return staged_scores.selectExpr("*", scaled_anomaly_score(ranges))
