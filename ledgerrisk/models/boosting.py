"""The supervised signal: class-weighted gradient-boosted trees with logistic loss.

Boosting runs well over a thousand small sequential steps, one per tree level, which take minutes as Spark jobs
regardless of data size. Instead, Spark draws a bounded, stratified sample of the training wallets, a single
process fits histogram-based trees to that sample, and Spark uses them to score every wallet.
"""

from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerrisk.defaults import (
    BOOSTED_DEPTH,
    BOOSTED_TREES,
    LEARNING_RATE,
    SEED,
    TRAINING_WALLETS,
)
from ledgerrisk.functions.sql import double, union_all
from ledgerrisk.models.trees import BOOSTED, Tree, leaf_value_sum, tree_table_schema
from ledgerrisk.operators.sampling import sample_without_replacement
from ledgerrisk.schemas import FEATURES
from ledgerrisk.sources.scratch import stage_measured

PROBABILITY_SQL = "1 / (1 + exp(-log_odds)) AS gbt_prob"

_MIN_LEAF_WALLETS = 20
_BINS = 128
_L2_REGULARIZATION = 1.0
# Tolerance relative to a tree's node scores. Gain errors from histogram subtraction are far smaller than this.
_ROUNDING = 1e-9


def training_sample(
    training: DataFrame,
    limit: int = TRAINING_WALLETS,
    seed: int = SEED,
    feature_cols: Collection[str] = FEATURES,
) -> DataFrame:
    """Draw a stratified sample of at most ``limit`` wallets.

    ``training`` must have ``feature_cols``, a 0/1 ``target`` and a ``class_weight``. The minority class gets up
    to half of ``limit``. Weights are scaled up to preserve each class's total weight.
    """
    training, counts = stage_measured(
        training, licit="count_if(target = 0)", illicit="count_if(target = 1)"
    )
    (num_minority, minority), (num_majority, majority) = sorted(
        [(counts["licit"], 0), (counts["illicit"], 1)]
    )
    quota = min(num_minority, limit // 2)
    strata = (minority, num_minority, quota), (
        majority,
        num_majority,
        min(num_majority, limit - quota),
    )
    return union_all(
        sample_without_replacement(
            training.filter(f"target = {target}"), "wallet", size, seed, total
        ).selectExpr(
            "wallet",
            *feature_cols,
            "target",
            f"class_weight * {double(total / max(size, 1))} AS class_weight",
        )
        for target, total, size in strata
    )


def fit_classifier(
    features: DataFrame,
    split: DataFrame,
    trees: int = BOOSTED_TREES,
    training_wallets: int = TRAINING_WALLETS,
    seed: int = SEED,
) -> DataFrame:
    """Fit on at most ``training_wallets`` from a ``stratified_split`` training set and return the tree table."""
    training = features.join(split.filter("split = 'train'"), "wallet")
    sample = (
        training_sample(training, training_wallets, seed).toArrow().sort_by("wallet")
    )
    values = np.array([sample[name].to_numpy() for name in FEATURES], float)
    nodes, _ = fit_boosted_trees(
        values, sample["target"].to_numpy(), sample["class_weight"].to_numpy(), trees
    )
    table = pa.table(
        {"tree_id": range(trees), "model_name": [BOOSTED] * trees, "nodes": nodes},
        tree_table_schema(),
    )
    gains = pa.array(
        [[node.get("gain") for node in tree] for tree in nodes], pa.list_(pa.float64())
    )
    return features.sparkSession.createDataFrame(table.append_column("gains", gains))


def fit_boosted_trees(
    values: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    trees: int = BOOSTED_TREES,
    learning_rate: float = LEARNING_RATE,
    max_depth: int = BOOSTED_DEPTH,
) -> tuple[list[list[dict]], np.ndarray]:
    """Fit the ensemble and return each tree's nodes and the fitted log-odds. ``values`` has one row per feature.

    Each leaf takes a Newton step, with ``grads`` holding the negative gradients of the loss. The log-odds start
    at 0 because the class weights balance the classes. A node's score is its squared gradient sum divided by its
    regularized Hessian sum, and a split's ``gain`` is the children's scores minus the parent's. Histograms are
    built only for the smaller child; the larger child's are obtained by subtracting them from the parent's.
    """
    thresholds = [_split_candidates(column) for column in values]
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(thresholds, values)],
        np.uint8,
    )
    all_rows = np.arange(len(targets))
    log_odds = np.zeros(len(targets))
    model = []
    for _ in range(trees):
        probabilities = 1 / (1 + np.exp(-log_odds))
        grads = weights * (targets - probabilities)
        hessians = weights * probabilities * (1 - probabilities)
        nodes = []
        queue = [(all_rows, 0, _build_paired_histograms(bins, grads, hessians))]
        tolerance = (
            _ROUNDING
            * np.abs(grads).sum() ** 2
            / _L2_REGULARIZATION
            / max(len(targets), 1)
        )
        for rows, depth, hist in queue:
            nodes.append({"cover": len(rows)})
            node_grads = grads.take(rows)
            node_hessians = hessians.take(rows)
            if depth < max_depth and (
                split := _find_best_split(
                    bins, rows, node_grads, node_hessians, hist, tolerance
                )
            ):
                feature, split_bin, gain = split
                nodes[-1].update(
                    feature=list(FEATURES)[feature],
                    threshold=thresholds[feature][split_bin],
                )
                nodes[-1].update(
                    left_child=len(queue), right_child=len(queue) + 1, gain=gain
                )
                left_mask = bins[feature].take(rows) <= split_bin
                children = rows.compress(left_mask), rows.compress(~left_mask)
                smaller = min(children, key=len) if depth + 1 < max_depth else rows[:0]
                smaller_hist = _build_paired_histograms(
                    bins.take(smaller, axis=1),
                    grads.take(smaller),
                    hessians.take(smaller),
                )
                queue += [
                    (
                        child,
                        depth + 1,
                        smaller_hist if child is smaller else hist - smaller_hist,
                    )
                    for child in children
                ]
            else:
                nodes[-1]["leaf_value"] = (
                    learning_rate
                    * node_grads.sum()
                    / (node_hessians.sum() + _L2_REGULARIZATION)
                )
                log_odds[rows] += nodes[-1]["leaf_value"]
        model.append(nodes)
    return model, log_odds


def _split_candidates(column: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, reduced to evenly spaced quantiles above ``_BINS`` values."""
    distinct, counts = np.unique(column, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= _BINS:
        return midpoints
    return midpoints[
        np.diff(counts.cumsum()[:-1] * _BINS // len(column), prepend=0) > 0
    ]


def _build_histograms(
    bins: np.ndarray, grads: np.ndarray, hessians: np.ndarray, width: int = _BINS
) -> np.ndarray:
    """Compute the wallet count, gradient sum and Hessian sum per feature and bin."""
    columns = (column.astype(np.intp) for column in bins)
    hist = [
        [np.bincount(column, weights, width) for weights in (None, grads, hessians)]
        for column in columns
    ]
    return np.array(hist, float).swapaxes(0, 1)


def _build_paired_histograms(
    bins: np.ndarray, grads: np.ndarray, hessians: np.ndarray
) -> np.ndarray:
    """Equivalent to ``_build_histograms`` up to rounding, but pairs features on large inputs to halve the passes."""
    if len(grads) < _BINS**2 or len(bins) % 2:
        return _build_histograms(bins, grads, hessians)
    joint_bins = bins[0::2].astype(np.uint16) * _BINS + bins[1::2]
    joint_hist = _build_histograms(joint_bins, grads, hessians, _BINS**2).reshape(
        3, -1, _BINS, _BINS
    )
    return np.stack([joint_hist.sum(axis=3), joint_hist.sum(axis=2)], axis=2).reshape(
        3, -1, _BINS
    )


def _compute_split_gains(
    hist: np.ndarray, wallets: int, grad_sum: float, hess_sum: float
) -> np.ndarray:
    """Compute the loss reduction from splitting after each bin of each feature in the histograms."""
    left_wallets, left_grad, left_hess = hist.cumsum(axis=2)

    def score(grad, hess):
        return grad**2 / (hess + _L2_REGULARIZATION)

    gains = (
        score(left_grad, left_hess)
        + score(grad_sum - left_grad, hess_sum - left_hess)
        - score(grad_sum, hess_sum)
    )
    gains[np.minimum(left_wallets, wallets - left_wallets) < _MIN_LEAF_WALLETS] = 0
    return gains


def _find_best_split(
    bins: np.ndarray,
    rows: np.ndarray,
    grads: np.ndarray,
    hessians: np.ndarray,
    hist: np.ndarray,
    tolerance: float,
) -> tuple[int, int, float] | None:
    """Return the best split as (feature, last bin of the left child, gain), or None if no split reduces the loss.

    Histograms are rebuilt for features within ``tolerance`` of the best gain in ``hist``, so that rounding
    errors from histogram subtraction never break a tie.
    """
    totals = len(rows), grads.sum(), hessians.sum()
    feature_gains = _compute_split_gains(hist, *totals).max(axis=1)
    candidates = np.flatnonzero(
        feature_gains >= feature_gains.max() * (1 - _ROUNDING) - tolerance
    )
    gains = _compute_split_gains(
        _build_histograms(bins[candidates].take(rows, axis=1), grads, hessians), *totals
    )
    candidate_index, split_bin = divmod(int(gains.argmax()), _BINS)
    return (
        (int(candidates[candidate_index]), split_bin, gains.max())
        if gains.max() > 0
        else None
    )


def with_probability(features: DataFrame, classifier: list[Tree]) -> DataFrame:
    """Add the classifier's ``log_odds`` that a wallet is illicit, and the probability ``gbt_prob``."""
    return features.withColumn("log_odds", leaf_value_sum(classifier)).selectExpr(
        "*", PROBABILITY_SQL
    )
