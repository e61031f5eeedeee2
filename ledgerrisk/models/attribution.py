"""Exact Shapley values of a boosted model (path-dependent TreeSHAP; Lundberg, Erion and Lee, 2018).

A leaf contributes its value times one factor per feature on its path. For a feature in the coalition, the
factor indicates whether the wallet satisfies that feature's splits; otherwise it is the fraction of training
rows that did. A leaf's Shapley values therefore depend on the wallet only through one bit per feature. They
are tabulated for all bitmasks, and wallets with identical split outcomes in a tree share one lookup per leaf.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerrisk.functions.sql import exprs
from ledgerrisk.functions.wording import format_reason, top_features
from ledgerrisk.models.trees import LEAF, Tree, apply_feature_udf
from ledgerrisk.schemas import FEATURES

# Always-true condition used to pad short paths. Its Shapley value is 0 and it does not affect the others.
_NO_CONDITION = (0, -np.inf, np.inf, 1.0)


class _LeafPaths(NamedTuple):
    """A tree's root-to-leaf conditions, indexed by leaf and by feature position on the path.

    ``above`` and ``at_most`` are the exclusive lower and inclusive upper bounds, ``shares`` holds the
    cover fractions, and ``worth`` holds the value of each leaf.
    """

    features: np.ndarray
    above: np.ndarray
    at_most: np.ndarray
    shares: np.ndarray
    worth: np.ndarray


def with_attributions(features: DataFrame, classifier: list[Tree]) -> DataFrame:
    """Add ``base_value`` and ``attributions`` (in feature order), which together sum to the log-odds."""
    base_value = sum(
        float(
            (tree.leaf_value * tree.cover)[tree.feature == LEAF].sum() / tree.cover[0]
        )
        for tree in classifier
    )
    trees_with_paths = [
        (tree, _extract_leaf_paths(tree))
        for tree in classifier
        if tree.feature[0] != LEAF
    ]

    def compute_attributions(values: np.ndarray) -> pa.Array:
        totals = np.zeros(values.T.shape)
        for tree, leaf_paths in trees_with_paths:
            group_ids, representatives = _group_by_split_outcomes(tree, values)
            totals += _lookup_attributions(leaf_paths, values[:, representatives]).take(
                group_ids, axis=0
            )
        offsets = np.arange(0, totals.size + 1, len(values), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, totals.ravel())

    return features.withColumns(
        {
            "base_value": F.lit(base_value),
            "attributions": apply_feature_udf(compute_attributions, "array<double>"),
        }
    )


def explode_attributions(features: DataFrame, classifier: list[Tree]) -> DataFrame:
    """Return one row per wallet and feature, with the feature's value and attribution."""
    stack_args = ", ".join(
        f"'{name}', double({name}), attributions[{i}]"
        for i, name in enumerate(FEATURES)
    )
    return with_attributions(features, classifier).selectExpr(
        "wallet",
        f"stack({len(FEATURES)}, {stack_args}) AS (feature, feature_value, attribution)",
        "base_value",
    )


def with_reasons(features: DataFrame, classifier: list[Tree]) -> DataFrame:
    """Add the attributions, the features that raise the score most as ``drivers``, and a ``reason``."""
    return (
        with_attributions(features, classifier)
        .selectExpr("*", f"{top_features('attributions')} AS drivers")
        .selectExpr("*", f"{format_reason('drivers')} AS reason")
    )


def summarize_attributions_by_label(
    features: DataFrame, classifier: list[Tree]
) -> DataFrame:
    """Per label and feature, compute the mean and mean absolute attribution and how often the feature is a driver."""
    stack_args = ", ".join(
        f"'{name}', attributions[{i}]" for i, name in enumerate(FEATURES)
    )
    unpivoted = with_reasons(features, classifier).selectExpr(
        "wallet_label",
        "drivers",
        f"stack({len(FEATURES)}, {stack_args}) AS (feature, attribution)",
    )
    return unpivoted.groupBy("wallet_label", "feature").agg(
        *exprs(
            "count(*) AS wallets",
            "avg(attribution) AS mean_attribution",
            "avg(abs(attribution)) AS mean_abs_attribution",
            "avg(int(array_contains(drivers, feature))) AS reason_share",
        )
    )


def _group_by_split_outcomes(
    tree: Tree, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group a batch by all split outcomes, returning each wallet's group ID and one wallet index per group."""
    split_nodes = np.flatnonzero(tree.feature != LEAF)
    group_ids = np.zeros(values.shape[1], np.int64)
    for start in range(0, len(split_nodes), 32):
        for node in split_nodes[start : start + 32]:
            group_ids += group_ids + (
                values[tree.feature[node]] <= tree.threshold[node]
            )
        group_ids = (
            pa.array(group_ids).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    representatives = np.empty(group_ids.max(initial=-1) + 1, np.int64)
    representatives[group_ids] = np.arange(len(group_ids))
    return group_ids, representatives


def _lookup_attributions(leaf_paths: _LeafPaths, values: np.ndarray) -> np.ndarray:
    """Return one tree's attributions, with a row per wallet and a column per feature."""
    path_values = values.T[:, leaf_paths.features]
    num_wallets, num_leaves, width = path_values.shape
    bitmasks = (
        (path_values > leaf_paths.above) & (path_values <= leaf_paths.at_most)
    ) @ (1 << np.arange(width))
    shapley_table = leaf_paths.worth[:, None, None] * _compute_shapley_table(
        leaf_paths.shares
    )
    contributions = shapley_table[np.arange(num_leaves), :, bitmasks]
    flat_indices = (
        np.arange(num_wallets)[:, None, None] * len(values) + leaf_paths.features
    )
    return np.bincount(
        flat_indices.ravel(), contributions.ravel(), values.size
    ).reshape(values.T.shape)


def _extract_leaf_paths(tree: Tree) -> _LeafPaths:
    paths = list(tree.paths())
    conditions_by_path = [_path_conditions(tree, path) for path in paths]
    width = max(map(len, conditions_by_path))
    padded = np.array(
        [
            conditions + [_NO_CONDITION] * (width - len(conditions))
            for conditions in conditions_by_path
        ]
    )
    features, lower_bounds, upper_bounds, cover_fractions = np.moveaxis(padded, 2, 0)
    leaf_values = tree.leaf_value[[path[-1] for path in paths]]
    return _LeafPaths(
        features.astype(int), lower_bounds, upper_bounds, cover_fractions, leaf_values
    )


def _path_conditions(
    tree: Tree, path: tuple[int, ...]
) -> list[tuple[int, float, float, float]]:
    """Merge a path's splits into one (feature, lower bound, upper bound, cover fraction) tuple per feature."""
    merged = {}
    for node, child in zip(path, path[1:]):
        feature = tree.feature[node]
        _, lower_bound, upper_bound, cover_fraction = merged.get(
            feature, (feature, -np.inf, np.inf, 1.0)
        )
        if child == tree.left_child[node]:
            upper_bound = min(upper_bound, tree.threshold[node])
        else:
            lower_bound = max(lower_bound, tree.threshold[node])
        merged[feature] = (
            feature,
            lower_bound,
            upper_bound,
            cover_fraction * tree.cover[child] / tree.cover[node],
        )
    return list(merged.values())


def _compute_shapley_table(cover_fractions: np.ndarray) -> np.ndarray:
    """Compute Shapley values for leaves of value 1, indexed by leaf, feature and bitmask.

    In a product game, a player's value is an integral over the other players' factors (Owen, 1972). The
    integrand is a polynomial, so Gauss-Legendre quadrature is exact with only a few points.
    """
    width = cover_fractions.shape[1]
    indicators = (np.arange(2**width) >> np.arange(width)[:, None]) & 1
    deltas = indicators - cover_fractions[:, :, None]
    integral = np.zeros_like(deltas)
    for point, weight in zip(*np.polynomial.legendre.leggauss(width // 2 + 1)):
        factors = cover_fractions[:, :, None] + deltas * (point + 1) / 2
        integral += weight / 2 * factors.prod(axis=1, keepdims=True) / factors
    return deltas * integral
