"""A classifier chain of sparse logistic regression models, one per category (Read et al., 2009).

Each model takes the probabilities predicted by earlier models as extra features. Training uses out-of-fold
predictions to avoid target leakage, so their weights reflect how reliable they are on unseen texts.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

FOLDS = 3
# Feature selection thresholds: lift (positive vs. negative frequency) and significance (log-likelihood ratio).
MIN_LIFT = 4
MIN_EVIDENCE = 6.0

_RIDGE = 0.1
_STEPS = 400


class SparseRows(NamedTuple):
    """A sparse feature matrix with ``count`` rows, in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def restricted(self, feature_ids: np.ndarray) -> "SparseRows":
        """Keep only the features in the sorted array ``feature_ids``, reindexed by their position in it."""
        mask = np.isin(self.features, feature_ids)
        return SparseRows(
            self.count,
            self.rows[mask],
            np.searchsorted(feature_ids, self.features[mask]),
            self.values[mask],
        )


class CategoryModel(NamedTuple):
    """The model for one category. ``weights`` covers ``features``, then the earlier categories, then the bias."""

    category: str
    features: np.ndarray
    weights: np.ndarray

    @property
    def is_trained(self) -> bool:
        """Whether the category had at least one positive training example."""
        return bool(np.isfinite(self.weights[-1]))

    def probabilities(self, inputs: SparseRows, earlier: np.ndarray) -> np.ndarray:
        return _predict_probabilities(
            _build_design_matrix(inputs, self.features, earlier), self.weights
        )


def predict_chain(chain: Sequence[CategoryModel], inputs: SparseRows) -> np.ndarray:
    """Return predicted probabilities, with one row per input and one column per category."""
    probabilities = np.empty((inputs.count, 0))
    for model in chain:
        probabilities = np.column_stack(
            [probabilities, model.probabilities(inputs, probabilities)]
        )
    return probabilities


def fit_chain(
    inputs: SparseRows, targets: Mapping[str, np.ndarray], n_folds: int = FOLDS
) -> list[CategoryModel]:
    """Fit one model per category in the order of ``targets``, whose values are 1, 0, or NaN for unlabelled rows."""
    chain = []
    out_of_fold = np.empty((inputs.count, 0))
    fold_ids = np.arange(inputs.count) % n_folds
    for category, target in targets.items():
        chain.append(_fit_link(category, inputs, out_of_fold, target))
        if len(chain) < len(targets):
            predictions = np.zeros(inputs.count)
            for holdout_mask in (fold_ids == fold for fold in range(n_folds)):
                model = _fit_link(
                    category,
                    inputs,
                    out_of_fold,
                    np.where(holdout_mask, np.nan, target),
                )
                predictions[holdout_mask] = model.probabilities(inputs, out_of_fold)[
                    holdout_mask
                ]
            out_of_fold = np.column_stack([out_of_fold, predictions])
    return chain


def _fit_link(
    category: str, inputs: SparseRows, earlier: np.ndarray, target: np.ndarray
) -> CategoryModel:
    """Fit ridge logistic regression by accelerated gradient descent. With no positive rows, the model predicts 0."""
    if not (target == 1).any():
        return CategoryModel(
            category,
            inputs.features[:0],
            np.append(np.zeros(earlier.shape[1]), -np.inf),
        )
    features = _select_features(inputs, target)
    _, rows, columns, values = _build_design_matrix(inputs, features, earlier)
    labelled = ~np.isnan(target[rows])
    _, rows, columns, values = design = SparseRows(
        inputs.count, rows[labelled], columns[labelled], values[labelled]
    )
    n_weights = len(features) + earlier.shape[1] + 1
    # A diagonal upper bound on the Hessian gives the largest safe step size for each weight.
    step_sizes = 1 / (
        np.bincount(columns, values * np.bincount(rows, values)[rows], n_weights) / 4
        + _RIDGE
    )
    weights = lookahead = np.zeros(n_weights)
    for step in range(_STEPS):
        errors = _predict_probabilities(design, lookahead) - target
        gradient = (
            np.bincount(columns, values * errors[rows], n_weights) + _RIDGE * lookahead
        )
        previous = weights
        weights = lookahead - step_sizes * gradient
        lookahead = weights + step / (step + 3) * (weights - previous)
    return CategoryModel(category, features, weights)


def _select_features(inputs: SparseRows, target: np.ndarray) -> np.ndarray:
    """Select features overrepresented in positive rows, by lift and the log-likelihood ratio of their count there."""
    candidates = np.unique(inputs.features[target[inputs.rows] == 1])
    _, rows, columns, _ = inputs.restricted(candidates)
    pos_counts, neg_counts = (
        np.bincount(columns, target[rows] == label, len(candidates)) for label in (1, 0)
    )
    n_pos = (target == 1).sum()
    n_neg = (target == 0).sum()
    expected = (pos_counts + neg_counts) * n_pos / (n_pos + n_neg)
    log_likelihood_ratio = (
        pos_counts * np.log(pos_counts / expected) - pos_counts + expected
    )
    return candidates[
        (log_likelihood_ratio >= MIN_EVIDENCE)
        & (pos_counts * n_neg >= MIN_LIFT * neg_counts * n_pos)
    ]


def _build_design_matrix(
    inputs: SparseRows, features: np.ndarray, earlier: np.ndarray
) -> SparseRows:
    """Stack the selected features, the earlier models' probabilities and a bias column, in that order."""
    dense = np.column_stack([earlier, np.ones(inputs.count)])
    rows, columns = np.nonzero(dense)
    extra_entries = rows, columns + len(features), dense[rows, columns]
    return SparseRows(
        inputs.count,
        *map(np.concatenate, zip(inputs.restricted(features)[1:], extra_entries))
    )


def _predict_probabilities(design: SparseRows, weights: np.ndarray) -> np.ndarray:
    return (
        1
        + np.tanh(
            np.bincount(
                design.rows, design.values * weights[design.features], design.count
            )
            / 2
        )
    ) / 2
