"""Decision lists learned by sequential covering, based on IREP and RIPPER (Fürnkranz and Widmer 1994; Cohen 1995).

Each rule is a conjunction of threshold conditions. It is grown on two thirds of the rows that no earlier rule covers,
and pruned on the remaining third. The list is evaluated as a single Spark ``CASE`` expression.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PRECISION = 0.8
MIN_SUPPORT = 2

_FOLDS = 3

Table = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A threshold test on a statistic: ``>`` if ``above``, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values):
        """Evaluate the condition on a NumPy array or Spark column of the statistic."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


class Rule(NamedTuple):
    """A conjunction of conditions that rejects rows, with its true (``right``) and false (``wrong``) positive counts."""

    conditions: tuple[Condition, ...]
    right: int = 0
    wrong: int = 0

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], statistics: Mapping[str, Column]
) -> Column:
    """Return a column with the description of the first rule each row matches, or null if none match."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        predicates = (
            condition.holds(statistics[condition.statistic])
            for condition in rule.conditions
        )
        case_expr = case_expr.when(reduce(and_, predicates), str(rule))
    return case_expr


def learn_rules(
    table: Table,
    is_bad: np.ndarray,
    min_precision: float = MIN_PRECISION,
    min_support: int = MIN_SUPPORT,
) -> list[Rule]:
    """Learn rules that cover the positive (``is_bad``) rows, and return them in evaluation order.

    Learning stops when no fold of the remaining rows yields a rule that covers ``min_support`` positive rows and
    reaches ``min_precision`` both overall and on the holdout set. Input with only one class
    produces no rules.
    """
    rules, remaining = [], np.arange(len(is_bad))
    while True:
        features = {name: values[remaining] for name, values in table.items()}
        labels = is_bad[remaining]
        fold_ids = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % _FOLDS
        candidates = []
        for holdout_mask in (fold_ids == fold for fold in range(_FOLDS)):
            if conditions := _prune_rule(
                _grow_rule(features, labels, ~holdout_mask),
                features,
                labels,
                holdout_mask,
            ):
                covered = _coverage_mask(conditions, features)
                rule = Rule(
                    conditions,
                    int(labels[covered].sum()),
                    int((~labels[covered]).sum()),
                )
                holdout_labels = labels[covered & holdout_mask]
                precision = (
                    min(labels[covered].mean(), holdout_labels.mean())
                    if len(holdout_labels)
                    else 0.0
                )
                if rule.right >= min_support and precision >= min_precision:
                    candidates.append(rule)
        if not candidates:
            return rules
        rules.append(
            max(
                candidates,
                key=lambda rule: (rule.right - rule.wrong, -len(rule.conditions)),
            )
        )
        remaining = remaining[~_coverage_mask(rules[-1].conditions, features)]


def _coverage_mask(conditions: Sequence[Condition], features: Table) -> np.ndarray:
    return reduce(
        and_,
        (condition.holds(features[condition.statistic]) for condition in conditions),
    )


def _grow_rule(
    features: Table, labels: np.ndarray, mask: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until the rule covers no negative rows in ``mask`` or stops improving."""
    conditions = []
    while 0 < labels[mask].sum() < mask.sum():
        splits = [
            split
            for name in features
            for split in _find_best_splits(name, features[name][mask], labels[mask])
        ]
        gain, _, condition = max(splits, default=(0.0, 0.0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        mask = mask & condition.holds(features[condition.statistic])
    return tuple(conditions)


def _find_best_splits(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the FOIL gain, relative margin and condition of the best threshold in each direction."""
    distinct, inverse = np.unique(values, return_inverse=True)
    if len(distinct) < 2:
        return []
    n_below = np.bincount(inverse).cumsum()[:-1]
    pos_below = np.bincount(inverse, labels).cumsum()[:-1]
    splits = []
    for above, n_rows, n_pos in (
        (False, n_below, pos_below),
        (True, len(labels) - n_below, labels.sum() - pos_below),
    ):
        gains = n_pos * np.log2(np.maximum(n_pos, 1) / n_rows / labels.mean())
        low, high = distinct[gains.argmax() :][:2].tolist()
        splits.append(
            (
                gains.max(),
                (high - low) / np.ptp(distinct),
                Condition(name, above, (low + high) / 2),
            )
        )
    return splits


def _prune_rule(
    conditions: tuple[Condition, ...],
    features: Table,
    labels: np.ndarray,
    holdout_mask: np.ndarray,
) -> tuple[Condition, ...]:
    """Prune conditions by backward elimination, and return the shortest rule with the best holdout score."""

    def score_on_holdout(candidate: tuple[Condition, ...]) -> int:
        covered_labels = labels[holdout_mask & _coverage_mask(candidate, features)]
        return 2 * covered_labels.sum() - len(covered_labels)

    candidates = [conditions] if conditions else []
    for size in range(len(conditions) - 1, 0, -1):
        candidates.append(max(combinations(candidates[-1], size), key=score_on_holdout))
    return max(reversed(candidates), key=score_on_holdout, default=())
