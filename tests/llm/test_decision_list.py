"""Compare the vectorised rule learner with a brute-force reference that evaluates every threshold on every row."""

import math
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from ledgerrisk.llm.decision_list import (
    MIN_PRECISION,
    MIN_SUPPORT,
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from tests.llm.corpus import make_df

FEATURE_NAMES = "abc"


def meets_conditions(row: dict, conditions) -> bool:
    return all(
        (row[name] > threshold) == above for name, above, threshold in conditions
    )


def count_matches_by_label(rows: list[dict], conditions=()) -> tuple[int, int]:
    """Return the (bad, good) counts of rows that meet all conditions."""
    labels = [row["bad"] for row in rows if meets_conditions(row, conditions)]
    return labels.count(True), labels.count(False)


def grow_rule(rows: list[dict]) -> tuple[Condition, ...]:
    num_bad, num_good = count_matches_by_label(rows)
    candidates = []
    for name in FEATURE_NAMES if num_bad and num_good else "":
        values = sorted({row[name] for row in rows})
        for above in (False, True):
            splits = []
            for low, high in pairwise(values):
                condition = Condition(name, above, (low + high) / 2)
                tp, fp = count_matches_by_label(rows, [condition])
                gain = tp and tp * math.log2(tp / (tp + fp) / (num_bad / len(rows)))
                splits.append(
                    (gain, (high - low) / (values[-1] - values[0]), condition)
                )
            candidates += sorted(splits, key=lambda split: -split[0])[:1]
    gain, _, best = max(candidates, default=(0, 0, None))
    return (
        (best, *grow_rule([row for row in rows if meets_conditions(row, [best])]))
        if gain > 0
        else ()
    )


def prune_rule(
    conditions: tuple[Condition, ...], rows: list[dict]
) -> tuple[Condition, ...]:
    def score_rule(candidate) -> int:
        tp, fp = count_matches_by_label(rows, candidate)
        return tp - fp

    if len(conditions) < 2:
        return conditions
    pruned = max(
        (
            conditions[:n] + conditions[n + 1 :]
            for n in reversed(range(len(conditions)))
        ),
        key=score_rule,
    )
    return max(prune_rule(pruned, rows), conditions, key=score_rule)


def learn_reference_rules(rows: list[dict]) -> list[Rule]:
    fold_rows = [
        (n % 3, row)
        for label in (False, True)
        for n, row in enumerate((r for r in rows if r["bad"] == label), 1)
    ]
    candidates = []
    for fold in range(3):
        held_out = [row for row_fold, row in fold_rows if row_fold == fold]
        conditions = prune_rule(
            grow_rule([row for row_fold, row in fold_rows if row_fold != fold]),
            held_out,
        )
        counts = count_matches_by_label(rows, conditions), count_matches_by_label(
            held_out, conditions
        )
        is_precise = all(tp and tp / (tp + fp) >= MIN_PRECISION for tp, fp in counts)
        if conditions and is_precise and counts[0][0] >= MIN_SUPPORT:
            candidates.append(Rule(conditions, *counts[0]))
    if not candidates:
        return []
    best = max(
        candidates, key=lambda rule: (rule.right - rule.wrong, -len(rule.conditions))
    )
    return [
        best,
        *learn_reference_rules(
            [row for row in rows if not meets_conditions(row, best.conditions)]
        ),
    ]


def make_labelled_rows(seed: int) -> list[dict]:
    """Generate rows with many tied values, two ground-truth rules for the ``bad`` label, and 5% label noise."""
    rng = Random(seed)
    rows = [
        {name: float(rng.randrange(10)) for name in FEATURE_NAMES} for _ in range(200)
    ]
    return [
        row
        | {"bad": (row["a"] > 7 or (row["b"] > 4 > row["c"])) != (rng.random() < 0.05)}
        for row in rows
    ]


def learn_rules_from_rows(rows: list[dict]) -> list[Rule]:
    columns = {name: np.array([row[name] for row in rows]) for name in rows[0]}
    is_bad = columns.pop("bad")
    return learn_rules(columns, is_bad)


@pytest.mark.parametrize("seed", range(20))
def test_learned_rules_match_exhaustive_search(seed):
    rows = make_labelled_rows(seed)
    assert learn_rules_from_rows(rows) == learn_reference_rules(rows) != []


def test_first_matching_rule_agrees_with_python_reference(spark):
    rules = learn_rules_from_rows(make_labelled_rows(0))
    held_out = make_labelled_rows(1)
    df = make_df(
        spark,
        [tuple(row.values()) for row in held_out],
        "a double, b double, c double, bad boolean",
    )
    actual = [
        matched_rule
        for (matched_rule,) in df.select(first_matching_rule(rules, df)).collect()
    ]
    assert actual == [
        next(
            (str(rule) for rule in rules if meets_conditions(row, rule.conditions)),
            None,
        )
        for row in held_out
    ]
