"""Bin packing over a length histogram, using column generation on the configuration linear program (LP).

A *pattern* is a multiset of lengths that fits in one sequence. The LP finds fractional pattern counts that cover
the histogram with the fewest sequences (Gilmore and Gomory, 1961). Each length has a dual price.
Multiplicative updates raise the price of an under-covered length, and the count of a pattern whose value
exceeds its cost of one sequence. A knapsack pricing subproblem generates new patterns.

Running time depends only on the capacity, not on the number of pieces in the histogram.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# (length, copies) pairs, longest first.
Pattern = tuple[tuple[int, int], ...]

_PRICING_ROUNDS = 80
_UPDATES_PER_ROUND = 30
# Exponent on the demand-to-coverage ratio in each price update, and the fraction of that step that persists.
_PRICE_STEP = 0.05
_LASTING_SHARE = 0.1
# A new pattern initially covers this share of its scarcest length. Patterns below _LEAST_SHARE are pruned.
_FIRST_SHARE = 0.02
_LEAST_SHARE = 1e-4
# Stop early once the objective is within this many sequences of the lower bound.
_TOLERANCE = 0.1
_ROUNDING_THRESHOLDS = (1.0, 0.75, 0.5, 0.25, 0.1)


class PackingPlan(NamedTuple):
    """The number of sequences per pattern, and a lower bound on the sequence count of any packing."""

    uses: dict[Pattern, int]
    lower_bound: int

    @property
    def gap(self) -> int:
        """The optimality gap: an upper bound on the sequences that any other packing could save."""
        return sum(self.uses.values()) - self.lower_bound


def plan_packing(histogram: Mapping[int, int], capacity: int) -> PackingPlan:
    """Return a plan that packs exactly the pieces in ``histogram``, which maps each length to its count.

    Rounds the fractional solution at several thresholds, places the remaining pieces by best-fit
    decreasing, and keeps the result with the fewest sequences.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be between 1 and {capacity}")
    if not histogram:
        return PackingPlan({}, 0)
    lp_solution, lower_bound = solve_relaxation(histogram, capacity)
    candidates = (
        _best_fit_decreasing(
            *_round_solution(lp_solution, histogram, threshold), capacity
        )
        for threshold in _ROUNDING_THRESHOLDS
    )
    return PackingPlan(
        min(candidates, key=lambda counts: sum(counts.values())),
        math.ceil(lower_bound * (1 - 1e-12)),
    )


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> tuple[dict[Pattern, float], float]:
    """Return near-optimal fractional pattern counts and the best dual lower bound found."""
    demand = np.zeros(capacity + 1)
    demand[list(histogram)] = list(histogram.values())
    prices = np.where(demand > 0, np.arange(capacity + 1) / capacity, 0.0)
    pattern_counts = {
        ((length, capacity // length),): demand[length] / (capacity // length)
        for length in sorted(histogram)
    }
    lower_bound = 0.0
    for _ in range(_PRICING_ROUNDS):
        patterns, max_value = price_patterns(prices)
        lower_bound = max(lower_bound, demand @ prices / max_value)
        for pattern in patterns:
            initial_count = _FIRST_SHARE * min(
                histogram[length] / copies for length, copies in pattern
            )
            pattern_counts[pattern] = max(
                pattern_counts.get(pattern, 0.0), initial_count
            )
        pattern_counts, prices = _update_uses_and_prices(pattern_counts, prices, demand)
        if abs(sum(pattern_counts.values()) - lower_bound) <= _TOLERANCE:
            break
    return pattern_counts, lower_bound


def price_patterns(prices: np.ndarray) -> tuple[list[Pattern], float]:
    """Return the highest-value pattern containing each length with a nonzero price, and the overall maximum value.

    A single unbounded knapsack gives the best solution for every remaining capacity, so all lengths share it.
    """
    capacity = len(prices) - 1
    best_values = np.zeros(capacity + 1)
    solutions: list[dict[int, int]] = [{}]

    def extend_solution(space: int, length: int) -> dict[int, int]:
        base = solutions[space - length]
        return {**base, length: base.get(length, 0) + 1} if prices[length] else base

    for space in range(1, capacity + 1):
        candidate_values = prices[space:0:-1] + best_values[:space]
        best_index = int(candidate_values.argmax())
        best_values[space] = candidate_values[best_index]
        solutions.append(extend_solution(space, space - best_index))
    patterns = (
        extend_solution(capacity, length) for length in np.flatnonzero(prices).tolist()
    )
    return [
        tuple(sorted(pattern.items(), reverse=True)) for pattern in patterns
    ], best_values[capacity]


def _update_uses_and_prices(
    pattern_counts: dict[Pattern, float], prices: np.ndarray, demand: np.ndarray
) -> tuple[dict[Pattern, float], np.ndarray]:
    """Apply multiplicative updates to the prices and current pattern counts, then prune negligible patterns."""
    pattern_ids = np.repeat(
        np.arange(len(pattern_counts)), [len(pattern) for pattern in pattern_counts]
    )
    lengths, copies = np.array(
        [entry for pattern in pattern_counts for entry in pattern]
    ).T.copy()
    counts = np.array(list(pattern_counts.values()))
    for _ in range(_UPDATES_PER_ROUND):
        coverage = np.bincount(lengths, copies * counts[pattern_ids], len(demand))
        price_factor = (demand / np.maximum(coverage, 1e-12)) ** _PRICE_STEP
        counts *= np.bincount(
            pattern_ids, copies * (prices * price_factor)[lengths]
        ) ** (1 / _PRICE_STEP)
        prices = prices * price_factor**_LASTING_SHARE
    shares = np.bincount(pattern_ids, copies * counts[pattern_ids] / demand[lengths])
    updated = zip(pattern_counts, counts.tolist(), (shares >= _LEAST_SHARE).tolist())
    return {
        pattern: count for pattern, count, is_active in updated if is_active
    }, prices


def _round_solution(
    lp_solution: dict[Pattern, float], histogram: Mapping[int, int], threshold: float
) -> tuple[Counter, dict[int, int]]:
    """Return integer pattern counts that do not exceed the available pieces, and a histogram of the remainder."""
    remaining = dict(histogram)
    pattern_counts = Counter()
    floors = [
        (pattern, int(count)) for pattern, count in lp_solution.items() if count >= 1
    ]
    by_fraction = sorted(lp_solution, key=lambda pattern: -(lp_solution[pattern] % 1))
    for pattern, requested in floors + [
        (pattern, 1) for pattern in by_fraction if lp_solution[pattern] % 1 >= threshold
    ]:
        if allocated := min(
            requested, *(remaining[length] // copies for length, copies in pattern)
        ):
            pattern_counts[pattern] += allocated
            for length, copies in pattern:
                remaining[length] -= allocated * copies
    return pattern_counts, remaining


def _best_fit_decreasing(
    pattern_counts: Counter, remaining: dict[int, int], capacity: int
) -> dict[Pattern, int]:
    """Place each piece, longest first, in the fullest sequence it fits. Identical sequences are updated in bulk."""
    groups = sorted(
        (capacity - sum(map(math.prod, pattern)), pattern, count)
        for pattern, count in pattern_counts.items()
    )
    for length, num_pieces in sorted(remaining.items(), reverse=True):
        while num_pieces:
            index = bisect_left(groups, (length,))
            fits_existing = index < len(groups)
            free_space, pattern, count = (
                groups.pop(index) if fits_existing else (capacity, (), num_pieces)
            )
            copies = min(free_space // length, num_pieces)
            num_filled = min(count, num_pieces // copies)
            new_pattern = tuple(
                sorted(
                    (Counter(dict(pattern)) + Counter({length: copies})).items(),
                    reverse=True,
                )
            )
            insort(groups, (free_space - copies * length, new_pattern, num_filled))
            if fits_existing and count > num_filled:
                insort(groups, (free_space, pattern, count - num_filled))
            num_pieces -= num_filled * copies
    packed = Counter()
    for _, pattern, count in groups:
        packed[pattern] += count
    return dict(packed)
