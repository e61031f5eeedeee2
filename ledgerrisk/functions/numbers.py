"""Numeric SQL expressions shared by feature engineering and scoring."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerrisk.functions.sql import double

# Compare scores at this precision so that floating-point summation order cannot change a ranking.
COMPARISON_DECIMALS = 9
_MIN_SCALING_RANGE = 1e-9


def min_max_scale(value: str, low: float | None, high: float | None) -> str:
    """Min-max scale ``value`` using the bounds ``low`` and ``high``. A constant column scales to 0.0."""
    if low is None or high is None or high - low < _MIN_SCALING_RANGE:
        return "0D"
    return f"(({value} - {double(low)}) / {double(high - low)})"


def round_fraction(numerator: str, denominator: str, decimals: int) -> str:
    """Round a ratio of integers half to even, using integer arithmetic to avoid floating-point error."""
    scale = 10**decimals
    quotient = f"({numerator} * {scale} DIV {denominator})"
    twice_remainder = f"2 * ({numerator} * {scale} % {denominator})"
    return f"({quotient} + if({twice_remainder} + {quotient} % 2 > {denominator}, 1, 0)) / {double(scale)}"


def ranking_order(score_col: str) -> list[Column]:
    """Return the sort keys for all wallet rankings: score descending, then address ascending."""
    return [F.round(score_col, COMPARISON_DECIMALS).desc(), F.asc("wallet")]
