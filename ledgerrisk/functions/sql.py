"""Small conveniences for writing plans with SQL expressions."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """SQL expressions as columns: what ``selectExpr`` does, for ``agg`` and ``groupBy``."""
    return [F.expr(expression) for expression in expressions]


def quoted(name: str) -> str:
    """A column name that is safe inside an expression, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """A DOUBLE literal. A bare ``1.05`` would be a DECIMAL."""
    return f"{float(value)!r}D"


def safe_divide(numerator: str, denominator: str) -> str:
    """A quotient that is 0.0 where the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column that a frame lacks is null there."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )
