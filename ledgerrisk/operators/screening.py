"""Feature screening for low-variance and highly correlated numeric columns.

Forty columns produce 780 correlations, each over the rows where both values are present. Separate
aggregates would update thousands of buffers row by row, and MLlib's correlation matrix cannot skip
missing values. Instead, each partition reduces its rows to pairwise moments with a few matrix
products, and Spark merges the partial results.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerrisk.functions.sql import double, exprs, quoted
from ledgerrisk.schemas import to_ddl

MIN_VARIANCE = 0.001
MAX_CORRELATION = 0.95

# In each pair, x is the column at index `place` and y is the column at index `earlier` (<= `place`).
_SIDE_MOMENTS = ("mean", "squares", "low", "high")
_PAIR_COLUMNS = {
    "place": "int",
    "earlier": "int",
    "n": "double",
    "products": "double",
} | {f"{side}_{name}": "double" for side in ("x", "y") for name in _SIDE_MOMENTS}


class _Moments(NamedTuple):
    """Pairwise moment matrices. Entry (i, j) describes column i over the rows where column j is also present."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray


def screen_columns(
    df: DataFrame,
    columns: Sequence[str],
    min_variance: float = MIN_VARIANCE,
    max_correlation: float = MAX_CORRELATION,
) -> DataFrame:
    """Return each column's variance, maximum absolute correlation with an earlier column, and ``keep`` flag."""
    numeric_df = df.selectExpr(*(f"double({quoted(name)})" for name in columns))
    pair_moments = _merge_partition_moments(
        numeric_df.mapInArrow(_partition_moments, to_ddl(_PAIR_COLUMNS))
    )
    column_stats = pair_moments.groupBy("place").agg(
        *exprs(
            "max(if(place = earlier, n, NULL)) AS n_values",
            "max(if(place = earlier, try_divide(x_squares, n - 1), NULL)) AS variance",
            "max(if(place > earlier AND x_squares > 0 AND y_squares > 0,"
            " least(abs(products) / (sqrt(x_squares) * sqrt(y_squares)), 1D), NULL)) AS max_abs_corr",
        )
    )
    column_names = df.sparkSession.range(1).select(
        F.posexplode(F.lit(list(columns))).alias("place", "column_name")
    )
    return column_names.join(column_stats, "place", "left").selectExpr(
        "column_name",
        "bigint(coalesce(n_values, 0)) AS n_values",
        "variance",
        "max_abs_corr",
        f"coalesce(variance >= {double(min_variance)}, false)"
        f" AND coalesce(max_abs_corr <= {double(max_correlation)}, true) AS keep",
    )


def _merge_partition_moments(partial_moments: DataFrame) -> DataFrame:
    """Merge per-partition moments for each column pair, centering on its global means for numerical stability."""
    pair_window = "OVER (PARTITION BY place, earlier)"
    shift_exprs, sum_squares_exprs = [], []
    for side in ("x", "y"):
        shift_exprs.append(
            f"{side}_mean - sum(n * {side}_mean) {pair_window} / sum(n) {pair_window} AS {side}_shift"
        )
        sum_squares = f"sum({side}_squares + n * {side}_shift * {side}_shift)"
        sum_squares_exprs.append(
            f"if(min({side}_low) < max({side}_high), {sum_squares}, 0D) AS {side}_squares"
        )
    return (
        partial_moments.selectExpr("*", *shift_exprs)
        .groupBy("place", "earlier")
        .agg(
            *exprs(
                "sum(n) AS n",
                "sum(products + n * x_shift * y_shift) AS products",
                *sum_squares_exprs,
            )
        )
    )


def _partition_moments(batches):
    moments = (
        _batch_moments(
            np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
        )
        for batch in batches
        if batch.num_rows
    )
    if (first := next(moments, None)) is None:
        return
    total = reduce(_merge_moments, moments, first)
    x, y = np.nonzero(np.tril(total.n))
    pair_arrays = [
        x.astype(np.int32),
        y.astype(np.int32),
        total.n[x, y],
        total.products[x, y],
    ]
    side_arrays = [
        getattr(total, name)[i, j]
        for i, j in ((x, y), (y, x))
        for name in _SIDE_MOMENTS
    ]
    yield pa.record_batch(pair_arrays + side_arrays, names=list(_PAIR_COLUMNS))


def _batch_moments(values: np.ndarray) -> _Moments:
    present = ~np.isnan(values)
    # Center on the median before summing squares to avoid precision loss in columns far from zero.
    center = np.ma.median(np.ma.masked_invalid(values), axis=0).filled(0.0)
    centered = np.where(present, values - center, 0.0)
    mask = present.astype(float)
    n, sums = mask.T @ mask, centered.T @ mask
    mean = sums / np.maximum(n, 1)

    def reduce_pairwise(ufunc: np.ufunc) -> np.ndarray:
        overall = ufunc.reduce(values)
        return np.column_stack(
            [
                (
                    overall
                    if row_mask.all()
                    else ufunc.reduce(values[row_mask], initial=np.nan)
                )
                for row_mask in present.T
            ]
        )

    return _Moments(
        n=n,
        mean=center[:, None] + mean,
        squares=(centered**2).T @ mask - sums * mean,
        products=centered.T @ centered - sums * mean.T,
        low=reduce_pairwise(np.fmin),
        high=reduce_pairwise(np.fmax),
    )


def _merge_moments(a: _Moments, b: _Moments) -> _Moments:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    b_weight = b.n / np.maximum(a.n + b.n, 1)
    delta = b.mean - a.mean
    return _Moments(
        n=a.n + b.n,
        mean=a.mean + delta * b_weight,
        squares=a.squares + b.squares + delta**2 * a.n * b_weight,
        products=a.products + b.products + delta * delta.T * a.n * b_weight,
        low=np.fmin(a.low, b.low),
        high=np.fmax(a.high, b.high),
    )
