"""Exact integer matrix multiplication with Strassen's algorithm (1969): seven half-size products instead of eight.

The identities hold in any ring, so intermediate integer overflow is harmless as long as the true result fits the dtype.
"""

import numpy as np

# Minimum block dimension for the recursion. Below this, the extra additions cost more than the multiplication saved.
LEAF_SIDE = 16


def inner_products(
    left: np.ndarray, right: np.ndarray, leaf_side: int = LEAF_SIDE
) -> np.ndarray:
    """Compute ``left @ right.T``, zero-padding each dimension so it halves evenly at every recursion level."""
    levels = max((min(*left.shape, len(right)) // leaf_side).bit_length() - 1, 0)
    a, b = (
        np.pad(matrix, [(0, -dim % 2**levels) for dim in matrix.shape])
        for matrix in (left, right)
    )
    return _product(a, b.T, levels)[: len(left), : len(right)]


def _product(a: np.ndarray, b: np.ndarray, levels: int) -> np.ndarray:
    if not levels:
        return a @ b
    (a11, a12, a21, a22), (b11, b12, b21, b22) = _split_quadrants(a), _split_quadrants(
        b
    )
    factors = [
        (a11 + a22, b11 + b22),
        (a21 + a22, b11),
        (a11, b12 - b22),
        (a22, b21 - b11),
        (a11 + a12, b22),
        (a21 - a11, b11 + b12),
        (a12 - a22, b21 + b22),
    ]
    m1, m2, m3, m4, m5, m6, m7 = (_product(x, y, levels - 1) for x, y in factors)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    mid_row, mid_col = (dim // 2 for dim in matrix.shape)
    return (
        matrix[:mid_row, :mid_col],
        matrix[:mid_row, mid_col:],
        matrix[mid_row:, :mid_col],
        matrix[mid_row:, mid_col:],
    )
