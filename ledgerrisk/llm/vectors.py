"""Quantize embeddings to integers so that distances and scores do not depend on summation order."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerrisk.errors import UnusableDataError

QUANTIZATION_SCALE = 256

# SQL for the maximum absolute component of ``vector``. Uses doubles because negating the minimum bigint overflows.
MAX_ABS_COMPONENT_SQL = (
    "coalesce(max(greatest(double(array_max(vector)), -double(array_min(vector)))), 0D)"
)


def is_valid_embedding(embedding_col: str = "embedding") -> Column:
    """Return whether an embedding is non-null with only finite components. Spark orders NaN above infinity."""
    return F.coalesce(
        F.forall(embedding_col, lambda x: F.abs(x.cast("double")) < math.inf),
        F.lit(False),
    )


def quantize(
    embedding_col: str = "embedding", scale: int = QUANTIZATION_SCALE
) -> Column:
    """Multiply each component by ``scale`` and round down to an integer."""
    return F.transform(embedding_col, lambda x: F.floor(x.cast("double") * scale))


def check_int64_overflow(max_result: float) -> None:
    """Raise ``UnusableDataError`` if vector arithmetic bounded by ``max_result`` could overflow int64."""
    if max_result >= 2**63:
        raise UnusableDataError(
            "the embeddings are too large for exact 64-bit arithmetic; lower the scale"
        )


def to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert integer vectors to a matrix with one row per vector, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
