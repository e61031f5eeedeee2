"""K-means over embeddings in exact integer arithmetic, with a progressive search in the Walsh-Hadamard domain.

The transform uses only additions and subtractions, and scales every squared distance by the dimension. Coefficients
are compared from coarse to fine. A centroid is pruned once its partial distance strictly exceeds the full distance to
another centroid, so ties resolve as in a brute-force search (Lu, Pan and Sun, 2000).

Each iteration is a single scan. Tasks return only per-cluster partial aggregates, so vectors are never shuffled and
skewed cluster sizes add no cost.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerrisk.errors import ConfigurationError, UnusableDataError
from ledgerrisk.llm.frames import with_struct_fields
from ledgerrisk.llm.vectors import (
    MAX_ABS_COMPONENT_SQL,
    QUANTIZATION_SCALE,
    is_valid_embedding,
    to_padded_matrix,
    quantize,
    check_int64_overflow,
)
from ledgerrisk.sources.scratch import release_staged, stage_measured

NUM_CLUSTERS = 40
NUM_ITERATIONS = 5
DIMENSIONS = 64
SEED = 2
# Limit the total number of components because the centroids are sent to every task.
MAX_CENTROID_COMPONENTS = 2**22

_COARSEST_BAND = 8
_DIFFERENCES_PER_BATCH = 2**21
_ELIMINATED = np.iinfo(np.int64).max


class Centroids(NamedTuple):
    """Fitted centroids, one per row of ``points``, with each cluster's size and inertia on the training data."""

    points: np.ndarray
    sizes: np.ndarray
    inertias: np.ndarray
    scale: int = QUANTIZATION_SCALE

    @classmethod
    def from_table(cls, df: DataFrame) -> "Centroids":
        """Load centroids from the output of ``table``, to assign new embeddings to the same clusters."""
        num_clusters, min_dim, max_dim = df.selectExpr(
            "count(*)", "min(size(centroid))", "max(size(centroid))"
        ).first()
        if (
            not max_dim
            or min_dim != max_dim
            or num_clusters * max_dim > MAX_CENTROID_COMPONENTS
        ):
            raise UnusableDataError(
                f"centroids must be equally long, with 1 to {MAX_CENTROID_COMPONENTS} components"
            )
        rows = df.toArrow().sort_by("cluster")
        totals = (rows[name].to_numpy() for name in ("cluster_size", "cluster_inertia"))
        return cls(
            to_padded_matrix(rows["centroid"].combine_chunks(), max_dim),
            *totals,
            rows["scale"][0].as_py(),
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of ``cluster``, ``centroid``, ``cluster_size``, ``cluster_inertia`` and ``scale``."""
        columns = {
            "cluster": np.arange(len(self.points), dtype=np.int32),
            "centroid": pa.array(self.points.tolist(), pa.list_(pa.int64())),
            "cluster_size": self.sizes,
            "cluster_inertia": self.inertias,
            "scale": np.full(len(self.points), self.scale),
        }
        return spark.createDataFrame(pa.table(columns))


def fit_centroids(
    df: DataFrame,
    clusters: int = NUM_CLUSTERS,
    rounds: int = NUM_ITERATIONS,
    dimensions: int = DIMENSIONS,
    scale: int = QUANTIZATION_SCALE,
    seed: int = SEED,
) -> Centroids:
    """Run Lloyd's algorithm on every ``embedding`` with exactly ``dimensions`` finite components.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``seed:vec_id``. Null ids sort last, and
    ties are broken by vector. Each iteration updates every centroid to the floor of its cluster's mean; centroids of
    empty clusters are unchanged. Training stops early on convergence, when no centroid moves.
    Duplicate rows are all counted. With fewer vectors than ``clusters``, each vector gets a centroid, so empty input
    yields no centroids.
    """
    if not 0 < clusters * dimensions <= MAX_CENTROID_COMPONENTS:
        raise ConfigurationError(
            f"clusters times dimensions must be 1 to {MAX_CENTROID_COMPONENTS}"
        )
    valid_df = _filter_valid_embeddings(df, dimensions).select(
        "vec_id", quantize(scale=scale).alias("vector")
    )
    vectors, metrics = stage_measured(
        valid_df, largest=MAX_ABS_COMPONENT_SQL, kept="count(*)"
    )
    check_int64_overflow(
        max(metrics["kept"], 2 * dimensions)
        * dimensions
        * (2 * metrics["largest"]) ** 2
    )

    sort_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    initial_vectors = (
        vectors.orderBy(sort_key.asc_nulls_last(), "vector").limit(clusters).toArrow()
    )
    centers = to_padded_matrix(initial_vectors["vector"].combine_chunks(), dimensions)
    sizes, inertias, sums = _cluster_totals(vectors, centers)
    for _ in range(rounds):
        prev_centers = centers
        centers = np.where(
            sizes[:, None] > 0, sums // np.maximum(sizes, 1)[:, None], centers
        )
        if np.array_equal(centers, prev_centers):
            break
        sizes, inertias, sums = _cluster_totals(vectors, centers)
    release_staged(vectors)
    return Centroids(centers, sizes, inertias, scale)


def assign_clusters(df: DataFrame, centroids: Centroids) -> DataFrame:
    """Add each row's nearest ``cluster`` (lowest index on ties) and squared ``distance``, without a shuffle.

    Rows are dropped if their ``embedding`` is null, differs in length from the centroids, or has a null or
    non-finite component. If there are no centroids, all rows are dropped.
    """
    centers = centroids.points

    @F.arrow_udf("cluster int, distance long")
    def find_nearest_centroid(vectors: pa.Array) -> pa.Array:
        clusters, distances = nearest_centroids(
            to_padded_matrix(vectors, centers.shape[1]), centers
        )
        return pa.StructArray.from_arrays(
            [clusters.astype(np.int32), distances], ["cluster", "distance"]
        )

    valid_df = _filter_valid_embeddings(df, centers.shape[1]).filter(
        F.lit(len(centers) > 0)
    )
    return with_struct_fields(
        valid_df, find_nearest_centroid(quantize(scale=centroids.scale))
    )


def walsh_hadamard(vectors: np.ndarray) -> np.ndarray:
    """Compute the sequency-ordered Walsh-Hadamard transform of each row, zero-padded to a power of two."""
    num_rows, dimensions = vectors.shape
    width = 1 << (dimensions - 1).bit_length()
    # Each butterfly step merges the transforms of two adjacent blocks into the transform of the combined block.
    blocks = np.pad(vectors, [(0, 0), (0, width - dimensions)]).reshape(
        num_rows, width, 1
    )
    while (size := blocks.shape[2]) < width:
        left = blocks[:, 0::2]
        mirrored = blocks[:, 1::2] * (-1) ** np.arange(size)
        blocks = np.stack([left + mirrored, left - mirrored], axis=3).reshape(
            num_rows, width // (2 * size), 2 * size
        )
    return blocks[:, 0]


def nearest_centroids(
    vectors: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid index (lowest on ties) and the squared distance to that centroid."""
    targets = walsh_hadamard(centers)
    width = targets.shape[1]
    step = max(_DIFFERENCES_PER_BATCH // targets.size, 1)
    check_int64_overflow(
        (width * np.ptp(np.concatenate([vectors, centers], dtype=float))) ** 2
    )
    clusters, distances = np.zeros((2, len(vectors)), np.int64)
    for start in range(0, len(vectors), step):
        sums = pruned_squared_distances(
            walsh_hadamard(vectors[start : start + step]), targets
        )
        clusters[start : start + step], distances[start : start + step] = (
            sums.argmin(axis=1),
            sums.min(axis=1) // width,
        )
    return clusters, distances


def pruned_squared_distances(
    coefficients: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Compute the squared distance from each row to each target, marking pruned pairs with the int64 maximum.

    Coefficients are processed in bands of doubling width. After each band, the full distance to a row's best
    candidate gives an upper bound on the distance to its nearest target.
    """
    width = targets.shape[1]
    band_edges = [
        0,
        *(
            1 << n
            for n in range(width.bit_length())
            if _COARSEST_BAND <= 1 << n < width
        ),
        width,
    ]
    sums = np.zeros((len(coefficients), len(targets)), np.int64)
    upper_bounds = np.full(len(coefficients), _ELIMINATED)
    for start, end in pairwise(band_edges):
        rows, columns = np.nonzero(sums != _ELIMINATED)
        sums[rows, columns] += _squared_norms(
            coefficients[rows, start:end] - targets[columns, start:end]
        )
        upper_bounds = np.minimum(
            upper_bounds, _squared_norms(coefficients - targets[sums.argmin(axis=1)])
        )
        sums[sums > upper_bounds[:, None]] = _ELIMINATED
    return sums


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)


def _filter_valid_embeddings(df: DataFrame, dimensions: int) -> DataFrame:
    return df.filter((F.size("embedding") == dimensions) & is_valid_embedding())


def _cluster_totals(
    vectors: DataFrame, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign vectors to their nearest centroid and return each cluster's size, inertia and vector sum."""
    shape = len(centers), 2 + centers.shape[1]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_totals = np.zeros(shape, np.int64)
        for batch in batches:
            matrix = to_padded_matrix(batch["vector"], centers.shape[1])
            clusters, distances = nearest_centroids(matrix, centers)
            np.add.at(
                partial_totals,
                clusters,
                np.column_stack([np.ones_like(distances), distances, matrix]),
            )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(partial_totals),
                "total": partial_totals[partial_totals != 0],
            }
        )

    cells = (
        vectors.select("vector")
        .mapInArrow(aggregate_partition, "cell long, total long")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    return totals[:, 0], totals[:, 1], totals[:, 2:]
