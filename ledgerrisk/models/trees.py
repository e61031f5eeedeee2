"""Table format and scoring for tree ensembles.

A model is a table with one row per tree (``schemas.MODEL_TREES``), so it can be saved, loaded and inspected
like any other data. For scoring, trees are checked against size limits, sent to the executors and applied to
Arrow batches. A SQL expression with ten thousand nested branches would exceed Spark's codegen limits.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerrisk.errors import UnusableDataError
from ledgerrisk.functions.sql import exprs, safe_divide
from ledgerrisk.schemas import FEATURES, MODEL_TREES, SPLIT_GAINS, to_ddl

BOOSTED, ISOLATION = "boosted", "isolation"

MAX_TREES = 2_000
MAX_NODES_PER_TREE = 1_023

LEAF = -1


class Tree(NamedTuple):
    """A tree as parallel arrays indexed by node, root first. ``feature`` is an index into ``FEATURES``, or ``LEAF``."""

    feature: np.ndarray
    threshold: np.ndarray
    left_child: np.ndarray
    right_child: np.ndarray
    leaf_value: np.ndarray
    cover: np.ndarray

    def paths(
        self, node: int = 0, ancestors: tuple[int, ...] = ()
    ) -> Iterator[tuple[int, ...]]:
        """Yield the node indices of each root-to-leaf path."""
        path = (*ancestors, node)
        if self.feature[node] == LEAF:
            yield path
        else:
            yield from self.paths(self.left_child[node], path)
            yield from self.paths(self.right_child[node], path)

    def leaves_reached(self, values: np.ndarray, node: int = 0) -> np.ndarray:
        """Return each wallet's leaf index, given one row of ``values`` per feature. Values <= threshold go left."""
        index_dtype = np.int8 if len(self.feature) <= 2**7 else np.int16
        splits = list(zip(*(field.tolist() for field in self[:4])))

        def traverse(node: int) -> np.ndarray:
            feature, threshold, left_child, right_child = splits[node]
            if feature == LEAF:
                return index_dtype(node)
            left = traverse(left_child)
            right = traverse(right_child)
            return right + (left - right) * (values[feature] <= threshold).view(np.int8)

        return traverse(node)


def tree_table_schema() -> pa.Schema:
    """Return the Arrow schema of a tree table."""
    return to_arrow_schema(StructType.fromDDL(to_ddl(MODEL_TREES)))


def load_trees(table: DataFrame, model_name: str) -> list[Tree]:
    """Load a model's trees, resolving features by name. Raises if it is empty, too large or uses unknown features."""
    rows = (
        table.where(F.col("model_name") == model_name)
        .orderBy("tree_id")
        .limit(MAX_TREES + 1)
        .selectExpr(f"slice(nodes, 1, {MAX_NODES_PER_TREE + 1})")
        .toArrow()
    )
    sizes = pc.list_value_length(rows[0]).to_numpy()
    if not 0 < len(sizes) <= MAX_TREES or sizes.max() > MAX_NODES_PER_TREE:
        raise UnusableDataError(
            f"model '{model_name}' must have 1 to {MAX_TREES} trees of at most {MAX_NODES_PER_TREE} nodes"
        )
    nodes = pa.Table.from_struct_array(pc.list_flatten(rows[0]))
    if unknown := set(nodes["feature"].drop_null().unique().to_pylist()) - set(
        FEATURES
    ):
        raise UnusableDataError(
            f"model '{model_name}' splits on unknown features: {', '.join(sorted(unknown))}"
        )
    fields = [pc.index_in(nodes["feature"], pa.array(list(FEATURES))).fill_null(LEAF)]
    fields += [nodes[name].fill_null(0) for name in Tree._fields[1:]]
    per_tree = (np.split(field.to_numpy(), np.cumsum(sizes)[:-1]) for field in fields)
    return [Tree(*arrays) for arrays in zip(*per_tree)]


def apply_feature_udf(
    batch_fn: Callable[[np.ndarray], pa.Array], return_type: str
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF, passing each batch as a matrix with one row per feature."""

    def process_batch(*columns):
        return batch_fn(
            np.array(
                [column.to_numpy(zero_copy_only=False) for column in columns],
                dtype=float,
            )
        )

    return F.arrow_udf(process_batch, return_type)(*FEATURES)


def with_ranked_thresholds(trees: list[Tree]) -> tuple[list[Tree], list[np.ndarray]]:
    """Replace each threshold with its index in its feature's sorted bin edges, and return the trees and the edges.

    A value is <= a threshold if and only if the number of edges below it is <= that index. NaN thresholds map
    to -1, since no value is <= NaN.
    """
    features = np.concatenate([tree.feature for tree in trees])
    thresholds = np.concatenate([tree.threshold for tree in trees])
    ranks, bin_edges = np.full(len(features), -1), []
    for feature in range(len(FEATURES)):
        mask = (features == feature) & ~np.isnan(thresholds)
        distinct, ranks[mask] = np.unique(thresholds[mask], return_inverse=True)
        bin_edges.append(distinct)
    ranks_by_tree = np.split(
        ranks, np.cumsum([len(tree.feature) for tree in trees])[:-1]
    )
    return [
        tree._replace(threshold=tree_ranks)
        for tree, tree_ranks in zip(trees, ranks_by_tree)
    ], bin_edges


def leaf_value_sum(trees: list[Tree]) -> Column:
    """Sum each wallet's leaf values across all trees.

    Each batch is binned by the thresholds once, so that its thousands of comparisons use small integers.
    """
    ranked_trees, bin_edges = with_ranked_thresholds(trees)

    def score_batch(values: np.ndarray) -> pa.Array:
        bins = [
            edges.searchsorted(row).astype(np.min_scalar_type(len(edges)))
            for edges, row in zip(bin_edges, values)
        ]
        sums = np.zeros(values.shape[1])
        for tree in ranked_trees:
            sums += tree.leaf_value.take(tree.leaves_reached(bins))
        return pa.array(sums)

    return apply_feature_udf(score_batch, "double")


def with_gains(table: DataFrame) -> DataFrame:
    """Add a null ``gains`` column to a tree table if gains were not recorded during training."""
    return (
        table
        if "gains" in table.columns
        else table.withColumn("gains", F.lit(None).cast(SPLIT_GAINS["gains"]))
    )


def split_counts(table: DataFrame, model_name: str = BOOSTED) -> DataFrame:
    """Rank all features by split count, breaking ties by feature order."""
    return _feature_totals(table, model_name).selectExpr(
        "feature",
        "split_count",
        f"{safe_divide('split_count', 'all_splits')} AS split_share",
        "row_number() OVER (ORDER BY split_count DESC, place) AS importance_rank",
    )


def split_gains(table: DataFrame) -> DataFrame:
    """Rank all features by total gain (loss reduction) in the classifier, breaking ties by feature order.

    Unlike gains, split counts favour high-cardinality features, which can be split repeatedly to little effect.
    If gains were not recorded, ``total_gain`` is null for the features the model uses.
    """
    return _feature_totals(table, BOOSTED).selectExpr(
        "feature",
        "split_count",
        "if(split_count = 0, 0D, gain) AS total_gain",
        f"{safe_divide('gain', 'all_gain')} AS gain_share",
        "row_number() OVER (ORDER BY coalesce(gain, 0D) DESC, place) AS gain_rank",
    )


def _feature_totals(table: DataFrame, model_name: str) -> DataFrame:
    """Compute the split count and gain of all twelve features, including unused ones, in a single aggregation."""
    trees = with_gains(table).where(F.col("model_name") == model_name)
    nodes = trees.selectExpr(
        "inline(transform(nodes, (node, n) -> struct(node.feature, get(gains, n) AS gain)))"
    )
    totals = ", ".join(
        f"""struct({index} AS place, '{name}' AS feature, count_if(feature = '{name}') AS split_count,
                   sum(gain) FILTER (WHERE feature = '{name}') AS gain)"""
        for index, name in enumerate(FEATURES)
    )
    overall = "count(feature) AS all_splits", "sum(gain) AS all_gain"
    return nodes.agg(*exprs(f"array({totals}) AS totals", *overall)).selectExpr(
        "* EXCEPT (totals)", "inline(totals)"
    )
