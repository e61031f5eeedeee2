"""Mine training triplets for embedding models: an anchor, a positive, and hard negatives that score nearly as high.

The search is exact. Anchors and candidates are hash-partitioned into bounded blocks by row, not by label or vector,
to avoid skew. Each tile (pair of blocks) is multiplied using Strassen's algorithm and keeps only a top-k heap per
score window, and Spark merges the heaps across tiles. The first pass finds the positives using an unbounded window.
Their scores define the windows for the second pass, which finds the negatives.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerrisk.errors import ConfigurationError
from ledgerrisk.llm.batches import sizes_to_offsets, positions_within_rows
from ledgerrisk.llm.strassen import inner_products
from ledgerrisk.llm.vectors import (
    MAX_ABS_COMPONENT_SQL,
    QUANTIZATION_SCALE,
    is_valid_embedding,
    to_padded_matrix,
    quantize,
    check_int64_overflow,
)
from ledgerrisk.session import Setting
from ledgerrisk.sources.scratch import stage, stage_measured, stage_outcome

NUM_POSITIVES = 5
NUM_NEGATIVES = 5
WINDOW_PERCENT = (80, 100)

# Maximum number of vector components per anchor or candidate block. A task holds one block of each.
BLOCK_COMPONENTS = Setting("spark.ledgerrisk.llm.blockComponents", 2**22)

_ANCHORS_AT_ONCE, _CANDIDATES_AT_ONCE = 128, 1024
_UNLIMITED = 2**62
_HEAP_ENTRY_SCHEMA = "row_no long, window int, vec_id long, score long"


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = NUM_POSITIVES,
    n_negatives: int = NUM_NEGATIVES,
    window_percent: tuple[int, int] = WINDOW_PERCENT,
    scale: int = QUANTIZATION_SCALE,
) -> DataFrame:
    """Mine hard negatives for rows matching ``is_anchor`` from all rows of ``vec_id``, ``label`` and ``embedding``.

    Candidates rank by descending score (the inner product of the quantized vectors), then ascending id. An anchor's
    positives are the top ``n_positives`` other rows with its label. Each gets the top ``n_negatives`` with another label
    whose score is within ``window_percent`` of its own, inclusive. Returns ``anchor_id``, ``positive_id``, a one-based
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``; other columns are ignored.

    Rows with a null id, label or embedding, or a null or non-finite component, are excluded. Shorter vectors are
    zero-padded. Rows are not deduplicated, so a duplicate of an anchor counts as a positive. A positive with an empty
    window, such as one with a negative score, produces no rows. Empty input produces an empty result.
    """
    min_pct, max_pct = window_percent
    if min(n_positives, n_negatives) < 1:
        raise ConfigurationError("ask for at least one positive and one negative")
    valid_rows = embeddings.filter(is_valid_embedding()).select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("string"),
        quantize(scale=scale).alias("vector"),
        is_anchor.alias("is_anchor"),
    )

    def mine_triplets() -> DataFrame:
        pool = _Pool.of(
            valid_rows.dropna(subset=["vec_id", "label"]),
            headroom=max(abs(min_pct), abs(max_pct), 100),
        )
        unbounded_window = F.expr(
            f"array(struct(-{_UNLIMITED}L AS low, {_UNLIMITED}L AS high))"
        )
        positives = pool.search(
            pool.anchors.withColumn("windows", unbounded_window),
            n_positives,
            same_label=True,
        )
        positives_by_anchor = positives.groupBy("row_no").agg(
            F.expr("sort_array(collect_list(struct(rank, vec_id, score))) AS chosen")
        )
        bounds_sql = (
            f"-{_floored_percent(-min_pct)} AS low, {_floored_percent(max_pct)} AS high"
        )
        windows = F.expr(f"transform(chosen.score, score -> struct({bounds_sql}))")
        queries = stage(
            pool.anchors.join(positives_by_anchor, "row_no").withColumn(
                "windows", windows
            )
        )
        negatives = pool.search(queries, n_negatives, same_label=False)
        return negatives.join(
            queries.selectExpr("row_no", "vec_id AS anchor_id", "chosen"), "row_no"
        ).selectExpr(
            "anchor_id",
            "chosen[window].vec_id AS positive_id",
            "rank",
            "vec_id AS negative_id",
            "chosen[window].score AS positive_score",
            "score AS negative_score",
        )

    return stage_outcome(embeddings.sparkSession, mine_triplets)


def _floored_percent(percent: int) -> str:
    return f"(({percent} * score - pmod({percent} * score, 100)) DIV 100)"


@dataclass(frozen=True)
class _Pool:
    """The staged candidate rows, each with a unique ``row_no``, and the block counts used to tile them."""

    rows: DataFrame
    width: int
    anchor_blocks: int
    candidate_blocks: int

    @classmethod
    def of(cls, valid_rows: DataFrame, headroom: int) -> "_Pool":
        spark = valid_rows.sparkSession
        rows, metrics = stage_measured(
            valid_rows.withColumn("row_no", F.monotonically_increasing_id()),
            candidates="count(*)",
            anchors="count_if(is_anchor)",
            width="greatest(max(size(vector)), 1)",
            largest=MAX_ABS_COMPONENT_SQL,
        )
        check_int64_overflow(headroom * metrics["width"] * metrics["largest"] ** 2)
        block_rows = max(BLOCK_COMPONENTS.get(spark) // metrics["width"], 1)
        anchor_blocks, candidate_blocks = (
            math.ceil(metrics[side] / block_rows) or 1
            for side in ("anchors", "candidates")
        )
        return cls(
            rows,
            metrics["width"],
            anchor_blocks,
            max(candidate_blocks, spark.sparkContext.defaultParallelism),
        )

    @property
    def anchors(self) -> DataFrame:
        return self.rows.filter("is_anchor")

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` candidates, with their ``rank``, for each anchor ``row_no`` and each of its ``windows``."""
        width = self.width
        grid_cols = self.candidate_blocks
        grid_rows = self.anchor_blocks

        def group_by_tile(df: DataFrame, tiles_sql: str) -> DataFrame:
            return (
                df.withColumn("tile", F.explode(F.expr(tiles_sql)))
                .repartition(2 * grid_cols, "tile")
                .groupBy("tile")
            )

        def process_tile(anchor_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            return _search_tile(anchor_block, candidate_block, width, k, same_label)

        row_start = f"pmod(xxhash64(row_no), {grid_rows}) * {grid_cols}"
        column = f"pmod(xxhash64(row_no), {grid_cols})"
        tiles = group_by_tile(
            anchors, f"sequence({row_start}, {row_start} + {grid_cols - 1})"
        ).cogroup(
            group_by_tile(
                self.rows.toDF(*self.rows.columns),
                f"sequence({column}, {grid_rows * grid_cols - 1}L, {grid_cols}L)",
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("row_no", "window").orderBy(F.desc("score"), "vec_id")
        )
        return (
            tiles.applyInArrow(process_tile, _HEAP_ENTRY_SCHEMA)
            .withColumn("rank", rank)
            .filter(F.col("rank") <= k)
        )


class TopKHeaps:
    """The running top-k entries for each score window. An index of -1 in ``places`` marks an empty slot."""

    def __init__(self, lower_bounds: np.ndarray, upper_bounds: np.ndarray, size: int):
        self._highs = upper_bounds
        self.scores = np.repeat(lower_bounds[:, None] - 1, size, axis=1)
        self.places = np.full_like(self.scores, -1)

    def merge(self, heap_ids: np.ndarray, scores: np.ndarray, offset: int) -> None:
        """Merge one row of ``scores`` into each of ``heap_ids``. Call in ``offset`` order, as earlier entries win ties."""
        size = self.scores.shape[1]
        rows, columns = np.nonzero(
            (scores > self.scores[heap_ids, -1:])
            & (scores <= self._highs[heap_ids, None])
        )
        updated_heaps = heap_ids[np.unique(rows)]
        entry_heap_ids = np.concatenate([updated_heaps.repeat(size), heap_ids[rows]])
        values = np.concatenate(
            [self.scores[updated_heaps].ravel(), scores[rows, columns]]
        )
        indices = np.concatenate([self.places[updated_heaps].ravel(), columns + offset])
        order = np.lexsort((-values, entry_heap_ids))
        top_k = order[
            np.searchsorted(entry_heap_ids[order], updated_heaps)[:, None]
            + np.arange(size)
        ]
        self.scores[updated_heaps], self.places[updated_heaps] = (
            values[top_k],
            indices[top_k],
        )


def _search_tile(
    anchors: pa.Table, candidates: pa.Table, width: int, k: int, same_label: bool
) -> pa.Table:
    """Return one tile's top-k heap entries. For positives, both sides are sorted by label to skip most inner products."""
    labels = pa.chunked_array(
        [*anchors["label"].chunks, *candidates["label"].chunks], anchors["label"].type
    ).unique()
    sort_keys = [
        (name, "ascending")
        for name in (["code", "vec_id"] if same_label else ["vec_id"])
    ]
    anchors, candidates = (
        side.append_column("code", pc.index_in(side["label"], labels)).sort_by(
            sort_keys
        )
        for side in (anchors, candidates)
    )
    (anchor_vectors, anchor_codes, anchor_rows), (vectors, codes, rows) = (
        (
            to_padded_matrix(side["vector"].combine_chunks(), width),
            side["code"].to_numpy(),
            side["row_no"].to_numpy(),
        )
        for side in (anchors, candidates)
    )
    windows = anchors["windows"].combine_chunks()
    window_counts = windows.value_lengths().to_numpy()
    heap_to_anchor = np.arange(len(anchors)).repeat(window_counts)
    heap_offsets = sizes_to_offsets(window_counts)
    heaps = TopKHeaps(*(bound.to_numpy() for bound in windows.flatten().flatten()), k)

    for anchor_offset in range(0, len(anchors), _ANCHORS_AT_ONCE):
        anchor_batch = slice(
            anchor_offset, min(anchor_offset + _ANCHORS_AT_ONCE, len(anchors))
        )
        heap_ids = np.arange(
            heap_offsets[anchor_batch.start], heap_offsets[anchor_batch.stop]
        )
        start, end = (
            np.searchsorted(codes, anchor_codes[anchor_batch][[0, -1]] + [0, 1])
            if same_label
            else (0, len(codes))
        )
        for offset in range(start, end, _CANDIDATES_AT_ONCE):
            batch = slice(offset, min(offset + _CANDIDATES_AT_ONCE, end))
            scores = inner_products(anchor_vectors[anchor_batch], vectors[batch])
            excluded = (
                (anchor_codes[anchor_batch, None] == codes[batch]) != same_label
            ) | (anchor_rows[anchor_batch, None] == rows[batch])
            scores[excluded] = -_UNLIMITED - 1
            heaps.merge(
                heap_ids, scores[heap_to_anchor[heap_ids] - anchor_offset], offset
            )

    filled_heaps, slots = np.nonzero(heaps.places >= 0)
    return pa.table(
        {
            "row_no": anchor_rows[heap_to_anchor[filled_heaps]],
            "window": positions_within_rows(window_counts)[filled_heaps].astype(
                np.int32
            ),
            "vec_id": candidates["vec_id"].to_numpy()[
                heaps.places[filled_heaps, slots]
            ],
            "score": heaps.scores[filled_heaps, slots],
        }
    )
