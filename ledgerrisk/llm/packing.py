"""Pack tokenized documents into fixed-capacity training sequences, splitting as few documents as possible.

Only the length histogram is collected to the driver. The packing plan gives the number of sequences per pattern,
which defines a range of numbered slots for each length. Pieces are ranked within their length and joined to a slot.
"""

import logging
from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerrisk.llm.frames import lookup_join
from ledgerrisk.llm.packing_plan import Pattern, plan_packing
from ledgerrisk.llm.tokens import END_ID, ID_TYPE, with_token_ids
from ledgerrisk.sources.scratch import stage, stage_with_count

log = logging.getLogger(__name__)

CAPACITY = 1024

# Target number of slices (window partitions) for ranking pieces. More are used if a slice would exceed _SLICE_ROWS.
_SLICES = 4096
_SLICE_ROWS = 500_000
_SLOT_SCHEMA = "length long, first_rank long, last_rank long, copies long, first_sequence long, first_offset long"


def split_into_pieces(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize ``text`` and return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` per piece.

    A document within ``capacity`` yields one piece. A longer one yields the remainder first, followed by
    full-length pieces. A null or empty text yields one piece containing only ``end_id``. Every row is processed
    regardless of its id, and other columns are dropped.
    """
    token_bytes = ID_TYPE.itemsize
    tokenized = with_token_ids(docs.select("doc_id", "text"), tokenizer_path, end_id)
    end_offsets = F.expr(
        f"sequence((length(ids) DIV {token_bytes} - 1) % {capacity} + 1, length(ids) DIV {token_bytes}, {capacity})"
    )
    pieces = tokenized.select(
        "doc_id", "ids", F.posexplode(end_offsets).alias("piece", "end")
    )
    return pieces.withColumn(
        "start", F.expr(f"greatest(end - {capacity}, 0)")
    ).selectExpr(
        "doc_id",
        "piece",
        "start",
        "end - start AS length",
        f"substring(ids, int(start * {token_bytes} + 1), int((end - start) * {token_bytes})) AS ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``split_into_pieces``; both start at 0 and leave no gaps.

    Other columns are passed through, so drop ``ids`` first if only the layout is needed. Duplicate rows each get
    their own slot. The layout is independent of input partitioning. Logs the number of sequences and an upper
    bound on how many an optimal packing could save.
    """
    spark = pieces.sparkSession
    rows = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), F.col("length").cast("long")
    )
    staged = stage(rows.withColumn("ticket", F.xxhash64(F.to_json("row"))))
    histogram = dict(staged.groupBy("length").count().limit(capacity + 1).collect())
    plan = plan_packing(histogram, capacity)
    log.info(
        "Packed into %d sequences, at most %d more than the fewest possible",
        sum(plan.uses.values()),
        plan.gap,
    )
    slots = list(_iter_slots(plan.uses))
    joined = lookup_join(
        _rank_within_length(staged, histogram),
        spark.createDataFrame(slots, _SLOT_SCHEMA),
        len(slots),
        "length",
    )
    return joined.filter("rank BETWEEN first_rank AND last_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts, X'', (joined, part) -> concat(joined, part.ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _iter_slots(pattern_counts: Mapping[Pattern, int]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_SCHEMA`` row for each length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern, num_sequences in sorted(pattern_counts.items(), reverse=True):
        offset = 0
        for length, copies in pattern:
            yield length, next_rank[length], next_rank[
                length
            ] + num_sequences * copies - 1, copies, first_sequence, offset
            next_rank[length] += num_sequences * copies
            offset += length * copies
        first_sequence += num_sequences


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting the key so a common length is not sent to one task."""
    rows_per_slice = min(sum(histogram.values()) // _SLICES + 1, _SLICE_ROWS)
    slice_counts = [
        histogram.get(length, 0) // rows_per_slice + 1
        for length in range(max(histogram, default=0) + 1)
    ]
    num_slices = F.expr(f"array({', '.join(map(str, slice_counts))})[int(length)]")
    salted = pieces.withColumn(
        "slice", F.pmod("ticket", num_slices) * len(slice_counts) + F.col("length")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    slice_offsets, row_count = stage_with_count(
        salted.groupBy("length", "slice")
        .count()
        .select("slice", preceding_count.alias("earlier"))
    )
    numbered = salted.withColumn(
        "place", F.row_number().over(Window.partitionBy("slice").orderBy("ticket"))
    )
    return lookup_join(numbered, slice_offsets, row_count, "slice").selectExpr(
        "row", "length", "earlier + place - 1 AS rank"
    )
