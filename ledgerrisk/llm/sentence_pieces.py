"""SentencePiece encoding with a chunk lookup table, producing the same ids as the library does for whole texts.

Normalisation replaces spaces with word boundary markers. In typical vocabularies no piece has a marker after another
character, so merges never cross that boundary and text can be split into *chunks*: a run of markers plus the next word.
A small set of chunks makes up most of a corpus, and segmentation is the bottleneck. Spark therefore counts the chunks
and segments each frequent one once, and tasks look up their ids by index. Chunks missing from the table, most of which
occur only once, are segmented on demand within the task. Document text is never shuffled.
"""

import os
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerrisk.errors import ConfigurationError
from ledgerrisk.llm.batches import (
    RaggedArray,
    broadcast_model,
    to_ragged_bytes,
    sizes_to_offsets,
    iter_and_release_memory,
    iter_text_slices,
)
from ledgerrisk.llm.frames import sanitize_text, with_struct_fields
from ledgerrisk.sources.scratch import stage

MODEL_FILE = "piece_bpe_32k.model"
# Limits for the broadcast lookup table: maximum number of chunks and maximum bytes per chunk.
TABLE_CHUNKS = 250_000
TABLE_CHUNK_BYTES = 64

_WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_MAX_MODEL_BYTES = 2**27
# Appending this protobuf field to a model clears the normaliser's character map and disables its dummy prefix
# and extra whitespace removal. All three steps have already been applied to the chunks.
_WITHOUT_NORMALISER = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"


class PieceModel:
    """A SentencePiece model wrapper with separate chunking, segmentation and decoding steps.

    If the model's pieces can span word boundaries, each text is treated as a single chunk.
    """

    def __init__(self, model_proto: bytes):
        self._processor = SentencePieceProcessor(model_proto=model_proto)
        self._segmenter = SentencePieceProcessor(
            model_proto=model_proto + _WITHOUT_NORMALISER
        )
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        self.size = len(pieces)
        self._cuts_at_markers = _WORD_BOUNDARY_MARKER in pieces and not any(
            map(
                re.compile(f"[^{_WORD_BOUNDARY_MARKER}]{_WORD_BOUNDARY_MARKER}").search,
                pieces,
            )
        )

    def numbered_chunks(self, batch: pa.Array) -> tuple[pa.Array, list[RaggedArray]]:
        """Dictionary-encode the chunks of non-null texts. Return the dictionary and, per slice, each text's indices."""
        slices = [self._chunks(texts) for texts in iter_text_slices([batch])]
        dict_arrays = (
            pa.chunked_array([chunks for chunks, _ in slices], pa.large_binary())
            .dictionary_encode()
            .chunks
        )
        chunk_indices = np.concatenate(
            [np.empty(0, np.int32), *(part.indices.to_numpy() for part in dict_arrays)]
        )
        indices_by_slice = np.split(
            chunk_indices, sizes_to_offsets([len(chunks) for chunks, _ in slices])[1:-1]
        )
        unique_chunks = (
            dict_arrays[-1].dictionary
            if dict_arrays
            else pa.array([], pa.large_binary())
        )
        return unique_chunks, [
            RaggedArray(indices, text_offsets)
            for indices, (_, text_offsets) in zip(indices_by_slice, slices)
        ]

    def segment(self, chunks: pa.Array) -> pa.Array:
        """Segment each chunk into piece ids."""
        ids_type = pa.list_(pa.int32())
        parts = (
            self._segmenter.encode(part.to_pylist(), num_threads=1)
            for part in iter_text_slices([chunks])
        )
        return pa.concat_arrays(
            [pa.array([], ids_type), *(pa.array(part, ids_type) for part in parts)]
        )

    def encode(
        self, batch: pa.Array, chunk_table: pa.RecordBatch
    ) -> Iterator[RaggedArray]:
        """Yield the piece ids of non-null texts, one slice at a time, using a ``chunk`` to ``ids`` lookup table."""
        unique_chunks, slices = self.numbered_chunks(batch)
        row_indices = (
            pc.index_in(unique_chunks, chunk_table["chunk"].cast(unique_chunks.type))
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        missing = np.flatnonzero(row_indices < 0)
        row_indices[missing] = len(chunk_table) + np.arange(len(missing))
        ids = pa.concat_arrays(
            [
                chunk_table["ids"],
                self.segment(unique_chunks.take(missing)).cast(chunk_table["ids"].type),
            ]
        ).take(row_indices)
        ids_by_chunk = _to_ragged_array(ids).as_binary()
        for chunk_indices, text_offsets in slices:
            id_bytes = to_ragged_bytes(ids_by_chunk.take(chunk_indices))
            yield RaggedArray(
                id_bytes.values.view(np.int32),
                id_bytes.offsets[text_offsets] // np.int32().itemsize,
            )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of piece ids to text."""
        rows = (ids.values[start:end].tolist() for start, end in pairwise(ids.offsets))
        return pa.array(
            [self._processor.decode(row) if row else "" for row in rows], pa.string()
        )

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise and split texts, returning a flat array of chunks and each text's offset into it."""
        normalised = [
            self._processor.normalize(text)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        data, offsets = to_ragged_bytes(pa.array(normalised, pa.large_binary()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._cuts_at_markers:
            byte0, byte1, byte2 = marker = _WORD_BOUNDARY_MARKER.encode()
            marker_offsets = np.flatnonzero(
                (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
            )
            is_boundary[
                marker_offsets[
                    np.diff(marker_offsets, prepend=-1 - len(marker)) > len(marker)
                ]
            ] = True
        boundaries = np.flatnonzero(is_boundary)
        return RaggedArray(data, boundaries).as_binary(), np.searchsorted(
            boundaries, offsets
        )


def build_chunk_table(
    docs: DataFrame, model_path: str | None = None, max_chunks: int = TABLE_CHUNKS
) -> DataFrame:
    """Build a lookup table of the ``max_chunks`` most repeated chunks in ``text`` and their ``ids``.

    ``repeats`` sums a chunk's occurrences after its first in each batch, so counts are pre-aggregated and the long
    tail of singleton chunks is never shuffled. The table can be saved and reused to encode other corpora.
    """
    model_bc = _broadcast_piece_model(docs.sparkSession, model_path)

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_and_release_memory(batches):
            unique_chunks, slices = model_bc.value.numbered_chunks(batch["text"])
            repeats = np.full(len(unique_chunks), -1)
            for chunk_indices, _ in slices:
                np.add.at(repeats, chunk_indices, 1)
            yield pa.record_batch(
                {"chunk": unique_chunks.cast(pa.binary()), "repeats": repeats}
            ).filter(repeats > 0)

    @F.arrow_udf("array<int>")
    def segment_chunks(chunks: pa.Array) -> pa.Array:
        return model_bc.value.segment(chunks)

    counts_df = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_repeats, "chunk binary, repeats long"
    )
    totals_df = (
        _filter_short_chunks(counts_df)
        .groupBy("chunk")
        .agg(F.sum("repeats").alias("repeats"))
    )
    # Without staging, Spark would apply the limit after segmentation, sorting and segmenting every counted chunk.
    top_chunks_df = stage(
        totals_df.orderBy(F.desc("repeats"), "chunk").limit(max_chunks)
    )
    partitioned_df = top_chunks_df.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "chunk"
    )
    return partitioned_df.withColumn("ids", segment_chunks("chunk"))


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    chunk_table: DataFrame | None = None,
    round_trip: bool = False,
) -> DataFrame:
    """Encode ``text`` into a ``piece_ids`` column without BOS or EOS ids. With ``round_trip``, also add ``decoded``.

    ``chunk_table`` is the output of ``build_chunk_table`` for the same model. By default it is built from ``docs``,
    which are then scanned twice. The table only affects performance, never the ids. Null or empty text produces no
    ids and decodes to an empty string. ``model_path`` defaults to ``$TOKENIZER_DIR/piece_bpe_32k.model``.
    """
    spark = docs.sparkSession
    lookup_df = _filter_short_chunks(
        build_chunk_table(docs, model_path) if chunk_table is None else chunk_table
    ).select("chunk", "ids")
    arrow_table = lookup_df.limit(TABLE_CHUNKS).toArrow()
    lookup_bc = broadcast_model(
        spark,
        pa.record_batch(
            {name: arrow_table[name].combine_chunks() for name in lookup_df.columns}
        ),
    )
    model_bc = _broadcast_piece_model(spark, model_path)

    @F.arrow_udf(
        "piece_ids array<int>, decoded string" if round_trip else "piece_ids array<int>"
    )
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_and_release_memory(batches):
            for ids in model_bc.value.encode(batch, lookup_bc.value):
                fields = {"piece_ids": ids.as_lists()} | (
                    {"decoded": model_bc.value.decode(ids)} if round_trip else {}
                )
                yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return with_struct_fields(docs, encode_batches(sanitize_text()))


def decode_pieces(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``piece_ids`` into a ``decoded`` column, which is null if the array is null or has a null or invalid id."""
    model_bc = _broadcast_piece_model(df.sparkSession, model_path)

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return model_bc.value.decode(_to_ragged_array(ids))

    is_valid = F.forall(
        "piece_ids", lambda piece_id: piece_id.between(0, model_bc.value.size - 1)
    )
    return df.withColumn(
        "decoded", F.when(is_valid, decode_ids(F.when(is_valid, F.col("piece_ids"))))
    )


def _filter_short_chunks(chunks_df: DataFrame) -> DataFrame:
    return chunks_df.filter(F.length("chunk") <= TABLE_CHUNK_BYTES)


def _to_ragged_array(lists: pa.Array) -> RaggedArray:
    return RaggedArray(
        lists.flatten().to_numpy(),
        sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
    )


def _broadcast_piece_model(spark: SparkSession, model_path: str | None) -> Broadcast:
    """Load and broadcast a ``PieceModel``, so only the driver needs access to the model file."""
    if model_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(
            "pass the path of a SentencePiece model, or set TOKENIZER_DIR"
        )
    path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    if path.stat().st_size > _MAX_MODEL_BYTES:
        raise ConfigurationError(f"{path} is too large to broadcast")
    return broadcast_model(spark, PieceModel(path.read_bytes()))
