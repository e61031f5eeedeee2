"""NumPy views of Arrow batches for vectorized processing in tasks, avoiding per-byte and per-word Python loops."""

import pickle
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

SPACE = ord(" ")
# Maps A-Z to a-z, and every non-alphanumeric ASCII byte to a space.
WORD_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()

_SLICE_BYTES = 2**20
# Per-row memory overhead, such as a signature. It also bounds the size of slices of very short texts.
_ROW_BYTES = 1024


class RaggedArray(NamedTuple):
    """Variable-length rows stored contiguously. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def as_binary(self) -> pa.Array:
        """Return a zero-copy Arrow array with one binary value per row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )


class _PickleByValue:
    """Unpickles as the wrapped value, embedding package classes that a broadcast would pickle by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model whose size has already been validated. Executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_rows(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its row, given the row sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def slice_bounds(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return row ranges of about 1 MiB to bound a task's working memory. Oversized rows are never split."""
    slice_ids = np.cumsum(sizes.astype(np.int64) + _ROW_BYTES) // _SLICE_BYTES
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    )


def iter_and_release_memory(batches: Iterable) -> Iterator:
    """Yield the batches, then release unused Arrow memory that a reused worker would otherwise retain."""
    yield from batches
    pa.default_memory_pool().release_unused()


def iter_text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split batches of non-null texts at their ``slice_bounds`` and yield the slices."""
    for texts in iter_and_release_memory(batches):
        for start, end in slice_bounds(pc.binary_length(texts).to_numpy()):
            yield texts[start:end]


def to_ragged_bytes(texts: pa.Array) -> RaggedArray:
    """Convert non-null strings or binary values to a ragged array of bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def normalize_words(texts: pa.Array, table: bytes = WORD_BYTE_TABLE) -> RaggedArray:
    """Translate each text's bytes with ``table``, leaving exactly one space after every word and none elsewhere."""
    data, offsets = to_ragged_bytes(texts)
    translated = np.frombuffer(
        np.insert(data, offsets[1:], SPACE).tobytes().translate(table), np.uint8
    )
    keep_mask = translated != SPACE
    keep_mask[1:] |= keep_mask[:-1]
    sizes = [
        np.count_nonzero(keep_mask[start:end])
        for start, end in pairwise(offsets + np.arange(len(offsets)))
    ]
    return RaggedArray(translated[keep_mask], sizes_to_offsets(sizes))


def dictionary_encode_words(texts: pa.Array) -> tuple[list[bytes], RaggedArray]:
    """Return the vocabulary, with a trailing space on each word, and each text encoded as vocabulary indices."""
    data, offsets = normalize_words(texts)
    word_offsets = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
    encoded = RaggedArray(data, word_offsets).as_binary().dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return vocabulary, RaggedArray(
        encoded.indices.to_numpy(), np.searchsorted(word_offsets, offsets)
    )
