"""Encode text as token ids using a ``tokenizers`` vocabulary file.

Each text's ids are packed into one binary value, four little-endian bytes per id. Spark's built-in functions can
slice, concatenate and checksum binary values at a fraction of the cost of arrays.
"""

import json
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerrisk.errors import ConfigurationError
from ledgerrisk.llm.batches import (
    RaggedArray,
    broadcast_model,
    to_ragged_bytes,
    sizes_to_offsets,
    iter_and_release_memory,
    iter_text_slices,
)
from ledgerrisk.llm.frames import sanitize_text

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
ID_TYPE = np.dtype("<u4")

_MAX_VOCABULARY_BYTES = 2**27
_CHUNKS_PER_CALL = 100
# Possible lead bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = bytes([*range(ord(" ") + 1), 0xC2, 0xE1, 0xE2, 0xE3])
_WORD_PREFIX_BYTES = b" \n"


class Encoder:
    """Encodes texts to the same ids as the tokenizer without special tokens, then appends ``end_id`` to each.

    Special token strings in the input are treated as ordinary text. A byte-level tokenizer always starts a token
    at the last whitespace before a word, and at punctuation after a letter. Texts are split into chunks at those
    boundaries, and each distinct chunk is tokenized once per batch. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int = END_ID):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.end_id = end_id
        self.largest_id = max(end_id, *vocabulary.values())
        self._is_byte_level = _is_plain_byte_level(json.loads(tokenizer_json))
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, batch: pa.Array) -> Iterator[RaggedArray]:
        """Yield the token ids of non-null texts, one slice of the batch at a time."""
        slices = [self._chunks(texts) for texts in iter_text_slices([batch])]
        # A batch of empty texts has no chunks, which Arrow cannot dictionary-encode, so add a placeholder.
        placeholder = pa.array([b" "], pa.large_binary())
        dict_array = (
            pa.chunked_array([*(chunks for chunks, _ in slices), placeholder])
            .dictionary_encode()
            .combine_chunks()
        )
        ids_by_chunk = self._chunk_ids(
            to_ragged_bytes(dict_array.dictionary)
        ).as_binary()
        start = 0
        for chunks, text_offsets in slices:
            id_bytes = to_ragged_bytes(
                ids_by_chunk.take(dict_array.indices[start : start + len(chunks)])
            )
            token_offsets = id_bytes.offsets[text_offsets] // ID_TYPE.itemsize
            ids = np.insert(
                id_bytes.values.view(ID_TYPE), token_offsets[1:], self.end_id
            )
            yield RaggedArray(ids, token_offsets + np.arange(len(token_offsets)))
            start += len(chunks)

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts, returning a flat array of chunks and each text's offset into it."""
        data, offsets = to_ragged_bytes(texts)
        boundaries = (
            _find_token_boundaries(data, offsets)
            if self._is_byte_level
            else np.unique(offsets)
        )
        return RaggedArray(data, boundaries).as_binary(), np.searchsorted(
            boundaries, offsets
        )

    def _chunk_ids(self, chunks: RaggedArray) -> RaggedArray:
        """Tokenize chunks. Those starting at a word boundary always begin a new token, so they can share a call."""
        is_call_start = np.ones(len(chunks.offsets), bool)
        if self._is_byte_level:
            is_call_start[:-1] = ~_word_boundary_mask(*chunks)[chunks.offsets[:-1]]
            is_call_start[::_CHUNKS_PER_CALL] = True
        ids_by_call = [
            self._tokenize(chunks.values[start:end])
            for start, end in pairwise(chunks.offsets[is_call_start])
        ]
        ids = np.concatenate([np.empty(0, ID_TYPE), *ids_by_call])
        if self._is_byte_level:
            return RaggedArray(
                ids,
                np.searchsorted(
                    sizes_to_offsets(self._token_bytes[ids]), chunks.offsets
                ),
            )
        return RaggedArray(ids, sizes_to_offsets(list(map(len, ids_by_call))))

    def _tokenize(self, data: np.ndarray) -> np.ndarray:
        # This flag is lost when the tokenizer is pickled, so set it here rather than in __init__.
        self._tokenizer.encode_special_tokens = True
        [encoding] = self._tokenizer.encode_batch_fast(
            [data.tobytes().decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


def _byte_membership_mask(data: np.ndarray, values: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in values for byte in range(256))), bool
    )


def _word_boundary_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of spaces and newlines followed by non-whitespace, with one extra entry for the end offset."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = _byte_membership_mask(
        data[:-1], _WORD_PREFIX_BYTES
    ) & ~_byte_membership_mask(data[1:], _WHITESPACE_LEAD_BYTES)
    # A text's last byte is never a word boundary, because the next byte belongs to a different text.
    is_boundary[offsets[1:] - 1] = False
    return is_boundary


def _find_token_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where a byte-level tokenizer is guaranteed to start a token, plus the end offset."""
    is_boundary = _word_boundary_mask(data, offsets)
    is_boundary[1:-1] |= _byte_membership_mask(
        data[:-1], ascii_letters.encode()
    ) & _byte_membership_mask(data[1:], punctuation.encode())
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
        and all(byte in config["model"]["vocab"] for byte in ByteLevel.alphabet())
    )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None = None, end_id: int = END_ID
) -> Broadcast:
    """Load and broadcast an ``Encoder``, so only the driver needs access to the tokenizer file.

    ``tokenizer_path`` defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    if tokenizer_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(
            "pass the path of a tokenizer file, or set TOKENIZER_DIR"
        )
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    if path.stat().st_size > _MAX_VOCABULARY_BYTES:
        raise ConfigurationError(f"{path} is too large to broadcast")
    return broadcast_model(spark, Encoder(path.read_text(encoding="utf-8"), end_id))


def get_task_encoder(shared: Broadcast) -> Encoder:
    """Return the broadcast encoder, disabling tokenizer parallelism by default because each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return shared.value


def with_token_ids(
    docs: DataFrame, tokenizer_path: str | None = None, end_id: int = END_ID
) -> DataFrame:
    """Add ``ids``: the token ids of ``text`` followed by ``end_id``. Null or empty text produces only ``end_id``."""
    encoder_bc = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    @F.arrow_udf("binary")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_and_release_memory(batches):
            for ids in get_task_encoder(encoder_bc).encode(batch):
                yield ids.as_binary().cast(pa.binary())

    return docs.withColumn("ids", encode_batches(sanitize_text()))
