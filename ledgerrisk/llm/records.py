"""Store token ids as length-delimited binary records, with an offset index for random access.

A record folder contains shards ``part-NNNNN.records`` and a Parquet table ``index``. Both the shards and the
records within them are ordered by ``doc_id``. All numbers are little-endian::

    record  = uint64 length, uint32 checksum of the length, payload, uint32 checksum of the payload
    payload = int64 doc_id, uint8 doc_id presence flag, uint8 bytes per token id, token ids

Token ids take two bytes if the vocabulary fits, otherwise four. Checksums are masked (rotated and offset) CRC-32s,
because the plain CRC of data that ends in its own CRC is a constant and would hide corruption in nested records.

Tasks access the folder through ``pyarrow.fs``, so it may be a shared mount, HDFS, S3, Google Cloud Storage or Azure
Data Lake. Arrow reads its credentials from the executors' environment, not from the Hadoop configuration.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import accumulate, chain, groupby
from typing import BinaryIO
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerrisk.errors import ConfigurationError, MissingOutputError, UnusableDataError
from ledgerrisk.llm.batches import iter_and_release_memory, slice_bounds
from ledgerrisk.llm.frames import lookup_join, sanitize_text
from ledgerrisk.llm.tokens import END_ID, ID_TYPE, broadcast_encoder, get_task_encoder
from ledgerrisk.sources import files
from ledgerrisk.sources.scratch import scratch_scope, stage

_LENGTH = "<Q"
_CHECKSUM = "<I"
_PAYLOAD_HEAD = "<q?B"
_MASK_OFFSET = 0xA282EAD8

_INDEX_COLUMNS = ("doc_id", "shard", "offset", "size", "start", "n_tokens")
# Maps supported Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {
    name: name for name in "file hdfs viewfs gs abfs abfss s3".split()
} | {"s3a": "s3", "s3n": "s3"}


def masked_checksum(data: bytes) -> bytes:
    """Return the CRC-32 of ``data``, rotated right by 15 bits and offset by a constant."""
    crc = zlib.crc32(data)
    return struct.pack(_CHECKSUM, ((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF)


def serialize_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize one token sequence as a binary record."""
    payload = (
        struct.pack(_PAYLOAD_HEAD, doc_id or 0, doc_id is not None, token_ids.itemsize)
        + token_ids.tobytes()
    )
    length = struct.pack(_LENGTH, len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def read_record(stream: BinaryIO) -> tuple[int | None, np.ndarray]:
    """Read the next record's ``doc_id`` and token ids. Raise ``UnusableDataError`` if it is corrupt or truncated."""
    (length,) = struct.unpack(
        _LENGTH, _read_and_verify(stream, struct.calcsize(_LENGTH))
    )
    payload = _read_and_verify(stream, length)
    doc_id, has_id, byte_width = struct.unpack_from(_PAYLOAD_HEAD, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload[struct.calcsize(_PAYLOAD_HEAD) :], f"<u{byte_width}"
    )


def _read_and_verify(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size + struct.calcsize(_CHECKSUM))
    if data[size:] != masked_checksum(data[:size]):
        raise UnusableDataError(
            f"a record is damaged or cut short before byte {stream.tell()}"
        )
    return data[:size]


def write_records(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
) -> None:
    """Tokenize ``text`` and write one record per row to ``folder``, which must not already exist.

    Rows are sorted by ``doc_id``, nulls first, with ties broken by the MD5 of the text. Duplicates are preserved.
    Null or empty text produces a record containing only ``end_id``; empty input produces an empty index. Columns
    other than ``doc_id`` and ``text`` are ignored.

    Each range partition becomes one shard, so ``spark.sql.shuffle.partitions`` controls shard size. A shard is
    moved to its final path only once complete, task retries are idempotent, and the index is written last.
    """
    spark = docs.sparkSession
    uri = resolve_arrow_uri(spark, folder)
    file_system, output_path = files.resolve_path(spark, folder)
    if file_system.exists(output_path):
        raise ConfigurationError(f"{folder} exists already")
    write_shard = partial(
        _write_shard, uri, broadcast_encoder(spark, tokenizer_path, end_id)
    )
    file_system.mkdirs(output_path)
    text_df = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    # The hash breaks ties within a doc_id and spreads its rows over partitions without using texts as range bounds.
    sort_keys = ["doc_id", F.md5("text")]
    sorted_df = text_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with scratch_scope(spark):
        local_index = stage(
            sorted_df.mapInArrow(
                write_shard, ", ".join(f"{name} long" for name in _INDEX_COLUMNS)
            )
        )
        totals = sorted(local_index.groupBy("shard").sum("n_tokens").collect())
        token_offsets = zip(
            (shard for shard, _ in totals),
            accumulate((total for _, total in totals), initial=0),
        )
        offsets_df = spark.createDataFrame(
            list(token_offsets), "shard long, earlier long"
        )
        index = lookup_join(local_index, offsets_df, len(totals), "shard").withColumn(
            "start", F.expr("start + earlier")
        )
        index.select(*_INDEX_COLUMNS).write.parquet(files.join_path(folder, "index"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, which has one row per record.

    Columns are ``doc_id``, ``shard``, byte ``offset`` and ``size``, ``start`` (global token offset) and ``n_tokens``.
    """
    if not files.is_complete(spark, files.join_path(folder, "index")):
        raise MissingOutputError(f"{folder} holds no complete set of records")
    return spark.read.parquet(files.join_path(folder, "index"))


def read_records(
    index: DataFrame, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Fetch and verify the records referenced by ``index``, returning ``doc_id``, ``start`` and ``ids``.

    Records are returned in stored order, or in a deterministic random order if a seed is given. Only index rows are
    shuffled; token ids are read after the shuffle. ``ids`` has four little-endian bytes per token id.
    """
    spark = index.sparkSession
    sort_keys = (
        [F.col("start")]
        if shuffle_seed is None
        else [F.xxhash64(F.lit(shuffle_seed), "start"), F.col("start")]
    )
    # The index is much smaller than its records, so its size must not determine the partition count.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned_index = index.select(
        "shard", "offset", "size", "start"
    ).repartitionByRange(num_partitions, *sort_keys)
    fetch = partial(_fetch_records, resolve_arrow_uri(spark, folder))
    return partitioned_index.sortWithinPartitions(*sort_keys).mapInArrow(
        fetch, "doc_id long, start long, ids binary"
    )


def resolve_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Return the Arrow URI that tasks use to access ``folder``, failing fast on unsupported schemes."""
    is_local = urlsplit(str(folder)).scheme in ("", "file")
    scheme, _, rest = (
        files.resolve_path(spark, folder)[1].toUri().toASCIIString()
        if is_local
        else folder
    ).partition(":")
    if scheme not in _ARROW_SCHEMES:
        raise ConfigurationError(
            f"records cannot be kept on {scheme}:; use one of {', '.join(_ARROW_SCHEMES)}"
        )
    return f"{_ARROW_SCHEMES[scheme]}:{rest}"


@contextmanager
def _open_shard_writer(uri: str, shard: int) -> Iterator[BinaryIO]:
    """Yield a stream to a temporary file that is moved to the shard's path on success and deleted on failure."""
    file_system, root = FileSystem.from_uri(uri)
    temp_path = files.join_path(root, f"_{uuid.uuid4().hex}.unfinished")
    stream = file_system.open_output_stream(temp_path, buffer_size=2**20)
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, files.join_path(root, _shard_name(shard)))


def _shard_name(shard: int) -> str:
    return f"part-{shard:05d}.records"


def _write_shard(
    uri: str, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encoder = get_task_encoder(shared)
    shard = TaskContext.get().partitionId()
    storage_dtype = np.dtype("<u2") if encoder.largest_id < 2**16 else ID_TYPE
    byte_offset = token_offset = 0
    with _open_shard_writer(uri, shard) as stream:
        for batch in chain([first_batch], iter_and_release_memory(batches)):
            encoded = encoder.encode(batch["text"])
            sequences = (
                ids
                for values, ends in encoded
                for ids in np.split(values.astype(storage_dtype), ends[1:-1])
            )
            index_rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), sequences):
                size = stream.write(serialize_record(doc_id, ids))
                index_rows.append(
                    (doc_id, shard, byte_offset, size, token_offset, len(ids))
                )
                byte_offset, token_offset = byte_offset + size, token_offset + len(ids)
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*index_rows)],
                list(_INDEX_COLUMNS),
            )


def _fetch_records(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)
    for batch in batches:
        for start, stop in slice_bounds(batch["size"].to_numpy()):
            index_rows = batch[start:stop]
            locations = list(
                zip(index_rows["shard"].to_pylist(), index_rows["offset"].to_pylist())
            )
            records = {}
            for shard, shard_locations in groupby(
                sorted(locations), key=lambda loc: loc[0]
            ):
                with file_system.open_input_file(
                    files.join_path(root, _shard_name(shard))
                ) as stream:
                    for loc in shard_locations:
                        stream.seek(loc[1])
                        records[loc] = read_record(stream)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        [records[loc][0] for loc in locations], pa.int64()
                    ),
                    "start": index_rows["start"],
                    "ids": pa.array(
                        [
                            records[loc][1].astype(ID_TYPE).tobytes()
                            for loc in locations
                        ],
                        pa.binary(),
                    ),
                }
            )
