import hashlib
import io
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerrisk.errors import ConfigurationError, MissingOutputError, UnusableDataError
from ledgerrisk.llm import queries, records
from ledgerrisk.llm.records import (
    serialize_record,
    read_index,
    read_record,
    read_records,
    write_records,
)
from ledgerrisk.llm.tokens import Encoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    random_text,
    same_rows,
    with_conflicting_columns,
)
from tests.support import settings as spark_settings

TOKENIZER_JSON = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(
    encoding="utf-8"
)
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
ENCODER = Encoder(TOKENIZER_JSON)
TOKENIZER.encode_special_tokens = True

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'.,!s1aZé漢🙂",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


def reference_token_ids(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    return [
        ids
        for batch in encoder.encode(pa.array(texts, pa.string()))
        for ids in batch.as_lists().to_pylist()
    ]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_deduplicated_chunk_encoding_matches_reference_tokenizer(texts):
    assert encode_texts(ENCODER, texts) == [reference_token_ids(text) for text in texts]


def test_encodes_chunks_shared_across_batch_slices(monkeypatch):
    monkeypatch.setattr("ledgerrisk.llm.batches._SLICE_BYTES", 1000)
    texts = [
        "",
        random_text(1, 50),
        random_text(1, 800),
        "",
        "",
        random_text(2, 50),
        random_text(1, 20),
    ]
    assert encode_texts(ENCODER, texts) == [reference_token_ids(text) for text in texts]
    assert encode_texts(ENCODER, []) == []


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    texts = ["It's  A test.\nTwo", "", " "]
    expected = [
        [
            *Tokenizer.from_str(tokenizer_json)
            .encode(text, add_special_tokens=False)
            .ids,
            7,
        ]
        for text in texts
    ]
    assert encode_texts(Encoder(tokenizer_json, 7), texts) == expected


def test_record_has_length_prefix_and_two_masked_checksums():
    def masked_crc(data):
        crc = zlib.crc32(data)
        return ((((crc >> 15) | (crc << 17)) + 0xA282EAD8) % 2**32).to_bytes(
            4, "little"
        )

    length = (14).to_bytes(8, "little")
    payload = (5).to_bytes(8, "little") + bytes([1, 2, 1, 1, 2, 0])
    assert serialize_record(5, np.array([257, 2], "<u2")) == length + masked_crc(
        length
    ) + payload + masked_crc(payload)


def test_detects_corruption_and_truncation_at_every_offset():
    record = serialize_record(5, np.arange(6, dtype="<u2"))
    for offset in range(len(record)):
        # Deliberately corrupt the record by flipping a bit or truncating it.
        for corrupted in (
            record[:offset] + bytes([record[offset] ^ 4]) + record[offset + 1 :],
            record[:offset],
        ):
            with pytest.raises(UnusableDataError):
                read_record(io.BytesIO(corrupted))


def test_edge_case_rows_round_trip_in_order_via_shards_and_index(spark, tmp_path):
    rows = [*((n, random_text(n, 30)) for n in range(40, 0, -1)), *EDGE_CASE_ROWS]
    output_dir = str(tmp_path / "my records")
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        write_records(
            with_conflicting_columns(make_df(spark, rows), "ids", "start", "shard"),
            output_dir,
        )
    rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            hashlib.md5((row[1] or "").encode()).digest(),
        )
    )
    expected = [(doc_id, reference_token_ids(text)) for doc_id, text in rows]

    shards = sorted(Path(output_dir).glob("*.records"))
    stream = io.BytesIO(b"".join(shard.read_bytes() for shard in shards))
    assert [
        (doc_id, ids.tolist()) for doc_id, ids in (read_record(stream) for _ in rows)
    ] == expected
    assert len(shards) > 1 and not stream.read()

    start_offsets = accumulate((len(ids) for _, ids in expected), initial=0)
    expected_rows = [
        (doc_id, start, as_bytes(ids))
        for (doc_id, ids), start in zip(expected, start_offsets)
    ]
    unshuffled, shuffled, same_seed_rows, other_seed_rows = (
        list(
            map(
                tuple,
                read_records(read_index(spark, output_dir), output_dir, seed).collect(),
            )
        )
        for seed in (None, 1, 1, 2)
    )
    assert unshuffled == expected_rows
    assert (
        shuffled == same_seed_rows
        and unshuffled != shuffled != other_seed_rows
        and same_rows(shuffled, expected_rows)
    )


def test_token_ids_exceeding_uint16_are_stored_as_uint32(spark, tmp_path):
    output_dir = str(tmp_path / "wide")
    write_records(make_df(spark, [(1, "a")]), output_dir, end_id=70_000)
    assert read_records(
        read_index(spark, output_dir), output_dir
    ).first().ids == as_bytes([reference_token_ids("a")[0], 70_000])


def test_handles_empty_input_and_rejects_existing_or_incomplete_output(spark, tmp_path):
    output_dir = str(tmp_path / "empty")
    write_records(make_df(spark, []), output_dir)
    assert read_records(read_index(spark, output_dir), output_dir).collect() == []
    with pytest.raises(ConfigurationError):
        write_records(make_df(spark, []), output_dir)
    with pytest.raises(MissingOutputError):
        read_index(spark, str(tmp_path))


def test_sample_token_records_match_reference(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pylist()
    sequences = [reference_token_ids(doc["text"]) for doc in docs]
    docs_with_offsets = zip(docs, accumulate(map(len, sequences), initial=0), sequences)
    expected = [
        (doc["doc_id"], start, len(ids), zlib.crc32(as_bytes(ids)))
        for doc, start, ids in docs_with_offsets
    ]
    assert same_rows(queries.token_records(spark, sample).collect(), expected)


def test_unsupported_filesystem_fails_fast(spark):
    assert (
        records.resolve_arrow_uri(spark, "s3a://made-up/corpus")
        == "s3://made-up/corpus"
    )
    with pytest.raises(ConfigurationError, match="cannot be kept on"):
        write_records(make_df(spark, [(1, "a")]), "elsewhere:/corpus")


def test_failed_task_leaves_no_partial_shard(tmp_path):
    with pytest.raises(RuntimeError), records._open_shard_writer(
        tmp_path.as_uri(), 0
    ) as stream:
        stream.write(b"half a record")
        raise RuntimeError
    assert list(tmp_path.iterdir()) == []
