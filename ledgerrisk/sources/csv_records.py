"""Read CSV files with quoted line breaks in parallel and number their records in file order.

A task that starts in the middle of a file cannot know whether it is inside quotes. It therefore parses its lines
speculatively from both start states and stores them in *chunks*, along with the record start offsets for each state. A
prefix scan over one row per split then resolves the actual start state and the number of preceding records (Ge et al.,
SIGMOD 2019). Files are read once, and only the last record of each chunk, which may continue in the next, is shuffled.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerrisk.functions.sql import exprs
from ledgerrisk.sources.scratch import stage

_CHUNK_BYTES = 2**18

# A quote only opens a value at the start of a field, so a stray quote, as in 5" disk, does not change the quote state.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]|"")*'
_UNQUOTED_FIELD_PATTERN = r'(?:[^,"][^,]*)?'
_UNCLOSED_QUOTE_PATTERN = rf"(?:(?:{_QUOTED_FIELD_PATTERN}\")?{_UNQUOTED_FIELD_PATTERN},)*{_QUOTED_FIELD_PATTERN}"
# Match lines that end inside quotes. Indexed by start state: 0 is outside quotes, 1 is inside.
_ENDS_IN_QUOTES_PATTERNS = (
    rf"^{_UNCLOSED_QUOTE_PATTERN}$",
    rf"^{_QUOTED_FIELD_PATTERN[1:]}(?:\"{_UNQUOTED_FIELD_PATTERN},{_UNCLOSED_QUOTE_PATTERN})?$",
)

_PARSE_RESULT_TYPE = pa.struct(
    {"starts": pa.list_(pa.int32()), "earlier": pa.int64(), "ends_inside": pa.bool_()}
)
_CHUNK_KEY_FIELDS = {"file": pa.string(), "split": pa.int64(), "chunk": pa.int32()}
_CHUNK_SCHEMA = pa.schema(
    _CHUNK_KEY_FIELDS
    | {"lines": pa.list_(pa.string()), "readings": pa.list_(_PARSE_RESULT_TYPE)}
)


def csv_records(
    spark: SparkSession, path: str, include_files: list[str] | None = None
) -> DataFrame:
    """Return ``file``, ``record_no`` and unparsed ``record`` for all files at ``path``, or only for ``include_files``.

    Records are numbered consecutively per file, with the header as record 0. Blank lines between records are skipped.
    Records end with LF or CRLF. An unclosed quote consumes the rest of the file.
    """
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "make_valid_utf8(value) AS line",
    )
    if include_files is not None:
        lines_df = lines_df.where(F.col("file").isin(include_files))
    chunks_df = stage(lines_df.mapInArrow(_chunks, from_arrow_schema(_CHUNK_SCHEMA)))
    resolved_df = chunks_df.join(
        stage(_compute_split_start_states(chunks_df)), ["file", "split"]
    ).selectExpr(
        "* EXCEPT (readings)",
        "readings[begins_inside].starts AS starts",
        "records_before + readings[begins_inside].earlier AS first_no",
    )

    def concat_lines_expr(start: str, end: str) -> str:
        return f"array_join(slice(lines, {start} + 1, {end} - {start}), '\\n')"

    complete_df = resolved_df.selectExpr(
        "file",
        "first_no",
        f"posexplode(transform(slice(starts, 2, size(starts)), (stop, n) -> {concat_lines_expr('starts[n]', 'stop')}))",
    ).selectExpr("file", "first_no + pos AS record_no", "col AS record")
    head_end = "coalesce(get(starts, 0), size(lines))"
    last_start = "try_element_at(starts, -1)"
    fragments_df = resolved_df.selectExpr(
        "file",
        "split",
        "chunk",
        f"""stack(2, first_no - 1, if({head_end} > 0, {concat_lines_expr("0", head_end)}, NULL),
                     first_no + size(starts) - 1, {concat_lines_expr(last_start, "size(lines)")}) AS (record_no, piece)""",
    )
    reassembled_df = (
        fragments_df.dropna()
        .groupBy("file", "record_no")
        .agg(
            *exprs(
                "array_join(sort_array(collect_list(struct(split, chunk, piece))).piece, '\\n') AS record"
            )
        )
    )
    records_df = complete_df.union(reassembled_df.where("record_no >= 0"))
    return records_df.withColumn(
        "record", F.expr("trim(TRAILING '\\r\\n' FROM record)")
    )


def _compute_split_start_states(chunks_df: DataFrame) -> DataFrame:
    """Compute ``begins_inside`` (1 if it starts inside quotes) and ``records_before`` for each split.

    A split either preserves the quote state, flips it, or resets it to a fixed value. A split's start state is
    therefore the state after the last reset, adjusted by the parity of the flips since then.
    """
    outcomes_expr = "transform(readings, r -> struct(r.earlier + size(r.starts) AS records, int(r.ends_inside) AS state))"
    splits_df = chunks_df.groupBy("file", "split").agg(
        *exprs(f"max_by({outcomes_expr}, chunk) AS outcomes")
    )
    over_preceding = "OVER (PARTITION BY file ORDER BY split ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    reset_expr = (
        "if(outcomes[0].state = outcomes[1].state, outcomes[0].state - flips, NULL)"
    )
    return (
        splits_df.selectExpr(
            "*",
            f"count_if(outcomes[0].state > outcomes[1].state) {over_preceding} AS flips",
        )
        .selectExpr(
            "*",
            f"int(pmod(flips + coalesce(last({reset_expr}, true) {over_preceding}, 0), 2)) AS begins_inside",
        )
        .selectExpr(
            "* EXCEPT (outcomes, flips)",
            f"sum(outcomes[begins_inside].records) {over_preceding} AS records_before",
        )
        .fillna(0)
    )


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield chunks of lines with two parse results in ``readings``: for a split starting outside and inside quotes."""
    current_split = None
    for chunk in _chunk_lines(batches):
        if (split := chunk[:1].select(["file", "split"]).to_pydict()) != current_split:
            current_split = split
            chunk_index = 0
            states = [False, True]
            counts = [0, 0]
        ends_in_quotes = [
            pc.match_substring_regex(chunk["line"], pattern).to_numpy(
                zero_copy_only=False
            )
            for pattern in _ENDS_IN_QUOTES_PATTERNS
        ]
        has_text = pc.match_substring_regex(chunk["line"], r"[^\r]").to_numpy(
            zero_copy_only=False
        )
        parse_results = []
        for start_state in (0, 1):
            in_quotes = _compute_quote_states(states[start_state], *ends_in_quotes)
            starts = np.flatnonzero(~in_quotes[:-1] & has_text).astype(np.int32)
            parse_results.append(
                {
                    "starts": starts,
                    "earlier": counts[start_state],
                    "ends_inside": bool(in_quotes[-1]),
                }
            )
            states[start_state], counts[start_state] = in_quotes[-1], counts[
                start_state
            ] + len(starts)
        lines = pa.ListArray.from_arrays([0, len(chunk)], chunk["line"])
        yield pa.record_batch(
            split
            | {"chunk": [chunk_index], "lines": lines, "readings": [parse_results]},
            _CHUNK_SCHEMA,
        )
        chunk_index += 1


def _chunk_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks of about ``_CHUNK_BYTES`` that never cross a split boundary."""
    for batch in filter(len, batches):
        size_buckets = (
            np.cumsum(pc.binary_length(batch["line"]).to_numpy()) // _CHUNK_BYTES
        )
        chunk_keys = np.array(
            [batch["file"].dictionary_encode().indices, batch["split"], size_buckets]
        )
        boundaries = np.flatnonzero(np.diff(chunk_keys).any(axis=0)) + 1
        yield from (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )


def _compute_quote_states(
    starts_in_quotes: bool, from_outside: np.ndarray, from_inside: np.ndarray
) -> np.ndarray:
    """Return the quote state before each line and after the last, using the scan in ``_compute_split_start_states``."""
    flips = np.concatenate([[0], np.cumsum(from_outside & ~from_inside)])
    reset_offsets = np.concatenate([[starts_in_quotes], from_outside]) - flips
    is_reset = np.concatenate([[True], from_outside == from_inside])
    return (
        flips + reset_offsets[np.maximum.accumulate(is_reset * np.arange(len(flips)))]
    ) % 2 == 1
