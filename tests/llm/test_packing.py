import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerrisk.llm import queries
from ledgerrisk.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from ledgerrisk.llm.packing_plan import plan_packing, price_patterns
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    random_text,
    same_rows,
    with_conflicting_columns,
)
from tests.llm.test_tokens_and_records import as_bytes, reference_token_ids


def brute_force_min_bins(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = [
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate(loads)
        if load + first <= capacity
    ]
    return min(
        brute_force_min_bins(rest, capacity, candidate)
        for candidate in [*candidates, (*loads, first)]
    )


def plan_and_count_sequences(
    histogram: dict[int, int], capacity: int
) -> tuple[int, int]:
    """Check that the plan exactly covers the histogram, then return its sequence count and lower bound."""
    plan = plan_packing(histogram, capacity)
    planned_counts = Counter()
    for pattern, uses in plan.uses.items():
        assert (
            sum(length * copies for length, copies in pattern) <= capacity and uses > 0
        )
        planned_counts.update({length: copies * uses for length, copies in pattern})
    assert planned_counts == Counter(histogram)
    return sum(plan.uses.values()), plan.lower_bound


def expected_pieces(rows, capacity: int):
    for doc_id, text in rows:
        ids = reference_token_ids(text)
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, as_bytes(ids[start:end])


def validate_sequences(packed_rows, capacity: int) -> dict:
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and total <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


def test_pricing_finds_highest_value_pattern_for_each_length():
    prices = np.array([0, 0, 0.1, 0.35, 0, 0.5, 0, 0.78, 0, 0, 0])
    feasible = [
        p
        for n in range(1, 6)
        for p in combinations_with_replacement([2, 3, 5, 7], n)
        if sum(p) <= 10
    ]
    patterns, max_value = price_patterns(prices)
    values = [
        sum(prices[length] * copies for length, copies in pattern)
        for pattern in patterns
    ]
    assert values == pytest.approx(
        [max(prices[list(p)].sum() for p in feasible if n in p) for n in [2, 3, 5, 7]]
    )
    assert max_value == pytest.approx(1.13)


@pytest.mark.parametrize("seed", range(15))
def test_small_plans_are_within_one_of_optimum_with_valid_lower_bound(seed):
    lengths = sorted(Random(seed).choices(range(1, 21), k=8), reverse=True)
    sequence_count, lower_bound = plan_and_count_sequences(Counter(lengths), 20)
    assert (
        lower_bound
        <= brute_force_min_bins(lengths, 20)
        <= sequence_count
        <= lower_bound + 1
    )


def test_plan_is_optimal_where_greedy_needs_two_ninths_more_sequences():
    assert plan_and_count_sequences({51: 600, 27: 600, 26: 600, 23: 1200}, 100) == (
        900,
        900,
    )


def test_plan_for_billions_of_pieces_stays_near_lower_bound():
    rng = Random(0)
    sequence_count, lower_bound = plan_and_count_sequences(
        {length: rng.randint(1, 10**10 // length) for length in range(1, 257)}, 256
    )
    assert sequence_count <= lower_bound * 1.001


@pytest.mark.parametrize("length", [0, 11])
def test_rejects_out_of_range_piece_length(length):
    with pytest.raises(ValueError):
        plan_packing({length: 1}, 10)


def test_packs_each_token_once_regardless_of_partitioning(spark, any_join):
    rows = [
        *((n, random_text(n, n)) for n in range(60)),
        *[(70, "copy")] * 50,
        *EDGE_CASE_ROWS,
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "ids", "piece", "length", "offset", "end"
    )
    packed_df = pack_pieces(split_into_pieces(docs_df, 64), 64)
    pieces = packed_df.collect()
    assert same_rows((row[:5] for row in pieces), expected_pieces(rows, 64))
    sequences = validate_sequences(pieces, 64)
    assert len(sequences) <= math.ceil(sum(row.length for row in pieces) / 64) + 2
    assembled = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        sequence_id: b"".join(row.ids for row in sequence)
        for sequence_id, sequence in sequences.items()
    }
    assert same_rows(
        pack_pieces(split_into_pieces(docs_df.repartition(3), 64), 64).collect(), pieces
    )


def test_empty_input_produces_no_pieces(spark):
    assert queries.sequence_layout(make_df(spark, [])).collect() == []


def test_sample_documents_pack_with_little_unused_capacity(spark, sample):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    ]
    pieces = queries.packed_pieces(spark, sample).collect()
    expected = [(*row[:4], zlib.crc32(row[4])) for row in expected_pieces(rows, 1024)]
    assert same_rows((row[:5] for row in pieces), expected)
    assert (
        len(validate_sequences(pieces, 1024))
        <= 1.005 * sum(row.length for row in pieces) / 1024
    )


def test_logs_optimality_gap(spark, caplog):
    with caplog.at_level("INFO", "ledgerrisk"):
        pack_pieces(
            make_df(spark, [(6,), (6,), (6,), (4,)], "length long"), capacity=10
        )
    assert "Packed into 3 sequences, at most 0 more" in caplog.text
