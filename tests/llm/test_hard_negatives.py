import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerrisk.errors import UnusableDataError
from ledgerrisk.llm import queries, queries_sql, strassen
from ledgerrisk.llm.hard_negatives import (
    BLOCK_COMPONENTS,
    TopKHeaps,
    mine_hard_negatives,
)
from tests.llm.corpus import make_df, same_rows, with_conflicting_columns
from tests.support import assert_same_rows, run_sql, settings

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_hard_negatives(rows, anchor_every: int) -> list[tuple]:
    pool = [
        (vec_id, [math.floor(256 * x) for x in embedding], label)
        for vec_id, embedding, label in rows
        if None not in (vec_id, embedding, label)
        and all(x is not None and math.isfinite(x) for x in embedding)
    ]
    triplets = []
    for i, (anchor_id, anchor_vector, anchor_label) in enumerate(pool):
        if anchor_id % anchor_every:
            continue
        candidates = pool[:i] + pool[i + 1 :]
        ranked = sorted(
            (-sum(map(math.prod, zip(anchor_vector, vector))), vec_id, label)
            for vec_id, vector, label in candidates
        )
        for negated_score, positive_id, _ in [
            row for row in ranked if row[2] == anchor_label
        ][:5]:
            negatives = [
                row
                for row in ranked
                if row[2] != anchor_label
                and 100 * negated_score <= 100 * row[0] <= 80 * negated_score
            ][:5]
            triplets += [
                (anchor_id, positive_id, rank, row[1], -negated_score, -row[0])
                for rank, row in enumerate(negatives, 1)
            ]
    return triplets


@pytest.mark.parametrize(
    "rows, columns, depth",
    [(1, 1, 1), (0, 5, 8), (37, 101, 64), (128, 65, 67), (9, 9, 0)],
)
@pytest.mark.parametrize("leaf_side", [4, 16])
def test_strassen_products_are_exact_beyond_double_precision(
    rows, columns, depth, leaf_side
):
    left, right = (
        np.random.default_rng(count).integers(-(2**28), 2**28, (count, depth))
        for count in (rows, columns)
    )
    expected = left.astype(object) @ right.astype(object).T
    assert strassen.inner_products(left, right, leaf_side).tolist() == expected.tolist()


def test_two_strassen_levels_use_49_leaf_multiplications(monkeypatch):
    levels, original_product = [], strassen._product
    monkeypatch.setattr(
        strassen,
        "_product",
        lambda a, b, level: levels.append(level) or original_product(a, b, level),
    )
    strassen.inner_products(np.ones((100, 64), np.int64), np.ones((1000, 64), np.int64))
    assert levels.count(0) == 49


@pytest.mark.parametrize("step", [1, 7, 200])
def test_top_k_heaps_are_independent_of_batch_size(step):
    scores = np.random.default_rng(0).integers(-20, 20, (3, 200))
    lower_bounds = np.array([-5, 19, 3])
    upper_bounds = np.array([4, 30, 2])
    heaps = TopKHeaps(lower_bounds, upper_bounds, 8)
    for start in range(0, 200, step):
        heaps.merge(np.arange(3), scores[:, start : start + step], start)
    for row_scores, low, high, indices in zip(
        scores, lower_bounds, upper_bounds, heaps.places
    ):
        in_range = [
            i
            for i in np.argsort(-row_scores, kind="stable")
            if low <= row_scores[i] <= high
        ]
        assert indices[indices >= 0].tolist() == in_range[:8]


@pytest.mark.parametrize(
    "block_components",
    [BLOCK_COMPONENTS.default, 100],
    ids=["one anchor block", "many"],
)
def test_handles_edge_case_rows_ties_and_conflicting_columns(spark, block_components):
    rng = Random(1)
    rows = [
        (n, [rng.randint(-3, 5) / 256 for _ in range(4)], rng.choice([0, 0, 1, 2]))
        for n in range(-20, 280)
    ]
    rows += [(300 + n, [0.01] * 4, n % 2) for n in range(60)]
    rows += [
        rows[0],
        (None, [0.01] * 4, 0),
        (400, None, 0),
        (402, [0.01] * 4, None),
        (404, [], 1),
        (406, [0.02], 2),
    ]
    rows += [
        (410 + 2 * n, [0.01, invalid_value], 0)
        for n, invalid_value in enumerate([None, math.nan, math.inf])
    ]
    rows += [(420, [0.01] * 4, 7), (422, [0.01] * 4, 8), (423, [-0.01] * 4, 8)]
    embeddings = with_conflicting_columns(
        make_df(spark, rows, EMBEDDING_SCHEMA),
        "rank",
        "vector",
        "row_no",
        "is_anchor",
        "tile",
    )
    with settings(spark, {BLOCK_COMPONENTS.key: block_components}):
        actual = mine_hard_negatives(embeddings, F.expr("vec_id % 2 = 0")).collect()
    assert same_rows(actual, brute_force_hard_negatives(rows, 2))
    assert {row.anchor_id for row in actual} & {400, 402, 404, 410, 420, 422} == {404}


def test_empty_input_returns_no_rows_and_oversized_components_raise(spark):
    assert (
        mine_hard_negatives(make_df(spark, [], EMBEDDING_SCHEMA), F.lit(True)).collect()
        == []
    )
    with pytest.raises(UnusableDataError, match="64-bit"):
        mine_hard_negatives(
            make_df(spark, [(0, [1e12], 0)], EMBEDDING_SCHEMA), F.lit(True)
        )


def test_hard_negatives_match_reference_sql_on_sample_data(spark, sample):
    expected = run_sql(queries_sql.HARD_NEGATIVES, sample)
    assert expected
    assert_same_rows(queries.hard_negatives(spark, sample), expected)
