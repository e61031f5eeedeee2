from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerrisk.llm import queries
from ledgerrisk.llm.bag_minhash import (
    bag_elements,
    build_shingle_bags,
    compute_signatures,
)
from ledgerrisk.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    with_duplicate_classes,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_words,
    make_df,
    random_text,
    same_rows,
    tokenize_words,
    with_conflicting_columns,
)


def count_shingles(text: str | None, size: int = 5) -> Counter:
    words = tokenize_words(text)
    return Counter(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def weighted_jaccard(left: Counter, right: Counter) -> Fraction:
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return Fraction(overlap, left.total() + right.total() - overlap)


def brute_force_duplicate_clusters(rows) -> list[tuple]:
    bags = {text or "": count_shingles(text) for _, text in rows}
    clusters = {text: {text} for text in bags}
    inverted_index = defaultdict(list)
    for text, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].append(text)
    for left, right in {
        pair for texts in inverted_index.values() for pair in combinations(texts, 2)
    }:
        if weighted_jaccard(bags[left], bags[right]) >= Fraction(4, 5):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    member_ids = (
        [
            doc_id
            for doc_id, other_text in rows
            if (other_text or "") in clusters[text or ""]
        ]
        for _, text in rows
    )
    return [
        (row[0], min(set(ids) - {None}, default=None), len(ids))
        for row, ids in zip(rows, member_ids)
    ]


@pytest.mark.parametrize(
    "one, other",
    [
        ("a", "a a a"),
        ("a " * 5 + "b " * 7 + "c", "a " * 6 + "b " * 3 + "d d"),
        ("a " * 1000 + "b", "a " * 600 + "b " * 100),
        (random_text(1, 3000), replace_words(random_text(1, 3000), range(500))),
    ],
    ids=["tiny", "within octaves", "heavy", "unit weights"],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    bags = build_shingle_bags(pa.array([one, other]), 1)
    exact_jaccard = weighted_jaccard(count_shingles(one, 1), count_shingles(other, 1))
    left, right = compute_signatures(bags, 20_000)
    assert (left == right).mean() == pytest.approx(float(exact_jaccard), abs=0.015)
    left, right = map(set, bag_elements(bags).as_lists().to_pylist())
    assert Fraction(len(left & right), len(left | right)) == exact_jaccard


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["", "one", *(random_text(n, n) for n in range(40)), "?", "a b " * 300]
    batch_signatures = compute_signatures(build_shingle_bags(pa.array(texts), 5), 160)
    for text, signature in zip(texts, batch_signatures):
        assert (
            compute_signatures(build_shingle_bags(pa.array([text]), 5), 160)[0]
            == signature
        ).all()


def test_duplicate_classes_match_brute_force(spark, any_join):
    rng = Random(0)
    template = random_text(1, 150)
    chain_text = random_text(2, 300)
    shared_prefix = random_text(3, 80)
    texts = [
        replace_words(template, rng.sample(range(150), rng.randint(1, 4)))
        for _ in range(120)
    ]
    texts += [replace_words(chain_text, range(step * 20)) for step in range(8)]
    texts += [f"{shared_prefix} {random_text(100 + n, 10 + n)}" for n in range(40)]
    texts += [
        random_text(4, 104),
        random_text(4, 84),
        random_text(5, 104),
        random_text(5, 83),
        "a b c d e " * 9,
        "a b c d e " * 30,
    ]
    texts += ["Short one.", "short, ONE", "short two", *[random_text(6, 40)] * 30]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (950, replace_words(EDGE_CASE_ROWS[-2][1], range(50_000, 53_000))),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "class_id", "digest", "node", "row"
    )
    result_df = with_duplicate_classes(docs_df, SimilarityConfig(block_elements=20_000))
    assert same_rows(
        result_df.select("doc_id", "class_id", "class_size").collect(),
        brute_force_duplicate_clusters(rows),
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "digest",
        "node",
        "row",
        "class_id",
        "class_size",
    ]


def test_deduplication_keeps_one_row_per_class(spark):
    text = random_text(1, 200)
    rows = [
        (None, text),
        (7, replace_words(text, [3])),
        (7, replace_words(text, [3])),
        (8, replace_words(text, [9])),
        *EDGE_CASE_ROWS,
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows), "class_size", "digest")
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = {rows[1], *EDGE_CASE_ROWS} - {(901, ""), (None, None)}
    assert deduplicated_df.dtypes == docs_df.dtypes and same_rows(
        deduplicated_df.select("doc_id", "text").collect(), expected
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert drop_near_duplicates(make_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        with_duplicate_classes(make_df(spark, []), SimilarityConfig(threshold=0))


def test_sample_duplicate_classes_match_brute_force(spark, sample):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    ]
    assert same_rows(
        queries.duplicate_classes(spark, sample).collect(),
        brute_force_duplicate_clusters(rows),
    )
