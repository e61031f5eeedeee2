import hashlib
from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

from ledgerrisk.llm import phrase_index, queries, queries_sql
from ledgerrisk.llm.decontamination import with_contamination
from ledgerrisk.llm.frames import text_digest, sanitize_text
from ledgerrisk.llm.phrase_index import find_phrases, build_postings
from ledgerrisk.sources.scratch import stage
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_df,
    random_text,
    same_rows,
    tokenize_words,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, assert_same_rows, run_sql

ITEM_SCHEMA = "item_id long, text string"


def brute_force_contamination(text: str | None, items) -> tuple:
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        size = min(len(item_words), 13)
        ngrams = (
            {
                tuple(item_words[start : start + size])
                for start in range(len(item_words) - size + 1)
            }
            if item_words
            else set()
        )
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def test_contamination_matches_brute_force(spark, any_join):
    rng, passage = Random(0), random_text(1, 30)
    words = passage.split()
    items = [
        (1, passage),
        (1, passage),
        (10, " ".join(words[10:25])),
        (2, "École İstanbul"),
        (3, "twice"),
        (4, None),
    ]
    items += [
        (5, "?"),
        (None, "without an ID"),
        (6, "q " * 14),
        (7, "q r q q r r q"),
        (8, "never seen " + passage[:9]),
    ]
    ngram = " ".join(words[:13])
    texts = [
        passage.upper().replace(" ", ", "),
        " ".join(words[:12]),
        f"{ngram} x {ngram}",
        "école İstanbul",
    ]
    texts += [
        f"{random_text(2, 247)} {ngram}",
        f"{random_text(2, 248)} {ngram}",
        "q " * 40,
        *[passage] * 30,
    ]
    texts += [" ".join(rng.choices("qqr", k=60)) for _ in range(20)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs = with_conflicting_columns(
        make_df(spark, rows), "n_hit", "digest", "row", "spans", "a.b"
    )
    actual = with_contamination(docs, make_df(spark, items, ITEM_SCHEMA)).collect()
    assert same_rows(
        (
            (row.doc_id, row.n_words, row.n_hit, row.item_ids, row.contaminated)
            for row in actual
        ),
        ((doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows),
    )
    by_id = {row.doc_id: row for row in actual}
    assert [tuple(span) for span in by_id[2].hit_spans] == [(0, 13), (14, 27)]
    assert by_id[4].contaminated and not by_id[5].contaminated
    assert {(row.digest, row.row, row.spans, row["a.b"]) for row in actual} == {
        ("mine",) * 4
    }


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_match_brute_force(spark, slop):
    rng = Random(slop)
    texts = [rng.choices("aaabbcdef", k=30) for _ in range(12)]
    phrases = [(n, rng.choices("abcdefg", k=n % 5)) for n in range(25)]
    term_counts = Counter(word for text in texts for word in text)
    expected = []
    for phrase_id, phrase in (entry for entry in phrases if entry[1]):
        rarest_offset = min(
            range(len(phrase)), key=lambda offset: term_counts[phrase[offset]]
        )
        for doc_id, text in enumerate(texts):
            for start in (
                pos - rarest_offset
                for pos, word in enumerate(text)
                if word == phrase[rarest_offset]
            ):
                windows = (
                    text[max(start + n - slop, 0) : max(start + n + slop + 1, 0)]
                    for n in range(len(phrase))
                )
                if all(term in words for term, words in zip(phrase, windows)):
                    expected.append((phrase_id, doc_id, start))
    docs = make_df(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    matches = find_phrases(
        stage(build_postings(docs)),
        make_df(spark, phrases, "phrase_id long, terms array<string>"),
        slop,
    )
    doc_matches = matches.join(
        docs.withColumn("digest", text_digest(sanitize_text())), "digest"
    )
    assert same_rows(
        doc_matches.select("phrase_id", "doc_id", "start").collect(), expected
    )


def test_empty_tables(spark):
    assert (
        with_contamination(
            make_df(spark, []), make_df(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )
    [row] = with_contamination(
        make_df(spark, [(1, "a")]), make_df(spark, [], ITEM_SCHEMA)
    ).collect()
    assert tuple(row) == (1, "a", 1, 0, [], [], False)


def test_contamination_report_matches_reference_sql_on_sample_data(spark, sample):
    expected = run_sql(queries_sql.CONTAMINATION, sample)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.contamination_report(spark, sample), expected)


def test_digest_sorts_item_ids_lexicographically(spark, tmp_path):
    docs = [(1, "One two, three"), (2, "none")]
    items = [(9, "one"), (10, "two three"), (11, "four")]
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, docs), tmp_path / "documents.parquet"
    )
    pq.write_table(make_arrow_table(ITEM_SCHEMA, items), tmp_path / "benchmark.parquet")
    digests = dict(
        queries.contamination_report(spark, str(tmp_path))
        .select("doc_id", "items_sha256")
        .collect()
    )
    assert digests == {
        1: hashlib.sha256(b"10,9").hexdigest(),
        2: hashlib.sha256(b"").hexdigest(),
    }


def test_small_vocabulary_candidates_require_two_matching_terms(spark, monkeypatch):
    """Joining on the rarest term alone would yield about 1,000 candidates for each of the 1,400 n-grams."""
    rng = Random(2)
    candidate_counts = []
    original_intersect = phrase_index._intersect
    text, *items = (
        " ".join(rng.choices("0123456789", k=num_words))
        for num_words in [10_000] + [40] * 50
    )

    def intersect_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_intersect(candidates, *args)

    monkeypatch.setattr(phrase_index, "_intersect", intersect_spy)
    [row] = with_contamination(
        make_df(spark, [(1, text)]), make_df(spark, list(enumerate(items)), ITEM_SCHEMA)
    ).collect()
    assert row.n_hit == 0 and 0 < sum(candidate_counts) < 1400 * 1000 / 8
