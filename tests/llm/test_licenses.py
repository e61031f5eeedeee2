from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerrisk.llm import queries
from ledgerrisk.llm.licenses import NOTICES, Notice, NoticeScanner, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    same_rows,
    tokenize_words,
    with_conflicting_columns,
)


def find_license_matches(text: str, notices=NOTICES):
    [(_, matches)] = NoticeScanner(notices).scan(pa.array([text]))
    return matches


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


def test_span_offsets_refer_to_original_text():
    # Misspelt on purpose.
    text = "© 🙂 Acme -- ALL  rihgts,\nreserved. More."
    [match] = find_license_matches(text)
    assert text[match.start : match.end] == "ALL  rihgts,\nreserved"
    assert (match.label, match.edits, match.first_word, match.last_word) == (
        "reserved",
        2,
        3,
        5,
    )


def test_reports_all_exact_matches_on_word_boundaries():
    assert [
        match.first_word
        for match in find_license_matches("CC-BY cc by acc by cc bye cc_by")
    ] == [0, 2, 8]
    assert [
        match.first_word
        for match in find_license_matches("a a a a", [Notice("x", "a a")])
    ] == [0, 1, 2]
    assert [
        match.edits
        for match in find_license_matches(
            "a general public license a general public licenses"
        )
    ] == [0, 1]


def test_ignores_common_phrases_similar_to_notices():
    matches = find_license_matches(
        "All flights reserved, all nights reserved, all right reserved"
    )
    assert [(match.first_word, match.edits) for match in matches] == [(6, 1)]


def test_seeded_fuzzy_search_matches_brute_force():
    notice = Notice("gpl", "general public license", 3)
    rng = Random(0)
    scanner = NoticeScanner([notice])
    for _ in range(400):
        # Apply random edits, sometimes exceeding the maximum edit distance.
        chars = list(notice.phrase)
        for _ in range(rng.randint(0, 5)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "e", "l", " ", "é"])
        words = tokenize_words(
            f"{rng.choice(['', 'a', 'the gnu'])} {''.join(chars)} {rng.choice(['', 'e', 'v3'])}"
        )
        ngrams = [
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        ]
        min_distance = min(edit_distance(notice.phrase, text) for text in ngrams)
        [(_, matches)] = scanner.scan(pa.array([" ".join(words)]))
        assert [match.edits for match in matches] == (
            [min_distance] if min_distance <= 3 else []
        ), words


@pytest.mark.parametrize("notices", [[], [Notice("x", "--")], [Notice("x", "ab", 2)]])
def test_rejects_notices_that_would_match_anything(notices):
    with pytest.raises(ValueError):
        NoticeScanner(notices)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [*EDGE_CASE_ROWS, (1, "word " * 100_000 + "Mozila Public License, CC BY-NC")]
    scanned = scan_licenses(
        with_conflicting_columns(
            make_df(spark, rows), "notices", "N_WORDS", "_result", "m"
        )
    )
    expected = [
        (doc_id, len(tokenize_words(text)), [], 0.0, "mine")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected.append((1, 100_006, ["cc-by", "cc-by-nc", "mpl"], 1.0, "mine"))
    assert same_rows(
        scanned.select(
            "doc_id", "n_words", "licenses", "license_score", "_result"
        ).collect(),
        expected,
    )
    assert scan_licenses(make_df(spark, [])).collect() == []


def test_license_report_counts_exact_phrases_in_sample_data(spark, sample):
    base_labels = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    expected = []
    for doc in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        words = tokenize_words(doc["text"])
        ngrams = (
            (pos, " ".join(words[pos : pos + size]))
            for pos in range(len(words))
            for size in (2, 3)
        )
        matches = {
            pos: base_labels[ngram] for pos, ngram in ngrams if ngram in base_labels
        }
        position_range = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc["doc_id"],
                len(words),
                len(matches),
                *position_range,
                ",".join(sorted(set(matches.values()))),
            )
        )
    report = queries.license_report(spark, sample).collect()
    assert same_rows((row[:6] for row in report), expected)
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in report
    )
