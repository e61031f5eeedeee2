import math
from random import Random

import pyarrow as pa
import pytest

from ledgerrisk.llm import queries
from ledgerrisk.llm.batches import to_ragged_bytes
from ledgerrisk.llm.language import (
    BLOCK_BYTES,
    SCORED_BYTES,
    build_automaton,
    count_phrases,
    fit_languages,
    identify_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    random_text,
    with_conflicting_columns,
)

ALPHABETS = {"aa": "aeiklmnst", "bb": "aeioprstu", "cc": "абвгдеклм"}
LABELLED_SCHEMA = "text string, lang string"


def brute_force_phrase_count(sample: bytes, text: bytes) -> int:
    num_phrases = 0
    while text:
        length = 1
        while length < len(text) and text[: length + 1] in sample:
            length += 1
        num_phrases, text = num_phrases + 1, text[length:]
    return num_phrases


@pytest.fixture(scope="module")
def automata(spark):
    rows = [
        (random_text(n, 200, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(4)
    ]
    return fit_languages(
        make_df(
            spark,
            [*rows, (None, "dd"), ("123", "dd"), ("no label", None)],
            LABELLED_SCHEMA,
        )
    )


@pytest.mark.parametrize("seed", range(6))
def test_automaton_phrase_counts_match_brute_force(seed):
    rng = Random(seed)
    sample = bytes(rng.choices(b"ab c"[: 2 + seed % 3], k=[1, 40, 700][seed % 3]))
    texts = [
        sample,
        *(
            bytes(rng.choices(b"aabb cz", k=size))
            for size in (0, 1, 30, BLOCK_BYTES, 1500, 0)
        ),
    ]
    counts = count_phrases(
        [build_automaton("xx", sample)], to_ragged_bytes(pa.array(texts))
    )
    assert counts[:, 0].tolist() == [
        brute_force_phrase_count(sample, text) for text in texts
    ]


def test_matches_span_block_boundaries_even_if_parses_never_synchronize():
    sample = random_text(0, 600).encode() + b"z" * 7
    texts = [sample, b"z" * 5000, sample[100:] + b"z" * 3000 + sample]
    counts = count_phrases(
        [build_automaton("xx", sample)], to_ragged_bytes(pa.array(texts))
    )[:, 0].tolist()
    assert (
        counts == [brute_force_phrase_count(sample, text) for text in texts]
        and counts[0] == 1
    )


def test_predictions_and_scores_match_brute_force(spark):
    samples = {
        lang: f"{random_text(0, 300, alphabet)} ".encode()
        for lang, alphabet in ALPHABETS.items()
    }
    texts = [
        f"{random_text(1, n, ALPHABETS['aa'])} {random_text(2, 400 - n, ALPHABETS['bb'])}"
        for n in (1, 200, 399)
    ]
    models = [build_automaton(*entry) for entry in samples.items()]
    predictions = identify_languages(
        make_df(spark, list(enumerate(texts))), models
    ).collect()
    for row in predictions:
        text = f"{row.text} ".encode()
        bits = {
            lang: brute_force_phrase_count(sample, text)
            * math.log2(len(sample))
            / len(text)
            for lang, sample in samples.items()
        }
        weights = [2 ** (-SCORED_BYTES * cost) for cost in bits.values()]
        assert (row.lang_pred, row.lang_score) == (
            min(bits, key=bits.get),
            pytest.approx(max(weights) / sum(weights)),
        )
    assert [row.lang_score > 0.95 for row in predictions] == [True, False, True]


def test_prediction_uses_full_text_and_is_case_insensitive(spark, automata):
    rows = [
        (random_text(50, 12, alphabet).upper(), lang)
        for lang, alphabet in ALPHABETS.items()
    ]
    rows.append(
        (
            random_text(1, 3000, ALPHABETS["aa"])
            + " "
            + random_text(2, 9000, ALPHABETS["bb"]),
            "bb",
        )
    )
    assert [automaton.lang for automaton in automata] == ["aa", "bb", "cc"]
    for row in identify_languages(
        make_df(spark, rows, LABELLED_SCHEMA), automata
    ).collect():
        assert row.lang_pred == row.lang and 0.9 < row.lang_score <= 1


def test_handles_edge_case_rows_and_conflicting_columns(spark, automata):
    predictions = identify_languages(
        with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS), "lang_pred", "lang"),
        automata,
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in ALPHABETS) == has_letter == (
            0 < row.lang_score <= 1
        ) and row.lang == "mine"
    assert identify_languages(make_df(spark, []), automata).collect() == []
    assert (
        identify_languages(make_df(spark, [(1, None)]), automata).first().lang_pred
        == "und"
    )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = make_df(spark, [(1, "abc")])
    tied = identify_languages(
        docs, [build_automaton(lang, b"abc ") for lang in ("yy", "xx")]
    ).first()
    assert (tied.lang_pred, tied.lang_score) == ("xx", 0.5)
    assert (
        identify_languages(docs, fit_languages(make_df(spark, [], LABELLED_SCHEMA)))
        .first()
        .lang_pred
        == "und"
    )


def test_training_sample_is_bounded_and_ignores_duplicates(spark):
    rows = [(random_text(n, 300), "aa") for n in range(20)]
    [baseline], [duplicated] = (
        fit_languages(make_df(spark, data, LABELLED_SCHEMA), 2000, 8)
        for data in (rows, rows + rows[:1] * 99)
    )
    assert (
        1800 < baseline.sample_bytes < 2300
        and (baseline.moves == duplicated.moves).all()
    )


def test_accuracy_on_held_out_sample_documents(spark, sample):
    predictions = queries.document_languages(spark, sample).join(
        queries.table(spark, sample, "documents"), "doc_id"
    )
    num_held_out, accuracy = (
        predictions.filter("held_out")
        .selectExpr("count(*)", "avg(int(lang = lang_pred))")
        .first()
    )
    assert num_held_out > 100 and accuracy > 0.97
