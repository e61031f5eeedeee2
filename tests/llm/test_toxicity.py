import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from ledgerrisk.llm import classifier_chain, queries
from ledgerrisk.llm.classifier_chain import (
    CategoryModel,
    SparseRows,
    fit_chain,
    predict_chain,
)
from ledgerrisk.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    random_text,
    tokenize_words,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, rude int, violent int, toxic int"


def one_hot_rows(features: np.ndarray) -> SparseRows:
    return SparseRows(
        len(features), np.arange(len(features)), features, np.ones(len(features))
    )


@pytest.fixture(scope="module")
def chain(spark):
    # The toxic vocabulary is synthetic: the prefix "zorq" marks rude words and "vexw" marks violent ones.
    rng, docs, labels = Random(0), [], []
    for n in range(500):
        is_rude, is_violent = n % 10 == 0, n % 13 == 0
        toxic_words = [
            stem + random_text(rng.random(), 1)
            for stem in ["zorq"] * 3 * is_rude + ["vexw"] * 3 * is_violent
        ]
        docs.append((n, " ".join([random_text(n, 60), *toxic_words])))
        labels.append(
            (
                n,
                int(is_rude),
                None if n % 7 == 3 else int(is_violent),
                int(is_rude or is_violent),
            )
        )
    return fit_toxicity(
        make_df(spark, docs),
        make_df(spark, labels, LABEL_SCHEMA),
        ["rude", "violent", "toxic"],
    )


def test_downstream_model_uses_upstream_category_score():
    # The second category has too few labelled rows for any feature to be selected.
    features = np.arange(1000) % 100
    first_labels = (features < 10).astype(float)
    second_labels = np.where(np.arange(1000) < 100, first_labels, np.nan)
    models = fit_chain(
        one_hot_rows(features), {"first": first_labels, "second": second_labels}
    )
    assert len(models[1].features) == 0
    assert (
        (predict_chain(models, one_hot_rows(features)) > 0.5) == first_labels[:, None]
    ).all()


def test_downstream_training_inputs_have_no_label_leakage(monkeypatch):
    features = np.arange(400) % 20
    captured_scores = []
    original_fit_link = classifier_chain._fit_link

    def fit_link_spy(category, inputs, upstream_scores, target):
        if category == "second":
            captured_scores.append(upstream_scores[:, 0])
        return original_fit_link(category, inputs, upstream_scores, target)

    monkeypatch.setattr(classifier_chain, "_fit_link", fit_link_spy)
    for row_label in (0.0, 1.0):
        labels = np.append(row_label, features[1:] == 0)
        fit_chain(one_hot_rows(features), {"first": labels, "second": labels})
    assert (
        captured_scores[0][0] == captured_scores[1][0]
        and captured_scores[0][20] < captured_scores[1][20]
    )


def test_distinguishes_categories_for_unseen_word_forms(spark, chain):
    suffixes = ["", "ZORQy zorqed, zorqs", "vexwing vexwed vexws"]
    rows = [
        (n, f"{random_text(1000 + n, 60)} {suffix}")
        for n, suffix in enumerate(suffixes)
    ]
    scored_rows = (
        score_toxicity(make_df(spark, rows), chain).orderBy("doc_id").collect()
    )
    predicted_categories = [
        {name for name, score in row.category_scores.items() if score > 0.5}
        for row in scored_rows
    ]
    assert predicted_categories == [set(), {"rude", "toxic"}, {"violent", "toxic"}]
    assert [row.is_toxic for row in scored_rows] == [False, True, True]


def test_handles_edge_case_rows_and_conflicting_columns(spark, chain):
    scored_rows = score_toxicity(
        with_conflicting_columns(
            make_df(spark, EDGE_CASE_ROWS), "toxicity", "category_scores"
        ),
        chain,
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and not any(
        row.is_toxic for row in scored_rows
    )
    assert {
        row.toxicity for row in scored_rows if row.doc_id in (900, 901, 902, 903)
    } == {0.0}
    assert score_toxicity(make_df(spark, []), chain).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(900, 0), (904, 0), (905, None)]], ids=["none", "only clean"]
)
def test_scores_are_zero_without_toxic_examples(spark, labels):
    docs_df = make_df(spark, EDGE_CASE_ROWS)
    models = fit_toxicity(docs_df, make_df(spark, labels, "doc_id long, toxic int"))
    assert {row.toxicity for row in score_toxicity(docs_df, models).collect()} == {0.0}


def test_accuracy_on_held_out_sample_labels(spark, data_root):
    docs_df, labels_df = (
        queries.table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    models = fit_toxicity(docs_df, labels_df.filter("doc_id % 4 > 0"))
    held_out_df = score_toxicity(
        docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"), models
    )
    flag_rates = dict(
        held_out_df.selectExpr("toxic", "int(is_toxic) AS flagged")
        .groupBy("toxic")
        .avg("flagged")
        .collect()
    )
    assert flag_rates[1] > 0.85 and flag_rates[0] < 0.01


def test_scores_match_reference_implementation(spark, chain):
    rows = [
        (n, f"{random_text(n, 10 * n)} {suffix}")
        for n, suffix in enumerate(["ok", "zorqed", "Zorq vexws vexws", "vex"])
    ]
    for row in score_toxicity(make_df(spark, rows), chain).collect():
        words = [f"{word} ".encode() for word in tokenize_words(row.text)]
        terms = [
            *words,
            *(
                word[:size]
                for word in words
                for size in (4, 5, 6, 7)
                if size < len(word)
            ),
        ]
        counts, expected = Counter(xxh3_64_intdigest(term) >> 17 for term in terms), {}
        for model in chain:
            values = [
                math.sqrt(100 * counts[feature] / (len(words) + 100))
                for feature in model.features
            ]
            expected[model.category] = 1 / (
                1 + math.exp(-np.dot([*values, *expected.values(), 1], model.weights))
            )
        assert row.category_scores == pytest.approx(expected, abs=1e-12)


def test_feature_selection_keeps_all_informative_features(spark):
    # Generate 5,000 synthetic toxic words, each too short to produce prefix features.
    toxic_words = [chr(0x4E00 + n) for n in range(5000)]
    docs = [
        (n, " ".join([random_text(n, 3), *toxic_words * (n < 10)])) for n in range(200)
    ]
    labels_df = make_df(
        spark, [(n, int(n < 10)) for n in range(200)], "doc_id long, toxic int"
    )
    [model] = fit_toxicity(make_df(spark, docs), labels_df, ["toxic"])
    assert len(model.features) == len(toxic_words)


def test_score_at_threshold_is_not_toxic(spark):
    zero_weight_model = CategoryModel("toxic", np.empty(0, np.int64), np.zeros(1))
    [row] = score_toxicity(
        make_df(spark, [(1, "any words")]), [zero_weight_model]
    ).collect()
    assert (row.toxicity, row.is_toxic) == (0.5, False)


def test_report_has_null_probability_for_category_without_examples(spark, sample):
    report_df = queries.toxicity_scores(spark, sample)
    row_count, scored_count, threat_score_count = report_df.selectExpr(
        "count(*)", "count(toxicity)", "count(p_threat)"
    ).first()
    assert (
        row_count == scored_count == queries.table(spark, sample, "documents").count()
        and threat_score_count == 0
    )
