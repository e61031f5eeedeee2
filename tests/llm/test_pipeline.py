from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgerrisk.sources.scratch import stage
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    replace_words,
    make_df,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_tokens_and_records import as_bytes, reference_token_ids
from tests.support import make_arrow_table


def abusive(seed: int) -> str:
    # Synthetic placeholders for abusive words.
    return f"{random_text(seed, 80)} zorqa zorqo zorqi"


def junk(seed: int) -> str:
    return random_text(seed, 80).replace(" ", "### ")


PASSAGE = random_text(5000, 20)
ORIGINAL = random_text(5001, 200)
INJECTED_ROWS = [
    (1000, ORIGINAL),
    (1000, ORIGINAL),
    (1001, abusive(1001)),
    (1002, junk(1002)),
    (1003, ORIGINAL),
    (1004, replace_words(ORIGINAL, [100])),
    (1005, f"{random_text(1005, 100)} {PASSAGE}"),
    (1006, f"{random_text(1006, 1000)} {PASSAGE}"),
    (None, random_text(1007, 100)),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write a corpus of 60 labelled documents (20 each of clean, toxic and low quality) plus ``INJECTED_ROWS``."""
    doc_types = [
        (lambda seed: random_text(seed, 80), 1, 0),
        (abusive, 1, 1),
        (junk, 0, 0),
    ]
    tables = {
        "documents": make_arrow_table(
            DOCUMENT_SCHEMA,
            [*((n, doc_types[n % 3][0](n)) for n in range(60)), *INJECTED_ROWS],
        ),
        "labels": make_arrow_table(
            "doc_id long, quality int, toxic int",
            [(n, *doc_types[n % 3][1:]) for n in range(60)],
        ),
        "benchmark": make_arrow_table("item_id long, text string", [(1, PASSAGE)]),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        pq.write_table(table, path / f"{name}.parquet")
    return str(path)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder):
    conflicting_columns = (
        "is_toxic",
        "kept",
        "n_words",
        "digest",
        "class_id",
        "contaminated",
        "document",
        "row",
        "ids",
        "length",
    )
    docs_df = input_df = stage(
        with_conflicting_columns(
            make_df(spark, [*INJECTED_ROWS, *EDGE_CASE_ROWS]), *conflicting_columns
        )
    )
    dropped_ids = {}
    for name, step in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, stage(step(spark, docs_df, folder))
        assert (
            docs_df.dtypes == input_df.dtypes
            and docs_df.exceptAll(previous_df).isEmpty()
        )
        dropped_ids[name] = sorted(
            row.doc_id or 0 for row in previous_df.exceptAll(docs_df).collect()
        )
    assert dropped_ids == {
        "toxicity": [1001],
        "quality_rules": [0, 0, 900, 901, 902, 903, 904, 904, 904, 905, 907, 1002],
        "near_duplicates": [1000, 1003, 1004],
        "decontamination": [1005],
    }
    assert {
        row.doc_id for row in corpus_pipeline.pack(spark, docs_df, folder).collect()
    } == {None, 906, 1000, 1006}


@pytest.mark.parametrize(
    "step", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_empty_input(spark, folder, step):
    assert step(spark, stage(make_df(spark, [])), folder).collect() == []


@pytest.mark.parametrize(
    "name, lost",
    [("near_duplicates", [0, 901, 904]), ("decontamination", []), ("packing", [])],
)
def test_downstream_stage_handles_unfiltered_edge_case_rows(spark, folder, name, lost):
    docs_df = stage(
        with_conflicting_columns(
            make_df(spark, EDGE_CASE_ROWS), "digest", "row", "ids", "piece"
        )
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
    dropped_ids = Counter(doc_id or 0 for doc_id, _ in EDGE_CASE_ROWS) - Counter(
        row.doc_id or 0 for row in result_df.collect()
    )
    assert sorted(dropped_ids.elements()) == lost


def test_cli_runs_pipeline_end_to_end(spark, folder, tmp_path):
    corpus_pipeline.main([folder, str(tmp_path / "packed")])
    pieces_by_doc = defaultdict(list)
    for row in pq.read_table(tmp_path / "packed").to_pylist():
        assert len(row["ids"]) <= 4 * 1024
        for doc_id, (start, end) in zip(
            row["doc_ids"], pairwise([*row["offsets"], 1024])
        ):
            pieces_by_doc[doc_id].append(row["ids"][4 * start : 4 * end])
    assert pieces_by_doc.keys() == {*range(0, 60, 3), None, 1000, 1006}
    texts = dict(
        zip(*pq.read_table(f"{folder}/documents.parquet").to_pydict().values())
    )
    for doc_id, pieces in pieces_by_doc.items():
        expected = as_bytes(reference_token_ids(texts[doc_id]))
        assert b"".join(sorted(pieces, key=expected.index)) == expected
    assert sorted(path.stem for path in Path(folder).iterdir()) == [
        "benchmark",
        "documents",
        "labels",
    ]
