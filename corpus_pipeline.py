"""From raw documents to packed training sequences.

The pipeline filters out toxic and low-quality documents, removes near-duplicates, drops documents contaminated with
benchmark text, and packs the rest. Each stage takes the previous stage's output and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Both classifiers are trained on that directory's labelled
documents, so examples dropped by an earlier stage are still used for training in a later one.

Every stage processes texts without truncation and returns an empty DataFrame for empty input. The filters return
the retained rows unchanged and preserve all input columns, regardless of their names.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerrisk.llm.decontamination import drop_contaminated
from ledgerrisk.llm.frames import filter_by_derived_columns
from ledgerrisk.llm.near_duplicates import drop_near_duplicates
from ledgerrisk.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from ledgerrisk.llm.quality import fit_quality_rules, apply_quality_rules
from ledgerrisk.llm.queries import table
from ledgerrisk.llm.toxicity import fit_toxicity, score_toxicity
from ledgerrisk.session import build_session
from ledgerrisk.sources.scratch import release_staged, stage_outcome


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain flags as toxic.

    Null texts, empty texts and scores exactly at the threshold are kept. Rows are evaluated independently of their ids.
    """
    chain = fit_toxicity(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    )
    return filter_by_derived_columns(
        docs, lambda texts: score_toxicity(texts, chain), "NOT is_toxic"
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a fixed or learned quality rule.

    Null and empty texts fail the minimum word count. Rows are evaluated independently of their ids.
    """
    rules = fit_quality_rules(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    )
    return filter_by_derived_columns(
        docs, lambda texts: apply_quality_rules(texts, rules), "kept"
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near-duplicates.

    Null text is treated as empty, and any other text without words matches only exact duplicates. One copy of each
    duplicate row is kept, and null ids sort last.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words are benchmark text.

    Null and empty texts are kept. Rows are evaluated independently of their ids.
    """
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each piece's token ``ids``, checksum, sequence and offset as a row.

    A null or empty text yields a piece containing only the end token. Every row is packed, including duplicates, and
    ``doc_id`` is the only input column retained.
    """
    return pack_pieces(split_into_pieces(docs)).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is staged as Parquet and deleted once the next stage completes."""
    docs = table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        previous_docs = docs
        docs = stage_outcome(spark, partial(stage_fn, spark, docs, sf_dir))
        release_staged(previous_docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the training sequences, one per row, to a new Parquet directory."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output")
    options = parser.parse_args(argv)
    packed_df = run(SparkSession.getActiveSession() or build_session(), options.tables)
    assemble_sequences(packed_df).write.parquet(options.output)


if __name__ == "__main__":
    main()
