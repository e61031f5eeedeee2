"""Queries that run each text operator with default parameters on the Parquet tables in a folder.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html), ``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id,
embedding, label). Each query processes its entire input table and returns a compact report.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerrisk.llm.centroids import assign_clusters, fit_centroids
from ledgerrisk.llm.chat import audit_chats, format_chats
from ledgerrisk.llm.decontamination import with_contamination
from ledgerrisk.llm.hard_negatives import mine_hard_negatives
from ledgerrisk.llm.language import fit_languages, identify_languages
from ledgerrisk.llm.licenses import scan_licenses
from ledgerrisk.llm.main_text import extract_main_text
from ledgerrisk.llm.near_duplicates import with_duplicate_classes
from ledgerrisk.llm.packing import split_into_pieces, pack_pieces
from ledgerrisk.llm.quality import fit_quality_rules, apply_quality_rules
from ledgerrisk.llm.records import read_index, read_records, write_records
from ledgerrisk.llm.sentence_pieces import encode_pieces
from ledgerrisk.llm.tokens import ID_TYPE
from ledgerrisk.llm.toxicity import fit_toxicity, score_toxicity
from ledgerrisk.sources import files
from ledgerrisk.sources.scratch import new_scratch_path

# Notice phrases whose exact matches are counted in the license report.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
LANGUAGE_FOLDS = 5
IS_ANCHOR = "vec_id % 100 = 0"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(files.join_path(folder, f"{name}.parquet"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(table(spark, folder, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding one fifth of the documents out of training to measure accuracy."""
    is_held_out = F.expr(f"crc32(string(doc_id)) % {LANGUAGE_FOLDS} = 0")
    docs = table(spark, folder, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    return identify_languages(
        docs, fit_languages(docs.filter("NOT held_out"))
    ).selectExpr(
        "doc_id", "held_out", "lang_pred", "lang_score AS score", "bits_per_byte"
    )


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates, identified by the lowest id in the class."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return with_duplicate_classes(docs).select("doc_id", "class_id", "class_size")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses detected in each document and the word positions of exact ``BASE_PHRASES`` matches."""
    base_matches = F.filter(
        "notices",
        lambda match: (match["edits"] == 0) & match["phrase"].isin(*BASE_PHRASES),
    )
    scanned_df = scan_licenses(
        table(spark, folder, "documents").select("doc_id", "text")
    )
    return scanned_df.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(licenses, ',') AS labels",
        "license_score AS score",
        "bigint(size(notices)) AS n_notices",
    )


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the packed sequences, replacing its token ids with a checksum."""
    return pack_pieces(
        split_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ``sequence_layout`` of the documents table."""
    return sequence_layout(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality statistics and the fixed or learned rule that rejects it, if any."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    rules = fit_quality_rules(docs, table(spark, folder, "labels"))
    return apply_quality_rules(docs, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a hash of the matching item ids."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return with_contamination(docs, table(spark, folder, "benchmark")).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary records, read them back, and report each record's token offset and checksum."""
    output_path = new_scratch_path(spark, "records")
    write_records(table(spark, folder, "documents"), output_path)
    return read_records(read_index(spark, output_path), output_path).selectExpr(
        "doc_id",
        "start",
        f"length(ids) DIV {ID_TYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def chat_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation, then hash the turns and loss mask parsed back from the output."""
    return audit_chats(format_chats(table(spark, folder, "conversations")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Flag toxic documents and report the overall and per-category probabilities."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    chain = fit_toxicity(docs, table(spark, folder, "labels"))
    category_columns = [
        F.col("category_scores")[model.category].alias(f"p_{model.category}")
        for model in chain[:-1]
    ]
    return score_toxicity(docs, chain).select(
        "doc_id", "is_toxic", "toxicity", *category_columns
    )


def centroid_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Report each embedding's k-means cluster and distance, the cluster and total inertia, and a centroid hash."""
    embeddings = table(spark, folder, "embeddings").select("vec_id", "embedding")
    centroids = fit_centroids(embeddings)
    cluster_stats_df = centroids.table(spark).selectExpr(
        "cluster",
        "cluster_inertia",
        f"{centroids.inertias.sum()}L AS inertia",
        "sha2(array_join(CAST(centroid AS array<string>), ','), 256) AS centroid_sha256",
    )
    assignments_df = assign_clusters(embeddings, centroids).join(
        F.broadcast(cluster_stats_df), "cluster"
    )
    return assignments_df.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, then hash the token ids and the decoded text."""
    return encode_pieces(
        table(spark, folder, "documents").select("doc_id", "text"), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(piece_ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(piece_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mine positives and their hard negatives from all embeddings, using every hundredth embedding as an anchor."""
    return mine_hard_negatives(table(spark, folder, "embeddings"), F.expr(IS_ANCHOR))
