"""Cluster near-duplicate documents by the similarity of their word shingle multisets, and deduplicate them.

1. Exact duplicates are collapsed into one node by text digest.
2. BagMinHash signatures are split into LSH bands, and nodes that match on a band share a bucket. With the defaults,
   the false negative rate is three in a million for a pair at the threshold, and below 10^-12 for a pair at 0.9.
3. Each node's multiset overlap is verified against one partner: the most frequent leader (lowest node) of its buckets.
4. Buckets that still contain unlinked nodes go to the exact ``overlap_join``, so bucket size is not capped.

Duplicate classes are the connected components of the verified edges. Words are runs of ASCII letters, digits and
non-ASCII characters, with A-Z lower-cased.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerrisk.functions.sql import exprs
from ledgerrisk.llm.bag_minhash import (
    ShingleBags,
    bag_elements,
    compute_band_keys,
    build_shingle_bags,
)
from ledgerrisk.llm.batches import RaggedArray, iter_text_slices
from ledgerrisk.llm.frames import (
    text_digest,
    lookup_join,
    sanitize_text,
    unpack_row,
    with_digest,
)
from ledgerrisk.llm.overlap_join import BLOCK_ELEMENTS, link_similar_components
from ledgerrisk.operators.components import connected_components
from ledgerrisk.operators.skew import skew_join
from ledgerrisk.sources.scratch import stage, stage_with_count, stage_outcome


class SimilarityConfig(NamedTuple):
    """Similarity threshold, shingle size, and LSH and blocking parameters for near-duplicate detection."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_elements: int = BLOCK_ELEMENTS


def with_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id``, the lowest ``doc_id`` in the document's duplicate class, and ``class_size``, its row count.

    A text shorter than a shingle counts as one shingle. A text without words is grouped only with its exact
    duplicates, and null is treated as empty. Rows are grouped by text only; ``class_id`` is null if all ids are null.
    """
    return unpack_row(
        _join_classes(docs, _find_duplicate_texts(docs, similarity)),
        class_id=F.expr("if(class_size IS NULL, row.doc_id, class_id)"),
        class_size=F.expr("coalesce(class_size, 1L)"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per duplicate class, with all its columns, choosing the lowest ``doc_id`` (nulls last)."""
    duplicate_texts = _find_duplicate_texts(docs, similarity)
    rows = _join_classes(docs, duplicate_texts).filter(
        "class_size IS NULL OR (is_keeper AND row.doc_id <=> class_id)"
    )
    # The only remaining duplicates share both id and text, so shuffle just those rows to deduplicate them.
    if not duplicate_texts.filter("is_keeper AND has_twin_rows").isEmpty():
        deduplicated = rows.filter("has_twin_rows").dropDuplicates(["digest"])
        rows = rows.filter("has_twin_rows IS NOT TRUE").unionByName(deduplicated)
    return rows.select("row.*")


def _join_classes(docs: DataFrame, duplicate_texts: DataFrame) -> DataFrame:
    return lookup_join(
        with_digest(docs), duplicate_texts, duplicate_texts.count(), "digest", "left"
    )


def _find_duplicate_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Stage one row per distinct text whose class has multiple rows. Intermediate staged tables are deleted."""
    if not 0 < similarity.threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")

    def assign_classes() -> DataFrame:
        texts = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
            "digest", text_digest(F.col("text"))
        )
        nodes = _build_lsh_nodes(texts, similarity)
        members = _with_component(
            nodes.drop("buckets"), _find_component_roots(texts, nodes, similarity)
        )
        classes = members.groupBy("component").agg(
            *exprs(
                "min(doc_id) AS class_id",
                "sum(copies) AS class_size",
                "min(struct(doc_id IS NULL, doc_id, digest)).digest AS keeper",
            )
        )
        return lookup_join(
            members, *stage_with_count(classes.filter("class_size > 1")), "component"
        ).selectExpr(
            "digest",
            "class_id",
            "class_size",
            "digest = keeper AS is_keeper",
            "has_twin_rows",
        )

    return stage_outcome(docs.sparkSession, assign_classes)


def _map_shingle_bags(
    transform: Callable[[ShingleBags], RaggedArray], shingle_words: int
) -> Column:
    @F.arrow_udf("array<long>")
    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield transform(build_shingle_bags(texts, shingle_words)).as_lists()

    return transform_batches("text")


def _build_lsh_nodes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct text's ``node`` id, ``buckets``, ``copies``, lowest ``doc_id`` and a duplicate-id flag."""
    buckets = _map_shingle_bags(
        lambda bags: compute_band_keys(bags, similarity.bands, similarity.band_rows),
        similarity.shingle_words,
    )
    grouped = texts.select("digest", "doc_id", buckets.alias("buckets")).groupBy(
        "digest", "doc_id"
    )
    distinct_texts = (
        grouped.agg(*exprs("count(*) AS copies", "first(buckets) AS buckets"))
        .groupBy("digest")
        .agg(
            *exprs(
                "min(doc_id) AS doc_id",
                "sum(copies) AS copies",
                "max(copies) > 1 AS has_twin_rows",
                "first(buckets) AS buckets",
            )
        )
    )
    return stage(distinct_texts.withColumn("node", F.monotonically_increasing_id()))


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``."""
    joined = lookup_join(df, roots, roots.count(), "node", "left")
    return joined.withColumn("component", F.coalesce("root", "node")).drop("root")


def _find_component_roots(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that is similar to another node."""
    threshold = Fraction(similarity.threshold).limit_denominator(10**6)
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        *exprs("min(node) AS leader", "count(*) AS crowd")
    )
    candidates = stage(
        skew_join(members, stage(bucket_stats.filter("crowd > 1")), "bucket")
    )

    leader_counts = candidates.groupBy("node", "leader").count()
    partners = leader_counts.groupBy("node").agg(
        F.expr("max_by(leader, if(leader = node, 0, count)) AS partner")
    )
    partners, row_count = stage_with_count(
        partners.join(nodes.select("node", "digest"), "node")
    )
    candidate_texts = (
        lookup_join(texts, partners, row_count, "digest")
        .select("node", "partner", "text")
        .distinct()
    )
    sets = stage(
        candidate_texts.withColumn(
            "elements", _map_shingle_bags(bag_elements, similarity.shingle_words)
        ).drop("text")
    )
    edges = stage(_verified(sets, threshold))
    roots = connected_components(edges)

    node_components = stage(_with_component(partners.drop("digest"), roots))
    unresolved, row_count = _find_unresolved_candidates(
        lookup_join(candidates, node_components, row_count, "node")
    )
    if not row_count:
        return roots
    extra_edges = link_similar_components(
        lookup_join(sets, unresolved, row_count, "node"),
        threshold,
        similarity.block_elements,
    )
    return connected_components(edges.union(extra_edges))


def _verified(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (``node``, ``partner``) pairs whose multiset Jaccard similarity meets the threshold."""
    probe_sets = sets.filter("node != partner")
    partner_ids_with_count = stage_with_count(probe_sets.select("partner").distinct())
    partner_sets = lookup_join(
        sets.selectExpr("node AS partner", "elements AS others"),
        *partner_ids_with_count,
        "partner",
        "left_semi",
    )
    # intersection / union >= t is equivalent to intersection * (1 + t) >= t * (|A| + |B|).
    is_similar = (
        f"size(array_intersect(elements, others)) * {threshold.numerator + threshold.denominator}L"
        f" >= {threshold.numerator}L * (size(elements) + size(others))"
    )
    return skew_join(probe_sets, partner_sets, "partner", condition=is_similar).select(
        "node", "partner"
    )


def _find_unresolved_candidates(candidates: DataFrame) -> tuple[DataFrame, int]:
    """Return the nodes in multi-component buckets and their count, skipping two-node buckets already compared."""
    is_unresolved = "min(component) != max(component) AND NOT bool_or(crowd = 2 AND node != leader AND partner = leader)"
    buckets = (
        candidates.groupBy("bucket")
        .agg(F.expr(is_unresolved).alias("is_open"))
        .filter("is_open")
    )
    unresolved = lookup_join(
        candidates, *stage_with_count(buckets.select("bucket")), "bucket", "left_semi"
    )
    return stage_with_count(unresolved.select("node", "component").distinct())
