"""Exact set similarity join between the components that LSH buckets left unresolved.

Prefix filtering: two sets with Jaccard similarity t share one of their rarest (1 - t) n + 1 elements (Chaudhuri,
Ganti and Kaushik, 2006). Texts are grouped into *families* by these rare elements, so a widely quoted passage
does not put them in the same group. Each family is split into blocks of bounded size. A task compares two
blocks by matrix multiplication and returns at most one edge per text. Text pairs are never materialized as rows.

Blocks of a family's largest component are not compared with each other, so the cost scales with the family's
size times the number of its texts outside that component.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerrisk.functions.sql import exprs
from ledgerrisk.llm.frames import lookup_join
from ledgerrisk.operators.components import connected_components
from ledgerrisk.operators.skew import skew_join
from ledgerrisk.sources.scratch import stage, stage_with_count

# Target number of elements per block. Each text adds a fixed overhead, so this also bounds the texts per block.
BLOCK_ELEMENTS = 400_000

_ELEMENTS_PER_TEXT = 1000
_COLUMNS_PER_BATCH = 2048


def link_similar_components(
    sets: DataFrame, threshold: Fraction, block_elements: int = BLOCK_ELEMENTS
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting any two components with a pair of sets at least ``threshold`` similar.

    ``sets`` must be a cheap view of a materialized table: a unique ``node``, its ``component``, and distinct ``elements``.
    """
    members = _group_candidates(_find_candidate_sets(sets, threshold))

    def compare_blocks(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, threshold)

    return (
        _replicate_to_tiles(members, block_elements)
        .groupBy("family", "low", "high")
        .applyInArrow(compare_blocks, "a long, b long")
    )


def _find_candidate_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sets that share enough elements with other components to meet the threshold.

    ``elements`` keeps only the shared elements. ``kin`` lists the lowest component containing each prefix element.
    """
    exploded = sets.select(
        "node",
        "component",
        F.size("elements").alias("size"),
        F.explode("elements").alias("element"),
    )
    element_aggs = exprs(
        "count(*) AS holders", "min(component) AS kin", "max(component) AS last"
    )
    shared_elements = stage(
        exploded.groupBy("element")
        .agg(*element_aggs)
        .filter("kin != last")
        .drop("last")
    )
    by_frequency = F.sort_array(
        F.collect_list(F.struct("holders", "element", "kin"))
    ).alias("shared")
    min_overlap = f"int(({threshold.numerator}L * size + {threshold.denominator - 1}) DIV {threshold.denominator})"
    shared_by_node = (
        skew_join(exploded, shared_elements, "element")
        .groupBy("node", "component", "size")
        .agg(by_frequency)
    )
    return stage(
        shared_by_node.filter(f"size(shared) >= {min_overlap}").selectExpr(
            "node",
            "component",
            "size",
            "shared.element AS elements",
            f"array_distinct(slice(shared.kin, 1, size(shared) - {min_overlap} + 1)) AS kin",
        )
    )


def _group_candidates(candidates: DataFrame) -> DataFrame:
    """Add ``family`` and ``load``. Sets with a common prefix element share a ``kin`` value, and therefore a family."""
    families = connected_components(
        candidates.select("component", F.explode("kin"))
    ).toDF("component", "family")
    members = lookup_join(
        candidates.drop("kin"), families, families.count(), "component"
    )
    return members.withColumn("load", F.size("elements") + _ELEMENTS_PER_TEXT)


def _replicate_to_tiles(members: DataFrame, block_elements: int) -> DataFrame:
    """Replicate each member to every tile, a (``low``, ``high``) pair of blocks, in which it is compared."""
    component_loads = members.groupBy("family", "component").agg(
        F.sum("load").alias("load")
    )
    layouts = component_loads.groupBy("family").agg(
        *exprs(
            "max_by(component, load) AS core",
            f"ceil((sum(load) - max(load)) / {block_elements}) AS outer_blocks",
            f"ceil(max(load) / {block_elements}) AS core_blocks",
        )
    )
    in_core = "component = core"
    block = f"if({in_core}, outer_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), outer_blocks))"
    partner_blocks = (
        f"explode(sequence(0, outer_blocks + if({in_core}, 0, core_blocks) - 1))"
    )
    return (
        lookup_join(
            members, *stage_with_count(layouts.filter("outer_blocks > 0")), "family"
        )
        .selectExpr(
            "family",
            "component",
            "size",
            "elements",
            f"{block} AS block",
            f"{partner_blocks} AS partner",
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )


def _find_tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Link each set's component to that of its root in a breadth-first search of the tile's similarity graph."""
    components = tile["component"].to_numpy()
    sizes = tile["size"].to_numpy().astype(np.int64)
    overlaps = _intersection_sizes(tile["elements"].combine_chunks())
    is_similar = (
        overlaps * threshold.denominator
        >= (sizes[:, None] + sizes - overlaps) * threshold.numerator
    )
    roots = np.full(len(tile), -1)
    for root in range(len(tile)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(is_similar[frontier].any(axis=0) & (roots < 0))
    is_edge = components != components[roots]
    return pa.table({"a": components[is_edge], "b": components[roots][is_edge]})


def _intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    rows = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    _, element_ids, frequencies = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = frequencies[element_ids] > 1
    rows = rows[is_shared]
    columns = (np.cumsum(frequencies > 1) - 1)[element_ids[is_shared]]
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    num_columns = columns.max(initial=-1) + 1
    for start in range(0, num_columns, _COLUMNS_PER_BATCH):
        in_batch = (columns >= start) & (columns < start + _COLUMNS_PER_BATCH)
        incidence = np.zeros(
            (len(sets), min(num_columns - start, _COLUMNS_PER_BATCH)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
