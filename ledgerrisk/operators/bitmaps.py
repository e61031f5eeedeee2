"""Compute exact cardinalities of many set unions using Spark's bitmap aggregates.

Members are numbered, and a set has one *container* for each non-empty *block* of numbers. A union then needs one row
per set and block instead of one per set and member. A bitmap takes 4 KB regardless of its cardinality, so sparse
containers are stored as position lists, as in Roaring (Chambi et al., 2016). Bitmaps and lists are merged
separately, and a position in a list is counted only if it is absent from the merged bitmap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerrisk.functions.sql import exprs, union_all
from ledgerrisk.operators.skew import skew_join
from ledgerrisk.session import run_concurrently
from ledgerrisk.sources.scratch import stage

BITMAP_BITS = 32_768

# Containers with more members than this are stored as bitmaps.
_LONGEST_LIST = 32
# Broadcast this many of the most frequently referenced bitmaps (32 MB). The rest are shuffled.
_BROADCAST_BITMAPS = 8192
_UNION_KEYS = ["owner", "block"]


def with_bit_positions(members: DataFrame, *order_by: str) -> DataFrame:
    """Add a unique ``bit`` to each row of a materialized table and stage it. Values increase with ``order_by``, with few gaps."""
    return stage(
        members.orderBy(*order_by).withColumn(
            "bit", F.monotonically_increasing_id() + 1
        )
    )


def union_sizes(members: DataFrame, choices: DataFrame) -> DataFrame:
    """Return the ``size`` of the union of each owner's sets, minus the members of its excluded sets.

    ``members`` has columns ``set`` and ``bit``. ``choices`` is a cheap view of materialized rows with ``owner``, ``set``
    and ``is_excluded``; an owner may exclude a few sets. Owners whose included sets are all empty are omitted.
    """
    containers = stage(
        members.groupBy("set", *exprs("bitmap_bucket_number(bit) AS block"))
        .agg(*exprs("collect_set(smallint(bitmap_bit_position(bit))) AS positions"))
        .selectExpr(
            "*",
            f"size(positions) > {_LONGEST_LIST} AS is_dense",
            "monotonically_increasing_id() AS container",
        )
    )
    dense_positions = containers.filter("is_dense").selectExpr(
        "container", "explode(positions) AS position"
    )
    bitmaps, selected = run_concurrently(
        members.sparkSession,
        lambda: stage(
            dense_positions.groupBy("container").agg(
                *exprs("bitmap_construct_agg(position) AS bitmap")
            )
        ),
        lambda: stage(_select_containers(choices, containers.drop("positions"))),
    )
    merged_bitmaps = _merge_bitmaps(selected.filter("is_dense"), bitmaps)
    merged_lists = _merge_position_lists(
        selected.filter("NOT is_dense"), containers.filter("NOT is_dense")
    )
    size_expr = f"sum({_cardinality_sql('all_bits', 'all_listed')} - {_cardinality_sql('excluded_bits', 'excluded_listed')}) AS size"
    return (
        merged_bitmaps.join(merged_lists.hint("merge"), _UNION_KEYS, "full")
        .groupBy("owner")
        .agg(*exprs(size_expr))
    )


def _select_containers(choices: DataFrame, container_index: DataFrame) -> DataFrame:
    """Select all containers of each owner's included sets, plus those of its excluded sets in the same blocks."""
    included = stage(
        skew_join(choices.filter("NOT is_excluded"), container_index, "set").drop("set")
    )
    excluded_blocks = (
        included.select(*_UNION_KEYS)
        .distinct()
        .join(choices.filter("is_excluded"), "owner")
    )
    join_key_expr = "concat(block, ' ', set) AS place"
    excluded_keys = stage(
        excluded_blocks.selectExpr(*_UNION_KEYS, "is_excluded", join_key_expr)
    )
    return included.unionByName(
        skew_join(
            excluded_keys,
            container_index.selectExpr("container", "is_dense", join_key_expr),
            "place",
        ).drop("place")
    )


def _merge_bitmaps(wanted: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Aggregate ``all_bits`` and ``excluded_bits`` per owner and block, partitioned and sorted for a sort-merge join."""
    top_containers = (
        wanted.groupBy("container")
        .count()
        .orderBy(F.desc("count"), "container")
        .limit(_BROADCAST_BITMAPS)
    )
    hot_bitmaps = stage(
        bitmaps.join(top_containers, "container", "left_semi").selectExpr(
            "container", "bitmap AS shared"
        )
    )
    hot_ids = F.broadcast(hot_bitmaps.select("container"))

    cold_bitmaps = skew_join(
        wanted.join(hot_ids, "container", "left_anti"), bitmaps, "container"
    )
    merged = cold_bitmaps.groupBy(*_UNION_KEYS, "is_excluded").agg(
        *exprs("bitmap_or_agg(bitmap) AS bitmap")
    )
    # Join the broadcast bitmaps after the sort, so their copies stream into the aggregate without being materialized.
    combined = union_all([wanted.join(hot_ids, "container", "left_semi"), merged])
    sorted_bitmaps = (
        combined.repartition(*_UNION_KEYS)
        .sortWithinPartitions(*_UNION_KEYS)
        .join(F.broadcast(hot_bitmaps), "container", "left")
    )
    return _aggregate_all_and_excluded(
        sorted_bitmaps, "bitmap_or_agg(coalesce(bitmap, shared))", "bits"
    )


def _merge_position_lists(wanted: DataFrame, sparse_containers: DataFrame) -> DataFrame:
    """Aggregate the distinct positions per owner and block into ``all_listed`` and ``excluded_listed``."""
    joined = skew_join(
        wanted, sparse_containers.select("container", "positions"), "container"
    )
    return _aggregate_all_and_excluded(
        joined.withColumn("position", F.explode("positions")),
        "collect_set(position)",
        "listed",
    )


def _aggregate_all_and_excluded(df: DataFrame, aggregate: str, name: str) -> DataFrame:
    agg_exprs = (
        f"{aggregate} AS all_{name}",
        f"{aggregate} FILTER (WHERE is_excluded) AS excluded_{name}",
    )
    return df.groupBy(*_UNION_KEYS).agg(*exprs(*agg_exprs))


def _cardinality_sql(bitmap: str, positions: str) -> str:
    """Build SQL for the cardinality of the union of a bitmap and a position list. Either may be null."""
    byte_expr = f"coalesce(int(conv(hex(substring({bitmap}, position DIV 8 + 1, 1)), 16, 10)), 0)"
    list_only_count = f"array_size(filter({positions}, position -> bit_get({byte_expr}, position % 8) = 0))"
    return f"(coalesce(bitmap_count({bitmap}), 0) + coalesce({list_only_count}, 0))"
