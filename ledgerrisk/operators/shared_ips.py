"""Shared-IP analysis of wallets, without materializing all pairs of an IP's users.

``ip_uses`` is always the materialized table of distinct (wallet, ip) pairs from ``graph.ip_uses``.
"""

from pyspark.sql import DataFrame

from ledgerrisk.functions.sql import exprs, union_all
from ledgerrisk.operators.bitmaps import BITMAP_BITS, union_sizes, with_bit_positions
from ledgerrisk.operators.graph import vertex_id
from ledgerrisk.operators.network import ip_reuse
from ledgerrisk.operators.skew import hot_keys, skew_join
from ledgerrisk.session import run_concurrently
from ledgerrisk.sources.scratch import stage, stage_measured

# A wallet's highest-degree shared IPs are counted by inclusion-exclusion, which takes 2^n - 1 rows for n IPs.
_COUNTED_IPS = 4
_FEW_BUSY_IPS = 8
_LARGEST_CORE = 12


def _wallets_sharing_ips(lookups: DataFrame, ip_uses: DataFrame) -> DataFrame:
    """Join each lookup to the IPs of its ``wallet`` and to every other wallet (``neighbor``) on those IPs."""
    lookup_ips = stage(skew_join(ip_uses, lookups, "wallet"))
    return skew_join(
        ip_uses.withColumnRenamed("wallet", "neighbor"),
        lookup_ips,
        "ip",
        condition="neighbor != wallet",
    )


def shared_ip_neighbors(lookups: DataFrame, ip_uses: DataFrame) -> DataFrame:
    """Return the wallets that share an IP with each lookup's wallet, with the number of IPs in common."""
    neighbors = _wallets_sharing_ips(lookups.select("lookup_id", "wallet"), ip_uses)
    return neighbors.groupBy("lookup_id", "wallet", "neighbor").agg(
        *exprs("count(*) AS shared_ips")
    )


def top_ip_reuser(payments: DataFrame, ip_uses: DataFrame) -> DataFrame:
    """Return the sender with the highest IP reuse score, its neighbor count, and a path to one neighbor."""
    top_sender = stage(
        ip_reuse(payments)
        .orderBy(["ip_reuse_score", "wallet"], ascending=[False, True])
        .limit(1)
    )
    neighbor_stats = (
        _wallets_sharing_ips(top_sender, ip_uses)
        .groupBy("wallet")
        .agg(
            *exprs(
                "count(DISTINCT neighbor) AS neighbors",
                "min(struct(neighbor, ip)) AS example",
            )
        )
    )
    path = (
        vertex_id("wallet", "wallet"),
        vertex_id("ip", "example.ip"),
        vertex_id("wallet", "example.neighbor"),
    )
    return top_sender.join(neighbor_stats, "wallet", "left").selectExpr(
        "wallet",
        "ip_reuse_score",
        "coalesce(neighbors, 0) AS neighbors",
        "example.neighbor AS example_neighbor",
        f"if(example IS NULL, NULL, array({', '.join(path)})) AS path",
    )


def _shared_ip_uses(ip_uses: DataFrame) -> DataFrame:
    """Filter ``ip_uses`` to IPs with more than one user and add the user count."""
    shared_ips = (
        ip_uses.groupBy("ip").agg(*exprs("count(*) AS users")).filter("users > 1")
    )
    return stage(skew_join(ip_uses, shared_ips, "ip"))


def shared_ip_degrees(ip_uses: DataFrame, counted_ips: int = _COUNTED_IPS) -> DataFrame:
    """Return each wallet's IP count and the exact number of distinct neighbors on those IPs.

    IPs with identical user sets are deduplicated, and wallets with the same shared IPs collapse into one weighted
    *profile*. A profile's highest-degree IPs form its *core*: the top ``counted_ips``, all high-degree IPs if there are
    few, and any IP that needs more bitmaps than subsets. Neighbors with overlapping cores are counted by
    inclusion-exclusion, whose cost is independent of IP degree. The rest are counted as the cardinality of a bitmap
    union. Wallet pairs are never materialized.
    """
    user_sets = (
        ip_uses.groupBy("ip")
        .agg(*exprs("count(*) AS users", f"{_set_hash_sql('wallet')} AS crowd"))
        .filter("users > 1")
    )
    shared_uses = stage(
        skew_join(
            ip_uses,
            user_sets.groupBy("crowd").agg(*exprs("min(ip) AS ip")),
            "ip",
            "left_semi",
        )
    )
    profiles = stage(
        shared_uses.groupBy("wallet").agg(*exprs(f"{_set_hash_sql('ip')} AS profile"))
    )
    representatives = profiles.groupBy("profile").agg(
        *exprs("min(wallet) AS wallet", "count(*) AS wallets")
    )
    profile_ips = stage(
        skew_join(shared_uses, representatives, "wallet").drop("wallet")
    )

    ranked_ips = skew_join(
        profile_ips, profile_ips.groupBy("ip").agg(*exprs("count(*) AS holders")), "ip"
    ).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY profile ORDER BY holders DESC, ip) AS place",
    )
    top_ips = ranked_ips.filter(f"place <= {_LARGEST_CORE + 1}").selectExpr(
        "*", "count_if(holders > pow(2, place)) OVER (PARTITION BY profile) AS busy_ips"
    )
    core_size = f"greatest({counted_ips}, if(busy_ips <= {_FEW_BUSY_IPS}, busy_ips, 0))"
    is_core_ip = f"place <= {_LARGEST_CORE} AND (place <= {core_size} OR holders / {BITMAP_BITS} > pow(2, place))"
    cores, metrics = stage_measured(
        top_ips.groupBy("profile", "wallets").agg(
            *exprs(
                f"sort_array(collect_list(if({is_core_ip}, ip, NULL))) AS core",
                f"NOT every({is_core_ip}) AS has_more",
            )
        ),
        beyond_core="count_if(has_more)",
    )
    partial_counts = [_neighbors_within_cores(cores)]
    if metrics["beyond_core"]:
        partial_counts.append(_neighbors_beyond_cores(profiles, profile_ips, cores))
    totals = (
        union_all(partial_counts)
        .groupBy("profile")
        .agg(*exprs("sum(neighbors) AS neighbors"))
    )
    counts = union_all(
        [
            ip_uses.selectExpr("wallet", "1L AS ips"),
            skew_join(profiles, totals, "profile"),
        ]
    )
    return counts.groupBy("wallet").agg(
        *exprs("sum(ips) AS ips", "coalesce(sum(neighbors), 0) AS neighbors")
    )


def _set_hash_sql(column: str) -> str:
    """Build a SQL aggregate that computes an order-independent 128-bit hash of a set of distinct values."""
    return f"concat_ws(':', bit_xor(xxhash64(1, {column})), bit_xor(xxhash64(2, {column})))"


def _neighbors_within_cores(cores: DataFrame) -> DataFrame:
    """Count each profile's neighbors with an overlapping core, by inclusion-exclusion over its core IPs."""
    subsets = stage(
        cores.groupBy("core")
        .agg(*exprs("sum(wallets) AS wallets"))
        .selectExpr("*", "explode(sequence(1, shiftleft(1, size(core)) - 1)) AS mask")
        .selectExpr(
            "to_json(core) AS core_key",
            "to_json(filter(core, (ip, i) -> bit_get(mask, i) = 1)) AS subset",
            "if(bit_count(mask) % 2 = 1, 1, -1) AS sign",
            "wallets",
        )
    )
    intersection_sizes = subsets.groupBy("subset").agg(*exprs("sum(wallets) AS users"))
    neighbor_counts = (
        skew_join(subsets, intersection_sizes, "subset")
        .groupBy("core_key")
        .agg(*exprs("sum(sign * users) - 1 AS neighbors"))
    )
    core_keys = cores.selectExpr("profile", "to_json(core) AS core_key")
    return skew_join(core_keys, neighbor_counts, "core_key").select(
        "profile", "neighbors"
    )


def _neighbors_beyond_cores(
    profiles: DataFrame, profile_ips: DataFrame, cores: DataFrame
) -> DataFrame:
    """Count the wallets that share an IP with each profile but whose cores are disjoint from its core.

    Each IP has three user sets: those with it in their core, the rest, and all. Bit positions are assigned in core
    order, so that a set's members tend to fall into the same bitmaps.
    """
    ips_with_cores = skew_join(profile_ips.drop("wallets"), cores, "profile")
    wallet_cores = skew_join(
        profiles,
        cores.selectExpr("profile", "has_more", "get(core, 0) AS home"),
        "profile",
    )
    flagged_ips, bit_positions = run_concurrently(
        profile_ips.sparkSession,
        lambda: stage(
            ips_with_cores.selectExpr(
                "profile", "ip", "array_contains(core, ip) AS in_core"
            )
        ),
        lambda: with_bit_positions(
            stage(wallet_cores), "has_more", "home", "profile", "wallet"
        ).select("profile", "bit"),
    )
    members = skew_join(
        bit_positions,
        flagged_ips,
        "profile",
        hot_right=hot_keys(flagged_ips, "profile"),
    )
    member_kinds = "explode(array('all', if(in_core, 'core', 'rest'))) AS kind"
    selected_kinds = "explode(if(in_core, array('core', 'rest'), array('all'))) AS kind"
    set_key = "concat(kind, ' ', ip) AS set"
    selected_sets = flagged_ips.selectExpr("*", selected_kinds).selectExpr(
        "profile AS owner", set_key, "kind = 'core' AS is_excluded"
    )
    return union_sizes(
        members.selectExpr("*", member_kinds).selectExpr(set_key, "bit"), selected_sets
    ).toDF("profile", "neighbors")


def shared_ip_transfers(payments: DataFrame, ip_uses: DataFrame) -> DataFrame:
    """Return the ordered wallet pairs where one paid the other and both have used a common IP.

    Each pair is joined to the IPs of whichever wallet has fewer. This avoids a row explosion for a
    wallet with both many IPs and many counterparties.
    """
    wallet_cols = ["src_wallet", "dst_wallet"]
    agg_exprs = "count(*) AS payments", "coalesce(sum(amount_btc), 0D) AS total_btc"
    shared_uses, pairs = run_concurrently(
        ip_uses.sparkSession,
        lambda: _shared_ip_uses(ip_uses).drop("users"),
        lambda: stage(
            payments.filter("src_wallet != dst_wallet")
            .groupBy(*wallet_cols)
            .agg(*exprs(*agg_exprs))
        ),
    )
    ip_counts = shared_uses.groupBy("wallet").count()
    with_counts = pairs
    for key in wallet_cols:
        with_counts = skew_join(
            with_counts,
            ip_counts.toDF(key, f"{key}_ips"),
            key,
            hot_left=hot_keys(pairs, key),
        )
    probes = stage(
        with_counts.selectExpr(
            *pairs.columns,
            "if(src_wallet_ips <= dst_wallet_ips, src_wallet, dst_wallet) AS wallet",
            "if(src_wallet_ips <= dst_wallet_ips, dst_wallet, src_wallet) AS other",
        )
    )
    candidates = skew_join(
        probes, shared_uses, "wallet", hot_right=hot_keys(shared_uses, "wallet")
    )
    # Many pairs may probe the same exchange and public IP, so the composite join key can be skewed too.
    keyed_candidates = stage(
        candidates.selectExpr(*pairs.columns, "to_json(array(other, ip)) AS use")
    )
    matches = skew_join(
        keyed_candidates,
        shared_uses.selectExpr("to_json(array(wallet, ip)) AS use"),
        "use",
        "left_semi",
    )
    shared_ip_counts = matches.groupBy(*pairs.columns).agg(
        *exprs("count(*) AS shared_ips")
    )
    return shared_ip_counts.select(*wallet_cols, "shared_ips", "payments", "total_btc")
