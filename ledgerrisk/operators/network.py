"""Compute network features per sender: IP reuse, bursts and geographic diversity."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerrisk.defaults import BURST_WINDOW_SECONDS
from ledgerrisk.functions.numbers import min_max_scale
from ledgerrisk.functions.sql import exprs
from ledgerrisk.operators.bursts import burst_ratios
from ledgerrisk.operators.skew import hot_keys, shuffle_strategy, skew_join
from ledgerrisk.sources.scratch import stage_measured

# Global aggregates used to min-max scale the red flag components.
REDFLAG_RANGES = {
    "least_reuse": "min(ip_reuse_score)",
    "most_reuse": "max(ip_reuse_score)",
    "fewest_networks": "min(geo_asn_diversity)",
    "most_networks": "max(geo_asn_diversity)",
}


def sender_ips(payments: DataFrame) -> DataFrame:
    """Return the distinct (wallet, ip) pairs for senders. These features ignore destination IPs."""
    return payments.selectExpr("src_wallet AS wallet", "src_ip AS ip").distinct()


def senders_per_ip(payments: DataFrame) -> DataFrame:
    """Count the payments and distinct senders for each source IP."""
    return payments.groupBy(*exprs("src_ip AS ip")).agg(
        *exprs("count(DISTINCT src_wallet) AS senders", "count(*) AS payments")
    )


def ip_reuse(payments: DataFrame) -> DataFrame:
    """Return the highest sender count across each wallet's source IPs, counting itself, so 1 means unshared."""
    if hot_ips := hot_keys(payments, "src_ip"):
        wallet_ips = sender_ips(payments)
        sender_counts = wallet_ips.groupBy("ip").agg(*exprs("count(*) AS senders"))
        with_counts = skew_join(
            wallet_ips,
            sender_counts,
            "ip",
            hot_left=hot_ips,
            strategy=shuffle_strategy(payments),
        )
    else:
        # Each IP fits in one task, so a single shuffle covers both deduplication and the windowed sender count.
        wallet_ips = sender_ips(
            payments.filter("src_ip IS NOT NULL").repartition("src_ip")
        )
        with_counts = wallet_ips.selectExpr(
            "wallet", "count(*) OVER (PARTITION BY ip) AS senders"
        )
    return with_counts.groupBy("wallet").agg(*exprs("max(senders) AS ip_reuse_score"))


def geo_diversity(payments: DataFrame) -> DataFrame:
    """Count the distinct countries and ASNs each wallet sent from."""
    return payments.groupBy(*exprs("src_wallet AS wallet")).agg(
        *exprs(
            "count(DISTINCT country) AS geo_country_diversity",
            "count(DISTINCT asn) AS geo_asn_diversity",
        )
    )


def network_features(
    payments: DataFrame, burst_seconds: int = BURST_WINDOW_SECONDS
) -> DataFrame:
    """Compute the four network features per sender. The aggregates are co-partitioned, so joining needs no shuffle."""
    bursts = burst_ratios(payments, burst_seconds).select("wallet", "burst_ratio")
    reuse, diversity = (
        feature_fn(payments).hint(shuffle_strategy(payments))
        for feature_fn in (ip_reuse, geo_diversity)
    )
    joined = bursts.join(reuse, "wallet").join(diversity, "wallet")
    return joined.select(*reuse.columns, "burst_ratio", *diversity.columns[1:])


def with_redflags(
    wallets: DataFrame, ranges: Mapping[str, float] | None = None
) -> DataFrame:
    """Add scaled IP reuse, scaled ASN diversity and ``network_redflags``, the mean of those two and the burst ratio.

    ``wallets`` holds the network features of all wallets, with 0 for receive-only wallets. Pass ``ranges``
    to reuse precomputed ``REDFLAG_RANGES`` for the same table.
    """
    if ranges is None:
        wallets, ranges = stage_measured(wallets, **REDFLAG_RANGES)
    scaled_reuse = min_max_scale(
        "ip_reuse_score", ranges["least_reuse"], ranges["most_reuse"]
    )
    scaled_diversity = min_max_scale(
        "geo_asn_diversity", ranges["fewest_networks"], ranges["most_networks"]
    )
    clamped_burst = "least(greatest(burst_ratio, 0D), 1D)"
    return wallets.selectExpr(
        "*",
        f"{scaled_reuse} AS ip_reuse_scaled",
        f"{scaled_diversity} AS asn_diversity_scaled",
        f"(ip_reuse_scaled + {clamped_burst} + asn_diversity_scaled) / 3 AS network_redflags",
    )
