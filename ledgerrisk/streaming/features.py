"""Streaming wallet features. Each micro-batch upserts only the affected wallets and reads no table.

Distinct counts use one state key per (wallet, value) rather than a set per wallet, so an exchange with millions of
counterparties never produces an oversized state value. Every step partially aggregates hot keys before its shuffle.
"""

from pyspark.sql import DataFrame

from ledgerrisk.defaults import BURST_WINDOW_SECONDS
from ledgerrisk.functions.sql import exprs
from ledgerrisk.operators import activity, bursts
from ledgerrisk.schemas import Columns
from ledgerrisk.sources.ledger import Ledger
from ledgerrisk.streaming.base import (
    BATCH_TIMESTAMP_EXPR,
    PaymentStreamJob,
    deduplicate_stream,
)
from ledgerrisk.streaming.busiest_windows import BUSIEST_WINDOW, running_busiest_windows


class _WalletStream(PaymentStreamJob):
    """Base class for jobs whose ``changes`` are complete rows to upsert into a table keyed by wallet."""

    def __init__(self, ledger: Ledger, path: str, name: str, columns: Columns):
        super().__init__(ledger, path)
        self._wallets = self.table(name, {"wallet": "string"} | columns, "wallet")

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self._wallets.upsert(batch_id, changes)


class ActivityStream(_WalletStream):
    """Track each wallet's fan-in, fan-out, volume and lifespan."""

    def __init__(self, ledger: Ledger, path: str):
        count_columns = dict.fromkeys(["fan_in", "fan_out", "num_tx"], "bigint")
        summary_columns = {
            "total_btc": "double",
            "first_seen": "timestamp",
            "last_seen": "timestamp",
        }
        super().__init__(ledger, path, "wallets", count_columns | summary_columns)

    def changes(self, observations: DataFrame) -> DataFrame:
        legs = activity.payment_legs(
            self.new_payments(
                observations, "timestamp", "src_wallet", "dst_wallet", "amount_btc"
            )
        )
        # Counterparties are deduplicated across batches. Flows are keyed by batch timestamp, so every batch emits them.
        events = legs.selectExpr(
            "wallet",
            "timestamp",
            f"""stack(2, if(sent, 'out', 'in'), counterparty, 0, 0D,
                         'flow', {BATCH_TIMESTAMP_EXPR}, 1, coalesce(amount_btc, 0D)) AS (kind, subject, num_tx, total_btc)""",
        ).selectExpr("*", "timestamp AS first_seen", "timestamp AS last_seen")
        new_events = deduplicate_stream(
            events, ["wallet", "kind", "subject"], *activity.FLOW_TOTALS
        )
        degree_aggs = (
            "count_if(kind = 'in') AS fan_in",
            "count_if(kind = 'out') AS fan_out",
        )
        return new_events.groupBy("wallet").agg(
            *exprs(*degree_aggs, *activity.FLOW_TOTALS)
        )

    def read(self) -> DataFrame:
        return activity.activity_features(self._wallets.read())


class BurstStream(_WalletStream):
    """Track each sender's busiest event-time window, including arbitrarily late payments."""

    def __init__(
        self, ledger: Ledger, path: str, window_seconds: int = BURST_WINDOW_SECONDS
    ):
        super().__init__(ledger, path, "senders", BUSIEST_WINDOW)
        self._window_seconds = window_seconds

    def changes(self, observations: DataFrame) -> DataFrame:
        return running_busiest_windows(
            self.new_payments(observations, "timestamp", "src_wallet"),
            self._window_seconds,
        )

    def read(self) -> DataFrame:
        return self._wallets.read().selectExpr("*", bursts.BURST_RATIO)


class NetworkStream(_WalletStream):
    """Track each sender's IP reuse and location diversity. A new sender on an IP also updates its other users' scores.

    An IP's users are hashed into buckets (``page``), each with its own state key. The IP's key stores only its user
    count and active bucket IDs, and propagates count increases to those buckets. This spreads a public IP across tasks.
    """

    _SCORES = ("ip_reuse_score", "geo_country_diversity", "geo_asn_diversity")
    _PAGES = 2**16

    def __init__(self, ledger: Ledger, path: str):
        super().__init__(ledger, path, "senders", dict.fromkeys(self._SCORES, "bigint"))

    def changes(self, observations: DataFrame) -> DataFrame:
        origins = self.new_payments(
            observations, "src_wallet", "src_ip", "country", "asn"
        ).selectExpr(
            "src_wallet AS wallet",
            "stack(3, 'ip', src_ip, 'country', country, 'asn', asn) AS (kind, value)",
        )
        new_origins = deduplicate_stream(origins, ["wallet", "kind", "value"])
        # The next two aggregations handle three key types: IP, (IP, wallet), and wallet alone for location counts.
        keyed_origins = new_origins.selectExpr(
            "kind",
            "if(kind = 'ip', value, NULL) AS ip",
            f"pmod(hash(wallet), {self._PAGES}) AS page",
            "explode(if(kind = 'ip', array(wallet, NULL), array(wallet))) AS wallet",
        )
        kind_score_pairs = zip(("ip", "country", "asn"), self._SCORES)
        counts = keyed_origins.groupBy("ip", "wallet").agg(
            *exprs(
                "collect_set(page) AS pages",
                *(
                    f"count_if(kind = '{kind}') AS {name}"
                    for kind, name in kind_score_pairs
                ),
            )
        )
        max_aggs = exprs(*(f"max({name}) AS {name}" for name in self._SCORES))
        bucketed_counts = counts.selectExpr(
            "*", "if(ip IS NULL, wallet, NULL) AS located", "explode(pages) AS page"
        )
        buckets = bucketed_counts.groupBy("ip", "page", "located").agg(
            *exprs("collect_set(wallet) AS users"), *max_aggs
        )
        return (
            buckets.selectExpr("*", "explode(users) AS wallet")
            .groupBy("wallet")
            .agg(*max_aggs)
        )

    def read(self) -> DataFrame:
        return self._wallets.read()
