"""Alerts for payments sent from an IP previously used by a wallet listed as illicit."""

from pyspark.sql import DataFrame

from ledgerrisk.functions.sql import exprs
from ledgerrisk.operators.labels import directory_labels
from ledgerrisk.operators.skew import skew_join
from ledgerrisk.schemas import ILLICIT
from ledgerrisk.session import run_concurrently
from ledgerrisk.sources.ledger import Ledger
from ledgerrisk.sources.scratch import stage
from ledgerrisk.sources.shards import stage_keys
from ledgerrisk.streaming.base import PaymentStreamJob

_ALERT_SCHEMA = {
    "txid": "string",
    "observation_ord": "bigint",
    "timestamp": "timestamp",
    "src_wallet": "string",
    "src_ip": "string",
    "illicit_wallets": "bigint",
}


class IllicitIpAlerts(PaymentStreamJob):
    """Emit alerts by arrival order rather than event time, so each alert is appended once and never retracted.

    The state for illicit wallets is sharded by IP, and each batch reads only the shards that contain its IPs.
    """

    def __init__(self, ledger: Ledger, directory: DataFrame, path: str):
        self._directory = directory
        super().__init__(ledger, path)
        first_use_schema = {
            "src_ip": "string",
            "src_wallet": "string",
            "observation_ord": "bigint",
        }
        self._first_uses = self.table(
            "illicit_uses", first_use_schema, "src_ip", "src_wallet", shard_by="src_ip"
        )
        self._tainted = self.table(
            "tainted_ips",
            {"src_ip": "string", "users": "bigint"},
            "src_ip",
            shard_by="src_ip",
        )
        self._alerts = self.table("alerts", _ALERT_SCHEMA, "txid")

    def annotated(self, entries_df: DataFrame) -> DataFrame:
        illicit_wallets_df = directory_labels(self._directory).filter(
            f"listed_label = {ILLICIT}"
        )
        flags_df = illicit_wallets_df.selectExpr(
            "wallet AS src_wallet", "true AS is_listed"
        )
        return skew_join(stage(entries_df), flags_df, "src_wallet", "left").fillna(
            False, "is_listed"
        )

    def changes(self, observations: DataFrame) -> DataFrame:
        return self.new_payments(
            observations, "timestamp", "src_wallet", "src_ip", "is_listed"
        )

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        payments_df = stage(changes_df, self.spark)
        ips_df, slots = stage_keys(payments_df.select("src_ip").distinct(), "src_ip")
        join_keys = ["src_ip", "src_wallet"]
        uses_df = (
            payments_df.filter("is_listed")
            .groupBy(*join_keys)
            .agg(*exprs("min(observation_ord) AS observation_ord"))
        )
        existing_uses_df = self._first_uses.appended(batch_id, slots).join(
            uses_df, join_keys, "left_semi"
        )
        self._first_uses.upsert(
            batch_id, uses_df.join(existing_uses_df, join_keys, "left_anti")
        )
        first_uses_df = self._first_uses.written_in(batch_id)
        prior_counts_df = self._tainted.read(batch_id, ips_df, slots)

        flagged_df = payments_df.join(
            first_uses_df.selectExpr("observation_ord", "1 AS users"),
            "observation_ord",
            "left",
        )
        # Range-partition the batch by arrival order to spread the count for a hot IP across many tasks.
        partitioned_df = flagged_df.fillna(0, "users").repartitionByRange(
            "observation_ord"
        )
        arrivals_df = stage(
            partitioned_df.selectExpr("*", "spark_partition_id() AS stretch")
        )
        counts_df = (
            first_uses_df.groupBy("src_ip")
            .agg(*exprs("count(*) AS added"))
            .join(prior_counts_df, "src_ip", "left")
        )
        run_concurrently(
            self.spark,
            lambda: self._alerts.upsert(
                batch_id, _alerts(arrivals_df, prior_counts_df)
            ),
            lambda: self._tainted.upsert(
                batch_id,
                counts_df.selectExpr("src_ip", "added + coalesce(users, 0) AS users"),
            ),
        )

    def read(self) -> DataFrame:
        return self._alerts.appended()


def _alerts(arrivals_df: DataFrame, prior_counts_df: DataFrame) -> DataFrame:
    """Build alerts from a running count of illicit wallets per IP: first across range partitions, then within each.

    ``users`` is 1 on an illicit wallet's first payment from an IP. ``prior_counts_df`` has counts from earlier batches.
    """
    partition_counts_df = arrivals_df.groupBy("src_ip", "stretch").agg(
        *exprs("sum(users) AS users")
    )
    offsets_df = partition_counts_df.unionByName(
        prior_counts_df.selectExpr("*", "-1 AS stretch")
    ).selectExpr(
        "src_ip",
        "stretch",
        "sum(users) OVER (PARTITION BY src_ip ORDER BY stretch) - users AS users",
    )
    running_count_expr = "sum(users) OVER (PARTITION BY src_ip, stretch ORDER BY observation_ord NULLS FIRST)"
    # Subtract a listed sender, which is already in the running count from this payment or an earlier one.
    running_counts_df = arrivals_df.unionByName(
        offsets_df.filter("users > 0"), allowMissingColumns=True
    ).selectExpr("*", f"{running_count_expr} - int(is_listed) AS illicit_wallets")
    return running_counts_df.filter("illicit_wallets > 0")
