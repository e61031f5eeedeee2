"""Incrementally update stored features and clusters with a new period of payments.

Each update uses the start of its period as the batch ID and reads only earlier batches, so reapplying
a period is idempotent, whether or not the first attempt completed.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerrisk.functions.sql import exprs, union_all
from ledgerrisk.operators import graph
from ledgerrisk.operators.activity import payment_legs
from ledgerrisk.operators.clusters import ip_clusters, label_components
from ledgerrisk.operators.components import group_by_shared_values
from ledgerrisk.operators.features import aggregate_features, wallet_features
from ledgerrisk.operators.network import ip_reuse
from ledgerrisk.operators.peel_chains import (
    CHAIN_COLUMNS,
    find_upstream_payments,
    peel_chain_depths,
)
from ledgerrisk.operators.skew import hot_keys, skew_join
from ledgerrisk.operators.subsets import filter_by_keys
from ledgerrisk.schemas import FEATURE_TABLE, LABEL_DIRECTORY, PAYMENTS, Columns
from ledgerrisk.session import run_concurrently
from ledgerrisk.sources import files
from ledgerrisk.sources.batch_table import BatchTable
from ledgerrisk.sources.scratch import scratch_scope, stage, stage_with_count
from ledgerrisk.sources.shards import stage_keys

_INITIAL_BATCH_ID = 0
# Features that other wallets' payments can increase. They never decrease as payments are added.
_PROPAGATED_FEATURES = ("peel_chain_depth", "ip_reuse_score")
# Payment columns that contribute only to the sender's features.
_SENDER_COLUMNS = ("fee_btc", "src_ip", "country", "asn", "tx_class")


def paid_since(start: datetime) -> str:
    """Return a SQL predicate for payments at or after ``start``, which should be timezone-aware."""
    return f"timestamp >= TIMESTAMP '{start.isoformat()}'"


def _batch_id(start: datetime) -> int:
    return int(start.timestamp())


class StoredFeatures:
    """An incremental feature table whose updates read and rewrite little more than the affected wallets.

    Also stores the feature inputs, each sharded by its lookup key: payments by sender and by receiver,
    senders by IP, and the label directory by address.
    """

    def __init__(self, spark: SparkSession, path: str):
        def open_table(name: str, columns: Columns, *key_columns: str) -> BatchTable:
            return BatchTable(
                spark,
                files.join_path(path, name),
                columns,
                key_columns,
                shard_by=key_columns[0],
            )

        def payment_schema(*names: str) -> Columns:
            return {name: PAYMENTS[name] for name in names}

        self._spark = spark
        self._table = open_table(
            "wallets", FEATURE_TABLE | {"change_kind": "string"}, "wallet"
        )
        self._payments = {
            "src_wallet": open_table(
                "sent",
                payment_schema(*CHAIN_COLUMNS, *_SENDER_COLUMNS),
                "src_wallet",
                "txid",
            ),
            "dst_wallet": open_table(
                "received", payment_schema(*CHAIN_COLUMNS), "dst_wallet", "txid"
            ),
        }
        self._ip_uses = open_table(
            "ip_uses", payment_schema("src_ip", "src_wallet"), "src_ip", "src_wallet"
        )
        self._directory = open_table("directory", LABEL_DIRECTORY, "address", "ord")

    def load(self, payments: DataFrame, directory: DataFrame) -> None:
        """Run the initial feature load from the full history. Later updates reuse this label directory."""
        with scratch_scope(self._spark):
            run_concurrently(
                self._spark,
                lambda: self._table.upsert(
                    _INITIAL_BATCH_ID,
                    wallet_features(payments, directory).selectExpr(
                        "*", "'inserted' AS change_kind"
                    ),
                ),
                lambda: self._directory.upsert(
                    _INITIAL_BATCH_ID, directory, row_count=directory.count()
                ),
                lambda: self._remember(payments, _INITIAL_BATCH_ID, payments.count()),
            )

    def update(self, payments: DataFrame, since: datetime) -> None:
        """Apply the ``payments`` made at or after ``since``. Earlier payments may be omitted.

        Wallets in a new payment are recomputed from their own payments. Any other wallet can only be
        affected through the source IP of a new payment, or by a peel chain that ends in a new payment.
        """
        batch_id = _batch_id(since)
        with scratch_scope(self._spark):
            new_payments, row_count = stage_with_count(
                payments.filter(paid_since(since))
            )
            recomputed, reuse, depths, _ = run_concurrently(
                self._spark,
                lambda: stage(self._touched_features(new_payments, batch_id)),
                lambda: stage(self._touched_reuse(new_payments, batch_id)),
                lambda: peel_chain_depths(
                    self._chains_into(new_payments, batch_id),
                    last_payment=paid_since(since),
                ),
                lambda: self._remember(new_payments, batch_id, row_count),
            )
            updates, slots = stage_keys(
                recomputed.join(reuse, "wallet", "full").join(depths, "wallet", "full"),
                "wallet",
            )
            existing = self._table.read(batch_id, updates, slots).selectExpr(
                "wallet", "struct(*) AS old"
            )
            self._table.upsert(
                batch_id,
                _changed_features(updates.join(existing, "wallet", "left")),
                row_count=row_count,
            )

    def read(self) -> DataFrame:
        """Return the current feature table."""
        return self._table.read().drop("change_kind")

    def changes(self, since: datetime) -> DataFrame:
        """Return the current table with each wallet's ``change_kind`` for the update starting at ``since``."""
        change_kinds = self._table.written_in(_batch_id(since)).select(
            "wallet", "change_kind"
        )
        return (
            self.read()
            .join(change_kinds, "wallet", "left")
            .fillna("unchanged", "change_kind")
        )

    def _remember(self, payments: DataFrame, batch_id: int, count: int) -> None:
        ip_uses = payments.select(*self._ip_uses.columns).distinct()
        writes = [
            *((table, payments) for table in self._payments.values()),
            (self._ip_uses, ip_uses),
        ]
        run_concurrently(
            self._spark,
            *(
                partial(table.upsert, batch_id, df, row_count=count)
                for table, df in writes
            ),
        )

    def _touched_features(self, new_payments: DataFrame, batch_id: int) -> DataFrame:
        affected, slots = stage_keys(
            payment_legs(new_payments).select("wallet").distinct(), "wallet"
        )
        sent, received = (
            table.appended(batch_id, slots) for table in self._payments.values()
        )
        inbound = filter_by_keys(received, dst_wallet=affected)
        external_inbound = skew_join(
            inbound,
            affected.toDF("src_wallet"),
            "src_wallet",
            "left_anti",
            hot_keys(received, "src_wallet"),
        )
        history = stage(
            union_all(
                [
                    new_payments,
                    filter_by_keys(sent, src_wallet=affected),
                    external_inbound,
                ]
            )
        )
        features = aggregate_features(
            history,
            filter_by_keys(self._directory.appended(batch_id, slots), address=affected),
        )
        return features.join(affected, "wallet", "left_semi").selectExpr(
            "wallet", "struct(*) AS own"
        )

    def _touched_reuse(self, new_payments: DataFrame, batch_id: int) -> DataFrame:
        ips, slots = stage_keys(new_payments.select("src_ip").distinct(), "src_ip")
        existing_uses = filter_by_keys(
            self._ip_uses.appended(batch_id, slots), src_ip=ips
        )
        return ip_reuse(
            stage(existing_uses.union(new_payments.select(*existing_uses.columns)))
        )

    def _chains_into(self, new_payments: DataFrame, batch_id: int) -> DataFrame:
        return find_upstream_payments(
            new_payments,
            lambda wallet_column, slots: self._payments[wallet_column].appended(
                batch_id, slots
            ),
            self._table.appended(batch_id),
            share_read=partial(self._payments["dst_wallet"].share_read, batch_id),
        )


def _changed_features(candidates: DataFrame) -> DataFrame:
    has_increased = " OR ".join(f"{name} > old.{name}" for name in _PROPAGATED_FEATURES)
    merge_exprs = (
        (
            f"greatest(old.{name}, {name}, 0)"
            if name in _PROPAGATED_FEATURES
            else f"coalesce(own.{name}, old.{name})"
        )
        for name in FEATURE_TABLE
    )
    return candidates.filter(f"own IS NOT NULL OR {has_increased}").selectExpr(
        *(f"{expr} AS {name}" for name, expr in zip(FEATURE_TABLE, merge_exprs)),
        "if(old IS NULL, 'inserted', 'updated') AS change_kind",
    )


class StoredClusters:
    """Shared-IP connected components, updated incrementally from new payments only.

    Stores each wallet's component and one anchor wallet per IP, which is enough to look up the IP's
    component later. An update contracts each stored component to a single node.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        member_schema = {
            "wallet": "string",
            "component": "string",
            "component_size": "bigint",
        }
        self._members = BatchTable(
            spark, files.join_path(path, "members"), member_schema, ("wallet",)
        )
        self._anchors = BatchTable(
            spark,
            files.join_path(path, "ips"),
            {"ip": "string", "wallet": "string"},
            ("ip",),
        )

    def load(self, payments: DataFrame) -> None:
        """Run the initial component load from the full history."""
        with scratch_scope(self._spark):
            ip_uses = stage(graph.ip_uses(graph.edges(payments)))
            run_concurrently(
                self._spark,
                lambda: self._anchors.upsert(
                    _INITIAL_BATCH_ID, _one_user_per_ip(ip_uses)
                ),
                lambda: self._members.upsert(
                    _INITIAL_BATCH_ID, label_components(ip_clusters(ip_uses))
                ),
            )

    def update(self, new_payments: DataFrame, since: datetime) -> None:
        """Merge in the wallet-IP pairs from the period starting at ``since``."""
        batch_id = _batch_id(since)
        with scratch_scope(self._spark):
            ip_uses = stage(graph.ip_uses(graph.edges(new_payments)))
            anchors = self._anchors.appended(batch_id).join(
                ip_uses.select("ip").distinct(), "ip", "left_semi"
            )
            wallet_ips = stage(
                union_all([ip_uses, anchors.selectExpr("*", "true AS is_anchor")])
            )
            new_anchors = _one_user_per_ip(ip_uses).join(
                wallet_ips.filter("is_anchor"), "ip", "left_anti"
            )
            run_concurrently(
                self._spark,
                lambda: self._anchors.upsert(batch_id, new_anchors),
                lambda: self._members.upsert(
                    batch_id, self._moved_members(wallet_ips, batch_id)
                ),
            )

    def read(self) -> DataFrame:
        """Return each wallet's current component and its size."""
        return self._members.read()

    def changes(self, since: datetime) -> DataFrame:
        """Return each wallet's current component and its component before the update starting at ``since``."""
        previous = self._members.read(_batch_id(since)).selectExpr(
            "wallet", "component AS previous_component"
        )
        return previous.join(self.read(), "wallet", "right")

    def _moved_members(self, wallet_ips: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to upsert for wallets whose component is new, grew or merged with another."""
        affected = wallet_ips.select("wallet").distinct()
        nodes = stage(
            affected.join(
                self._members.read(batch_id, among=affected), "wallet", "left"
            ).selectExpr(
                "wallet",
                "coalesce(component, wallet) AS former",
                "coalesce(component_size, 1) AS former_size",
                "component IS NULL AS is_new",
            )
        )
        component_ips = stage(
            skew_join(wallet_ips, nodes, "wallet").select("former", "ip").distinct()
        )
        previous_sizes = nodes.select("former", "former_size").distinct()
        clusters = stage(
            group_by_shared_values(component_ips, "former", "ip").join(
                previous_sizes, "former"
            )
        )
        merged_components = clusters.groupBy("cluster").agg(
            *exprs("min(former) AS component", "sum(former_size) AS component_size")
        )
        component_map = stage(skew_join(clusters, merged_components, "cluster"))

        # Components never split, so even a superseded row is still valid if it references a current component.
        existing = self._members.appended(batch_id).selectExpr(
            "wallet", "component AS former"
        )
        updated = skew_join(
            existing, component_map.filter("component_size > former_size"), "former"
        ).distinct()
        return updated.unionByName(
            nodes.filter("is_new")
            .select("wallet", "former")
            .join(component_map, "former")
        )


def _one_user_per_ip(ip_uses: DataFrame) -> DataFrame:
    return ip_uses.groupBy("ip").agg(*exprs("min(wallet) AS wallet"))
