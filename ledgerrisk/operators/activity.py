"""Wallet activity features: transaction volume, counterparty counts and active lifespan.

Payments are pre-aggregated by (wallet, role, counterparty). This spreads high-volume wallets across
partitions to reduce skew, and turns the distinct counterparty count into a plain row count.
"""

from pyspark.sql import DataFrame

from ledgerrisk.functions.parsing import nan_to_null
from ledgerrisk.functions.sql import exprs


def payment_legs(payments: DataFrame) -> DataFrame:
    """Explode each payment into two rows, one for the sender and one for the receiver."""
    sender = "struct(src_wallet AS wallet, true AS sent, dst_wallet AS counterparty)"
    receiver = "struct(dst_wallet AS wallet, false AS sent, src_wallet AS counterparty)"
    return payments.selectExpr("*", f"inline(array({sender}, {receiver}))")


def counterparty_flows(payments: DataFrame) -> DataFrame:
    """Aggregate the payment count, total amount and time span per wallet, role and counterparty."""
    return (
        payment_legs(payments)
        .groupBy("wallet", "sent", "counterparty")
        .agg(
            *exprs(
                "count(*) AS num_tx",
                "coalesce(sum(amount_btc), 0D) AS total_btc",
                "min(timestamp) AS first_seen",
                "max(timestamp) AS last_seen",
            )
        )
    )


# Aggregate expressions that merge flows across counterparties or streaming micro-batches.
FLOW_TOTALS = (
    "sum(num_tx) AS num_tx",
    "sum(total_btc) AS total_btc",
    "min(first_seen) AS first_seen",
    "max(last_seen) AS last_seen",
)


def flow_stats(payments: DataFrame) -> DataFrame:
    """Summarize sent and received payments, with one row per wallet and role."""
    per_role = counterparty_flows(payments).groupBy("wallet", "sent")
    return per_role.agg(*exprs(*FLOW_TOTALS, "count(*) AS counterparties")).selectExpr(
        "wallet",
        "if(sent, 'sent', 'received') AS role",
        "num_tx",
        "total_btc",
        "counterparties",
        "first_seen",
        "last_seen",
    )


def wallet_activity(payments: DataFrame) -> DataFrame:
    """Compute the six activity features for each wallet. A self-payment counts as both sent and received."""
    degree_exprs = "count_if(NOT sent) AS fan_in", "count_if(sent) AS fan_out"
    return activity_features(
        counterparty_flows(payments)
        .groupBy("wallet")
        .agg(*exprs(*FLOW_TOTALS, *degree_exprs))
    )


def activity_features(totals: DataFrame) -> DataFrame:
    """Derive the activity features from each wallet's fan-in, fan-out and ``FLOW_TOTALS``."""
    return totals.selectExpr(
        "wallet",
        "fan_in",
        "fan_out",
        "total_btc AS total_btc_volume",
        "num_tx AS num_tx_total",
        "total_btc / num_tx AS avg_tx_value",
        "(unix_micros(last_seen) - unix_micros(first_seen)) / 86400e6 AS active_lifespan_days",
    )


def export_metric_means(payments: DataFrame) -> DataFrame:
    """Average each export metric in the ``figures`` struct per sender, ignoring nulls and NaNs."""
    senders = payments.withColumnRenamed("src_wallet", "wallet")
    if "figures" not in payments.columns:
        return senders.select("wallet").distinct()
    metric_names = payments.schema["figures"].dataType.names
    mean_exprs = (
        f"avg({nan_to_null(f'figures.{name}')}) AS {name}" for name in metric_names
    )
    return senders.groupBy("wallet").agg(*exprs(*mean_exprs))
