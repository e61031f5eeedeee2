"""Build the models' feature table: twelve behavioural features and a label per wallet."""

from pyspark.sql import DataFrame

from ledgerrisk.defaults import BURST_WINDOW_SECONDS, PEEL_TOLERANCE
from ledgerrisk.functions.sql import exprs
from ledgerrisk.operators.activity import wallet_activity
from ledgerrisk.operators.labels import resolve_labels
from ledgerrisk.operators.network import network_features
from ledgerrisk.operators.peel_chains import peel_chain_depths
from ledgerrisk.operators.skew import shuffle_strategy
from ledgerrisk.schemas import FEATURE_TABLE
from ledgerrisk.session import run_concurrently
from ledgerrisk.sources.scratch import stage


def mean_fees(payments: DataFrame) -> DataFrame:
    """Return the mean fee per sender, ignoring null fees."""
    return payments.groupBy(*exprs("src_wallet AS wallet")).agg(
        *exprs("avg(fee_btc) AS fee_btc")
    )


def aggregate_features(
    payments: DataFrame, directory: DataFrame, burst_seconds: int = BURST_WINDOW_SECONDS
) -> DataFrame:
    """Compute the label and all features except peel chain depth. Sender features are 0 for receive-only wallets."""
    strategy = shuffle_strategy(payments)
    return (
        wallet_activity(payments)
        .join(
            resolve_labels(payments, directory)
            .select("wallet", "wallet_label")
            .hint(strategy),
            "wallet",
        )
        .join(
            network_features(payments, burst_seconds).hint(strategy), "wallet", "left"
        )
        .join(mean_fees(payments).hint(strategy), "wallet", "left")
        .fillna(0)
    )


def wallet_features(
    payments: DataFrame,
    directory: DataFrame,
    peel_tolerance: float = PEEL_TOLERANCE,
    burst_seconds: int = BURST_WINDOW_SECONDS,
    known_depths: DataFrame | None = None,
) -> DataFrame:
    """Return one feature row per wallet. ``payments`` is scanned several times, so it should be materialized.

    Pass ``known_depths`` to reuse precomputed ``peel_chain_depths`` for the same payments.
    """
    aggregates, depths = run_concurrently(
        payments.sparkSession,
        lambda: stage(aggregate_features(payments, directory, burst_seconds)),
        lambda: (
            peel_chain_depths(payments, peel_tolerance)
            if known_depths is None
            else known_depths
        ),
    )
    return (
        aggregates.join(depths.hint(shuffle_strategy(payments)), "wallet", "left")
        .fillna(0)
        .select(*FEATURE_TABLE)
    )
