"""Resolve one ground-truth label per wallet."""

from pyspark.sql import DataFrame

from ledgerrisk.functions.sql import exprs
from ledgerrisk.operators.activity import payment_legs
from ledgerrisk.operators.skew import shuffle_strategy
from ledgerrisk.schemas import ILLICIT, LICIT, UNKNOWN

IS_ILLICIT = f"wallet_label = {ILLICIT}"
IS_LABELED = f"wallet_label IN ({ILLICIT}, {LICIT})"


def directory_labels(directory: DataFrame) -> DataFrame:
    """Return the first class listed for each address, treating a null class as unknown."""
    return directory.groupBy(*exprs("address AS wallet")).agg(
        *exprs(f"min_by(coalesce(wallet_class, {UNKNOWN}), ord) AS listed_label")
    )


def majority_labels(payments: DataFrame) -> DataFrame:
    """Return the most frequent class among each wallet's outgoing payments, breaking ties by lowest class code."""
    classes = ILLICIT, LICIT, UNKNOWN
    counts_sql = ", ".join(f"count_if(sent AND tx_class = {code})" for code in classes)
    class_counts = (
        payment_legs(payments)
        .groupBy("wallet")
        .agg(*exprs(f"array({counts_sql}) AS tally", "count_if(sent) AS sends"))
    )
    majority_class = (
        f"element_at(array{classes}, int(array_position(tally, array_max(tally))))"
    )
    return class_counts.selectExpr(
        "wallet",
        f"if(sends > 0, {majority_class}, NULL) AS majority_label",
        "array_max(tally) AS votes",
        "sends",
    )


def resolve_labels(payments: DataFrame, directory: DataFrame) -> DataFrame:
    """Resolve each wallet's label by precedence: directory label (even 'unknown'), majority label, then unknown."""
    listed_labels = directory_labels(directory).hint(shuffle_strategy(directory))
    candidates = majority_labels(payments).join(listed_labels, "wallet", "left")
    return candidates.selectExpr(
        "wallet",
        f"coalesce(listed_label, majority_label, {UNKNOWN}) AS wallet_label",
        "CASE WHEN listed_label IS NOT NULL THEN 'listed' WHEN sends > 0 THEN 'majority'"
        " ELSE 'default' END AS label_source",
        "votes",
        "sends",
    )


def labeled_wallets(wallets: DataFrame) -> DataFrame:
    """Filter to labeled wallets and add ``target``: 1 for illicit, 0 for licit."""
    return wallets.filter(IS_LABELED).selectExpr("*", f"int({IS_ILLICIT}) AS target")
