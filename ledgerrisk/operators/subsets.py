"""Filter ledger tables to selected transactions or addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerrisk.functions.sql import exprs
from ledgerrisk.operators.sampling import union_addresses
from ledgerrisk.operators.skew import (
    NO_HOT_KEYS,
    hot_keys,
    skew_join,
    will_be_broadcast,
)


def txids_with_class(classes: DataFrame, *class_codes: int) -> DataFrame:
    """Return the distinct txids that have at least one row with any of the class codes."""
    return (
        classes.filter(F.col("tx_class").isin(*class_codes))
        .select("txid")
        .dropna()
        .distinct()
    )


def filter_by_keys(df: DataFrame, **allowed_keys: DataFrame) -> DataFrame:
    """Keep the rows whose value in each named column is among its allowed keys. Duplicate rows are preserved.

    Each DataFrame of keys must have a single column of distinct values.
    """
    filtered = df
    for column, keys in allowed_keys.items():
        skewed_keys = NO_HOT_KEYS if will_be_broadcast(keys) else hot_keys(df, column)
        filtered = skew_join(
            filtered, keys.toDF(column), column, "left_semi", skewed_keys
        )
    return filtered


def induced_links(edges: DataFrame, txids: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in ``txids``."""
    return filter_by_keys(edges, txid1=txids, txid2=txids)


def touched_wallets(
    inputs: DataFrame, outputs: DataFrame, txids: DataFrame
) -> DataFrame:
    """Return each address involved in ``txids``, with the number of those that use it as an input and as an output."""
    tx_addresses = filter_by_keys(
        union_addresses(inputs, outputs).filter("address IS NOT NULL"), txid=txids
    )
    return (
        tx_addresses.drop("ord")
        .distinct()
        .groupBy("address")
        .agg(
            *exprs(
                "count_if(is_input) AS input_txs",
                "count_if(NOT is_input) AS output_txs",
            )
        )
    )


def transaction_side_coverage(
    inputs: DataFrame, outputs: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Flag whether each txid has an input and an output in the distinct ``addresses``; if not, it is orphaned."""
    tx_addresses = union_addresses(inputs, outputs).filter("txid IS NOT NULL")
    flagged = skew_join(
        tx_addresses,
        addresses.toDF("address").selectExpr("*", "true AS kept"),
        "address",
        "left",
    )
    coverage = flagged.groupBy("txid").agg(
        *exprs(
            "count_if(kept AND is_input) > 0 AS has_input",
            "count_if(kept AND NOT is_input) > 0 AS has_output",
        )
    )
    return coverage.selectExpr("*", "NOT (has_input AND has_output) AS orphaned")
