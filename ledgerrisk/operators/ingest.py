"""Build one validated payment per transaction from raw ledger tables and network observations.

A payment has five parts, one from each table. Each part is a struct whose first field is the row's
``ord``, so ``min`` selects the first valid row. The tables are unioned and aggregated in a single
shuffle on ``txid``, with no join: duplicates never fan out, and a hot ``txid`` is combined map-side.
Incremental loads rely on ``min`` being idempotent and order-independent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerrisk.errors import MissingInputError
from ledgerrisk.functions.parsing import nan_to_null
from ledgerrisk.functions.sql import exprs, union_all
from ledgerrisk.operators.skew import HOT_NULLS, hot_keys, skew_join
from ledgerrisk.operators.validation import (
    CLASS_RULES,
    MONEY_RULES,
    OBSERVED_FIELDS,
    is_valid_sql,
)
from ledgerrisk.schemas import PAYMENTS
from ledgerrisk.sources.ledger import Ledger

PAYMENT_PARTS = ("entry", "verdict", "input", "output", "sighting")

# Fields derived from the ledger, and the predicate for rows that need only an observation to become a payment.
LEDGER_FIELDS = (
    "txid",
    "has_entry",
    "src_wallet",
    "dst_wallet",
    "amount_btc",
    "fee_btc",
    "tx_class",
)
IS_AWAITING_OBSERVATION = f"""
    txid IS NOT NULL AND has_entry AND tx_class IS NOT NULL
    AND src_wallet IS NOT NULL AND dst_wallet IS NOT NULL AND {is_valid_sql(MONEY_RULES)}"""


def ledger_entries(transactions: DataFrame, figures: Sequence[str] = ()) -> DataFrame:
    """Select each export row's amount and fee. If a column is missing, the amount defaults to null and the fee to 0."""
    columns = transactions.columns
    amount = (
        nan_to_null("total_btc_transacted")
        if "total_btc_transacted" in columns
        else "double(NULL)"
    )
    fee = nan_to_null("fee_btc") if "fee_btc" in columns else "0D"
    extra_exprs = [f"struct({', '.join(figures)}) AS figures"] if figures else []
    return transactions.selectExpr(
        "txid", "ord", f"{amount} AS amount_btc", f"{fee} AS fee_btc", *extra_exprs
    )


def ledger_parts(ledger: Ledger, figures: Sequence[str] = ()) -> DataFrame:
    """Map each ledger row to its ``source`` table and payment part, which is null if the row is invalid.

    ``figures`` lists additional export columns to include in the ``entry`` part.
    """
    entries = ledger_entries(ledger.transactions, figures)
    entry_expr = f"if({is_valid_sql(MONEY_RULES)}, struct({', '.join(entries.columns[1:])}), NULL)"
    class_expr = f"if({is_valid_sql(CLASS_RULES)}, struct(ord, tx_class), NULL)"
    return union_all(
        [
            entries.selectExpr(
                "txid",
                "'entry' AS source",
                "ord AS entry_ord",
                f"{entry_expr} AS entry",
            ),
            ledger.classes.selectExpr(
                "txid", "'verdict' AS source", f"{class_expr} AS verdict"
            ),
            _endpoint_parts(ledger.inputs, ledger.outputs),
        ]
    )


def _endpoint_parts(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    return union_all(
        [
            inputs.selectExpr("txid", "struct(ord, input_address AS address) AS input"),
            outputs.selectExpr(
                "txid", "struct(ord, output_address AS address) AS output"
            ),
        ]
    )


def observation_parts(observations: DataFrame) -> DataFrame:
    """Map network observations to parts, as in ``ledger_parts``. Rows without a timestamp get source 'untimed'."""
    fields = ", ".join(f"{value} AS {name}" for name, value in OBSERVED_FIELDS.items())
    parsed = observations.selectExpr(
        "txid",
        "if(observed_at IS NULL, 'untimed', 'sighting') AS source",
        f"struct(ord, {fields}) AS parsed",
    )
    has_null_field = " OR ".join(f"parsed.{name} IS NULL" for name in OBSERVED_FIELDS)
    return parsed.selectExpr(
        "txid", "source", f"if({has_null_field}, NULL, parsed) AS sighting"
    )


def union_payment_parts(
    ledger: Ledger, observations: DataFrame, figures: Sequence[str] = ()
) -> DataFrame:
    """Union the payment parts from all five raw tables, keeping one row per input row."""
    return union_all([ledger_parts(ledger, figures), observation_parts(observations)])


def first_parts_per_txid(parts: DataFrame, *extra_aggs: str) -> DataFrame:
    """Return one row per txid with the first of each part, plus the SQL aggregates in ``extra_aggs``."""
    part_aggs = [
        f"min({name}) AS {name}" for name in PAYMENT_PARTS if name in parts.columns
    ]
    return parts.groupBy("txid").agg(*exprs(*part_aggs, *extra_aggs))


def first_endpoints(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return each transaction's first input and output address, with no fallback to a later one if null."""
    first_parts = first_parts_per_txid(_endpoint_parts(inputs, outputs)).filter(
        "txid IS NOT NULL"
    )
    return first_parts.selectExpr(
        "txid", "input.address AS src_wallet", "output.address AS dst_wallet"
    )


def with_ledger_fields(first_parts: DataFrame, ledger: Ledger) -> DataFrame:
    """Add the ``LEDGER_FIELDS``, imputing amounts if the export has none."""
    df = first_parts.selectExpr(
        "*",
        "entry IS NOT NULL AS has_entry",
        "input.address AS src_wallet",
        "output.address AS dst_wallet",
        "entry.amount_btc",
        "entry.fee_btc",
        "verdict.tx_class",
    )
    return impute_amounts(df, ledger) if ledger.is_anonymized else df


def impute_amounts(df: DataFrame, ledger: Ledger) -> DataFrame:
    """Set ``amount_btc`` to the sender's mean transaction amount from the wallet directory, defaulting to 0."""
    if (
        ledger.directory is None
        or "btc_transacted_mean" not in ledger.directory.columns
    ):
        raise MissingInputError(
            "an export without amounts needs a wallet table with btc_transacted_mean"
        )
    mean_amounts = ledger.directory.groupBy(*exprs("address AS src_wallet")).agg(
        *exprs(f"avg({nan_to_null('btc_transacted_mean')}) AS amount_btc")
    )
    hot_senders = hot_keys(ledger.inputs, "input_address") | HOT_NULLS
    imputed = skew_join(
        df.drop("amount_btc"), mean_amounts, "src_wallet", "left", hot_left=hot_senders
    )
    return imputed.fillna(0.0, "amount_btc")


def complete_payments(df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Filter ``with_ledger_fields`` output to complete rows and select the payment columns plus ``extra_exprs``."""
    observation_columns = set(df.schema["sighting"].dataType.names)
    columns = [
        f"sighting.{name}" if name in observation_columns else name for name in PAYMENTS
    ]
    return df.filter(f"{IS_AWAITING_OBSERVATION} AND sighting IS NOT NULL").selectExpr(
        *columns, *extra_exprs
    )


def payments(
    ledger: Ledger, observations: DataFrame, figures: Sequence[str] = ()
) -> DataFrame:
    """Return one validated row per transaction, built from the first valid row of each table.

    Export columns listed in ``figures`` are added as a struct, taken from the same row as the amount.
    """
    df = with_ledger_fields(
        first_parts_per_txid(union_payment_parts(ledger, observations, figures)), ledger
    )
    return complete_payments(df, *(["entry.figures"] if figures else []))
