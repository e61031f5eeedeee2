"""Audit the rows that ingestion drops and the reasons for dropping them.

A *joined row* is one combination of an export row with a class row and an observation of the same
transaction. ``join_sources`` produces these rows; the funnel multiplies per-table counts to avoid materializing them.
"""

from collections import defaultdict
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerrisk.functions.sql import exprs, union_all
from ledgerrisk.operators import ingest
from ledgerrisk.operators.skew import HotKeys, hot_keys, skew_join
from ledgerrisk.operators.validation import (
    ALL_RULES,
    CLASS_RULES,
    MONEY_RULES,
    OBSERVATION_RULES,
    invalid_fields_sql,
    is_valid_sql,
)
from ledgerrisk.schemas import JOINED, PAYMENTS
from ledgerrisk.sources.ledger import Ledger
from ledgerrisk.sources.scratch import stage, stage_measured

_HAS_ENDPOINTS = (
    "txid IS NOT NULL AND src_wallet IS NOT NULL AND dst_wallet IS NOT NULL"
)


class IngestFunnel(NamedTuple):
    """Joined row counts by ingestion outcome. The last four counts add up to the first."""

    joined_rows: int
    incomplete_rows: int
    invalid_rows: int
    duplicate_rows: int
    payments: int


def join_sources(ledger: Ledger, observations: DataFrame) -> DataFrame:
    """Left-join every export row to its endpoints, class rows and observations, without cleaning."""
    entries, *other_tables = _source_tables(ledger, observations)
    hot_txids = hot_keys(entries, "txid")
    return _join_entries(
        _with_endpoints(entries, ledger, hot_txids), hot_txids, other_tables, "left"
    )


def rejected_rows(ledger: Ledger, observations: DataFrame) -> DataFrame:
    """Return the complete joined rows that fail validation, with the invalid fields in ``errors``.

    Each table is validated separately. Its invalid rows are then joined to the valid rows of the preceding tables
    and to all rows of the following ones, so no join produces more rows than are rejected.
    """
    entries, classes, observation_rows = _source_tables(ledger, observations)
    observation_rows = observation_rows.filter("observed_at IS NOT NULL")
    presence_flags = union_all(
        [
            classes.selectExpr("txid", "true AS classed"),
            observation_rows.selectExpr("txid", "true AS seen"),
        ]
    )
    observed_txids = (
        presence_flags.groupBy("txid")
        .agg(*exprs("bool_or(classed) AS classed", "bool_or(seen) AS seen"))
        .filter("seen")
    )
    hot_txids = hot_keys(entries, "txid")
    entries = stage(
        skew_join(
            _with_endpoints(entries, ledger, hot_txids).filter(_HAS_ENDPOINTS),
            observed_txids,
            "txid",
            hot_left=hot_txids,
        )
    )
    # A transaction without a class row has a null class.
    classes = union_all(
        [classes, stage(entries.filter("classed IS NULL").select("txid").distinct())]
    )

    table_rules = (
        (entries, MONEY_RULES),
        (classes, CLASS_RULES),
        (observation_rows, OBSERVATION_RULES),
    )
    valid = [table.filter(is_valid_sql(rules)) for table, rules in table_rules]
    invalid = [
        table.filter(f"NOT {is_valid_sql(rules)}") for table, rules in table_rules
    ]
    join_inputs = (
        (invalid[0], [classes, observation_rows]),
        (valid[0], [invalid[1], observation_rows]),
        (valid[0], [invalid[2], valid[1]]),
    )
    rejected = union_all(
        _join_entries(left, hot_txids, other_tables, "inner")
        for left, other_tables in join_inputs
    )
    return rejected.selectExpr("*", f"{invalid_fields_sql(ALL_RULES)} AS errors")


def _source_tables(
    ledger: Ledger, observations: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the export rows, class rows and observations, each with a uniquely named ordering column."""
    observation_columns = [
        "observed_at" if name == "timestamp" else name for name in OBSERVATION_RULES
    ]
    return (
        ingest.ledger_entries(ledger.transactions).withColumnRenamed(
            "ord", "features_ord"
        ),
        ledger.classes.selectExpr("txid", "ord AS class_ord", "tx_class"),
        observations.selectExpr("txid", "ord AS observation_ord", *observation_columns),
    )


def _with_endpoints(
    entries: DataFrame, ledger: Ledger, hot_txids: HotKeys
) -> DataFrame:
    entries = skew_join(
        entries,
        ingest.first_endpoints(ledger.inputs, ledger.outputs),
        "txid",
        "left",
        hot_txids,
    )
    return ingest.impute_amounts(entries, ledger) if ledger.is_anonymized else entries


def _join_entries(
    entries: DataFrame, hot_txids: HotKeys, tables: list[DataFrame], how: str
) -> DataFrame:
    for table in tables:
        table_hot_txids = hot_keys(table, "txid")
        entries = skew_join(entries, table, "txid", how, hot_txids, table_hot_txids)
        hot_txids = hot_txids | table_hot_txids
    return entries.select(*JOINED)


def audited_transactions(
    ledger: Ledger, observations: DataFrame
) -> tuple[DataFrame, IngestFunnel]:
    """Run the single ingestion shuffle and collect the funnel counts in the same pass.

    The staged result has one row per txid and feeds ``ingest.complete_payments`` and ``first_errors``.
    """
    first_parts = ingest.first_parts_per_txid(
        ingest.union_payment_parts(ledger, observations),
        "count(entry_ord) AS entries",
        "count(entry) AS valid_entries",
        "greatest(count_if(source = 'verdict'), 1) AS verdicts",
        "count(verdict) AS valid_verdicts",
        "greatest(count_if(source IN ('sighting', 'untimed')), 1) AS observed",
        "count_if(source = 'sighting') AS sightings",
        "count(sighting) AS valid_sightings",
        "min(entry_ord) AS first_entry",
        "min(if(entry IS NULL, entry_ord, NULL)) AS first_faulty_entry",
    )
    amount_is_valid = is_valid_sql(MONEY_RULES)
    is_complete = f"{_HAS_ENDPOINTS} AND entries > 0 AND sightings > 0"
    others_are_valid = f"{amount_is_valid} AND verdicts = valid_verdicts AND sightings = valid_sightings"
    is_single_row = (
        "entries = 1 AND valid_entries = 1 AND verdicts = 1 AND observed = 1"
    )
    # The joined row count overflows BIGINT if a transaction is repeated millions of times in each table.
    # Decimal arithmetic is slow, so skip it for transactions whose only joined row is valid (``is_plain``).
    entry_count, valid_entry_count = (
        f"CAST({name} AS DECIMAL(38))" for name in ("entries", "valid_entries")
    )
    row_count_exprs = {
        "joined_rows": f"if(txid IS NULL, {entry_count}, {entry_count} * verdicts * observed)",
        "complete_rows": f"if({is_complete}, {entry_count} * verdicts * sightings, 0)",
        "valid_rows": f"if({is_complete} AND {amount_is_valid}, {valid_entry_count} * valid_verdicts * valid_sightings, 0)",
    }
    with_counts = ingest.with_ledger_fields(first_parts, ledger).selectExpr(
        *ingest.LEDGER_FIELDS,
        "sighting",
        f"{is_complete} AND {is_single_row} AND {others_are_valid} AS is_plain",
        *(
            f"if(is_plain, NULL, {count_expr}) AS {name}"
            for name, count_expr in row_count_exprs.items()
        ),
        f"if({is_complete}, if({others_are_valid}, first_faulty_entry, first_entry), NULL) AS first_rejected_entry",
    )
    staged, totals = stage_measured(
        with_counts,
        joined_rows="coalesce(sum(joined_rows), 0) + count_if(is_plain)",
        incomplete_rows="sum(joined_rows - complete_rows)",
        invalid_rows="sum(complete_rows - valid_rows)",
        duplicate_rows="sum(valid_rows) - count_if(valid_rows > 0)",
        payments="count_if(is_plain OR valid_rows > 0)",
    )
    return staged, IngestFunnel(
        **{name: int(total or 0) for name, total in totals.items()}
    )


def first_errors(
    audited: DataFrame, ledger: Ledger, observations: DataFrame, limit: int = 3
) -> list[str]:
    """Return a comma-separated string of invalid fields for each of the first ``limit`` rejected rows.

    Those rows belong to the ``limit`` transactions with the earliest rejection, and within each table
    they use only the first ``limit`` valid and the first ``limit`` invalid rows. No other rows are collected.
    """
    earliest_rejected = audited.filter("first_rejected_entry IS NOT NULL").orderBy(
        "first_rejected_entry"
    )
    imputed_errors = dict(
        earliest_rejected.selectExpr("txid", invalid_fields_sql(MONEY_RULES)).take(
            limit
        )
    )
    if not imputed_errors:
        return []
    grouped_rows = defaultdict(list)
    for row in _first_rows_per_txid(
        ledger, observations, list(imputed_errors), limit
    ).collect():
        grouped_rows[row.txid, row.source].append(row)

    unclassified = [Row(ord=0, errors=list(CLASS_RULES))]
    rejections = []
    for txid, amount_errors in imputed_errors.items():
        source_rows = (
            grouped_rows[txid, "entry"],
            grouped_rows[txid, "verdict"] or unclassified,
            grouped_rows[txid, "sighting"],
        )
        for combination in product(*source_rows):
            if errors := set(amount_errors).union(*(row.errors for row in combination)):
                rejections.append(
                    (
                        [row.ord for row in combination],
                        [name for name in PAYMENTS if name in errors],
                    )
                )
    return [",".join(errors) for _, errors in sorted(rejections)[:limit]]


def _first_rows_per_txid(
    ledger: Ledger, observations: DataFrame, txids: list[str], limit: int
) -> DataFrame:
    sources = {
        "entry": (ingest.ledger_entries(ledger.transactions), MONEY_RULES),
        "verdict": (ledger.classes, CLASS_RULES),
        "sighting": (observations.filter("observed_at IS NOT NULL"), OBSERVATION_RULES),
    }
    validated = union_all(
        table.selectExpr(
            "txid",
            f"'{source}' AS source",
            "ord",
            f"{invalid_fields_sql(rules)} AS errors",
        )
        for source, (table, rules) in sources.items()
    )
    row_number_expr = "row_number() OVER (PARTITION BY txid, source, size(errors) = 0 ORDER BY ord) AS place"
    return (
        validated.filter(F.col("txid").isin(txids))
        .selectExpr("*", row_number_expr)
        .filter(f"place <= {limit}")
    )
