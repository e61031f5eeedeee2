"""Build and store the payments, wallet features and graph from the raw tables."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerrisk.errors import UnusableDataError
from ledgerrisk.functions.sql import union_all
from ledgerrisk.operators import audit, graph, profiles
from ledgerrisk.operators.activity import payment_legs
from ledgerrisk.operators.features import wallet_features
from ledgerrisk.operators.ingest import complete_payments
from ledgerrisk.operators.sampling import sample_without_replacement
from ledgerrisk.plans.stages import report, run_stage
from ledgerrisk.schemas import FEATURES
from ledgerrisk.session import run_concurrently
from ledgerrisk.sources.ledger import RawFolder
from ledgerrisk.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

PREPARED_TABLES = ("payments", "features", "vertices", "edges")
TIME_ORDER = ["timestamp", "txid"]

_PREVIEW_PAYMENTS = 5


class IngestResult(NamedTuple):
    """Valid payments, with funnel counts and the first errors for the rejected rows."""

    payments: DataFrame
    funnel: audit.IngestFunnel
    first_errors: list[str]


def ingest(
    raw: RawFolder,
    output: OutputFolder,
    export: str = "txs_features",
    as_csv: bool = False,
) -> IngestResult:
    """Overwrite the stored payments, or their CSV copy, in time order. Raises without writing if none are valid."""
    raw.protect_from(output.location("csv/payments" if as_csv else "payments"))
    ledger, observations = raw.ledger_and_observations(export)
    audited, funnel = audit.audited_transactions(ledger, observations)
    find_errors = partial(audit.first_errors, audited, ledger, observations)
    if not funnel.payments:
        raise UnusableDataError(
            f"no valid payment: {funnel}; first errors: {find_errors()}"
        )
    write = output.export_csv if as_csv else output.write
    payments, errors = run_concurrently(
        raw.spark,
        lambda: write("payments", complete_payments(audited).orderBy(*TIME_ORDER)),
        find_errors,
    )
    log.info("Ingest: %s; first errors: %s", funnel, errors)
    return IngestResult(payments, funnel, errors)


def report_payments(output: OutputFolder) -> None:
    """Log a sample of the stored payments, their class balance and their null profile for manual review."""
    payments = output.read("payments")
    report(
        "Sample payment",
        sample_without_replacement(payments, "txid", _PREVIEW_PAYMENTS),
    )
    report("Payments per class", profiles.class_balance(payments, "tx_class"))
    report("Missing values", profiles.null_profile({"payments": payments}))


def build_features(output: OutputFolder, directory: DataFrame) -> DataFrame:
    """Rebuild the feature table from the stored payments, and log feature ranges and per-label statistics."""
    features = output.write(
        "features", wallet_features(output.read("payments"), directory)
    )
    run_concurrently(
        output.spark,
        lambda: report(
            "Feature ranges", profiles.column_summary(features, list(FEATURES))
        ),
        lambda: report("Wallets per label", profiles.means_by_label(features)),
    )
    return features


def build_graph(output: OutputFolder) -> DataFrame:
    """Rebuild the vertex and edge tables from the stored payments, and return the stored graph's size."""
    payments = output.read("payments")
    graph_tables = run_concurrently(
        output.spark,
        lambda: output.write("vertices", graph.vertices(payments)),
        lambda: output.write("edges", graph.edges(payments)),
    )
    return graph.graph_size(*graph_tables)


def prepare(
    raw: RawFolder, output: OutputFolder, export: str = "txs_features"
) -> DataFrame:
    """Run the ingest, features and graph stages in order, stopping at the first failure, and summarize the output.

    Each stage overwrites its own tables and reads only completed ones, so it is safe to rerun after a failure.
    """
    raw.protect_from(*map(output.location, PREPARED_TABLES))
    with run_stage(raw.spark, "ingest"):
        ingest(raw, output, export)
    with run_stage(raw.spark, "features"):
        run_concurrently(
            raw.spark,
            lambda: build_features(output, raw.label_directory()),
            lambda: report_payments(output),
        )
    with run_stage(raw.spark, "graph"):
        build_graph(output)
    return describe_prepared(output)


def describe_prepared(output: OutputFolder) -> DataFrame:
    """Return the row count, distinct wallet count and BTC total per stored table, for cross-table reconciliation."""
    payments, features, vertices, edges = map(output.read, PREPARED_TABLES)
    wallet_endpoint = f"if({graph.vertex_type('src')} = 'wallet', src, dst)"
    summary_specs = {
        "payments": (
            payment_legs(payments),
            "count_if(sent)",
            "count(DISTINCT wallet)",
            "if(sent, amount_btc, NULL)",
        ),
        "features": (
            features,
            "count(*)",
            "count(DISTINCT wallet)",
            "total_btc_volume",
        ),
        "vertices": (vertices, "count(*)", "count(DISTINCT address)", "amount_btc"),
        "edges": (edges, "count(*)", f"count(DISTINCT {wallet_endpoint})", None),
    }
    return union_all(
        df.selectExpr(
            f"'{dataset}' AS dataset",
            f"{row_count_expr} AS row_count",
            f"{wallet_count_expr} AS wallet_count",
            (
                f"coalesce(sum({amount_expr}), 0D) AS total_btc"
                if amount_expr
                else "double(NULL) AS total_btc"
            ),
        )
        for dataset, (
            df,
            row_count_expr,
            wallet_count_expr,
            amount_expr,
        ) in summary_specs.items()
    )
