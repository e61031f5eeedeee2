"""Rank and explain risky wallets in a coin ledger."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerrisk import defaults
from ledgerrisk.errors import LedgerRiskError
from ledgerrisk.functions.numbers import ranking_order
from ledgerrisk.models.trees import BOOSTED, ISOLATION, load_trees
from ledgerrisk.plans import prepare, score
from ledgerrisk.plans.backtest import backtest, hit_rates
from ledgerrisk.plans.full_run import run_all
from ledgerrisk.plans.graph_training import train_graph_network
from ledgerrisk.plans.investigate import Investigation, create_lookups
from ledgerrisk.plans.load import LARGE_EXPORTS, load_exports
from ledgerrisk.plans.subsample import subsample
from ledgerrisk.queries import (
    estimates,
    features,
    graph,
    ingest,
    reports,
    sampling,
    scoring,
    training,
    updates,
)
from ledgerrisk.schemas import RAW_TABLES
from ledgerrisk.session import build_session
from ledgerrisk.sources.ledger import RawFolder
from ledgerrisk.sources.outputs import OUTPUT_SCHEMAS, OutputFolder
from ledgerrisk.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

QUERIES = {
    name: function
    for module in (
        ingest,
        sampling,
        features,
        graph,
        training,
        scoring,
        reports,
        estimates,
        updates,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

Options = argparse.Namespace


def _run(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Prepare and score in a single run, and write the main tables to OUTPUT/csv."""
    raw = RawFolder(spark, options.raw, dict(options.table))
    output = OutputFolder(spark, options.output)
    results = run_all(raw, output, _build_tuning(options), options.export)
    return [results.filter("reason IS NOT NULL").orderBy("risk_rank")]


def _prepare(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Build and save the payments, wallet features and graph from the raw tables."""
    raw = RawFolder(spark, options.raw, dict(options.table))
    output = OutputFolder(spark, options.output)
    summary = prepare.prepare(raw, output, options.export)
    if options.csv:
        raw.protect_from(output.location("csv"))
        _export_tables_to_csv(output, "payments", "features")
    return [summary]


def _score(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Fit the models on a prepared folder, rank all wallets and explain the riskiest."""
    output = OutputFolder(spark, options.output)
    alerts = score.score_and_explain(output, _build_tuning(options))
    if options.csv:
        _export_tables_to_csv(output, "risk")
    return [alerts.orderBy("risk_rank").select("alert_line")]


def _rescore(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Recompute rankings and explanations with saved models, without retraining."""
    output = OutputFolder(spark, options.output)
    tuning = _build_tuning(options)
    if options.models:
        model_source = RawFolder(spark, options.output, {"model_trees": options.models})
        model_source.protect_from(
            *map(output.location, ("classifier", "forest", "metrics"))
        )
        score.install_models(model_source.table("model_trees"), output, tuning)
    score.rescore(output, tuning.weights)
    if options.csv:
        _export_tables_to_csv(output, "risk")
    return [
        score.explain_top(output, tuning.k).orderBy("risk_rank").select("alert_line")
    ]


def _graphscore(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Fit a graph network on a prepared folder, and score all wallets with it."""
    scores = train_graph_network(
        OutputFolder(spark, options.output), _build_tuning(options)
    )
    return [scores.orderBy(*ranking_order("graph_prob"))]


def _backtest(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Rank the wallets of a scored folder as of past dates, and show how many went on to send illicit payments."""
    output = OutputFolder(spark, options.output)
    tuning = _build_tuning(options)
    output.require("payments", "classifier", "forest")
    models = load_trees(output.read("classifier"), BOOSTED), load_trees(
        output.read("forest"), ISOLATION
    )
    backtest_df = backtest(
        output.read("payments"), *models, options.cutoffs, tuning.weights, tuning.k
    )
    return [
        hit_rates(output.write("backtest", backtest_df), tuning.k).orderBy("cutoff")
    ]


def _load(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Convert large single-file CSV exports to typed Parquet tables, preserving record order."""
    tables = load_exports(
        RawFolder(spark, options.raw, dict(options.table)),
        options.output,
        options.names,
    )
    return [
        df.selectExpr(f"'{name}' AS dataset", "count(*) AS records")
        for name, df in tables.items()
    ]


def _build_tuning(options: Options) -> score.Tuning:
    overrides = {
        field.name: getattr(options, field.name)
        for field in fields(score.Tuning)
        if field.name in options
    }
    return score.Tuning(
        **overrides | {"weights": defaults.BlendWeights(*overrides.get("weights", ()))}
    )


def _export_tables_to_csv(output: OutputFolder, *table_names: str) -> None:
    for name in table_names:
        output.export_csv(name, output.read(name))


def _subsample(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Create a consistent sample of a raw folder that can be prepared like the full dataset."""
    raw = RawFolder(spark, options.raw, dict(options.table))
    sample = subsample(
        raw,
        options.output,
        options.transactions,
        options.wallet_cap,
        with_observations=True,
    )
    return [sample.manifest().groupBy("dataset").count()]


def _overview(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Show summary statistics, the riskiest wallets and model metrics."""
    run = Investigation(OutputFolder(spark, options.output))
    importances = run.feature_importance(), run.feature_gains()
    return [
        run.overview(),
        run.label_mix(),
        run.histogram(),
        run.riskiest(),
        run.metrics(),
        *importances,
    ]


def _search(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Find scored wallets whose address matches a regular expression."""
    return [Investigation(OutputFolder(spark, options.output)).search(options.pattern)]


def _wallet(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Show a wallet's scores, features, reason and shared-IP neighbours."""
    run = Investigation(OutputFolder(spark, options.output))
    lookups = create_lookups(spark, [options.wallet])
    return [run.profiles(lookups), run.reasons(lookups), run.ip_neighbors(lookups)]


def _neighborhood(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Show the subgraph around a wallet, with each wallet's risk score."""
    run = Investigation(OutputFolder(spark, options.output))
    lookups = create_lookups(spark, [options.wallet], radius=options.radius)
    return [run.neighborhoods(lookups).orderBy("hops", "id"), run.subgraphs(lookups)]


def _path(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Show a shortest path between two wallets."""
    lookups = create_lookups(spark, [options.wallet], options.other_wallet)
    return [Investigation(OutputFolder(spark, options.output)).paths(lookups)]


def _csv(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Export a stored table to OUTPUT/csv as CSV with a header, for tools that cannot read Parquet."""
    _export_tables_to_csv(OutputFolder(spark, options.output), options.name)
    return []


def _query(spark: SparkSession, options: Options) -> list[DataFrame]:
    """Run a predefined query on a raw folder."""
    result = QUERIES[options.name](spark, options.raw)
    if options.save:
        result.write.parquet(options.save)
        return []
    return [result]


def _table_location(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in RAW_TABLES or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with a NAME among {', '.join(RAW_TABLES)}"
        )
    return name, path


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerrisk", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=60, help="most rows to print of each result"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        handler: Callable[[SparkSession, Options], list[DataFrame]], *arguments: str
    ):
        command = subparsers.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        command.set_defaults(handler=handler)
        for argument in arguments:
            command.add_argument(argument)
        return command

    run_cmd = add_command(_run, "raw", "output")
    load_cmd = add_command(_load, "raw", "output")
    load_cmd.add_argument(
        "--names",
        nargs="+",
        choices=RAW_TABLES,
        default=list(LARGE_EXPORTS),
        metavar="NAME",
    )
    prepare_cmd = add_command(_prepare, "raw", "output")
    subsample_cmd = add_command(_subsample, "raw", "output")
    for command in (run_cmd, load_cmd, prepare_cmd, subsample_cmd):
        command.add_argument(
            "--table",
            type=_table_location,
            action="append",
            default=[],
            metavar="NAME=PATH",
            help="a raw table that lies elsewhere or goes by another name",
        )
    for command in (run_cmd, prepare_cmd):
        command.add_argument(
            "--export",
            choices=["txs_features", "txs_features_anon"],
            default="txs_features",
        )
    subsample_cmd.add_argument(
        "--transactions", type=int, default=defaults.SAMPLE_TRANSACTIONS
    )
    subsample_cmd.add_argument(
        "--wallet-cap", type=int, default=defaults.SAMPLE_WALLETS
    )
    score_cmd = add_command(_score, "output")
    rescore_cmd = add_command(_rescore, "output")
    for command in (prepare_cmd, score_cmd, rescore_cmd):
        command.add_argument(
            "--csv",
            action="store_true",
            help="also write the main tables to OUTPUT/csv",
        )
    backtest_cmd = add_command(_backtest, "output")
    backtest_cmd.add_argument(
        "cutoffs", nargs="+", type=datetime.fromisoformat, help="ISO dates, read as UTC"
    )
    for command in (run_cmd, score_cmd, rescore_cmd, backtest_cmd):
        signals = defaults.BlendWeights._fields
        command.add_argument(
            "--weights",
            type=float,
            nargs=4,
            default=defaults.BLEND_WEIGHTS,
            metavar=signals,
        )
        command.add_argument(
            "--top",
            dest="k",
            type=int,
            default=defaults.TOP_K,
            help="how many wallets to explain",
        )
    for command in (run_cmd, score_cmd):
        command.add_argument("--trees", type=int, default=defaults.BOOSTED_TREES)
    for command in (run_cmd, score_cmd, add_command(_graphscore, "output")):
        command.add_argument("--test-share", type=float, default=defaults.TEST_FRACTION)
        command.add_argument(
            "--training-wallets", type=int, default=defaults.TRAINING_WALLETS
        )
        command.add_argument("--seed", type=int, default=defaults.SEED)
    rescore_cmd.add_argument("--models", help="a table of trees to install first")
    add_command(_overview, "output")
    add_command(_search, "output", "pattern")
    add_command(_wallet, "output", "wallet")
    add_command(_neighborhood, "output", "wallet").add_argument(
        "--radius", type=int, choices=[1, 2, 3]
    )
    add_command(_path, "output", "wallet", "other_wallet")
    add_command(_csv, "output").add_argument("name", choices=OUTPUT_SCHEMAS)
    query_cmd = add_command(_query)
    query_cmd.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    query_cmd.add_argument("raw")
    query_cmd.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of printing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerrisk").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            for result in options.handler(spark, options):
                result.show(options.rows, truncate=False)
    except LedgerRiskError as error:
        log.error("%s", error)
        return 1
    return 0
