"""Samples, splits and subsets of the ledger."""

from pyspark.sql import DataFrame, SparkSession

from ledgerrisk.operators import sampling, subsets
from ledgerrisk.operators.labels import resolve_labels
from ledgerrisk.plans.analysis import Analysis
from ledgerrisk.plans.subsample import subsample, write_raw_tables
from ledgerrisk.schemas import ILLICIT, LICIT
from ledgerrisk.sources.ledger import RawFolder
from ledgerrisk.sources.outputs import OutputFolder
from ledgerrisk.sources.scratch import stage


def subsample_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a consistent sample of all six ledger tables, and return a manifest of the sampled keys."""
    return subsample(
        RawFolder(spark, data_dir), OutputFolder.at(spark, output).path
    ).manifest()


def preview_sample(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = 1
) -> DataFrame:
    """Return a small random sample of payments for manual inspection after ingest."""
    return sampling.sample_without_replacement(
        Analysis(spark, data_dir).ingest_plan, "txid", size, seed
    )


def quota_sample(spark: SparkSession, data_dir: str, size: int = 3000) -> DataFrame:
    """Return a deterministic sample of transactions with a fixed quota of illicit ones."""
    return sampling.quota_sample(RawFolder(spark, data_dir).table("txs_classes"), size)


def cap_wallets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_wallets: int = 5000,
) -> DataFrame:
    """Uniformly sample up to ``max_wallets`` addresses, and write both address tables filtered to the sample."""
    raw = RawFolder(spark, data_dir)
    inputs, outputs = raw.tables("addr_tx", "tx_addr")
    sampled_wallets = stage(sampling.sample_wallets(inputs, outputs, max_wallets))
    filtered_tables = {
        "addr_tx": subsets.filter_by_keys(
            inputs, input_address=sampled_wallets.select("address")
        ),
        "tx_addr": subsets.filter_by_keys(
            outputs, output_address=sampled_wallets.select("address")
        ),
    }
    write_raw_tables(raw, OutputFolder.at(spark, output).path, filtered_tables)
    return sampled_wallets


def induced_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction edges whose endpoints both have a known class."""
    edges, classes = RawFolder(spark, data_dir).tables("txs_edgelist", "txs_classes")
    return subsets.induced_links(
        edges, subsets.txids_with_class(classes, ILLICIT, LICIT)
    )


def illicit_transaction_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every address that is an input or output of a known-illicit transaction."""
    inputs, outputs, classes = RawFolder(spark, data_dir).tables(
        "addr_tx", "tx_addr", "txs_classes"
    )
    return subsets.touched_wallets(
        inputs, outputs, subsets.txids_with_class(classes, ILLICIT)
    )


def two_sided_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which transactions retain an input and an output after filtering to the wallet directory's addresses."""
    inputs, outputs, directory = RawFolder(spark, data_dir).tables(
        "addr_tx", "tx_addr", "wallets"
    )
    return subsets.transaction_side_coverage(
        inputs, outputs, directory.select("address").distinct()
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labeled wallets 70/30, stratified by class, and add their training weights."""
    analysis = Analysis(spark, data_dir)
    return sampling.stratified_split(
        resolve_labels(analysis.ingest_plan, analysis.directory)
    )
