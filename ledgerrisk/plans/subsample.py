"""Build a referentially consistent sample of a ledger for development and demos."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerrisk.defaults import (
    SAMPLE_ILLICIT_FRACTION,
    SAMPLE_TRANSACTIONS,
    SAMPLE_WALLETS,
    SEED,
)
from ledgerrisk.functions.sql import union_all
from ledgerrisk.operators import sampling
from ledgerrisk.operators.subsets import (
    induced_links,
    filter_by_keys,
    transaction_side_coverage,
)
from ledgerrisk.session import run_concurrently
from ledgerrisk.sources import files
from ledgerrisk.sources.ledger import RawFolder
from ledgerrisk.sources.scratch import stage, stage_with_count

log = logging.getLogger(__name__)

# The sampled tables, each mapped to its transaction and address key columns.
_KEY_COLUMNS = {
    "txs_features": ["txid"],
    "txs_classes": ["txid"],
    "txs_edgelist": ["txid1 AS txid", "txid2"],
    "addr_tx": ["txid", "input_address AS address"],
    "tx_addr": ["txid", "output_address AS address"],
    "wallets": ["address"],
}


class Sample(NamedTuple):
    """The written tables, the sampled txids and wallets, and the number of txids orphaned by the wallet cap."""

    tables: dict[str, DataFrame]
    drawn_txids: DataFrame
    kept_wallets: DataFrame
    orphaned: int

    def manifest(self) -> DataFrame:
        """Return the keys of all written rows, plus the sampled txids and wallets, as one table."""
        keys = {
            name: self.tables[name].selectExpr(*columns)
            for name, columns in _KEY_COLUMNS.items()
        }
        keys |= {"drawn_txids": self.drawn_txids, "kept_wallets": self.kept_wallets}
        return union_all(
            df.selectExpr(f"'{name}' AS dataset", "*") for name, df in keys.items()
        )


def write_raw_tables(
    raw: RawFolder, path: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write the tables to a separate raw folder and read them back. Never overwrites the source tables."""
    locations = {name: files.join_path(path, f"{name}.parquet") for name in tables}
    raw.protect_from(*locations.values())
    writes = (
        partial(tables[name].write.parquet, locations[name], mode="overwrite")
        for name in tables
    )
    run_concurrently(raw.spark, *writes)
    return {
        name: raw.spark.read.schema(tables[name].schema).parquet(locations[name])
        for name in tables
    }


def subsample(
    raw: RawFolder,
    path: str,
    num_transactions: int = SAMPLE_TRANSACTIONS,
    max_wallets: int = SAMPLE_WALLETS,
    illicit_fraction: float = SAMPLE_ILLICIT_FRACTION,
    seed: int = SEED,
    with_observations: bool = False,
) -> Sample:
    """Sample transactions with a quota of illicit ones, cap the wallet count, and filter all six ledger tables.

    If the cap is exceeded, transactions that lose all inputs or all outputs are also dropped.
    ``with_observations`` also filters the network observations, if present.
    """
    source_tables = dict(zip(_KEY_COLUMNS, raw.tables(*_KEY_COLUMNS)))
    tx_sample = sampling.quota_sample(
        source_tables["txs_classes"], num_transactions, illicit_fraction, seed
    )
    sampled, sampled_count = stage_with_count(tx_sample.select("txid"))
    inputs, outputs = run_concurrently(
        raw.spark,
        *(
            partial(stage, filter_by_keys(source_tables[name], txid=sampled))
            for name in ("addr_tx", "tx_addr")
        ),
    )
    addresses = (
        sampling.union_addresses(inputs, outputs).select("address").dropna().distinct()
    )
    wallets, wallet_count = stage_with_count(addresses)
    txids, retained_count = sampled, sampled_count
    if wallet_count > max_wallets:
        wallets = stage(
            sampling.sample_without_replacement(
                wallets, "address", max_wallets, seed, wallet_count
            ).select("address")
        )
        non_orphaned = transaction_side_coverage(inputs, outputs, wallets).filter(
            "NOT orphaned"
        )
        txids, retained_count = stage_with_count(non_orphaned.select("txid"))
    log.info(
        "Drew %d transactions; the wallet cap orphaned %d",
        sampled_count,
        sampled_count - retained_count,
    )

    filtered_tables = {
        "txs_features": filter_by_keys(source_tables["txs_features"], txid=txids),
        "txs_classes": filter_by_keys(source_tables["txs_classes"], txid=txids),
        "txs_edgelist": induced_links(source_tables["txs_edgelist"], txids),
        "addr_tx": filter_by_keys(inputs, txid=txids, input_address=wallets),
        "tx_addr": filter_by_keys(outputs, txid=txids, output_address=wallets),
        "wallets": filter_by_keys(source_tables["wallets"], address=wallets),
    }
    if with_observations and raw.find("net_observations"):
        filtered_tables["net_observations"] = filter_by_keys(
            raw.observations(), txid=txids
        )
    return Sample(
        write_raw_tables(raw, path, filtered_tables),
        sampled,
        wallets,
        sampled_count - retained_count,
    )
