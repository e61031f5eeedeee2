"""Locate and read the raw input tables."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerrisk.errors import ConfigurationError, MissingInputError
from ledgerrisk.schemas import LABEL_DIRECTORY, RAW_TABLES, to_ddl
from ledgerrisk.session import run_concurrently
from ledgerrisk.sources import files
from ledgerrisk.sources.conform import conform_to_schema
from ledgerrisk.sources.csv_files import read_raw_csv

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Ledger:
    """The tables that describe on-chain transactions.

    ``directory`` is the wallet directory. It is only needed for an anonymized export, whose
    amounts have to be imputed from it.
    """

    transactions: DataFrame
    classes: DataFrame
    inputs: DataFrame
    outputs: DataFrame
    directory: DataFrame | None = None

    @property
    def is_anonymized(self) -> bool:
        return "total_btc_transacted" not in self.transactions.columns


def empty_label_directory(spark: SparkSession) -> DataFrame:
    """Return an empty label directory, so that every wallet is labeled by a vote over its payments."""
    return spark.createDataFrame([], to_ddl(LABEL_DIRECTORY)).limit(0)


@dataclass(frozen=True)
class RawFolder:
    """An input directory with one entry per raw table: ``NAME.parquet``, ``NAME.csv`` or a subdirectory ``NAME``.

    ``locations`` overrides the path of any table stored elsewhere or under a different name.
    """

    spark: SparkSession
    path: str
    locations: Mapping[str, str] = field(default_factory=dict)

    def find(self, name: str) -> str | None:
        """Return the table's path, or None if it does not exist."""
        default_paths = [
            files.join_path(self.path, name + suffix)
            for suffix in (".parquet", ".csv", "")
        ]
        candidates = (
            [str(self.locations[name])] if name in self.locations else default_paths
        )
        return next(
            (path for path in candidates if files.exists(self.spark, path)), None
        )

    def location(self, name: str) -> str:
        """Return the path of a required table, raising ``MissingInputError`` if it does not exist."""
        if (path := self.find(name)) is None:
            raise MissingInputError(
                f"table {name} not found at {self.locations.get(name, self.path)}"
            )
        return path

    def table(self, name: str) -> DataFrame:
        """Read a raw table and conform it to its declared schema."""
        path = self.location(name)
        if self._is_parquet(path):
            return conform_to_schema(
                self.spark.read.parquet(path), RAW_TABLES[name], origin=path
            )
        return read_raw_csv(self.spark, path, RAW_TABLES[name])

    def tables(self, *names: str) -> list[DataFrame]:
        """Read several raw tables, listing their files and validating their schemas concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.table, name) for name in names)
        )

    def ledger(self, transactions_table: str = "txs_features") -> Ledger:
        """Read the ledger for a transaction export, including the wallet directory if the export is anonymized."""
        tables = self.tables(transactions_table, "txs_classes", "addr_tx", "tx_addr")
        ledger = Ledger(*tables)
        return (
            Ledger(*tables, directory=self.table("wallets"))
            if ledger.is_anonymized
            else ledger
        )

    def observations(self) -> DataFrame:
        """Read the feed of transactions observed on the network."""
        return self.table("net_observations")

    def ledger_and_observations(
        self, transactions_table: str = "txs_features"
    ) -> tuple[Ledger, DataFrame]:
        """Read all ingest inputs concurrently."""
        ledger, observations = run_concurrently(
            self.spark, partial(self.ledger, transactions_table), self.observations
        )
        return ledger, observations

    def label_directory(self) -> DataFrame:
        """Read the wallet directory's labels. The result is empty if the table or its label columns are missing."""
        try:
            wallets_df = self.table("wallets")
            if "wallet_class" not in wallets_df.columns:
                raise MissingInputError("table wallets has no class column")
        except MissingInputError as exc:
            log.warning("Going on without directory labels: %s", exc)
            return empty_label_directory(self.spark)
        return wallets_df.select(*LABEL_DIRECTORY)

    def protect_from(self, *output_paths: str) -> None:
        """Raise ``ConfigurationError`` if any output path overlaps a raw table."""
        for table_path in filter(None, map(self.find, RAW_TABLES)):
            for output_path in output_paths:
                if files.paths_overlap(self.spark, table_path, output_path):
                    raise ConfigurationError(
                        f"writing to {output_path} would change the raw table at {table_path}"
                    )

    def _is_parquet(self, path: str) -> bool:
        if path.endswith((".parquet", ".csv")):
            return path.endswith(".parquet")
        return any(
            file.endswith(".parquet")
            for file in self.spark.read.text(path).inputFiles()
        )
