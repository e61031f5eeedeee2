"""Read and write the output tables shared between jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerrisk import schemas
from ledgerrisk.errors import MissingOutputError
from ledgerrisk.sources import files
from ledgerrisk.sources.csv_files import read_csv, write_csv
from ledgerrisk.sources.scratch import new_scratch_path

OUTPUT_SCHEMAS = {
    "payments": schemas.PAYMENTS,
    "quarantine": schemas.JOINED | {"errors": "array<string>"},
    "export": {"sequence_no": "bigint"} | schemas.PAYMENTS,
    "sender_sketches": schemas.SENDER_SKETCHES,
    "features": schemas.FEATURE_TABLE,
    "vertices": schemas.VERTICES,
    "edges": schemas.EDGES,
    "classifier": schemas.MODEL_TREES | schemas.SPLIT_GAINS,
    "forest": schemas.MODEL_TREES,
    "split": schemas.SPLIT,
    "graph_network": schemas.GRAPH_NETWORK,
    "graph_scores": schemas.GRAPH_SCORES,
    "risk": schemas.RISK,
    "backtest": schemas.BACKTEST,
    "metrics": schemas.METRICS,
    "explanations": schemas.EXPLANATIONS,
}
# Outputs stored in a human-readable format. Everything else is Parquet.
_TEXT_FORMATS = {"metrics": "json", "explanations": "csv"}
# Skip Parquet dictionary encoding for these: each file would build a dictionary, then fall back to plain encoding.
_HIGH_CARDINALITY_COLUMNS = (
    *(
        "txid",
        "timestamp",
        "amount_btc",
        "fee_btc",
        "src_wallet",
        "dst_wallet",
        "src_ip",
        "dst_ip",
        "src_port",
    ),
    *(
        "wallet",
        "total_btc_volume",
        "avg_tx_value",
        "id",
        "address",
        "ip",
        "src",
        "dst",
    ),
)


@dataclass(frozen=True)
class OutputFolder:
    """Named tables with fixed schemas under one base path.

    A table counts as present only once its write has finished, so an interrupted job never exposes
    a partial table downstream, and rewriting the table replaces any partial output.
    """

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> "OutputFolder":
        """Return the output folder at ``path``, defaulting to a new scratch path cleaned up like a staged table."""
        return cls(spark, str(path) if path else new_scratch_path(spark, "output"))

    def location(self, name: str) -> str:
        return files.join_path(self.path, name)

    def has(self, name: str) -> bool:
        return files.is_complete(self.spark, self.location(name))

    def require(self, *names: str) -> None:
        """Raise ``MissingOutputError`` listing any of the given tables that are missing or incomplete."""
        if missing := [name for name in names if not self.has(name)]:
            raise MissingOutputError(
                f"missing or unfinished in {self.path}: {', '.join(missing)}"
            )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``, preserving row order, and read it back."""
        output_df = df.select(*OUTPUT_SCHEMAS[name])
        path = self.location(name)
        match _TEXT_FORMATS.get(name):
            case "csv":
                write_csv(output_df, path)
            case "json":
                output_df.coalesce(1).write.json(
                    path, mode="overwrite", ignoreNullFields=False
                )
            case _:
                options = {
                    f"parquet.enable.dictionary#{column}": False
                    for column in _HIGH_CARDINALITY_COLUMNS
                }
                output_df.write.options(**options).parquet(path, mode="overwrite")
        return self.read(name)

    def export_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Like ``write``, but write CSV with a header to ``csv/NAME`` for tools that cannot read Parquet."""
        path = self.location(files.join_path("csv", name))
        write_csv(df.select(*OUTPUT_SCHEMAS[name]), path)
        return read_csv(self.spark, path, OUTPUT_SCHEMAS[name])

    def read(self, name: str) -> DataFrame:
        """Read a stored table with its declared schema."""
        self.require(name)
        columns = OUTPUT_SCHEMAS[name]
        path = self.location(name)
        file_format = _TEXT_FORMATS.get(name, "parquet")
        if file_format == "csv":
            return read_csv(self.spark, path, columns)
        return self.spark.read.load(
            path, format=file_format, schema=schemas.to_ddl(columns)
        )

    def read_optional(self, name: str) -> DataFrame:
        """Read a stored table, or return an empty DataFrame if it has not been written."""
        if self.has(name):
            return self.read(name)
        return self.spark.createDataFrame(
            [], schemas.to_ddl(OUTPUT_SCHEMAS[name])
        ).limit(0)
