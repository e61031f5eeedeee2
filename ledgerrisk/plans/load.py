"""Convert CSV exports to typed Parquet tables once, so downstream jobs do not have to reparse them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerrisk.functions.sql import quoted, union_all
from ledgerrisk.schemas import RAW_TABLES
from ledgerrisk.session import run_concurrently
from ledgerrisk.sources import files
from ledgerrisk.sources.csv_files import read_numbered_csv
from ledgerrisk.sources.ledger import RawFolder
from ledgerrisk.sources.scratch import scratch_scope

# The two largest exports, each mapped to its (ID column, amount column).
LARGE_EXPORTS = {
    "txs_features": ("txid", "total_btc_transacted"),
    "wallets": ("address", "btc_transacted_mean"),
}


def load_exports(
    raw: RawFolder, output: str, names: Sequence[str] = tuple(LARGE_EXPORTS)
) -> dict[str, DataFrame]:
    """Write CSV tables to ``NAME.parquet`` with all their columns plus ``record_no``, and read them back.

    Empty fields and NaN become null. ``output`` is itself a valid raw folder, in which ``record_no`` defines row order.
    """
    paths = {name: files.join_path(output, f"{name}.parquet") for name in names}
    raw.protect_from(*paths.values())

    def load_table(name: str) -> DataFrame:
        with scratch_scope(raw.spark):
            df = read_numbered_csv(raw.spark, raw.location(name), RAW_TABLES[name])
            double_columns = {
                column: F.col(quoted(column))
                for column, dtype in df.dtypes
                if dtype == "double"
            }
            cleaned = df.withColumns(
                {
                    column: F.nanvl(value, F.lit(None))
                    for column, value in double_columns.items()
                }
            )
            cleaned.write.parquet(paths[name], mode="overwrite")
        return raw.spark.read.schema(cleaned.schema).parquet(paths[name])

    return dict(
        zip(
            names,
            run_concurrently(raw.spark, *(partial(load_table, name) for name in names)),
        )
    )


def record_report(tables: dict[str, DataFrame], *extra_columns: str) -> DataFrame:
    """Return the ID, amount and null count of each ``LARGE_EXPORTS`` record, for reconciliation with the source."""
    return union_all(
        tables[name].selectExpr(
            f"'{name}' AS dataset",
            "record_no",
            f"{id_column} AS id",
            f"{amount_column} AS btc",
            *map(quoted, extra_columns),
            " + ".join(
                f"int({quoted(column)} IS NULL)" for column in tables[name].columns
            )
            + " AS null_fields",
        )
        for name, (id_column, amount_column) in LARGE_EXPORTS.items()
    )
