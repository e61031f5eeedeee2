"""Data profiling summaries for manual data quality checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ledgerrisk.functions.sql import exprs, quoted, union_all
from ledgerrisk.functions.wording import label_name

# Features expected to distinguish illicit wallets.
INDICATOR_FEATURES = (
    "fan_in",
    "fan_out",
    "ip_reuse_score",
    "burst_ratio",
    "geo_asn_diversity",
)


def class_balance(df: DataFrame, column: str) -> DataFrame:
    """Return the count and fraction of rows per class code."""
    counts = df.groupBy(*exprs(f"{column} AS class_code")).agg(*exprs("count(*) AS n"))
    return counts.selectExpr(
        "class_code",
        f"{label_name('class_code')} AS class_name",
        "n",
        "n / sum(n) OVER () AS share",
    )


def null_profile(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count null or NaN values per dataset and column, omitting columns with none. Scans each dataset once."""

    def count_nulls(dataset: str, df: DataFrame) -> DataFrame:
        null_count_exprs = []
        for name, dtype in df.dtypes:
            column = quoted(name)
            nan_check = f" OR isnan({column})" if dtype in ("float", "double") else ""
            null_count_exprs.append(
                f"count_if({column} IS NULL{nan_check}) AS {column}"
            )
        wide_df = df.selectExpr("count(*) AS _rows", *null_count_exprs)
        return wide_df.unpivot("_rows", None, "column_name", "null_count").selectExpr(
            f"'{dataset}' AS dataset", "column_name", "null_count", "_rows AS row_count"
        )

    return union_all(count_nulls(name, df) for name, df in datasets.items()).filter(
        "null_count > 0"
    )


def column_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the mean, minimum and maximum of each of the given numeric columns."""
    summary_exprs = (
        f"struct(avg({name}) AS mean_value, double(min({name})) AS min_value,"
        f" double(max({name})) AS max_value) AS {name}"
        for name in map(quoted, columns)
    )
    return (
        df.selectExpr(*summary_exprs)
        .unpivot([], None, "column_name", "summary")
        .select("column_name", "summary.*")
    )


def means_by_label(
    wallets: DataFrame, columns: Sequence[str] = INDICATOR_FEATURES
) -> DataFrame:
    """Return the wallet count and the mean of each column per label."""
    mean_exprs = (f"avg({name}) AS mean_{name}" for name in columns)
    return wallets.groupBy("wallet_label").agg(
        *exprs("count(*) AS wallets", *mean_exprs)
    )
