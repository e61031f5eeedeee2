"""Ingest queries, and data quality checks on their inputs and outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerrisk.functions.sql import union_all
from ledgerrisk.operators import audit, enrichment, ingest, profiles, screening
from ledgerrisk.operators.ranking import with_rank
from ledgerrisk.plans import prepare
from ledgerrisk.plans.analysis import Analysis
from ledgerrisk.sources.ledger import RawFolder
from ledgerrisk.sources.outputs import OutputFolder

_ANONYMOUS_PREFIX = "anon_feat_"


def ingest_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the ledger with the network observations and write one validated payment per transaction."""
    return prepare.ingest(
        RawFolder(spark, data_dir), OutputFolder.at(spark, output)
    ).payments


def ingest_anonymized_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the anonymized export, which has no amounts, imputing them from the sender's wallet directory rows."""
    raw = RawFolder(spark, data_dir)
    return prepare.ingest(
        raw, OutputFolder.at(spark, output), export="txs_features_anon"
    ).payments


def prepare_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the payments, features, vertices and edges tables, and return a summary of each."""
    return prepare.prepare(RawFolder(spark, data_dir), OutputFolder.at(spark, output))


def first_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's first input and output address as its sender and receiver."""
    return ingest.first_endpoints(
        *RawFolder(spark, data_dir).tables("addr_tx", "tx_addr")
    )


def fuse_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join every export row to its classes, endpoints and observations to expose missing or conflicting data."""
    return audit.join_sources(*RawFolder(spark, data_dir).ledger_and_observations())


def rejected_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the joined rows that fail validation, listing the invalid fields of each."""
    rejected = audit.rejected_rows(
        *RawFolder(spark, data_dir).ledger_and_observations()
    )
    return OutputFolder.at(spark, output).write("quarantine", rejected)


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incomplete, invalid, duplicate and retained joined rows, and report the first three errors."""
    ledger, observations = RawFolder(spark, data_dir).ledger_and_observations()
    audited, funnel = audit.audited_transactions(ledger, observations)
    errors = audit.first_errors(audited, ledger, observations)
    count_columns = (
        F.lit(count).cast("bigint").alias(name)
        for name, count in funnel._asdict().items()
    )
    return spark.range(1, numPartitions=1).select(
        *count_columns, F.lit(errors).cast("array<string>").alias("first_errors")
    )


def export_time_ordered_payments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Number all payments by time and write them so that reading the files in name order preserves the sequence."""
    numbered = with_rank(
        Analysis(spark, data_dir).payments, prepare.TIME_ORDER, "sequence_no"
    )
    return OutputFolder.at(spark, output).write("export", numbered)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution (illicit, licit, unknown) of payments and of wallets."""
    analysis = Analysis(spark, data_dir)
    levels = {
        "payment": (analysis.payments, "tx_class"),
        "wallet": (analysis.labels, "wallet_label"),
    }
    return union_all(
        profiles.class_balance(df, column).selectExpr(f"'{level}' AS level", "*")
        for level, (df, column) in levels.items()
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column, in the five raw tables and in the payments."""
    analysis = Analysis(spark, data_dir)
    names = "txs_features", "txs_classes", "addr_tx", "tx_addr", "net_observations"
    return profiles.null_profile(
        dict(zip(names, analysis.raw.tables(*names)), payments=analysis.ingest_plan)
    )


def enrich_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocate each observation's source IP by IP range, and flag mismatches with the observed country or ASN."""
    return enrichment.geolocate_observations(
        *RawFolder(spark, data_dir).tables("net_observations", "ip_ranges")
    )


def align_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the time steps of both exports to timestamps, and compare them with the observed times."""
    raw = RawFolder(spark, data_dir)
    *exports, observations = raw.tables(
        "txs_features", "txs_features_anon", "net_observations"
    )
    return enrichment.align_time_steps(exports, observations)


def screen_anonymous_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the export's anonymous columns that have low variance or high correlation with a lower-numbered one."""
    export = RawFolder(spark, data_dir).table("txs_features")
    anonymous_columns = [
        name for name in export.columns if name.startswith(_ANONYMOUS_PREFIX)
    ]
    return screening.screen_columns(
        export, sorted(anonymous_columns, key=lambda name: (len(name), name))
    )
