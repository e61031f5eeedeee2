"""Base classes and helpers for checkpointed streaming jobs that update tables in micro-batches.

No job sets a watermark. Observations that arrive weeks late still count, so state grows with the number of
transactions. State is stored in RocksDB, where a batch looks up only its own keys and checkpoints only its own changes.
"""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerrisk.functions.sql import exprs, union_all
from ledgerrisk.operators import ingest
from ledgerrisk.operators.validation import FEED_RULES, OBSERVED_FIELDS, is_valid_sql
from ledgerrisk.schemas import RAW_TABLES, Columns, to_ddl
from ledgerrisk.session import overridden
from ledgerrisk.sources import files
from ledgerrisk.sources.batch_table import BatchTable
from ledgerrisk.sources.ledger import Ledger
from ledgerrisk.sources.scratch import estimate_size_bytes, scratch_scope

# SQL expression for a string that is constant within a batch, stable across replays, and unique to that batch.
BATCH_TIMESTAMP_EXPR = "string(unix_micros(current_timestamp()))"

_LEDGER_BYTES_PER_PARTITION = (2**20, 2**26)
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Spark rejects chained aggregations because a downstream one may drop updates as late or double-count them. Here
    # there is no watermark, and each step either reads from ``deduplicate_stream`` or is idempotent.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


def read_observation_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``path``, using the declared observation schema."""
    reader = spark.readStream.schema(to_ddl(RAW_TABLES["net_observations"].columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(path))


def deduplicate_stream(
    stream_df: DataFrame, keys: list[str], *aggregates: str
) -> DataFrame:
    """Emit each key once, in the batch where it first appears, with SQL ``aggregates`` over that batch's rows.

    Unlike ``dropDuplicates``, this can choose among a key's rows, and it partially aggregates them before the shuffle.
    ``current_timestamp`` is fixed per batch and stored in the checkpoint, so replays are deterministic.
    """
    timestamped_df = stream_df.selectExpr("*", "current_timestamp() AS arrived")
    aggregated_df = timestamped_df.groupBy(*keys).agg(
        *exprs(*aggregates, "min(arrived) = max(arrived) AS is_first")
    )
    return aggregated_df.filter("is_first").drop("is_first")


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``path``. Restart with the same path to resume."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, str(path)
        # Session config applied when the job's queries start. Override it before the first start if needed.
        self.settings = dict(_STREAM_SETTINGS)

    @abstractmethod
    def changes(self, observations: DataFrame) -> DataFrame:
        """Build the stateful update-mode stream of each batch's changes."""

    @abstractmethod
    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Apply one batch to the stored tables. The stateful plan behind ``changes_df`` must run exactly once."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the results stored so far."""

    def start(self, observations: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start the job's streaming queries. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.changes(observations)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )
        return [self._started(writer, "tables", trigger)]

    def catch_up(self, observations: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        queries = self.start(observations, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def table(
        self,
        name: str,
        columns: Columns,
        *key_columns: str,
        shard_by: str | None = None,
    ) -> BatchTable:
        return BatchTable(
            self.spark,
            files.join_path(self.path, name),
            columns,
            key_columns,
            shard_by=shard_by,
        )

    def _started(self, writer, checkpoint_name: str, trigger: dict) -> StreamingQuery:
        writer = writer.option(
            "checkpointLocation",
            files.join_path(self.path, "checkpoints", checkpoint_name),
        )
        # A query copies the session config when it starts.
        with overridden(self.spark, self.settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def _on_batch(self, changes_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(changes_df, batch_id)


class PaymentStreamJob(StreamJob):
    """A streaming job over the payments produced by joining observations to a static ledger.

    The ledger is deduplicated by txid and snapshotted under ``path`` when the job is first created. The first batch
    loads the snapshot into state, alongside each txid's first observation. Later batches and restarts do not reread it.
    """

    def __init__(self, ledger: Ledger, path: str):
        super().__init__(ledger.transactions.sparkSession, path)
        self._ledger_path = files.join_path(self.path, "ledger")
        if not files.is_complete(self.spark, self._ledger_path):
            with scratch_scope(self.spark):
                ledger_df = ingest.with_ledger_fields(
                    ingest.first_parts_per_txid(ingest.ledger_parts(ledger)), ledger
                )
                entries_df = self.annotated(
                    ledger_df.filter(ingest.IS_AWAITING_OBSERVATION).select(
                        *ingest.LEDGER_FIELDS
                    )
                )
                # Appending is safe: entries left by an interrupted attempt are deduplicated in the state store.
                entries_df.write.parquet(self._ledger_path, mode="append")
        snapshot_df = self.spark.read.parquet(self._ledger_path)
        self._ledger_schema = snapshot_df.schema
        self.settings["spark.sql.shuffle.partitions"] = str(
            _estimate_state_partitions(snapshot_df)
        )

    def annotated(self, entries_df: DataFrame) -> DataFrame:
        """Enrich the ledger entries with any static columns the job's payments need. No-op by default."""
        return entries_df

    def new_payments(self, observations: DataFrame, *columns: str) -> DataFrame:
        """Emit each payment once, when it is first observed. Observations are expected in ``ord`` order."""
        return self.sighted_payments(observations, *columns).filter("is_first")

    def sighted_payments(self, observations: DataFrame, *columns: str) -> DataFrame:
        """Emit ``txid``, ``observation_ord`` and ``columns`` for each payment in a batch, using its lowest ``ord``."""
        observed_fields = ", ".join(
            f"sighting.{name}"
            for name in ("ord", *columns)
            if name in {"ord", *OBSERVED_FIELDS}
        )
        ledger_fields = ", ".join(
            name for name in columns if name not in OBSERVED_FIELDS
        )
        ledger_df = self.spark.readStream.schema(self._ledger_schema).parquet(
            self._ledger_path
        )
        parsed_df = parse_valid_observations(observations).selectExpr(
            "txid",
            f"struct({observed_fields}) AS sighting",
            "current_timestamp() AS arrived",
        )
        merged_df = (
            union_all(
                [
                    ledger_df.selectExpr("txid", f"struct({ledger_fields}) AS entry"),
                    parsed_df,
                ]
            )
            .groupBy("txid")
            .agg(
                *exprs(
                    "min(entry) AS entry",
                    "min(sighting) AS sighting",
                    "min(arrived) = max(arrived) AS is_first",
                )
            )
        )
        payments_df = merged_df.filter("entry IS NOT NULL AND sighting IS NOT NULL")
        return payments_df.select(
            "txid", "entry.*", "sighting.*", "is_first"
        ).withColumnRenamed("ord", "observation_ord")


def _estimate_state_partitions(ledger_df: DataFrame) -> int:
    """Estimate the partition count from ledger size, which state scales with. It cannot change after the first run."""
    min_partitions, max_partitions = (
        math.ceil(estimate_size_bytes(ledger_df) / size)
        for size in reversed(_LEDGER_BYTES_PER_PARTITION)
    )
    return max(
        2,
        min_partitions,
        min(max_partitions, ledger_df.sparkSession.sparkContext.defaultParallelism),
    )


def parse_valid_observations(observations: DataFrame) -> DataFrame:
    """Return the txid and parsed fields of each valid observation."""
    return ingest.observation_parts(observations.filter(is_valid_sql(FEED_RULES))).drop(
        "source"
    )
