"""Streaming ingestion and feed health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerrisk.functions.sql import exprs
from ledgerrisk.operators.validation import (
    FEED_RULES,
    OBSERVATION_RULES,
    invalid_fields_sql,
    is_valid_sql,
)
from ledgerrisk.schemas import PAYMENTS, RAW_TABLES, to_ddl
from ledgerrisk.sources import files
from ledgerrisk.sources.ledger import Ledger
from ledgerrisk.sources.scratch import stage
from ledgerrisk.streaming.base import (
    BATCH_TIMESTAMP_EXPR,
    PaymentStreamJob,
    StreamJob,
    deduplicate_stream,
)


class PaymentStream(PaymentStreamJob):
    """Maintain the payments table from out-of-order observations: a lower ``ord`` replaces the stored row.

    Invalid observations are appended to a quarantine table with the fields that failed validation.
    """

    def __init__(self, ledger: Ledger, path: str):
        super().__init__(ledger, path)
        self._payments = self.table("payments", PAYMENTS, "txid")
        self._quarantine = files.join_path(self.path, "quarantine")

    def start(self, observations: DataFrame, **trigger) -> list[StreamingQuery]:
        errors_expr = f"{invalid_fields_sql(FEED_RULES)} AS errors"
        invalid_rows = observations.filter(
            f"NOT {is_valid_sql(FEED_RULES)}"
        ).selectExpr("*", errors_expr)
        writer = invalid_rows.writeStream.format("parquet").option(
            "path", self._quarantine
        )
        return [
            *super().start(observations, **trigger),
            self._started(writer, "quarantine", trigger),
        ]

    def changes(self, observations: DataFrame) -> DataFrame:
        return self.sighted_payments(
            observations, *(name for name in PAYMENTS if name != "txid")
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self._payments.upsert(batch_id, changes)

    def read(self) -> DataFrame:
        return self._payments.read()

    def quarantined(self) -> DataFrame:
        """Return the invalid observations quarantined so far."""
        columns = RAW_TABLES["net_observations"].columns | {"errors": "array<string>"}
        return self.spark.read.schema(to_ddl(columns)).parquet(self._quarantine)


class FeedHealth(StreamJob):
    """Count delivered rows, distinct observations, invalid observations and transactions per observation date."""

    _COUNTS = {
        "delivered_rows": "sum(if(kind = 'delivery', copies, 0))",
        "observations": "count_if(kind IN ('valid', 'invalid'))",
        "invalid_observations": "count_if(kind = 'invalid')",
        "transactions": "count_if(kind = 'transaction')",
    }

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._days = self.table(
            "days", {"day": "string"} | dict.fromkeys(self._COUNTS, "bigint"), "day"
        )

    def changes(self, observations: DataFrame) -> DataFrame:
        validated = observations.selectExpr(
            "*",
            f"if({OBSERVATION_RULES['timestamp']}, 'unknown', left(observed_at, 10)) AS day",
            f"{is_valid_sql(OBSERVATION_RULES)} AS is_valid",
        )
        # Each row yields up to three events. Deliveries are keyed by batch timestamp, so every batch emits them.
        events = validated.selectExpr(
            "day",
            f"""stack(3, 'delivery', {BATCH_TIMESTAMP_EXPR},
                         if(is_valid, 'valid', 'invalid'), string(ord),
                         'transaction', if(is_valid, txid, NULL)) AS (kind, subject)""",
        )
        return deduplicate_stream(
            events.dropna(), ["day", "kind", "subject"], "count(*) AS copies"
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        count_aggs = exprs(
            *(f"{count_sql} AS {name}" for name, count_sql in self._COUNTS.items())
        )
        batch_counts = stage(changes.groupBy("day").agg(*count_aggs), self.spark)
        combined = batch_counts.unionByName(
            self._days.read(batch_id, among=batch_counts)
        )
        self._days.upsert(
            batch_id,
            combined.groupBy("day").agg(
                *exprs(*(f"sum({name}) AS {name}" for name in self._COUNTS))
            ),
        )

    def read(self) -> DataFrame:
        return self._days.read()
