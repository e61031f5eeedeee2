"""Incrementally maintain the payments table when a transaction's rows are split across deliveries."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerrisk.errors import UnusableDataError
from ledgerrisk.functions.sql import union_all
from ledgerrisk.operators import ingest
from ledgerrisk.schemas import PAYMENTS
from ledgerrisk.sources import files
from ledgerrisk.sources.batch_table import BatchTable
from ledgerrisk.sources.ledger import Ledger
from ledgerrisk.sources.scratch import scratch_scope, stage_measured

log = logging.getLogger(__name__)


class MergedPayments:
    """A payments table that always matches a full ingest of all deliveries so far.

    Also stores the first valid row for each part of every transaction, complete or not. A part can only
    be replaced by one with a lower ``ord``, so merges are order-independent and idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._payments = BatchTable(
            spark, files.join_path(path, "payments"), PAYMENTS, ("txid",)
        )

    def read(self) -> DataFrame:
        """Return the stored payments."""
        return self._payments.read()

    def merge(self, ledger: Ledger, observations: DataFrame) -> None:
        """Validate one delivery of all five tables, then insert, update or delete the affected payments."""
        if ledger.is_anonymized:
            raise UnusableDataError(
                "deliveries need amounts: imputed ones change with the whole directory"
            )
        # Payments are written last, so retrying an interrupted merge reuses the same batch ID.
        batch_id = (self._payments.last_batch() or 0) + 1
        with scratch_scope(self._spark):
            incoming = self._validated(ledger, observations)
            parts = BatchTable(
                self._spark,
                files.join_path(self._path, "pieces"),
                dict(incoming.dtypes),
                ("txid",),
            )
            parts.upsert(
                batch_id,
                ingest.first_parts_per_txid(
                    incoming.union(parts.read(batch_id, among=incoming))
                ),
            )

            upserts = ingest.complete_payments(
                ingest.with_ledger_fields(parts.written_in(batch_id), ledger)
            )
            # Parts are never deleted, so only a null first address can invalidate a payment.
            deletes = parts.written_in(batch_id).filter(
                " AND ".join(f"{part} IS NOT NULL" for part in ingest.PAYMENT_PARTS)
                + " AND (input.address IS NULL OR output.address IS NULL)"
            )
            self._payments.upsert(
                batch_id,
                union_all([upserts, deletes.select("txid")]),
                "src_wallet IS NULL",
            )

    @staticmethod
    def _validated(ledger: Ledger, observations: DataFrame) -> DataFrame:
        part_count_expr = " + ".join(f"count({part})" for part in ingest.PAYMENT_PARTS)
        first_parts = ingest.first_parts_per_txid(
            ingest.union_payment_parts(ledger, observations),
            "count(*) AS delivered_rows",
            f"if(txid IS NULL, 0, {part_count_expr}) AS valid_rows",
        )
        incoming, counts = stage_measured(
            first_parts, delivered="sum(delivered_rows)", valid="sum(valid_rows)"
        )
        log.info(
            "Delivery: %d of %d rows are valid",
            counts["valid"] or 0,
            counts["delivered"] or 0,
        )
        return incoming.filter("txid IS NOT NULL").select("txid", *ingest.PAYMENT_PARTS)
