"""A keyed table that supports upserts in numbered batches, backed by plain Parquet folders."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerrisk.errors import ConfigurationError
from ledgerrisk.functions.sql import exprs, union_all
from ledgerrisk.schemas import Columns, to_ddl
from ledgerrisk.sources import files
from ledgerrisk.sources.scratch import release_staged, stage_with_count
from ledgerrisk.sources.shards import (
    ShardedTable,
    Slots,
    estimate_scan_fraction,
    write_sharded,
)


@dataclass(frozen=True)
class BatchTable:
    """A merge-on-read table. Each batch writes only changed rows to its own folder; reads keep the latest row per key.

    A batch reads the table as it was ``before`` its own ID and then overwrites its own folder, so
    replaying an interrupted batch is idempotent. Every ``batches_per_snapshot`` batches, the existing
    rows are compacted into a snapshot and the older folders are no longer read. Those written by this
    instance are deleted one snapshot later, giving in-flight readers time to finish. Folders left by
    earlier runs are never deleted.

    If ``shard_by`` is set, folders are sharded by that column, and reads that specify ``slots`` prune other shards.
    """

    spark: SparkSession
    path: str
    columns: Columns
    key: tuple[str, ...]
    batches_per_snapshot: int = 32
    shard_by: str | None = None
    _own_folders: set[tuple[str, int]] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def last_batch(self) -> int | None:
        """Return the highest fully written batch ID, or None if there is none."""
        return max(self._numbers()["batch"], default=None)

    def upsert(
        self,
        batch_id: int,
        df: DataFrame,
        deleted: str = "false",
        row_count: int | None = None,
    ) -> None:
        """Upsert one row per changed key. Keys whose row matches the SQL predicate ``deleted`` are removed.

        For a sharded table, an approximate ``row_count`` avoids staging the rows to count them.
        """
        if batch_id < (self.last_batch() or 0):
            raise ConfigurationError(
                f"{self.path} already holds later batches than {batch_id}"
            )
        if len(self._folders(before=batch_id)) > self.batches_per_snapshot:
            previous_snapshot_id = max(self._numbers()["snapshot"], default=0)
            self._write(
                "snapshot",
                batch_id,
                self._tagged(self.read(before=batch_id), batch_id - 1, "false"),
            )
            self._delete_own_folders(before=previous_snapshot_id)
        self._write("batch", batch_id, self._tagged(df, batch_id, deleted), row_count)

    def written_in(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by the given batch."""
        return (
            self._scan([self._folder("batch", batch_id)])
            .filter("NOT _deleted")
            .select(*self.columns)
        )

    def appended(
        self, before: int | None = None, slots: Slots | None = None
    ) -> DataFrame:
        """Return the stored rows without deduplicating, which avoids a shuffle. May include older versions of a key."""
        return self._scan(self._folders(before), slots).select(*self.columns)

    def read(
        self,
        before: int | None = None,
        among: DataFrame | None = None,
        slots: Slots | None = None,
    ) -> DataFrame:
        """Return the current row for each key, optionally restricted to the keys in ``among``."""
        versions_df = self._scan(self._folders(before), slots)
        if among is not None:
            versions_df = versions_df.join(
                among.select(*self.key), list(self.key), "left_semi"
            )
        value_columns = [name for name in self.columns if name not in self.key]
        latest_df = versions_df.groupBy(*self.key).agg(
            *exprs(
                f"max_by(struct({', '.join([*value_columns, '_deleted'])}), _batch) AS latest"
            )
        )
        return (
            latest_df.select("*", "latest.*")
            .filter("NOT _deleted")
            .select(*self.columns)
        )

    def share_read(self, before: int | None, slots: Slots) -> float:
        """Estimate the fraction of stored rows scanned when reading ``slots``. Does not trigger a Spark job."""
        return estimate_scan_fraction(self.spark, self._folders(before), slots)

    def _write(
        self,
        folder_type: str,
        batch_id: int,
        df: DataFrame,
        row_count: int | None = None,
    ) -> None:
        if self.shard_by is None:
            df.write.parquet(self._folder(folder_type, batch_id), mode="overwrite")
        else:
            df, row_count = (
                stage_with_count(df) if row_count is None else (df, row_count)
            )
            write_sharded(
                df, self._folder(folder_type, batch_id), self.shard_by, row_count
            )
            release_staged(df)
        self._own_folders.add((folder_type, batch_id))

    def _delete_own_folders(self, before: int) -> None:
        for folder_type, batch_id in [
            folder for folder in self._own_folders if folder[1] < before
        ]:
            file_system, location = files.resolve_path(
                self.spark, self._folder(folder_type, batch_id)
            )
            file_system.delete(location, True)
            self._own_folders.remove((folder_type, batch_id))

    def _tagged(self, df: DataFrame, batch_id: int, deleted: str) -> DataFrame:
        cast_exprs = (
            f"CAST({name} AS {dtype})" for name, dtype in self.columns.items()
        )
        return df.selectExpr(
            *cast_exprs, f"{batch_id}L AS _batch", f"{deleted} AS _deleted"
        )

    def _folder(self, folder_type: str, batch_id: int) -> str:
        return files.join_path(self.path, f"{folder_type}-{batch_id:012d}")

    def _numbers(self) -> dict[str, list[int]]:
        ids_by_type = {"batch": [], "snapshot": []}
        for name in files.list_complete_tables(self.spark, self.path):
            folder_type, _, batch_id = name.partition("-")
            ids_by_type[folder_type].append(int(batch_id))
        return ids_by_type

    def _folders(self, before: int | None) -> list[str]:
        """Return the paths of the latest snapshot and subsequent batches. Snapshot n covers the batches before n."""
        ids_by_type = self._numbers()
        upper_bound = float("inf") if before is None else before
        snapshot_ids = sorted(n for n in ids_by_type["snapshot"] if n <= upper_bound)[
            -1:
        ]
        batch_ids = [
            n
            for n in ids_by_type["batch"]
            if max(snapshot_ids, default=0) <= n < upper_bound
        ]
        return [self._folder("snapshot", n) for n in snapshot_ids] + [
            self._folder("batch", n) for n in batch_ids
        ]

    def _scan(self, folders: list[str], slots: Slots | None = None) -> DataFrame:
        columns = self.columns | {"_batch": "bigint", "_deleted": "boolean"}
        if self.shard_by and folders:
            return union_all(
                ShardedTable.at(self.spark, folder, columns).rows(slots)
                for folder in folders
            )
        df = self.spark.read.schema(to_ddl(columns)).parquet(*folders)
        return df if folders else df.limit(0)
