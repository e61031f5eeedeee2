"""Hash-partitioned Parquet tables, so that a lookup of a few keys reads only a few partitions.

A key's *slot* is its hash modulo ``NUM_SLOTS``. A table's number of *shards* is a power of two based on its size, and a
slot maps to shard ``slot % num_shards``. One set of slots, collected while staging the keys, prunes tables of any size.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerrisk.schemas import Columns, to_ddl
from ledgerrisk.session import SHARD_ROWS
from ledgerrisk.sources import files
from ledgerrisk.sources.scratch import stage_in_buckets, stage_measured

NUM_SLOTS = 2**15

Slots = Collection[int]


def hash_slot_expr(*keys: str) -> str:
    """Return the SQL expression for a key's slot, using the same hash as Spark's partitioning and bucketing."""
    return f"pmod(hash({', '.join(keys)}), {NUM_SLOTS})"


def stage_keys(df: DataFrame, *keys: str) -> tuple[DataFrame, Slots]:
    """Stage a copy of ``df`` and collect the hash slots of its keys in the same pass."""
    staged_df, metrics = stage_measured(
        df, slots=f"collect_set({hash_slot_expr(*keys)})"
    )
    return staged_df, metrics["slots"]


def write_sharded(df: DataFrame, path: str, key: str, row_count: int) -> None:
    """Overwrite a sharded table of about ``row_count`` rows. Skewed shards are written and read by multiple tasks."""
    num_shards = _round_shard_count(row_count / SHARD_ROWS.get(df.sparkSession))
    sharded_df = df.selectExpr(
        "*", f"{num_shards} AS shards", f"{hash_slot_expr(key)} % {num_shards} AS shard"
    )
    sharded_df.hint("rebalance", "shard").write.partitionBy("shards", "shard").parquet(
        path, mode="overwrite"
    )


def estimate_scan_fraction(
    spark: SparkSession, paths: Sequence[str], slots: Slots
) -> float:
    """Return the fraction of shards, and so roughly of rows, that a lookup of ``slots`` scans across ``paths``."""
    shard_counts = [_read_shard_count(spark, path) for path in paths]
    return sum(
        len({slot % num_shards for slot in slots}) for num_shards in shard_counts
    ) / max(sum(shard_counts), 1)


@dataclass(frozen=True)
class ShardedTable:
    """A scan of a table partitioned by the ``shard`` column into ``shards`` partitions."""

    scan: DataFrame
    shards: int

    @classmethod
    def at(cls, spark: SparkSession, path: str, columns: Columns) -> "ShardedTable":
        """Load a table written by ``write_sharded``. An empty table has no partition directories."""
        scan_df = spark.read.schema(
            to_ddl(columns | {"shards": "int", "shard": "int"})
        ).parquet(path)
        return cls(scan_df.drop("shards"), _read_shard_count(spark, path))

    @classmethod
    def staged(
        cls, df: DataFrame, keys: Sequence[str], row_count: int
    ) -> "ShardedTable":
        """Stage a table whose shards are also buckets, so that even joins with many keys do not shuffle it."""
        spark = df.sparkSession
        num_shards = _round_shard_count(
            max(
                row_count / SHARD_ROWS.get(spark), spark.sparkContext.defaultParallelism
            )
        )
        sharded_df = df.selectExpr(
            "*", f"{hash_slot_expr(*keys)} % {num_shards} AS shard"
        )
        return cls(
            stage_in_buckets(sharded_df, keys, num_shards, partition_by="shard"),
            num_shards,
        )

    def can_skip(self, slots: Slots | None) -> bool:
        """Return whether a lookup of ``slots`` can prune at least one shard. None means all slots."""
        return slots is not None and len(self._holding(slots)) < self.shards

    def rows(self, slots: Slots | None = None) -> DataFrame:
        """Read the shards that contain any of ``slots``, pruning all others."""
        if not self.can_skip(slots):
            return self.scan.drop("shard")
        shard_ids_sql = ", ".join(map(str, self._holding(slots)))
        return self.scan.filter(
            f"shard IN ({shard_ids_sql})" if shard_ids_sql else "false"
        ).drop("shard")

    def _holding(self, slots: Slots) -> list[int]:
        return sorted({slot % self.shards for slot in slots})


def _read_shard_count(spark: SparkSession, path: str) -> int:
    [partition_dir] = files.names(spark, files.join_path(path, "shards=*")) or [
        "shards=1"
    ]
    return int(partition_dir.removeprefix("shards="))


def _round_shard_count(target_count: float) -> int:
    return min(1 << max(math.ceil(target_count) - 1, 0).bit_length(), NUM_SLOTS)
