"""Salted joins for skewed data, where one wallet, IP or transaction accounts for much of a table.

Adaptive query execution (AQE) only splits a skewed partition when both sides of the join are plain shuffles,
which rules out the usual "aggregate by key and join back" pattern. Hot keys are therefore detected and salted up front.
Without hot keys, ``skew_join`` is a regular join, and Spark broadcasts a side that it finds small enough.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerrisk.functions.sql import double, quoted, union_all
from ledgerrisk.session import HOT_KEY_ROWS
from ledgerrisk.sources.scratch import (
    estimate_size_bytes,
    release_staged,
    stage_measured,
)

_SAMPLED_ROWS_PER_HOT_KEY = 50
_MIN_BYTES_PER_KEY = 8
_MIN_SLICES = 64
_TRACKED_KEYS = 1024
_BYTES_PER_ENTRY = 48
_MAX_BROADCAST_BYTES = 2**27
_MAX_HASHED_BYTES = 2**26
_STABLE_TYPES = ("string", "int", "bigint", "boolean", "timestamp")
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


@dataclass(frozen=True)
class HotKeys:
    """An arbitrarily large set of keys with too many rows for one task, and each key's number of salt buckets.

    ``table`` lists the non-null keys as ``_hot_key`` and ``_hot_slices``. ``table_bytes`` is its size in memory.
    """

    table: DataFrame | None = None
    table_bytes: int = 0
    null_slices: int = 1

    def __bool__(self) -> bool:
        return self.table is not None or self.null_slices > 1

    def __or__(self, other: "HotKeys") -> "HotKeys":
        tables = [keys.table for keys in (self, other) if keys.table is not None]
        table = next(iter(tables), None)
        if len(tables) > 1:
            table = (
                union_all(tables)
                .groupBy("_hot_key")
                .agg(F.max("_hot_slices").alias("_hot_slices"))
            )
        return HotKeys(
            table,
            self.table_bytes + other.table_bytes,
            max(self.null_slices, other.null_slices),
        )

    def marked(self, rows: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add a column with the number of salt buckets for each row's key, which is 1 unless the key is hot.

        A hot key table too large to broadcast is joined with two plain shuffles, which AQE can split.
        """
        default_buckets = F.when(F.isnull(key), self.null_slices).otherwise(1)
        if self.table is None:
            return rows.withColumn(output_col, default_buckets)
        table = (
            F.broadcast(self.table)
            if self.table_bytes <= _MAX_BROADCAST_BYTES
            else self.table
        )
        joined = rows.join(table, F.col(key) == F.col("_hot_key"), "left")
        return joined.withColumn(
            output_col, F.coalesce("_hot_slices", default_buckets)
        ).drop("_hot_key", "_hot_slices")

    def sliced(self, rows: DataFrame, key: str, salt_col: str) -> DataFrame:
        """Add a salt column that assigns each row to one of its key's buckets.

        The salt hashes the row and, to spread exact duplicates, its partition ID. It ignores values that can vary with
        row order, such as floating-point sums, so a task retried after an executor loss assigns the same salts.
        """
        stable_cols = [
            quoted(column) for column, dtype in rows.dtypes if dtype in _STABLE_TYPES
        ]
        row_hash = F.xxhash64(F.spark_partition_id(), *stable_cols)
        with_bucket_counts = self.marked(
            rows.withColumn("_ticket", row_hash), key, salt_col
        )
        return with_bucket_counts.withColumn(
            salt_col, F.pmod("_ticket", salt_col).cast("int")
        ).drop("_ticket")

    def repeated(self, rows: DataFrame, key: str, salt_col: str) -> DataFrame:
        """Replicate each row once per salt bucket of its key. Null keys never match, so they are not replicated."""
        with_bucket_counts = replace(self, null_slices=1).marked(rows, key, salt_col)
        return with_bucket_counts.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), F.col(salt_col) - 1))
        )


NO_HOT_KEYS = HotKeys()
# For a join key that may often be null but is expensive to sample.
HOT_NULLS = HotKeys(null_slices=4096)


def hot_keys(rows: DataFrame, key: str, row_count: int | None = None) -> HotKeys:
    """Detect the values of ``key`` with too many rows for one task by sampling the column.

    This evaluates ``rows``, so pass a materialized table or a cheap view of one. A wrong estimate only affects
    performance, never correctness. Small tables are not sampled. ``row_count`` identifies them more reliably than
    file sizes do, and may be any upper bound on the rows per key.
    """
    threshold = HOT_KEY_ROWS.get(rows.sparkSession)
    keys = rows.select(F.col(key).alias("_hot_key"))
    if (
        estimate_size_bytes(keys) // _MIN_BYTES_PER_KEY
        if row_count is None
        else row_count
    ) < threshold:
        return NO_HOT_KEYS
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    tasks_needed = f"count / {double(threshold * fraction)}"
    heavy_hitters = (
        keys.sample(fraction=fraction, seed=0)
        .groupBy("_hot_key")
        .count()
        .filter(f"{tasks_needed} > 1")
    )
    table, metrics = stage_measured(
        heavy_hitters.selectExpr(
            "_hot_key",
            f"int(greatest(ceil({tasks_needed}), {_MIN_SLICES})) AS _hot_slices",
        ),
        table_bytes=f"coalesce(sum(octet_length(string(_hot_key)) + {_BYTES_PER_ENTRY}), 0)",
        null_slices="coalesce(max(if(_hot_key IS NULL, _hot_slices, 1)), 1)",
    )
    if not metrics["table_bytes"]:
        release_staged(table)
        return HotKeys(**metrics)
    return HotKeys(table.filter("_hot_key IS NOT NULL"), **metrics)


def most_rows_per_key(key: str) -> str:
    """Build a fixed-memory SQL aggregate for an upper bound on the rows per non-null key, used as a staging metric."""
    top_counts = f"transform(approx_top_k({key}, 2, {_TRACKED_KEYS}), top -> if(top.item IS NULL, 0, top.count))"
    return (
        f"coalesce(array_max({top_counts}), 0) + 4 * count({key}) DIV {_TRACKED_KEYS}"
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    hot_left: HotKeys | None = None,
    hot_right: HotKeys = NO_HOT_KEYS,
    condition: str = "true",
    strategy: str | None = None,
) -> DataFrame:
    """Join on ``key`` and an additional SQL ``condition``, salting hot keys to spread them across tasks.

    Rows on the skewed side are split into salt buckets, and the other side's rows for that key are replicated
    to each bucket. ``hot_left`` is detected from ``left`` if omitted. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``; ``hot_right`` requires an inner join or a left join without a ``condition``.
    With a ``strategy`` from ``shuffle_strategy``, neither side is broadcast.
    """
    is_left_equi_join = how == "left" and condition == "true"
    if how not in _JOIN_TYPES or (
        hot_right and how != "inner" and not is_left_equi_join
    ):
        raise ValueError(f"cannot salt a {how} join this way")
    if (
        hot_left is not NO_HOT_KEYS
        and not hot_right
        and not strategy
        and will_be_broadcast(right)
    ):
        hot_left = NO_HOT_KEYS
    elif hot_left is None:
        hot_left = hot_keys(left, key)
    join_keys = [key]
    if hot_left:
        left = hot_left.sliced(left, key, "_left_slice")
        right = hot_left.repeated(right, key, "_left_slice")
        join_keys.append("_left_slice")
    if hot_right:
        left = hot_right.repeated(left, key, "_right_slice")
        right = hot_right.sliced(right, key, "_right_slice")
        join_keys.append("_right_slice")
    if hot_right and is_left_equi_join:
        left = replace(hot_right, null_slices=1).marked(left, key, "_copies")
    right_aliases = {name: f"_matched_{name}" for name in join_keys}
    key_condition = " AND ".join(
        f"{name} = {alias}" for name, alias in right_aliases.items()
    )
    right = right.hint(strategy) if strategy else right
    joined = left.join(
        right.withColumnsRenamed(right_aliases),
        F.expr(f"{key_condition} AND ({condition})"),
        how,
    )
    if hot_right and is_left_equi_join:
        # A key that is hot on the right always has matches, so drop replicas that landed in an empty salt bucket.
        joined = joined.filter(f"{right_aliases[key]} IS NOT NULL OR _copies = 1")
    return joined.drop(*join_keys[1:], *right_aliases.values(), "_copies")


def shuffle_strategy(source: DataFrame) -> str:
    """Choose the join hint for a table that scales with the materialized ``source`` and has about one row per key.

    By default, Spark broadcasts such a table through the driver if it is small enough, and uses a sort-merge join
    otherwise. A shuffle hash join avoids both, but cannot spill, so it is only chosen when partitions are small.
    """
    num_partitions = int(source.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        "shuffle_hash"
        if estimate_size_bytes(source) <= num_partitions * _MAX_HASHED_BYTES
        else "merge"
    )


def will_be_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark will auto-broadcast ``rows``. If so, the other side is not shuffled and needs no salt."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()
