"""Stage intermediate tables in the cluster's shared checkpoint directory.

A result that is read more than once, or that ends a loop iteration, is written as Parquet under
``spark.checkpoint.dir``. This truncates its lineage, protects it from executor loss, enables column
pruning downstream, and gives the optimizer accurate size statistics.
"""

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession

from ledgerrisk.errors import ConfigurationError
from ledgerrisk.functions.sql import exprs
from ledgerrisk.session import overridden
from ledgerrisk.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_BUCKET_BYTES = 2**26

_setup_lock = threading.Lock()
_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_paths_in_scope: ContextVar[list[str] | None] = ContextVar(
    "paths_in_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_local_temp_dir(sc.master))
        return configured_dir or sc.getCheckpointDir()


def _create_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise ConfigurationError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="ledgerrisk-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return files.join_path(
        get_checkpoint_dir(spark), f"ledgerrisk-{prefix}-{uuid.uuid4().hex}"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique checkpoint path, deleted when the enclosing ``scratch_scope`` (or else the application) exits."""
    if (scoped_paths := _paths_in_scope.get()) is None:
        return files.join_path(
            _get_application_dir(spark, get_checkpoint_dir(spark)),
            f"{prefix}-{uuid.uuid4().hex}",
        )
    path = new_checkpoint_path(spark, prefix)
    scoped_paths.append(path)
    return path


@cache
def _get_application_dir(spark: SparkSession, parent_dir: str) -> str:
    app_dir = files.join_path(parent_dir, f"ledgerrisk-scratch-{uuid.uuid4().hex}")
    file_system, hadoop_path = files.resolve_path(spark, app_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return app_dir


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` once and return a scan of the written table, using ``spark`` or the session of ``df``."""
    if df in _staged_paths:
        return df
    spark = spark or df.sparkSession
    return _stage_at(df, spark, new_scratch_path(spark, "stage"))


def _stage_at(df: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    # Dictionary-encoding addresses and txids doubles the write cost and hides the table's size from the optimizer.
    df.write.option("parquet.enable.dictionary", False).parquet(path)
    staged_df = spark.read.schema(df.schema).parquet(path)
    _staged_paths[staged_df] = path
    return staged_df


def stage_partitions(dfs: Sequence[DataFrame], partition_column: str) -> DataFrame:
    """Stage DataFrames with the same schema as partitions of one table, numbered from 0, to enable partition pruning.

    Each DataFrame is written separately, since ``partitionBy`` would make every task buffer and sort its rows.
    """
    spark = dfs[0].sparkSession
    path = new_scratch_path(spark, "stage")
    for index, df in enumerate(dfs):
        _stage_at(df, spark, files.join_path(path, f"{partition_column}={index}"))
    staged_df = spark.read.schema(
        f"{dfs[0].schema.toDDL()}, {partition_column} int"
    ).parquet(path)
    _staged_paths[staged_df] = path
    return staged_df


def stage_bucketed(df: DataFrame, keys: Sequence[str], size_bytes: int) -> DataFrame:
    """Stage a bucketed table of about ``size_bytes`` so that later joins on ``keys`` do not shuffle it."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return stage_in_buckets(
        df, keys, max(math.ceil(size_bytes / _BUCKET_BYTES), parallelism)
    )


def stage_in_buckets(
    df: DataFrame,
    keys: Sequence[str],
    num_buckets: int,
    partition_by: str | None = None,
) -> DataFrame:
    """Stage ``df`` bucketed by ``keys`` into ``num_buckets`` buckets.

    Spark only tracks bucketing for catalog tables. The catalog entry is dropped immediately, since the
    returned DataFrame retains the bucket spec and the files are cleaned up like any other scratch data.
    """
    spark = df.sparkSession
    table_name = f"ledgerrisk_{uuid.uuid4().hex}"
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .option("parquet.enable.dictionary", False)
    )
    # Discover partitions by listing the directory, which still works after the catalog entry is dropped.
    with overridden(spark, {"spark.sql.hive.manageFilesourcePartitions": "false"}):
        writer.saveAsTable(
            table_name,
            "parquet",
            partitionBy=partition_by,
            path=new_scratch_path(spark, "stage"),
        )
        staged_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return staged_df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate that the optimizer uses for broadcast decisions. Does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def stage_outcome(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute`` and delete the intermediate tables it staged."""
    path = new_scratch_path(spark, "stage")
    with scratch_scope(spark):
        return _stage_at(compute(), spark, path)


def stage_measured(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``df`` and collect the SQL ``aggregates`` as observed metrics in the same pass."""
    observation = Observation()
    metric_columns = exprs(
        *(f"{aggregate} AS {name}" for name, aggregate in aggregates.items())
    )
    return stage(df.observe(observation, *metric_columns)), observation.get


def stage_filtered(
    df: DataFrame, condition: str, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``stage_measured``, but stage only rows matching the SQL ``condition``. Aggregates still cover all rows."""
    observation = Observation()
    metric_columns = exprs(
        *(f"{aggregate} AS {name}" for name, aggregate in aggregates.items())
    )
    return (
        stage(df.observe(observation, *metric_columns).filter(condition)),
        observation.get,
    )


def stage_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``df`` and count its rows in the same pass."""
    staged_df, metrics = stage_measured(df, row_count="count(*)")
    return staged_df, metrics["row_count"]


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to reliable storage. Unlike staging, this preserves partitions and their row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def release_staged(*dfs: DataFrame) -> None:
    """Delete tables created by ``stage`` that the caller no longer needs. Other DataFrames are ignored."""
    for df in dfs:
        if path := _staged_paths.pop(df, None):
            _delete_staged(df.sparkSession, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged inside the block on exit. Intended for jobs that persist their results."""
    paths: list[str] = []
    token = _paths_in_scope.set(paths)
    try:
        yield
    finally:
        _paths_in_scope.reset(token)
        for path in paths:
            _delete_staged(spark, path)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete shuffle files after each action instead of waiting for driver garbage collection."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _delete_staged(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = files.resolve_path(spark, path)
    file_system.delete(hadoop_path, True)
