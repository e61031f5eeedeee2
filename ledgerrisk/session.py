"""SparkSession setup, tuning settings, and concurrent execution of independent Spark jobs."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """A size threshold used to choose between equivalent execution plans. Settings never affect results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A join key with more rows than this is treated as skewed and spread across multiple tasks.
HOT_KEY_ROWS = Setting("spark.ledgerrisk.hotKeyRows", 100_000)
# Maximum rows for finishing a computation in a single task, e.g. the remaining edges of a contracted graph.
SINGLE_TASK_ROWS = Setting("spark.ledgerrisk.singleTaskRows", 100_000)
# A wallet with more (received, sent) pairs than this is treated as a hub in the peel chain search.
HUB_HANDOFFS = Setting("spark.ledgerrisk.hubHandoffs", 16_384)
# Target rows per shard for tables that are looked up by key.
SHARD_ROWS = Setting("spark.ledgerrisk.shardRows", 100_000)
# A step that would shuffle more bytes of vector data than this is split into sequential passes.
WAVE_BYTES = Setting("spark.ledgerrisk.waveBytes", 2**29)

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_override_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. The jobs also run on any user-provided session."""
    builder = SparkSession.builder.appName("ledgerrisk").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A lock allows only one thread at a time inside an override block."""
    with _override_lock:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that low-parallelism stages do not leave cores idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        # Each thread needs its own copy of the job properties, so create a new wrapper per job.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
