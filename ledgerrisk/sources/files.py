"""Path utilities for any file system Spark can read: local, HDFS or an object store."""

from pyspark.sql import SparkSession


def join_path(base_path: str, *parts: str) -> str:
    """Join ``parts`` onto ``base_path``. Unlike ``pathlib``, this preserves the URI scheme."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop file system for ``path`` and the fully qualified path."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(str(path))
    file_system = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, table_path: str) -> bool:
    """Return whether the table was fully written, based on its ``_SUCCESS`` marker."""
    return exists(spark, join_path(table_path, "_SUCCESS"))


def list_complete_tables(spark: SparkSession, base_path: str) -> list[str]:
    """List the names of the fully written tables directly under ``base_path``."""
    file_system, marker_glob = resolve_path(
        spark, join_path(base_path, "*", "_SUCCESS")
    )
    return [
        status.getPath().getParent().getName()
        for status in file_system.globStatus(marker_glob) or []
    ]


def names(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of the files and directories that match a glob pattern."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal or one contains the other."""
    first_uri, second_uri = (
        join_path(resolve_path(spark, path)[1].toString(), "")
        for path in (first, second)
    )
    return first_uri.startswith(second_uri) or second_uri.startswith(first_uri)
