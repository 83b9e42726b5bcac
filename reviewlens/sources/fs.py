"""Small Hadoop file-system helpers (listing folders), so paths work on any cluster store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside `path` (none if it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a `column=value` partition level directly under `path`."""
    prefix = f"{column}="
    return [name[len(prefix):] for name in child_dirs(spark, path) if name.startswith(prefix)]
