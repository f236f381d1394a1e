"""Minimal file-system access through Hadoop's FileSystem API.

Paths may be local, HDFS or object-store URIs; whatever the cluster's Hadoop
configuration can open.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when absent."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def empty_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly under ``path`` that hold no bytes."""
    fs, hpath = _fs_and_path(spark, path)
    found = [status for status in fs.listStatus(hpath) if status.isFile() and status.getLen() == 0]
    return sorted(name for name in (status.getPath().getName() for status in found) if name[0] not in "._")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, False).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])
