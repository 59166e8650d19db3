"""Files and folders on whatever storage Spark reads: local disks, HDFS, object stores.

Paths are given to Hadoop's file system interface, as Spark does itself, so a URI works
wherever a plain path does.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    fs, where = _at(spark, path)
    return fs.exists(where)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, where = _at(spark, path)
    return fs.exists(where) and fs.getFileStatus(where).isFile()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, where = _at(spark, path)
    fs.mkdirs(where)


def create(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it was there already."""
    fs, where = _at(spark, path)
    fs.mkdirs(where.getParent())
    return fs.createNewFile(where)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has made itself."""
    fs, where = _at(spark, path)
    fs.delete(where, True)


def children(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, length and time of change of what a folder holds; empty if there is none."""
    fs, where = _at(spark, path)
    if not fs.exists(where):
        return []
    return sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(where))
