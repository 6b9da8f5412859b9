"""File-system steps Spark's writers do not offer: listing, existence, rename."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def rename(spark: SparkSession, src: str, dest: str) -> None:
    """Publish ``src`` under ``dest``; fails if ``dest`` exists."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dest)
    if fs.exists(d):
        raise RuntimeError(f"{dest} already exists")
    if not fs.rename(s, d):
        raise RuntimeError(f"could not publish {src} as {dest}")
