"""Reading and staging the stored tables.

Each table is one Parquet dataset ``<root>/<name>.parquet`` read against its
declared schema.  ``stage`` writes a result below the shared work folder and
reads it back, which cuts the lineage of multi-step jobs and lets a retried
stage start from files instead of recomputing everything.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TABLE_DDL
from ..session import work_path

UTC = dt.timezone.utc
# The reference time of the reports: the end of the capture window.
DEFAULT_AS_OF = dt.datetime(2024, 1, 31, 0, 0, 0, tzinfo=UTC)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table, read with its declared schema (never inferred)."""
    return spark.read.schema(TABLE_DDL[name]).parquet(table_path(root, name))


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition ``df`` over all cores when its scan has fewer splits than cores.

    A large input already arrives in many splits and is left alone; a small
    one (a single Parquet row group) would otherwise run its CPU-heavy
    decoding in one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *cols)


def stage(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder below the work root and read it back.

    Zstandard keeps these copies, which are read soon and only once or twice, small.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = spark.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)
