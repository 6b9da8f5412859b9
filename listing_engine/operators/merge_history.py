"""Joining the history of an earlier system with the stored one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import DIMENSION_COLUMNS, SNAPSHOT_COLUMNS, SNAPSHOT_ID_FACTOR
from .chunked import CHUNK, carry_across_chunks, with_chunks
from .history import KEY

DAY_MICROS = 86_400_000_000


def merged_snapshots(legacy: DataFrame, stored: DataFrame) -> DataFrame:
    """All snapshots of both histories, with versions and ids counted anew per listing.

    Versions follow the time; at equal times legacy snapshots come first, then lower
    old ids.  No state is dropped, even if both histories recorded it.  The old id stays
    as ``old_snapshot_id`` beside ``source``, since both histories may use the same one.

    A listing is numbered day by day, with the counts of earlier days carried in, so one
    with very many snapshots doesn't fill a single task.
    """
    parts = [df.select(*SNAPSHOT_COLUMNS, F.lit(source).alias("source")) for source, df in (("legacy", legacy), ("stored", stored))]
    rows = parts[0].unionByName(parts[1]).withColumnRenamed("snapshot_id", "old_snapshot_id").drop("version")
    rows = with_chunks(rows, F.unix_micros("snapshot_ts"), DAY_MICROS)
    in_day = Window.partitionBy(*KEY, CHUNK).orderBy("snapshot_ts", "source", "old_snapshot_id")
    rows = carry_across_chunks(rows.withColumn("_rank", F.row_number().over(in_day)), KEY, [F.count("*").alias("n")], {"n": "sum"})
    rows = rows.withColumn("version", (F.coalesce("prior_n", F.lit(0)) + F.col("_rank")).cast("int"))
    rows = rows.withColumn("snapshot_id", F.col("listing_id") * F.lit(SNAPSHOT_ID_FACTOR) + F.col("version"))
    return rows.select(*SNAPSHOT_COLUMNS, "source", "old_snapshot_id")


def merged_dimension(legacy: DataFrame, stored: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row per listing of either dimension, pointing at its newest merged snapshot.

    The stored row wins as a whole, NULLs included; only the seen times span both.
    """
    values = [c for c in DIMENSION_COLUMNS if c not in (*KEY, "first_seen_at", "last_seen_at", "current_snapshot_id")]
    both = legacy.select(*DIMENSION_COLUMNS, F.lit(0).alias("_stored")).unionByName(stored.select(*DIMENSION_COLUMNS, F.lit(1).alias("_stored")))
    merged = both.groupBy(*KEY).agg(
        F.max_by(F.struct(*values), "_stored").alias("_row"),
        F.min("first_seen_at").alias("first_seen_at"), F.max("last_seen_at").alias("last_seen_at"),
    )
    # Within a listing, ids grow with the version.
    newest = snapshots.groupBy(*KEY).agg(F.max("snapshot_id").alias("current_snapshot_id"))
    return merged.join(newest, KEY, "left").select("*", "_row.*").select(*DIMENSION_COLUMNS)
