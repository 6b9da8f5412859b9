"""Integrity of the stored tables: constraint report and cascading deletes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["offering_type", "listing_id"]
INT32_MAX = 2147483647
DECIMAL_10_2_LIMIT = 100000000  # exclusive bound of DECIMAL(10,2)

# Columns each stored table must fill.
REQUIRED = {
    "listing_dim": ["offering_type", "listing_id", "first_seen_at", "last_seen_at"],
    "snapshot_history": ["snapshot_id", "listing_id", "offering_type", "version", "snapshot_ts", "row_hash", "details_jsonb"],
    "refresh_queue": ["offering_type", "listing_id", "next_update_ts"],
    "image_catalog": ["image_url", "listing_id", "offering_type"],
}


def _dup_rows(df: DataFrame, keys: list[str], flag: str) -> DataFrame:
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*keys, F.lit(True).alias(flag))
    return df.join(counts, keys, "left")


def _report(table: str, rule: str, df: DataFrame, bad: Column) -> DataFrame:
    return df.agg(F.count_if(bad).alias("violations")).select(
        F.lit(table).alias("table"), F.lit(rule).alias("rule"), F.col("violations").cast("bigint")
    )


def check_constraints(listings: DataFrame, snapshots: DataFrame, queue: DataFrame, images: DataFrame) -> DataFrame:
    """One row per (table, rule) with at least one violation, and the offending row count.

    Rules: ``dup_key`` (rows sharing a key), ``orphan`` (rows whose listing is
    not in the dimension; pointers to no snapshot), ``not_null`` (a required
    column is NULL) and ``too_large`` (ids beyond 32 bits, prices or areas
    beyond DECIMAL(10,2)).
    """
    tables = {"listing_dim": listings, "snapshot_history": snapshots, "refresh_queue": queue, "image_catalog": images}
    reports = []
    dim_keys = listings.select(*KEY).distinct().withColumn("_in_dim", F.lit(True))

    dups = {
        "listing_dim": [KEY], "refresh_queue": [KEY], "image_catalog": [["image_url"]],
        "snapshot_history": [["snapshot_id"], ["offering_type", "listing_id", "row_hash"]],
    }
    for name, keysets in dups.items():
        df = tables[name]
        flags = []
        for i, keys in enumerate(keysets):
            df = _dup_rows(df, keys, f"_dup{i}")
            flags.append(F.coalesce(F.col(f"_dup{i}"), F.lit(False)))
        reports.append(_report(name, "dup_key", df, reduce(lambda a, b: a | b, flags)))

    for name in ("snapshot_history", "refresh_queue", "image_catalog"):
        df = tables[name].join(dim_keys, KEY, "left")
        reports.append(_report(name, "orphan", df, F.col("_in_dim").isNull()))
    snap_ids = snapshots.select(F.col("snapshot_id").alias("current_snapshot_id")).distinct().withColumn("_hit", F.lit(True))
    pointed = listings.join(snap_ids, "current_snapshot_id", "left")
    reports.append(_report("listing_dim", "orphan", pointed, F.col("current_snapshot_id").isNotNull() & F.col("_hit").isNull()))

    for name, cols in REQUIRED.items():
        df = tables[name]
        bad = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols if c in df.columns])
        reports.append(_report(name, "not_null", df, bad))

    def big(c):
        return F.coalesce(F.abs(F.col(c).cast("double")) >= DECIMAL_10_2_LIMIT, F.lit(False))

    def wide_id(c):
        return F.coalesce((F.col(c) > INT32_MAX) | (F.col(c) < -INT32_MAX - 1), F.lit(False))

    reports.append(_report("listing_dim", "too_large", listings, wide_id("listing_id") | big("living_area") | big("plot_area")))
    reports.append(_report("snapshot_history", "too_large", snapshots, wide_id("listing_id") | big("price")))
    reports.append(_report("refresh_queue", "too_large", queue, wide_id("listing_id")))
    reports.append(_report("image_catalog", "too_large", images, wide_id("listing_id")))
    return reduce(DataFrame.unionByName, reports).where("violations > 0")


def delete_cascade(
    listings: DataFrame, snapshots: DataFrame, queue: DataFrame, images: DataFrame,
    listing_keys: DataFrame, snapshot_ids: DataFrame,
) -> dict[str, DataFrame]:
    """Delete listings (with their snapshots and queue rows) and snapshots.

    Pointers to deleted snapshots become NULL; images stay.  Returns the four
    tables after the deletes.
    """
    gone_l = listing_keys.select(*KEY).distinct()
    gone_s = snapshot_ids.select("snapshot_id").distinct()
    snaps = snapshots.join(gone_l, KEY, "left_anti").join(gone_s, "snapshot_id", "left_anti")
    dim = listings.join(gone_l, KEY, "left_anti")
    removed_ptr = gone_s.select(F.col("snapshot_id").alias("current_snapshot_id"), F.lit(True).alias("_gone"))
    dim = dim.join(removed_ptr, "current_snapshot_id", "left").withColumn(
        "current_snapshot_id", F.when(F.col("_gone").isNull(), F.col("current_snapshot_id"))
    ).select(*listings.columns)
    q = queue.join(gone_l, KEY, "left_anti").select(*queue.columns)
    return {"snapshot_history": snaps.select(*snapshots.columns), "listing_dim": dim, "refresh_queue": q, "image_catalog": images}
