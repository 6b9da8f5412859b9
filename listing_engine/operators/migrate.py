"""Backfilling the dimension and history from the legacy append-only log.

The legacy log has one listing row per sighting and detail rows that point at
a sighting (``listing_record_id``).  Its times carry no zone and are read as
UTC, whatever the session's time zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.jsonenc import json_object, json_value
from ..functions.times import utc_timestamp
from ..schemas import DIMENSION_COLUMNS, SNAPSHOT_ID_FACTOR, STATIC_TYPES
from .chunked import CHUNK, carry_across_chunks, with_chunks

# The static columns the legacy log has; a listing's "address group".
LEGACY_STATIC = [
    "property_type", "address_street", "address_number", "address_suffix", "address_postal_code",
    "address_city", "address_province", "address_country",
]
# Detail fields kept in a backfilled snapshot's JSON document, in this order.
LEGACY_DOCUMENT_FIELDS = ["construction_year", "deposit", "living_area", "volume", "house_type", "description", "listed_since"]
# Log columns kept beside a backfilled snapshot.
LEGACY_EXTRA = ["floor_area", "plot_area", "number_of_rooms", "energy_label"]


def backfill_listings(legacy: DataFrame) -> DataFrame:
    """One dimension row per legacy id, from its earliest address group.

    Sightings are grouped by id and the eight static columns (NULLs group
    together); the group with the earliest first sighting wins, ties by the
    lowest record id, and the seen times cover that group only.  The
    grouping is combined per map task, so an id with many sightings costs
    one row per task and group.
    """
    groups = legacy.groupBy("offering_type", "property_id", *LEGACY_STATIC).agg(
        F.min("created_at").alias("_first"), F.max("created_at").alias("_last"), F.min("record_id").alias("_rec")
    )
    w = Window.partitionBy("offering_type", "property_id").orderBy("_first", "_rec")
    best = groups.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return best.select(
        "offering_type", F.col("property_id").alias("listing_id"), *LEGACY_STATIC,
        utc_timestamp("_first").alias("first_seen_at"), utc_timestamp("_last").alias("last_seen_at"),
    )


def legacy_price(offering: str = "offering_type") -> Column:
    return F.when(F.col(offering) == "buy", F.col("asking_price")).otherwise(F.col("rent_price"))


def legacy_hash(status: Column, price: Column, description: Column) -> Column:
    """MD5 of status, price with two decimals and description, NULLs skipped."""
    price_text = F.when(price.isNotNull(), F.format_string("%.2f", price))
    return F.md5(F.concat_ws("", status, price_text, description))


def backfill_snapshots(legacy: DataFrame, details: DataFrame) -> DataFrame:
    """One snapshot per distinct (listing, legacy hash), versions in time order.

    Sightings are joined to their detail rows on the sighting's record id
    (orphan details are unused).  Among equal hashes the earliest sighting
    survives, then the lowest record ids.
    """
    d = details.select(
        F.col("listing_record_id").alias("record_id"), F.col("record_id").alias("_detail_rec"),
        *[F.col(c).alias(f"_d_{c}") for c in LEGACY_DOCUMENT_FIELDS],
    )
    joined = legacy.join(d, "record_id", "left")
    price = legacy_price()
    types = {f.name: f.dataType for f in details.schema.fields}
    doc = json_object((c, json_value(F.col(f"_d_{c}"), types[c])) for c in LEGACY_DOCUMENT_FIELDS)
    rows = joined.select(
        "offering_type", "property_id", "created_at", "record_id", "_detail_rec",
        legacy_hash(F.col("status"), price, F.col("_d_description")).alias("row_hash"),
        "status", price.alias("_price"), doc.alias("details_jsonb"), *LEGACY_EXTRA,
    )
    order = F.struct("created_at", "record_id", "_detail_rec")
    payload = F.struct(*[c for c in rows.columns if c not in ("offering_type", "property_id", "row_hash")])
    kept = rows.groupBy("offering_type", "property_id", "row_hash").agg(F.min_by(payload, order).alias("r"))
    kept = kept.select("offering_type", "property_id", "row_hash", "r.*")
    # Versions count states in time order.  A property with very many states
    # is numbered per day of creation (one window per property and day), and
    # the counts of its earlier days are carried in from a per-day summary.
    keys = ["offering_type", "property_id"]
    kept = with_chunks(kept.withColumn("_day", F.unix_date(F.to_date("created_at"))), "_day", 1)
    w = Window.partitionBy(*keys, CHUNK).orderBy("created_at", "record_id", "_detail_rec")
    kept = carry_across_chunks(kept.withColumn("_rank", F.row_number().over(w)), keys,
                               [F.count(F.lit(1)).alias("n")], {"n": "sum"})
    versioned = kept.withColumn("version", (F.coalesce(F.col("prior_n"), F.lit(0)) + F.col("_rank")).cast("int"))
    return versioned.select(
        "offering_type",
        (F.col("property_id") * F.lit(SNAPSHOT_ID_FACTOR) + F.col("version")).cast("bigint").alias("snapshot_id"),
        F.col("property_id").alias("listing_id"),
        "version",
        utc_timestamp("created_at").alias("snapshot_ts"),
        "row_hash",
        "status",
        F.col("_price").try_cast("decimal(10,2)").alias("price"),
        "details_jsonb",
        *LEGACY_EXTRA,
    )


def migrated_dimension(listings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The full dimension schema from backfilled listings, linked to the newest snapshot.

    Columns the legacy log lacks are NULL; the pointer is the snapshot with the
    latest time, ties to the highest version.
    """
    w = Window.partitionBy("offering_type", "listing_id").orderBy(F.col("snapshot_ts").desc(), F.col("version").desc())
    latest = (
        snapshots.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
        .select("offering_type", "listing_id", F.col("snapshot_id").alias("current_snapshot_id"))
    )
    dim = listings.join(latest, ["offering_type", "listing_id"], "left")
    cols = []
    for c in DIMENSION_COLUMNS:
        if c in dim.columns:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast(STATIC_TYPES.get(c, "bigint" if c == "last_seq" else "string")).alias(c))
    return dim.select(*cols)


def apply_updates(table: DataFrame, updates: DataFrame, key: str, as_of: dt.datetime | str) -> DataFrame:
    """Apply updates to a legacy table and stamp ``updated_at`` on every matched row.

    ``updates`` holds the key and the new values of some columns; a matched
    row takes them and ``updated_at = as_of`` even when nothing changes.
    Other rows are unchanged.
    """
    stamp = F.lit(str(as_of)[:19]).cast("timestamp_ntz") if not isinstance(as_of, dt.datetime) else F.lit(
        as_of.replace(tzinfo=None).isoformat(sep=" ")
    ).cast("timestamp_ntz")
    changed = [c for c in updates.columns if c != key]
    u = updates.select(key, *[F.col(c).alias(f"_u_{c}") for c in changed]).withColumn("_hit", F.lit(True))
    joined = table.join(u, key, "left")
    hit = F.col("_hit").isNotNull()
    cols = []
    for c in table.columns:
        if c in changed:
            cols.append(F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(hit, stamp).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)
