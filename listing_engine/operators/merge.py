"""Joining detail records to the listing rows of the same run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import LISTING_COLUMNS
from .extract import latest_capture

# Detail columns added to a listing row; status and energy label replace the listing's.
MERGED_DETAIL_COLUMNS = [
    "price", "deposit", "living_area", "external_area", "volume", "house_type", "construction_year", "balcony",
    "storage", "parking", "insulation", "heating", "hot_water", "description", "listed_since", "date_of_rental",
    "term",
]


def merge_details(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Listing rows with the cleaned detail record of the same run, offering and id.

    The detail wins on status and energy label even when its value is NULL;
    unmatched rows keep the listing's values and get NULL detail columns.  The
    detail price is added as ``price``; ``rent_price``/``asking_price`` stay.
    ``details`` must hold ``captured_at`` so the latest capture is used.
    """
    latest = latest_capture(details, ["run_id", "offering_type", "listing_id"])
    d = latest.select(
        "run_id", "offering_type", F.col("listing_id").alias("id"), F.lit(True).alias("_matched"),
        F.col("status").alias("_d_status"), F.col("energy_label").alias("_d_label"), *MERGED_DETAIL_COLUMNS,
    )
    joined = listings.join(d, ["run_id", "offering_type", "id"], "left")
    matched = F.col("_matched").isNotNull()
    out_cols = []
    for c in LISTING_COLUMNS:
        if c in ("seq", "hit_pos"):
            continue
        if c == "id":
            out_cols.append(F.col("id").alias("listing_id"))
        elif c == "status":
            out_cols.append(F.when(matched, F.col("_d_status")).otherwise(F.col("status")).alias("status"))
        elif c == "energy_label":
            out_cols.append(F.when(matched, F.col("_d_label")).otherwise(F.col("energy_label")).alias("energy_label"))
        else:
            out_cols.append(F.col(c))
    return joined.select(*out_cols, *MERGED_DETAIL_COLUMNS)
