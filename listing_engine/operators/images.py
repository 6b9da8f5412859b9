"""Image manifest of listing thumbnails and the image catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import IMAGE_COLUMNS, IMAGE_SIZES


def thumbnail_url(thumb_id, base: str, size: str = "medium"):
    """``<base>/aaa/bbb/rest_<WxH>.jpg`` from the id zero-padded to nine digits."""
    p = F.format_string("%09d", thumb_id)
    return F.concat(
        F.lit(base.rstrip("/") + "/"), F.substring(p, 1, 3), F.lit("/"), F.substring(p, 4, 3), F.lit("/"),
        F.substring(p, 7, 1 << 30),
        F.lit(f"_{IMAGE_SIZES[size]}.jpg"),
    )


def image_manifest(listings: DataFrame, base: str, size: str = "medium", root: str = "images") -> DataFrame:
    """One row per thumbnail of the first sighting of each listing.

    ``listings`` are conformed listings (a ``listing`` struct plus capture
    columns).  The local path is ``<root>/<municipality><street>
    <postcode><number>/<thumbnail id>.jpg``.
    """
    if size not in IMAGE_SIZES:
        raise ValueError(f"size must be one of {sorted(IMAGE_SIZES)}")
    w = Window.partitionBy("offering_type", "_id").orderBy("seq", "hit_pos")
    first = (
        listings.withColumn("_id", F.col("listing.id")).withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1").drop("_rn")
    )
    addr = F.col("listing.address")
    thumbs = first.select(
        "offering_type", F.col("_id").alias("listing_id"), "seq",
        F.concat(addr["municipality"], addr["street_name"], F.lit(" "), addr["postal_code"], addr["house_number"]).alias("_folder"),
        F.posexplode(F.col("listing.thumbnail_id")).alias("thumb_pos", "thumbnail_id"),
    )
    return thumbs.select(
        "offering_type", "listing_id", F.col("thumb_pos").cast("int"), "thumbnail_id",
        thumbnail_url(F.col("thumbnail_id"), base, size).alias("image_url"),
        F.concat(F.lit(root.rstrip("/") + "/"), F.col("_folder"), F.lit("/"), F.col("thumbnail_id").cast("string"), F.lit(".jpg")).alias("local_path"),
        "seq",
    )


def register_images(catalog: DataFrame, manifest: DataFrame) -> DataFrame:
    """The catalog plus manifest rows whose URL is new.

    Rows without id, offering or URL are dropped; a URL seen several times
    goes to the earliest sighting, then the lowest id.  New rows have no
    download time yet.
    """
    usable = manifest.where(
        F.col("listing_id").isNotNull() & F.col("offering_type").isNotNull() & F.col("image_url").isNotNull()
    )
    pick = usable.groupBy("image_url").agg(
        F.min_by(F.struct("listing_id", "offering_type", "local_path"), F.struct("seq", "listing_id")).alias("r")
    ).select("image_url", "r.*")
    new = pick.join(catalog.select("image_url"), "image_url", "left_anti").withColumn(
        "downloaded_at", F.lit(None).cast("timestamp")
    )
    return catalog.select(*IMAGE_COLUMNS).unionByName(new.select(*IMAGE_COLUMNS))
