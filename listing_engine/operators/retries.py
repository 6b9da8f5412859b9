"""Which detail pages have to be fetched again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .history import KEY


def pages_to_retry(sightings: DataFrame, captures: DataFrame, url_template: str) -> DataFrame:
    """Listings without a usable newest capture, why, and where their page is.

    ``sightings`` are flat listing rows, ``captures`` are captured pages with their
    ``capture_state``.  The reason is ``missing`` for a listing that was sighted but never
    captured, else the state of its newest capture.  ``failures`` counts the captures
    since the last good one.  The address is that of the latest sighting, or one made
    from ``url_template`` (a ``%d`` pattern) if that has none.

    Captures are read twice, so pass a frame without markup that is cheap to read.  A
    listing with very many captures is reduced before each shuffle.
    """
    tries = captures.select(*KEY, "capture_state", F.struct("captured_at", "seq").alias("_pos"))
    newest = tries.groupBy(*KEY).agg(
        F.max_by("capture_state", "_pos").alias("reason"), F.max("_pos").alias("_newest"),
        F.max(F.when(F.col("capture_state") == "ok", F.col("_pos"))).alias("_good"),
    )
    failing = newest.where("reason <> 'ok'").select(*KEY, "_good")
    failures = tries.join(failing, KEY).where("_good IS NULL OR _pos > _good").groupBy(*KEY).agg(F.count("*").alias("failures"))
    seen = sightings.where("id IS NOT NULL").groupBy("offering_type", F.col("id").alias("listing_id")).agg(
        F.max_by("detail_url", F.struct("crawl_date", "seq")).alias("_url")
    )
    wanted = newest.join(seen, KEY, "full").where("reason IS NULL OR reason <> 'ok'").join(failures, KEY, "left")
    return wanted.select(
        *KEY, F.coalesce("reason", F.lit("missing")).alias("reason"), F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
        F.col("_newest.captured_at").alias("last_try"),
        F.coalesce(F.when(F.col("_url") != "", F.col("_url")), F.format_string(url_template, "listing_id")).alias("uri"),
    )
