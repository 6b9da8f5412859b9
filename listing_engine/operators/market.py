"""Figures about the market: how long homes stay there, and what a month looked like."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import slug
from ..functions.times import utc_date_text
from .extract import TOMBSTONE_STATUS
from .history import KEY, consolidate_price, position
from .refresh import is_active


def listing_states(snapshots: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per listing its recorded states in order, how long each one held, and its time on the market.

    A state holds until the next one begins, the last one until the listing was last
    seen; that is NULL for a listing the dimension lacks.  Times are whole seconds.
    Neighbouring states with equal values stay apart.  Snapshots are recorded
    changes, so a listing has few of them however often it was seen.
    """
    order = ["snapshot_ts", "version", "snapshot_id"]
    seen = dimension.select(*KEY, F.unix_micros("last_seen_at").alias("_last_seen"))
    listed = snapshots.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct(*order, "status", "price"))).alias("_states"))

    def with_time(state, i):
        begin = F.unix_micros(state["snapshot_ts"])
        following = F.unix_micros(F.get("_states", i + 1)["snapshot_ts"])
        until = F.when(i + 1 < F.size("_states"), following).when(F.col("_last_seen").isNotNull(), F.greatest("_last_seen", begin))
        held = F.floor((until - begin) / F.lit(1_000_000)).cast("bigint")
        return F.struct(state["version"].alias("version"), state["snapshot_ts"].alias("snapshot_ts"),
                        state["status"].alias("status"), state["price"].alias("price"), held.alias("held_seconds"))

    def add(total, state):
        counts = F.coalesce(is_active(state["status"]), F.lit(False))
        return total + F.when(counts, F.coalesce(state["held_seconds"], F.lit(0))).otherwise(0)

    timed = listed.join(seen, KEY, "left").select(*KEY, F.transform("_states", with_time).alias("states"))
    return timed.withColumn("on_market_seconds", F.aggregate("states", F.lit(0).cast("bigint"), add))


def market_figures(obs: DataFrame) -> DataFrame:
    """Monthly figures per offering and city: homes on the market, new ones and median prices.

    A listing counts in the (UTC) months in which it was observed, with the status and
    price of its last observation there.  City and floor area come from the latest
    observation so far that has listing fields.  New are those of the counted listings
    that were never observed before that month.  Repeated rows change nothing.

    Observations are first reduced to one row per listing and month, partly before
    the shuffle, so a listing observed very often is a few short rows for later steps.
    """
    rows = consolidate_price(obs).select(
        *KEY, position().alias("_pos"), F.trunc(utc_date_text("observed_at").cast("date"), "month").alias("month"),
        F.struct("status", "price_value").alias("state"), F.struct("address_city", "floor_area").alias("home"),
        F.col("property_type").isNotNull().alias("_listed"),
    )
    monthly = rows.groupBy(*KEY, "month").agg(
        F.max_by("state", "_pos").alias("state"), F.max_by("home", F.when(F.col("_listed"), F.col("_pos"))).alias("home")
    )
    by_month = Window.partitionBy(*KEY).orderBy("month")
    monthly = monthly.withColumn("home", F.last("home", ignorenulls=True).over(by_month)).withColumn("nth", F.row_number().over(by_month))
    price, area = F.col("state.price_value").cast("double"), F.col("home.floor_area")
    return (
        monthly.where(is_active(F.col("state.status")))
        .groupBy("offering_type", slug(F.col("home.address_city")).alias("city"), "month")
        .agg(
            F.count("*").alias("listings"),
            F.count_if(F.col("nth") == 1).alias("new_listings"),
            F.median(price).alias("median_price"),
            F.median(F.when(area > 0, price / area)).alias("median_price_per_m2"),
        )
    )


def time_on_market(obs: DataFrame) -> DataFrame:
    """How long homes stay listed, per offering and city: a survival curve over days.

    A stay runs from a listing's first sighting on the market to the first one after its
    last there.  If none follows, the home was still listed when last seen.  Such stays
    count among those at risk up to their length, but not as gone, so that recent homes
    don't make the market look faster than it is.

    Returns one row per length at which a stay ended: how many lasted at least that long,
    how many ended then, and the estimated share of homes listed for longer (Kaplan-Meier).
    """
    active = F.coalesce(is_active(F.col("status")), F.lit(False))
    rows = obs.select(*KEY, position().alias("_pos"), "status", active.alias("_active"), "address_city", "property_type")
    stays = rows.groupBy(*KEY).agg(
        F.min(F.when(F.col("_active"), F.col("_pos"))).alias("_first"),
        F.max(F.when(F.col("_active"), F.col("_pos"))).alias("_last"),
        F.max_by(slug("address_city"), F.when(F.col("property_type").isNotNull(), F.col("_pos"))).alias("city"),
    ).where("_first IS NOT NULL")
    off_market = rows.where(~F.col("_active") & (F.col("status") != TOMBSTONE_STATUS)).select(*KEY, "_pos")
    ends = off_market.join(stays.select(*KEY, "_last"), KEY).where("_pos > _last").groupBy(*KEY).agg(F.min("_pos").alias("_end"))
    until = utc_date_text(F.coalesce("_end.at", "_last.at"))
    by_length = (
        stays.join(ends, KEY, "left")
        .groupBy("offering_type", "city", F.date_diff(until, utc_date_text("_first.at")).alias("days"))
        .agg(F.count("*").alias("_stays"), F.count("_end").alias("gone"))
    )
    group = Window.partitionBy("offering_type", "city")
    by_length = by_length.withColumn("at_risk", F.sum("_stays").over(group.orderBy(F.desc("days")))).where("gone > 0")
    share = F.product(1 - F.col("gone") / F.col("at_risk")).over(group.orderBy("days"))
    return by_length.select("offering_type", "city", "days", "at_risk", "gone", share.alias("share_listed"))
