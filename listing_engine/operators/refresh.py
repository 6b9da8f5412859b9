"""The refresh queue: which listings are due for another look, and when.

A listing is active when its current status contains "available" or
"beschikbaar" in any case, so "Unavailable" counts as active.  A NULL status
is neither added nor removed.  Callers may pass another predicate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import QUEUE_COLUMNS

KEY = ["offering_type", "listing_id"]
# Status words that mark a listing as on the market.
ACTIVE_WORDS = ["available", "beschikbaar"]


def is_active(status: Column) -> Column:
    """Default activity test; NULL for a NULL status."""
    lowered = F.lower(status)
    out = None
    for word in ACTIVE_WORDS:
        test = lowered.contains(word)
        out = test if out is None else (out | test)
    return out


def current_status(dimension: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``(offering_type, listing_id, status)`` through the current snapshot pointer.

    Listings whose pointer is NULL or dangling are absent.
    """
    dim = dimension.select(*KEY, F.col("current_snapshot_id").alias("snapshot_id")).where(
        F.col("snapshot_id").isNotNull()
    )
    return dim.join(snapshots.select("snapshot_id", "status"), "snapshot_id", "inner").select(*KEY, "status")


def enqueue_active(
    queue: DataFrame,
    dimension: DataFrame,
    snapshots: DataFrame,
    as_of: dt.datetime,
    days: int = 7,
    active: Callable[[Column], Column] = is_active,
) -> tuple[DataFrame, DataFrame]:
    """The queue plus active listings not yet queued, due ``days`` after ``as_of``.

    Queued due times stay.  Returns the new queue and the added rows.
    """
    due = F.lit(as_of).cast("timestamp") + F.make_dt_interval(F.lit(days))
    status = current_status(dimension, snapshots)
    candidates = status.where(active(F.col("status"))).select(*KEY).distinct()
    added = candidates.join(queue.select(*KEY), KEY, "left_anti").withColumn("next_update_ts", due)
    added = added.select(*QUEUE_COLUMNS)
    return queue.select(*QUEUE_COLUMNS).unionByName(added), added


def evict_inactive(
    queue: DataFrame,
    dimension: DataFrame,
    snapshots: DataFrame,
    active: Callable[[Column], Column] = is_active,
) -> tuple[DataFrame, DataFrame]:
    """The queue without listings whose known current status is not active, and the removed rows."""
    status = current_status(dimension, snapshots)
    inactive = status.where(F.col("status").isNotNull() & ~active(F.col("status"))).select(*KEY).distinct()
    kept = queue.join(inactive, KEY, "left_anti").select(*QUEUE_COLUMNS)
    removed = queue.join(inactive, KEY, "left_semi").select(*QUEUE_COLUMNS)
    return kept, removed


def maintain_queue(
    queue: DataFrame,
    dimension: DataFrame,
    snapshots: DataFrame,
    as_of: dt.datetime,
    days: int = 7,
    active: Callable[[Column], Column] = is_active,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Enqueue, then evict.  Returns the new queue, the added and the removed rows."""
    grown, added = enqueue_active(queue, dimension, snapshots, as_of, days, active)
    kept, removed = evict_inactive(grown, dimension, snapshots, active)
    return kept, added, removed


def claim_due(queue: DataFrame, as_of: dt.datetime, limit: int | None = 100) -> tuple[DataFrame, DataFrame]:
    """Up to ``limit`` due listings per offering (None: all), and the queue without them.

    Due means ``next_update_ts <= as_of``; the earliest due come first, ties
    by id.  The row-number filter is planned as a per-partition group limit
    before the shuffle, so only ``limit`` rows per offering leave each task.
    """
    is_due = F.col("next_update_ts") <= F.lit(as_of).cast("timestamp")
    due = queue.where(is_due)
    if limit is None:
        return due.select(*QUEUE_COLUMNS), queue.where(~is_due | is_due.isNull()).select(*QUEUE_COLUMNS)
    w = Window.partitionBy("offering_type").orderBy("next_update_ts", "listing_id")
    claimed = due.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= limit).select(*QUEUE_COLUMNS)
    rest = queue.join(claimed.select(*KEY), KEY, "left_anti").select(*QUEUE_COLUMNS)
    return claimed, rest
