"""A stored table as a stream: its rows land in order, part by part, and the stream catches up."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.tables import spread

# Each part is one micro-batch on all cores, however many files the table has.
REPLAY_PARTS = 3


def parts_in_order(table: DataFrame, order: Column, parts: int = REPLAY_PARTS) -> list[DataFrame]:
    """The table cut into at most ``parts`` consecutive ranges of ``order`` (a whole number), of about equal size.

    Every row is in exactly one part; rows without a value are in the first.
    """
    shares = [i / parts for i in range(1, parts)]
    bounds = sorted(set(table.agg(F.percentile_approx(order, shares)).first()[0] or [])) if shares else []
    place = F.lit(0)
    for bound in bounds:
        place = place + F.coalesce(order > bound, F.lit(False)).cast("int")
    return [table.where(place == i) for i in range(len(bounds) + 1)]


def replay(table: DataFrame, order: Column, feed: str, start: Callable[[], StreamingQuery], parts: int = REPLAY_PARTS) -> None:
    """Land a stored table in the folder ``feed`` in order, and let the stream catch up after each part.

    Files of a stored table may hold any rows, and streams that keep state would take those
    of a later file as late.  ``start`` starts the stream over ``feed``; it resumes from its
    checkpoint each time and ends when it has read all that landed.
    """
    for part in parts_in_order(table, order, parts):
        spread(part, "seq").write.mode("append").parquet(feed)
        start().awaitTermination()
