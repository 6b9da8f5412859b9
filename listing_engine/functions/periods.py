"""Construction periods of the search, from a year or a year range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import CONSTRUCTION_PERIODS, UNKNOWN_PERIOD
from .text import col_of


def period_of(year) -> Column:
    """The period holding a construction year; NULL gives ``unknown``."""
    year = col_of(year)
    expr = F.when(year.isNull(), F.lit(UNKNOWN_PERIOD))
    for name, lo, hi in CONSTRUCTION_PERIODS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (year >= lo)
        if hi is not None:
            cond = cond & (year <= hi)
        expr = expr.when(cond, F.lit(name))
    return expr


def _period_table() -> Column:
    return F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit(lo).cast("int").alias("lo"), F.lit(hi).cast("int").alias("hi"))
        for name, lo, hi in CONSTRUCTION_PERIODS
    ])


def periods_touching(start, end) -> Column:
    """The ordered periods whose years overlap ``[start, end]``.

    A NULL bound or a reversed range touches none.
    """
    start, end = col_of(start), col_of(end)
    touching = F.filter(
        _period_table(),
        lambda p: (F.coalesce(p["lo"], start) <= end) & (F.coalesce(p["hi"], end) >= start),
    )
    names = F.transform(touching, lambda p: p["name"])
    return F.when(start.isNull() | end.isNull() | (start > end), F.array().cast("array<string>")).otherwise(names)
