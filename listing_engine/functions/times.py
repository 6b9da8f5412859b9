"""Times as UTC text and back, whatever the session's time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of


def _without_zone(c) -> Column:
    """The UTC date and time of a timestamp, without a zone."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_of(c)), start)


def utc_date_text(c) -> Column:
    """``yyyy-MM-dd`` in UTC."""
    return F.substring(_without_zone(c).cast("string"), 1, 10)


def utc_text(c) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSSSS`` in UTC."""
    text = _without_zone(c).cast("string")
    micros = F.lpad(F.pmod(F.unix_micros(col_of(c)), F.lit(1_000_000)).cast("string"), 6, "0")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."), micros)


def utc_timestamp(c) -> Column:
    """A timestamp from text; text without a zone is UTC.  NULL if it is no time."""
    c = col_of(c).cast("string")
    tries = [F.concat(c, F.lit(end)).try_cast("timestamp") for end in ("Z", "T00:00:00Z")]
    return F.coalesce(*tries, c.try_cast("timestamp"))
