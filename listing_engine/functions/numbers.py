"""Numeric cleaning of display text and plain decimal rendering of numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

# Characters deleted before a display value is converted: the euro sign, dots,
# commas, white space, ASCII letters, slashes and superscript two and three.
_DISPLAY_NOISE = r"(?U)[€.,\sA-Za-z/²³]"


def clean_numeric(c, to_type: str = "double") -> Column:
    """Turn display text such as ``€ 1.250 /month`` into a number.

    The noise characters are deleted and the rest converted; an empty rest or
    one that is not a plain number gives NULL.  Decimals are therefore lost:
    ``€ 1.250,50`` gives 125050 and ``118 m2`` gives 1182.
    """
    rest = F.regexp_replace(col_of(c), _DISPLAY_NOISE, "")
    plain = rest.rlike(r"^[+-]?[0-9]+$")
    return F.when(plain, rest.try_cast(to_type))


def plain_range(c) -> Column:
    """True where Spark prints the double without an exponent (1e-3 <= |x| < 1e7, or 0)."""
    c = col_of(c)
    a = F.abs(c)
    return c.isNull() | (c == 0) | ((a >= F.lit(1e-3)) & (a < F.lit(1e7)))


def plain_number_text(c) -> Column:
    """Render a number in plain decimal notation, never with an exponent.

    ``1500.0`` gives ``"1500.0"`` and ``1.0E7`` gives ``"10000000.0"``: the
    value goes through a decimal, trailing zeros are dropped and one digit is
    kept after the point.  Values below 1 keep up to 38 decimals.  Only values
    that no decimal can hold fall back to Spark's own rendering.
    """
    c = col_of(c)
    as_decimal = F.when(F.abs(c) < 1, c.try_cast("decimal(38,38)").cast("string")).otherwise(c.try_cast("decimal(38,9)").cast("string"))
    trimmed = F.regexp_replace(F.regexp_replace(as_decimal, r"0+$", ""), r"\.$", ".0")
    slow = F.coalesce(trimmed, c.cast("string"))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(plain_range(c), c.cast("string")).otherwise(slow)


def to_price(c) -> Column:
    """DECIMAL(10,2), rounded half up; NULL when too large."""
    return col_of(c).try_cast("decimal(10,2)")
