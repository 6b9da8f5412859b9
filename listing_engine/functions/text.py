"""Text helpers that treat every Unicode white-space character alike.

Spark's ``trim`` only strips spaces and plain ``\\s`` misses non-breaking
spaces, so these use ``(?U)\\s``, which matches the Unicode White_Space set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip leading and trailing white space of any kind; NULL stays NULL."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def collapse_ws(c) -> Column:
    """Replace every run of white space by one space, then trim."""
    return trim_ws(F.regexp_replace(col_of(c), r"(?U)\s+", " "))


def first_upper(c) -> Column:
    """Upper-case the first character only (``initcap`` would do every word)."""
    c = col_of(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 30))


def slug(c) -> Column:
    """Lower-case and turn every space into ``-``, as search areas are written."""
    return F.translate(F.lower(col_of(c)), " ", "-")


def python_slug(value: str) -> str:
    """The same slug for a literal parameter."""
    return value.lower().replace(" ", "-")
