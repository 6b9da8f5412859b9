"""JSON text built from columns with a fixed key order.

``to_json`` on a struct keeps declaration order, drops NULL fields unless told
otherwise and prints large doubles with an exponent.  Documents whose bytes
feed a digest need an exact form, so they are assembled here from quoted
strings and plain-number text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, IntegralType, NumericType, StringType

from .numbers import plain_number_text
from .text import col_of


def json_string(c) -> Column:
    """The JSON string literal for a text value, or ``null``."""
    c = col_of(c).cast("string")
    quoted = F.to_json(F.array(c))
    return F.when(c.isNull(), F.lit("null")).otherwise(F.regexp_extract(quoted, r"(?s)^\[(.*)\]$", 1))


def json_value(c, data_type: DataType, as_text: bool = False) -> Column:
    """The JSON text of one value of the given type.

    Numbers are written in plain decimal notation; with ``as_text`` every value
    becomes a JSON string (``"1500.0"``, ``"true"``).  NULL gives ``null``.
    """
    c = col_of(c)
    if isinstance(data_type, IntegralType):
        text = c.cast("string")
        rendered = json_string(text) if as_text else text
    elif isinstance(data_type, NumericType):
        text = plain_number_text(c)
        rendered = json_string(text) if as_text else F.coalesce(text, F.lit("null"))
    elif isinstance(data_type, BooleanType):
        text = F.when(c, F.lit("true")).when(~c, F.lit("false"))
        rendered = json_string(text) if as_text else F.coalesce(text, F.lit("null"))
    elif isinstance(data_type, StringType):
        rendered = json_string(c)
    else:
        rendered = F.coalesce(F.to_json(c), F.lit("null"))
    return F.when(c.isNull(), F.lit("null")).otherwise(rendered)


def json_object(pairs: Iterable[tuple[str, Column]]) -> Column:
    """``{"k1":v1,"k2":v2}`` from (key, JSON text) pairs, in the given order."""
    parts = [F.concat(F.lit(f'"{key}":'), value) for key, value in pairs]
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))
