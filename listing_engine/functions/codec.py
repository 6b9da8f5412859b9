"""Packed descriptions for export: zlib stream, then base64 without line breaks.

Spark has no zlib codec, so packing and unpacking are Arrow-batched pandas
UDFs calling the standard library.  Only non-empty text is packed, and only
rows flagged as compressed are unpacked.
"""

from __future__ import annotations

import base64
import sys
import zlib

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Ship this module's code with the UDFs, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pack_text(text: str | None) -> str | None:
    if not text:
        return text
    return base64.b64encode(zlib.compress(text.encode("utf-8"))).decode("ascii")


def unpack_text(packed: str | None) -> str | None:
    if packed is None:
        return None
    return zlib.decompress(base64.b64decode(packed)).decode("utf-8")


def _restore(packed: str | None, compressed: bool | None) -> str | None:
    return unpack_text(packed) if compressed else packed


@pandas_udf(StringType())
def pack_description(text: pd.Series) -> pd.Series:
    return text.map(pack_text, na_action="ignore")


@pandas_udf(StringType())
def unpack_description(packed: pd.Series, compressed: pd.Series) -> pd.Series:
    """Restore flagged rows only; a pandas UDF sees every row, even under ``when``."""
    return pd.Series([_restore(p, c) for p, c in zip(packed, compressed)], index=packed.index, dtype=object)
