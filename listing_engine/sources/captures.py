"""Readers for captured search responses and detail pages.

Both are read against a declared schema.  A body is decoded once into the
response structure; hits keep their ``_source`` as raw JSON text so that each
hit is checked on its own and one bad hit cannot spoil its page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import PAGES_DDL, RESPONSE_BODY_DDL, RESPONSES_DDL


def decode_responses(captures: DataFrame) -> DataFrame:
    """Add ``body_ok`` (the body is a JSON object) and ``decoded``.

    The body is parsed once: a body that is not a JSON object (truncated,
    empty, an array) lands in the corrupt-record field instead.
    """
    parsed = F.from_json(
        F.col("body"), RESPONSE_BODY_DDL + ", _corrupt STRING", {"columnNameOfCorruptRecord": "_corrupt"}
    )
    with_parsed = captures.withColumn("_parsed", parsed)
    body_ok = F.col("_parsed").isNotNull() & F.col("_parsed._corrupt").isNull()
    decoded = F.when(body_ok, F.struct(F.col("_parsed.responses").alias("responses")))
    return with_parsed.withColumn("body_ok", body_ok).withColumn("decoded", decoded).drop("_parsed")


def read_responses(spark: SparkSession, path: str, fmt: str = "parquet", spread_by: str | None = None) -> DataFrame:
    """Captured responses with run, order, offering, capture time, body and decoded body.

    With ``spread_by``, a scan with fewer splits than cores is hash-partitioned
    on that column before decoding, so the JSON work uses every core.
    """
    if fmt == "parquet":
        raw = spark.read.schema(RESPONSES_DDL).parquet(path)
    elif fmt == "json":
        raw = spark.read.schema(RESPONSES_DDL).json(path)
    else:
        raise ValueError(f"unsupported capture format {fmt!r}")
    if spread_by is not None:
        cores = spark.sparkContext.defaultParallelism
        if raw.rdd.getNumPartitions() < cores:
            raw = raw.repartition(cores, spread_by)
    return decode_responses(raw)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Captured detail pages by listing id, markup unchanged, with its length."""
    pages = spark.read.schema(PAGES_DDL).parquet(path)
    return pages.withColumn("n_chars", F.coalesce(F.length("html"), F.lit(0)).cast("int"))
