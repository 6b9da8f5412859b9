"""Alerts for saved searches: one for each listing, when it first matches."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.saved_searches import check_searches, match_searches
from ..operators.search import listing_rows
from ..schemas import OBSERVATION_DDL
from .jobs import committed_batches, read_folder_stream

ALERTS_DDL = (
    "search_id BIGINT, offering_type STRING, listing_id BIGINT, seq BIGINT, observed_at TIMESTAMP, status STRING, "
    "price_value DOUBLE"
)
ALERT_COLUMNS = [part.split()[0] for part in ALERTS_DDL.split(", ")]
KEY = ALERT_COLUMNS[:3]


def _alert_writer(output: str, searches: DataFrame):
    """Write each batch's new alerts to a folder of its own, which a replay of the batch replaces."""
    checked = check_searches(searches)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        matches = match_searches(listing_rows(batch).where("listing_id <> 0"), checked, F.col("observed_at"))
        price = F.when(F.col("offering_type") == "rent", F.col("rent_price")).otherwise(F.col("asking_price"))
        alert = F.struct(*[price.alias(c) if c == "price_value" else F.col(c) for c in ALERT_COLUMNS if c not in KEY])
        first = matches.groupBy(*KEY).agg(F.min_by(alert, "seq").alias("alert")).select(*KEY, "alert.*")
        earlier = [os.path.join(output, f"batch={b}") for b in committed_batches(spark, output) if b < batch_id]
        if earlier:
            first = first.join(spark.read.schema(ALERTS_DDL).parquet(*earlier).select(*KEY), KEY, "left_anti")
        first.write.mode("overwrite").parquet(os.path.join(output, f"batch={batch_id}"))
    return write


def start_alert_stream(
    spark: SparkSession, path: str, searches: DataFrame, output: str, checkpoint: str, max_files: int | None = 1, available_now: bool = True
) -> StreamingQuery:
    """Watch observations as they land and write each search's new alerts to ``output``, batch by batch.

    A search that has had its alert for a listing in an earlier batch gets none again, so later
    matches, replayed batches and restarts from the checkpoint add nothing.  Files are expected in
    order of ``seq``.  The age of a publication counts back from the time of observation.
    """
    observations = read_folder_stream(spark, path, OBSERVATION_DDL, max_files)
    writer = observations.writeStream.foreachBatch(_alert_writer(output, searches)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """All alerts that a stream has written so far."""
    return spark.read.schema(ALERTS_DDL).parquet(output).select(*ALERT_COLUMNS)
