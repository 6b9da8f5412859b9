"""Streaming versions of the listing load, the run dedup and the history update.

Sources are folders of Parquet files read with a declared schema, a few files
per trigger.  Sinks are idempotent per micro-batch: each batch writes to a
folder named by its batch id (replaced on replay), or goes through Spark's
exactly-once file sink, so a restart from the checkpoint neither loses nor
repeats rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import ingest as I
from ..operators.chunked import DEFAULT_CHUNK_WIDTH
from ..plans.history_jobs import update_history
from ..schemas import DIMENSION_DDL, OBSERVATION_DDL, RESPONSES_DDL, SNAPSHOT_DDL
from ..sources.captures import decode_responses
from ..sources.files import child_names, is_dir


def read_folder_stream(spark: SparkSession, path: str, ddl: str, max_files: int | None = 1) -> DataFrame:
    """A Parquet folder (or one Parquet file) as a stream, oldest files first.

    A trigger takes up to ``max_files`` files, or with None all that have landed.
    """
    reader = spark.readStream.schema(ddl)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_dir(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _batch_writer(output: str):
    def write(hits: DataFrame, batch_id: int) -> None:
        # Kept for both writes, so that a body is decoded once.
        hits = hits.persist()
        listings = I.flatten_any(I.conform_listings(hits.where(F.col("valid"))))
        rejected = hits.where(~F.col("valid")).select(
            "run_id", "seq", "offering_type", "hit_pos", F.array_join("errors", ",").alias("errors_text")
        )
        listings.write.mode("overwrite").parquet(os.path.join(output, "listings", f"batch={batch_id}"))
        rejected.write.mode("overwrite").parquet(os.path.join(output, "rejected", f"batch={batch_id}"))
        hits.unpersist()
    return write


def start_listing_stream(
    spark: SparkSession, path: str, output: str, checkpoint: str, max_files: int | None = 1, available_now: bool = True
) -> StreamingQuery:
    """Decode responses as they land into ``<output>/listings``; rejects to ``<output>/rejected``."""
    captures = decode_responses(read_folder_stream(spark, path, RESPONSES_DDL, max_files))
    hits = I.validate_hits(I.explode_parsed_hits(captures))
    writer = hits.writeStream.foreachBatch(_batch_writer(output)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_listing_output(spark: SparkSession, output: str) -> DataFrame:
    """All listing rows a listing stream has written so far."""
    return spark.read.parquet(os.path.join(output, "listings")).drop("batch")


def start_dedup_stream(
    spark: SparkSession, path: str, output: str, checkpoint: str, delay: str = "1 hour",
    max_files: int | None = 1, available_now: bool = True,
) -> StreamingQuery:
    """One row per (run, offering, id) across micro-batches, state kept under a watermark.

    The watermark on the capture time bounds the dedup state; a run's pages
    arrive within minutes, well inside the delay.
    """
    captures = decode_responses(read_folder_stream(spark, path, RESPONSES_DDL, max_files))
    hits = I.validate_hits(I.explode_parsed_hits(captures))
    listings = I.conform_listings(hits.where(F.col("valid"))).select(
        "run_id", "offering_type", F.col("listing.id").alias("id"), "seq", "hit_pos", "captured_at"
    ).where(F.col("id").isNotNull())
    deduped = listings.withWatermark("captured_at", delay).dropDuplicatesWithinWatermark(["run_id", "offering_type", "id"])
    writer = (
        deduped.writeStream.format("parquet").outputMode("append")
        .option("path", output).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def committed_batches(spark: SparkSession, folder: str) -> list[int]:
    out = []
    for name in child_names(spark, folder):
        if name.startswith("batch="):
            if "_SUCCESS" in child_names(spark, os.path.join(folder, name)):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _stored_and_appended(spark: SparkSession, stored: str, appended_root: str, batches: list[int]) -> DataFrame:
    """Stored snapshots plus those of the given committed batches, as two scans."""
    snapshots = spark.read.schema(SNAPSHOT_DDL).parquet(stored)
    if batches:
        paths = [os.path.join(appended_root, f"batch={b}") for b in batches]
        snapshots = snapshots.unionByName(spark.read.schema(SNAPSHOT_DDL).parquet(*paths))
    return snapshots


# A history stream writes a full dimension every this many batches; reads
# merge at most this many per-batch deltas on top of the last full copy.
COMPACT_EVERY = 8
KEY = ["offering_type", "listing_id"]


def current_dimension(spark: SparkSession, state: str, dimension_path: str, before: int | None = None) -> DataFrame:
    """The dimension as committed by the batches before ``before`` (all when None).

    It is the last full copy (or the stored dimension) with the later
    per-batch deltas on top: per listing, the row of the latest batch wins.
    The merge is a partial aggregation, so no listing's rows meet in one task.
    """
    def committed(folder):
        return [b for b in committed_batches(spark, os.path.join(state, folder)) if before is None or b < before]

    fulls = committed("dimension_full")
    start = fulls[-1] if fulls else -1
    base_path = os.path.join(state, "dimension_full", f"batch={start}") if fulls else dimension_path
    base = spark.read.schema(DIMENSION_DDL).parquet(base_path)
    deltas = [b for b in committed("dimension") if b > start]
    if not deltas:
        return base
    parts = base.withColumn("_batch", F.lit(start))
    for b in deltas:
        delta = spark.read.schema(DIMENSION_DDL).parquet(os.path.join(state, "dimension", f"batch={b}"))
        parts = parts.unionByName(delta.withColumn("_batch", F.lit(b)))
    row = F.struct(*[c for c in base.columns if c not in KEY])
    latest = parts.groupBy(*KEY).agg(F.max_by(row, "_batch").alias("_row"))
    return latest.select(*KEY, "_row.*").select(*base.columns)


def _history_writer(state: str, dimension_path: str, snapshots_path: str, width: int, compact_every: int):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        snap_root = os.path.join(state, "snapshots")
        keys = batch.select(*KEY).where(F.col("listing_id").isNotNull()).distinct()
        dimension = current_dimension(spark, state, dimension_path, before=batch_id).join(keys, KEY, "left_semi")
        appended_batches = [b for b in committed_batches(spark, snap_root) if b < batch_id]
        snapshots = _stored_and_appended(spark, snapshots_path, snap_root, appended_batches).join(keys, KEY, "left_semi")
        upd = update_history(batch, dimension, snapshots, width=width)
        upd.appended.write.mode("overwrite").parquet(os.path.join(snap_root, f"batch={batch_id}"))
        upd.dimension.write.mode("overwrite").parquet(os.path.join(state, "dimension", f"batch={batch_id}"))
        if batch_id % compact_every == compact_every - 1:
            full = current_dimension(spark, state, dimension_path, before=batch_id + 1)
            full.write.mode("overwrite").parquet(os.path.join(state, "dimension_full", f"batch={batch_id}"))
    return apply


def start_history_stream(
    spark: SparkSession, path: str, dimension_path: str, snapshots_path: str, state: str, checkpoint: str,
    max_files: int | None = 1, available_now: bool = True, width: int = DEFAULT_CHUNK_WIDTH,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Apply an observation stream to history and dimension after each micro-batch.

    Batch ``n`` reads, for the listings it holds only, the dimension as the
    batches before it left it and the snapshots so far, and writes its own
    folders: the appended snapshots and the changed dimension rows (a delta),
    plus a full dimension every ``compact_every`` batches.  Its cost follows
    the batch, not the whole dimension.  A replayed batch rewrites exactly
    its own folders, so replays change nothing.  Observations at or before a
    listing's last applied position are set aside.
    """
    obs = read_folder_stream(spark, path, OBSERVATION_DDL, max_files)
    writer = obs.writeStream.foreachBatch(_history_writer(state, dimension_path, snapshots_path, width, compact_every)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_history_state(spark: SparkSession, state: str, dimension_path: str, snapshots_path: str) -> tuple[DataFrame, DataFrame]:
    """The latest dimension and all snapshots a history stream has committed."""
    dimension = current_dimension(spark, state, dimension_path)
    snap_root = os.path.join(state, "snapshots")
    snapshots = _stored_and_appended(spark, snapshots_path, snap_root, committed_batches(spark, snap_root))
    return dimension, snapshots
