"""End-to-end jobs: listing load, detail load, refresh, queue upkeep, migration.

Each job takes DataFrames and returns DataFrames; the ones that store results
take a target folder.  History and queue are written to new folders and never
over the tables being read.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import utc_date_text
from ..operators import extract as X
from ..operators import history as H
from ..operators import ingest as I
from ..operators import migrate as M
from ..operators import quality as Q
from ..operators import refresh as R
from ..operators.merge import MERGED_DETAIL_COLUMNS, merge_details
from ..operators.merge_history import merged_dimension, merged_snapshots
from ..schemas import DETAIL_FIELDS, OBSERVATION_DDL, QUEUE_COLUMNS
from ..sources.files import rename
from ..sources.sinks import read_csv, write_csv, write_quarantine, write_table
from .history_jobs import HistoryUpdate, update_history
from .tables import stage, table_path

OBSERVATION_COLUMNS = [part.strip().split(" ")[0] for part in OBSERVATION_DDL.split(",")]
_OBS_TYPES = {part.strip().split(" ")[0]: part.strip().split(" ")[1] for part in OBSERVATION_DDL.split(",")}


def as_observations(df: DataFrame) -> DataFrame:
    """Any subset of observation columns, completed with NULLs to the full schema."""
    cols = [
        (F.col(c).cast(_OBS_TYPES[c]) if c in df.columns else F.lit(None).cast(_OBS_TYPES[c])).alias(c)
        for c in OBSERVATION_COLUMNS
    ]
    return df.select(*cols)


def load_listings(responses: DataFrame, target: str | None = None, fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Decode responses into flat listing rows; rejected hits are a side output.

    With ``target`` the rows are stored partitioned by ``offering_type``.
    The validated hits are kept (memory, then disk) while both outputs are
    written, so each body is decoded once; a lost block is recomputed from
    the responses.
    """
    if target is None:
        return I.load_listing_rows(responses)
    hits = I.validate_hits(I.explode_parsed_hits(responses)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        listings, rejected = I.split_hits(hits)
        write_table(listings, os.path.join(target, "listings"), fmt)
        write_table(rejected.withColumn("errors", F.array_join("errors", ",")), os.path.join(target, "rejected_hits"), fmt)
    finally:
        hits.unpersist()
    spark = responses.sparkSession
    if fmt == "parquet":
        listings = spark.read.schema(listings.schema).parquet(os.path.join(target, "listings")).select(*listings.columns)
    return listings, rejected


def detail_observations(outcomes: DataFrame, listings: DataFrame | None) -> DataFrame:
    """Observations from page outcomes: merged rows for stored pages, tombstones for failed ones.

    Empty pages store nothing.  Without ``listings`` (refresh runs) stored
    pages give detail-only rows.
    """
    stored = outcomes.where(F.col("outcome").isin("ok", "partial"))
    details = stored.select(*X.PAGE_KEY, "captured_at", "detail.*")
    if listings is not None:
        merged = merge_details(listings, details)
        pages = stored.select("run_id", "offering_type", "listing_id", "captured_at", "seq")
        rows = merged.join(pages, ["run_id", "offering_type", "listing_id"], "inner").withColumnRenamed("captured_at", "observed_at")
    else:
        rows = details.select(
            "listing_id", "offering_type", F.col("captured_at").alias("observed_at"), "seq", "status", "energy_label",
            *MERGED_DETAIL_COLUMNS,
        )
    failed = X.make_tombstones(outcomes, keep=["captured_at"]).select(
        "listing_id", "offering_type", F.col("captured_at").alias("observed_at"), "seq", "status"
    )
    return as_observations(rows).unionByName(as_observations(failed))


@dataclass
class DetailRun:
    observations: DataFrame
    outcomes: DataFrame
    summary: DataFrame
    quarantine: DataFrame
    history: HistoryUpdate
    queue: DataFrame
    added: DataFrame
    removed: DataFrame


def quarantine_rows(outcomes: DataFrame, listings: DataFrame | None) -> DataFrame:
    """Stripped markup of partial, rejected and failed pages, latest per date, city and id."""
    bad = outcomes.where(F.col("outcome").isin("partial", "rejected", "error"))
    if listings is not None:
        cities = listings.select("run_id", "offering_type", F.col("id").alias("listing_id"), F.col("address_city").alias("_city"))
        bad = bad.join(cities, ["run_id", "offering_type", "listing_id"], "left")
    else:
        bad = bad.withColumn("_city", F.lit(None).cast("string"))
    bad = X.strip_pages(bad).withColumn("date", utc_date_text("captured_at")).withColumn(
        "city", F.coalesce(F.col("_city"), F.lit("Unknown"))
    )
    latest = X.latest_capture(bad, ["date", "city", "listing_id"])
    return latest.select("date", "city", "listing_id", "stripped")


def latest_outcomes(pages: DataFrame, wanted: DataFrame) -> DataFrame:
    """What came of the latest capture of each wanted page (run_id, offering_type, listing_id).

    Pages are parsed where they are read, so only facts are shuffled, and the markup of
    pages that go to quarantine.
    """
    key = ["run_id", "offering_type", "listing_id"]
    return X.latest_capture(X.page_outcomes(pages).join(wanted, key, "left_semi"), key)


def load_details(
    responses: DataFrame,
    pages: DataFrame,
    dimension: DataFrame,
    snapshots: DataFrame,
    queue: DataFrame,
    as_of: dt.datetime,
    days: int = 7,
    quarantine_root: str | None = None,
) -> DetailRun:
    """A detail run: first sighting per run, its latest captured page, outcomes,
    merged rows or tombstones, history, quarantine and the refresh queue."""
    # Read three times below; one written copy keeps the responses from being decoded each time.
    listings = stage(I.dedup_listings(I.load_listing_rows(responses)[0]), "first-sightings")
    wanted = listings.select("run_id", "offering_type", F.col("id").alias("listing_id"))
    outcomes = stage(latest_outcomes(pages, wanted), "page-outcomes")
    observations = stage(detail_observations(outcomes, listings), "detail-observations")
    history = update_history(observations, dimension, snapshots)
    quarantine = quarantine_rows(outcomes, listings)
    if quarantine_root is not None:
        write_quarantine(quarantine, quarantine_root)
    new_queue, added, removed = R.maintain_queue(queue, history.dimension, history.snapshots, as_of, days)
    return DetailRun(observations, outcomes, X.run_summary(outcomes), quarantine, history, new_queue, added, removed)


def refresh_due(
    pages: DataFrame,
    dimension: DataFrame,
    snapshots: DataFrame,
    queue: DataFrame,
    as_of: dt.datetime,
    limit: int | None = 100,
    days: int = 7,
    every_run: bool = False,
) -> DetailRun:
    """A refresh run: claim due listings, read their latest captured page as a
    detail-only observation, record history and re-queue those still active.

    Without a ``limit`` all due listings are claimed.  With ``every_run`` the latest
    page of each capture run counts, not only the latest of all."""
    claimed, rest = R.claim_due(queue, as_of, limit)
    claimed = stage(claimed, "claimed")
    keys = claimed.select("offering_type", "listing_id")
    mine = pages.where(F.col("captured_at") <= F.lit(as_of).cast("timestamp")).join(
        keys, ["offering_type", "listing_id"], "left_semi"
    )
    latest = X.latest_capture(mine, [*(["run_id"] if every_run else []), "offering_type", "listing_id"])
    outcomes = stage(X.page_outcomes(latest), "refresh-outcomes")
    observations = stage(detail_observations(outcomes, None), "refresh-observations")
    history = update_history(observations, dimension, snapshots)
    requeue, added = R.enqueue_active(rest, history.dimension, history.snapshots, as_of, days)
    new_queue, removed = R.evict_inactive(requeue, history.dimension, history.snapshots)
    return DetailRun(observations, outcomes, X.run_summary(outcomes), quarantine_rows(outcomes, None), history,
                     new_queue.select(*QUEUE_COLUMNS), added, removed)


# Columns of exported detail rows; those of the folders come last.
EXPORTED_DETAILS_DDL = ", ".join([
    "offering_type STRING", "run_id STRING", "seq BIGINT", "property_id BIGINT",
    *[f"{name} {_OBS_TYPES[name]}" for name in [*DETAIL_FIELDS, "description"]], "date STRING", "offering STRING", "areas STRING",
])


def export_runs(listings: DataFrame, pages: DataFrame, runs: DataFrame, target: str) -> None:
    """Append the listing and the detail rows of search runs as CSV, each run under the areas it searched.

    ``runs`` has run_id and search_areas.  Rows go to ``<target>/listings`` and
    ``<target>/details``; pages that gave no detail record, and runs that searched no areas
    (refreshes), are left out.
    """
    stored = X.page_outcomes(pages).where(F.col("outcome").isin("ok", "partial"))
    details = stored.select("offering_type", "run_id", "seq", "detail.property_id", *[f"detail.{name}" for name in [*DETAIL_FIELDS, "description"]], "captured_at")
    for name, rows in {"listings": listings, "details": details}.items():
        searched = rows.join(runs.select("run_id", "search_areas"), "run_id").select(*rows.columns, "search_areas")
        # The time and the list of areas only name folders.
        write_csv(searched, os.path.join(target, name), F.col("search_areas"), leave_out=["captured_at", "search_areas"])


def read_exported_details(spark: SparkSession, target: str) -> DataFrame:
    """The detail rows that ``export_runs`` has written."""
    rows = read_csv(spark, os.path.join(target, "details"), EXPORTED_DETAILS_DDL)
    # A folder can't have an empty name.
    return rows.withColumn("areas", F.coalesce("areas", F.lit(""))).select("date", "offering_type", "areas", "run_id", "seq", "property_id", *DETAIL_FIELDS, "description")


def publish(run: DetailRun, target: str) -> None:
    """Write history, dimension and queue as the stored tables of a new folder.

    The next run reads them there with ``read_table``.  The folder must not hold these
    tables yet; the queue is written last, so a folder with a queue is complete.
    """
    tables = {"snapshot_history": run.history.snapshots, "listing_dim": run.history.dimension, "refresh_queue": run.queue}
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(table_path(target, name))


def maintain_queue_job(
    queue: DataFrame, dimension: DataFrame, snapshots: DataFrame, as_of: dt.datetime, days: int = 7,
    target: str | None = None,
) -> tuple[DataFrame, dict]:
    """Enqueue active listings, evict inactive ones, report both counts.

    With ``target`` the new queue is written there (a new folder, never the
    table being read).
    """
    new_queue, added, removed = R.maintain_queue(queue, dimension, snapshots, as_of, days)
    if target is not None:
        new_queue.write.mode("errorifexists").parquet(target)
        new_queue = new_queue.sparkSession.read.parquet(target)
    counts = {"added": added.count(), "removed": removed.count()}
    return new_queue, counts


def migrate_legacy(legacy: DataFrame, details: DataFrame, target: str) -> dict[str, DataFrame]:
    """Backfill dimension and history from the legacy log, link them and publish.

    Both tables are written to a staging folder, checked, and only then
    renamed to ``<target>/listings`` and ``<target>/snapshots``.
    """
    spark = legacy.sparkSession
    snapshots = M.backfill_snapshots(legacy, details)
    staging = os.path.join(target, "_staging")
    snap_path = os.path.join(staging, "snapshots")
    snapshots.write.mode("errorifexists").partitionBy("offering_type").parquet(snap_path)
    snapshots = spark.read.parquet(snap_path)
    dimension = M.migrated_dimension(M.backfill_listings(legacy), snapshots)
    dim_path = os.path.join(staging, "listings")
    dimension.write.mode("errorifexists").partitionBy("offering_type").parquet(dim_path)
    dimension = spark.read.parquet(dim_path)
    empty_queue = spark.createDataFrame([], "offering_type string, listing_id bigint, next_update_ts timestamp")
    empty_images = spark.createDataFrame([], "image_url string, listing_id bigint, offering_type string, local_path string, downloaded_at timestamp")
    report = Q.check_constraints(dimension, snapshots, empty_queue, empty_images)
    problems = report.where(F.col("rule").isin("dup_key", "orphan", "not_null")).collect()
    if problems:
        raise RuntimeError(f"migrated tables fail their constraints: {problems}")
    final = {}
    for name, path in (("listings", dim_path), ("snapshots", snap_path)):
        dest = os.path.join(target, name)
        rename(spark, path, dest)
        final[name] = spark.read.parquet(dest)
    return {"dimension": final["listings"], "snapshots": final["snapshots"], "report": report}


def merge_histories(legacy: dict[str, DataFrame], stored: dict[str, DataFrame], target: str) -> dict[str, DataFrame]:
    """Put a migrated history in front of the stored one and write both tables anew.

    Both arguments hold a ``dimension`` and its ``snapshots``.  The results are the stored
    tables of the folder ``target``; the dimension is written last and points into the
    merged history.
    """
    spark = stored["snapshots"].sparkSession
    history_path, dimension_path = table_path(target, "snapshot_history"), table_path(target, "listing_dim")
    merged_snapshots(legacy["snapshots"], stored["snapshots"]).write.mode("errorifexists").parquet(history_path)
    history = spark.read.parquet(history_path)
    merged_dimension(legacy["dimension"], stored["dimension"], history).write.mode("errorifexists").parquet(dimension_path)
    return {"dimension": spark.read.parquet(dimension_path), "snapshots": history}


def delete_cascade_job(
    dimension: DataFrame, snapshots: DataFrame, queue: DataFrame, images: DataFrame,
    listing_keys: DataFrame, snapshot_ids: DataFrame, target: str,
) -> dict[str, DataFrame]:
    """Delete listings and snapshots and store the pruned tables under ``target``.

    Snapshots, dimension and queue are written to new folders
    ``<target>/<table>`` and read back; the image catalog is left as it is,
    because deleting a listing keeps its images.
    """
    spark = dimension.sparkSession
    pruned = Q.delete_cascade(dimension, snapshots, queue, images, listing_keys, snapshot_ids)
    out = {"image_catalog": images}
    for name in ("snapshot_history", "listing_dim", "refresh_queue"):
        df = pruned[name]
        path = os.path.join(target, name)
        df.write.mode("errorifexists").parquet(path)
        out[name] = spark.read.schema(df.schema).parquet(path).select(*df.columns)
    return out

