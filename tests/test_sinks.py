"""Writers and streams: layouts, last-write-wins, append, formats, stream equals batch."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from listing_engine.plans import jobs as J
from listing_engine.plans.history_jobs import update_history
from listing_engine.plans.tables import read_table, table_path
from listing_engine.schemas import DIMENSION_COLUMNS
from listing_engine.streaming import jobs as STREAM

QUARANTINE = "date string, city string, listing_id bigint, stripped string"


def test_delete_cascade_writes_pruned_tables(spark, tmp_path):
    dim = spark.createDataFrame([("rent", 1, 10), ("rent", 2, 20), ("buy", 1, None)],
                                "offering_type string, listing_id bigint, current_snapshot_id bigint")
    snaps = spark.createDataFrame([("rent", 10, 1), ("rent", 20, 2), ("rent", 21, 2)],
                                  "offering_type string, snapshot_id bigint, listing_id bigint")
    queue = spark.createDataFrame([("rent", 1), ("buy", 1)], "offering_type string, listing_id bigint")
    images = spark.createDataFrame([("u", 1, "rent")], "image_url string, listing_id bigint, offering_type string")
    keys = spark.createDataFrame([("rent", 1)], "offering_type string, listing_id bigint")
    ids = spark.createDataFrame([(20,)], "snapshot_id bigint")
    out = J.delete_cascade_job(dim, snaps, queue, images, keys, ids, str(tmp_path / "db"))
    assert sorted(r.snapshot_id for r in out["snapshot_history"].collect()) == [21]
    assert sorted(tuple(r) for r in out["listing_dim"].collect()) == [("buy", 1, None), ("rent", 2, None)]
    assert [tuple(r) for r in out["refresh_queue"].collect()] == [("buy", 1)]
    assert out["image_catalog"].count() == 1
    assert sorted(os.listdir(tmp_path / "db")) == ["listing_dim", "refresh_queue", "snapshot_history"]


def _split_by_arrival(source: str, folder, parts: int) -> str:
    """The table as ``parts`` files in arrival order, written oldest first."""
    table = pq.read_table(source).sort_by("seq")
    folder.mkdir()
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), str(folder / f"part-{i:02d}.parquet"))
        time.sleep(0.05)
    return str(folder)


def test_history_stream_equals_the_batch_update(spark, sf001, tmp_path):
    dim_path, snap_path = table_path(sf001, "listing_dim"), table_path(sf001, "snapshot_history")
    feed = _split_by_arrival(table_path(sf001, "observations"), tmp_path / "feed", 4)
    state, ck = str(tmp_path / "state"), str(tmp_path / "ck")
    for _ in range(2):  # the second run restarts from the checkpoint with nothing new
        STREAM.start_history_stream(spark, feed, dim_path, snap_path, state, ck, compact_every=3).awaitTermination()
    assert len([n for n in os.listdir(os.path.join(state, "dimension")) if n.startswith("batch=")]) == 4
    assert os.listdir(os.path.join(state, "dimension_full")) == ["batch=2"]
    streamed, snaps = STREAM.read_history_state(spark, state, dim_path, snap_path)
    batch = update_history(read_table(spark, sf001, "observations"), read_table(spark, sf001, "listing_dim"),
                           read_table(spark, sf001, "snapshot_history"))
    cols = DIMENSION_COLUMNS
    assert streamed.select(*cols).exceptAll(batch.dimension.select(*cols)).count() == 0
    assert batch.dimension.select(*cols).exceptAll(streamed.select(*cols)).count() == 0
    snap_cols = ["snapshot_id", "listing_id", "version", "row_hash", "status", "price"]
    assert snaps.select(*snap_cols).exceptAll(batch.snapshots.select(*snap_cols)).count() == 0
    assert batch.snapshots.select(*snap_cols).exceptAll(snaps.select(*snap_cols)).count() == 0


def test_json_export_round_trips_nested_listings(spark, sf001):
    from listing_engine.plans import reports

    nested = reports.conform_listings_report(spark, sf001)
    back = reports.write_json_report(spark, sf001)
    assert back.schema.simpleString() == nested.schema.simpleString()
    assert back.exceptAll(nested).count() == 0 and nested.exceptAll(back).count() == 0
