"""Stored tables replayed as streams: any layout of files gives the same rows, in a few batches."""

import os

import pytest
from pyspark.sql import functions as F

from listing_engine.plans import reports
from listing_engine.plans.history_jobs import update_history
from listing_engine.plans.tables import read_table, table_path
from listing_engine.schemas import DIMENSION_COLUMNS, RESPONSES_DDL, SAVED_SEARCHES_DDL
from listing_engine.streaming.replay import parts_in_order

from .helpers import body, empty_dimension, empty_snapshots, hit, observations, ts


def store(df, root, name: str, order: str = "seq") -> None:
    """The table with one file per row, latest rows first."""
    for row in df.orderBy(F.desc(order)).collect():
        df.sparkSession.createDataFrame([row], df.schema).coalesce(1).write.mode("append").parquet(table_path(str(root), name))


@pytest.fixture
def captures(spark, tmp_path):
    """Six made-up captures of one run each, a day apart; the last two are of one run and show the same listing."""
    rows = [(f"run-{min(i, 5)}", i, "rent", ts(min(i, 5), i), body([hit(id=min(i, 5))])) for i in range(1, 7)]
    store(spark.createDataFrame(rows, RESPONSES_DDL), tmp_path, "search_responses")
    return str(tmp_path)


def test_parts_hold_every_row_once_and_in_order(spark):
    rows = spark.range(100).select(F.when(F.col("id") > 0, F.col("id")).alias("seq"))
    parts = [[r.seq for r in p.collect()] for p in parts_in_order(rows, F.col("seq"), 3)]
    assert len(parts) == 3 and min(map(len, parts)) > 30
    assert sorted(x or 0 for p in parts for x in p) == list(range(100)) and None in parts[0]
    assert max(x or 0 for x in parts[0]) < min(parts[1]) and max(parts[1]) < min(parts[2])
    assert [p.count() for p in parts_in_order(rows.limit(0), F.col("seq"), 3)] == [0]


def test_dedup_stream_loses_no_run_of_an_earlier_file(spark, captures):
    rows = reports.stream_dedup_report(spark, captures).collect()
    assert sorted((r.run_id, r.id) for r in rows) == [(f"run-{i}", i) for i in range(1, 6)]


def test_listing_stream_takes_many_files_in_few_batches(spark, captures, monkeypatch):
    outputs = []
    read = reports.STREAM.read_listing_output
    monkeypatch.setattr(reports.STREAM, "read_listing_output", lambda spark, out: outputs.append(out) or read(spark, out))
    assert sorted(r.seq for r in reports.stream_listings_report(spark, captures).collect()) == [1, 2, 3, 4, 5, 6]
    folder = os.path.join(outputs[0].removeprefix("file:"), "listings")
    assert len([n for n in os.listdir(folder) if n.startswith("batch=")]) == 3


@pytest.fixture
def sightings(spark, tmp_path):
    """Made-up sightings of two listings whose price changes, later ones in earlier files."""
    common = {"offering_type": "rent", "property_type": "house", "type": "single"}
    rows = [{**common, "listing_id": 1 + i % 2, "seq": i, "observed_at": ts(i), "rent_price": 1000.0 + i // 3} for i in range(1, 9)]
    store(observations(spark, rows), tmp_path, "observations")
    return str(tmp_path)


def test_alerts_name_the_first_match_of_any_file(spark, sightings):
    names = [part.split()[0] for part in SAVED_SEARCHES_DDL.split(", ")]
    search = tuple({"search_id": 7, "offering_type": "rent"}.get(name) for name in names)
    spark.createDataFrame([search], SAVED_SEARCHES_DDL).write.parquet(table_path(sightings, "saved_searches"))
    rows = reports.stream_search_alerts_report(spark, sightings).collect()
    assert sorted((r.search_id, r.listing_id, r.seq) for r in rows) == [(7, 1, 2), (7, 2, 1)]


def test_history_stream_equals_the_batch_update_for_any_layout(spark, sightings):
    empty_dimension(spark).write.parquet(table_path(sightings, "listing_dim"))
    empty_snapshots(spark).write.parquet(table_path(sightings, "snapshot_history"))
    streamed = reports.stream_history_report(spark, sightings)
    batch = update_history(read_table(spark, sightings, "observations"), empty_dimension(spark), empty_snapshots(spark)).dimension
    rows = lambda df: sorted(map(str, df.select(*DIMENSION_COLUMNS).collect()))
    assert rows(streamed) == rows(batch) and len(rows(batch)) == 2
