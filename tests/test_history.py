import datetime as dt
import hashlib

from pyspark.sql import functions as F

from listing_engine.operators import history as H
from listing_engine.operators import refresh as R
from listing_engine.plans import history_jobs
from listing_engine.plans.history_jobs import update_history
from listing_engine.plans.tables import read_table

from .helpers import UTC, empty_dimension, empty_snapshots, observations, ts

STATES = {"A": ("Available", 1500.0), "B": ("Rented", 1600.0)}


def sequence_obs(spark, letters, listing_id=1):
    rows = []
    for i, letter in enumerate(letters):
        status, price = STATES[letter]
        rows.append({"listing_id": listing_id, "offering_type": "rent", "observed_at": ts(i + 1), "seq": i + 1,
                     "status": status, "rent_price": price, "property_type": "house", "address_city": f"city{i}",
                     "crawl_date": f"2023-01-0{i + 1}"})
    return observations(spark, rows)


def labels(spark, letters, policy, width=1 << 22):
    hashed = H.hash_rows(H.split_fields(sequence_obs(spark, letters)))
    out = H.detect_changes(hashed, empty_snapshots(spark), empty_dimension(spark), policy, width)
    return [r.change for r in out.orderBy("seq").collect()]


def test_append_policy_allows_returns(spark):
    assert labels(spark, "AABAB", "append") == ["new", "unchanged", "changed", "changed", "changed"]


def test_reject_policy_never_returns(spark):
    assert labels(spark, "AABAB", "reject") == ["new", "unchanged", "changed", "rejected", "unchanged"]


def test_labels_do_not_depend_on_chunk_width(spark):
    letters = "AABABBBAAB"
    for policy in ("append", "reject"):
        assert labels(spark, letters, policy, width=2) == labels(spark, letters, policy)


def test_hash_ignores_crawl_time_city_and_order(spark):
    hashed = H.hash_rows(H.split_fields(sequence_obs(spark, "AA")))
    h = [r.row_hash for r in hashed.orderBy("seq").collect()]
    assert h[0] == h[1] and len(h[0]) == 64


def test_hash_is_sha256_of_the_documented_text(spark):
    (r,) = H.hash_rows(H.split_fields(sequence_obs(spark, "A"))).collect()
    from listing_engine.schemas import DETAIL_DOCUMENT_FIELDS
    details = ",".join(f'"{f}":null' for f in DETAIL_DOCUMENT_FIELDS)
    text = '{"details":{' + details + '},"price":"1500.00","status":"Available"}'
    assert r.row_hash == hashlib.sha256(text.encode()).hexdigest()


def test_details_json_plain_numbers(spark):
    obs = observations(spark, [{"listing_id": 1, "offering_type": "buy", "observed_at": ts(1), "seq": 1,
                                "asking_price_range_max": 12500000.0, "floor_area": 80.5, "blikvanger_enabled": True}])
    (r,) = H.pack_details(H.split_fields(obs)).collect()
    assert '"asking_price_range_max":12500000.0' in r.details_json
    assert '"floor_area":80.5' in r.details_json and '"blikvanger_enabled":true' in r.details_json
    assert '"agent_name":null' in r.details_json


def test_snapshot_ids_versions_and_static_fields_written_once(spark):
    rows = [
        {"listing_id": 1, "offering_type": "rent", "observed_at": ts(1), "seq": 1, "status": "[PARSE_FAILED]"},
        {"listing_id": 1, "offering_type": "rent", "observed_at": ts(2), "seq": 2, "status": "Available",
         "rent_price": 1500.0, "address_city": "Stad", "property_type": "house"},
    ]
    upd = update_history(observations(spark, rows), empty_dimension(spark), empty_snapshots(spark), persist=False)
    snaps = sorted((r.version, r.snapshot_id) for r in upd.appended.collect())
    assert snaps == [(1, 4294967297), (2, 4294967298)]
    (d,) = upd.dimension.collect()
    assert d.address_city is None and d.first_seen_at.astimezone(UTC) == ts(1) and d.last_seen_at.astimezone(UTC) == ts(2)
    assert d.last_seq == 2 and d.current_snapshot_id == 4294967298


def test_replay_changes_nothing(spark, sf001):
    obs = read_table(spark, sf001, "observations")
    dim, snaps = read_table(spark, sf001, "listing_dim"), read_table(spark, sf001, "snapshot_history")
    first = update_history(obs, dim, snaps)
    again = update_history(obs, first.dimension, first.snapshots)
    assert again.appended.count() == 0
    cols = first.dimension.columns
    assert first.dimension.exceptAll(again.dimension.select(*cols)).count() == 0
    assert again.dimension.select(*cols).exceptAll(first.dimension).count() == 0


def test_split_batches_give_the_same_history(spark, sf001):
    obs = read_table(spark, sf001, "observations")
    dim, snaps = read_table(spark, sf001, "listing_dim"), read_table(spark, sf001, "snapshot_history")
    whole = update_history(obs, dim, snaps, width=64)
    cut = obs.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seq)")).first()[0]
    one = update_history(obs.where(F.col("seq") <= cut), dim, snaps, width=64)
    two = update_history(obs.where(F.col("seq") > cut), one.dimension, one.snapshots, width=64)
    cols = whole.dimension.columns
    assert whole.dimension.exceptAll(two.dimension.select(*cols)).count() == 0
    assert whole.appended.count() == one.appended.count() + two.appended.count()


def test_queue_activity_rules(spark):
    dim = spark.createDataFrame(
        [("rent", i, i * 10) for i in (1, 2, 3, 4)], "offering_type string, listing_id bigint, current_snapshot_id bigint"
    )
    snaps = spark.createDataFrame(
        [(10, "Unavailable"), (20, "Rented"), (30, None), (40, "Beschikbaar")], "snapshot_id bigint, status string"
    )
    queue = spark.createDataFrame([("rent", 2, dt.datetime(2024, 1, 1, tzinfo=UTC)), ("rent", 3, dt.datetime(2024, 1, 2, tzinfo=UTC))],
                                  "offering_type string, listing_id bigint, next_update_ts timestamp")
    as_of = dt.datetime(2024, 1, 31, tzinfo=UTC)
    new_queue, added, removed = R.maintain_queue(queue, dim, snaps, as_of)
    assert sorted(r.listing_id for r in new_queue.collect()) == [1, 3, 4]
    assert {r.listing_id: r.next_update_ts.astimezone(UTC) for r in added.collect()} == {1: as_of + dt.timedelta(days=7), 4: as_of + dt.timedelta(days=7)}
    assert [r.listing_id for r in removed.collect()] == [2]


def test_claim_includes_rows_due_exactly_now(spark):
    as_of = dt.datetime(2024, 1, 31, tzinfo=UTC)
    queue = spark.createDataFrame(
        [("rent", 5, as_of), ("rent", 4, as_of + dt.timedelta(seconds=1)), ("rent", 3, as_of - dt.timedelta(days=1)),
         ("buy", 9, as_of)], "offering_type string, listing_id bigint, next_update_ts timestamp")
    claimed, rest = R.claim_due(queue, as_of, limit=1)
    assert sorted((r.offering_type, r.listing_id) for r in claimed.collect()) == [("buy", 9), ("rent", 3)]
    assert sorted(r.listing_id for r in rest.collect()) == [4, 5]


def test_digested_sightings_of_a_listing_are_written_side_by_side(spark, monkeypatch):
    written = {}

    def keep(df, name):
        written[name] = df
        return df

    monkeypatch.setattr(history_jobs, "stage", keep)
    rows = [{"listing_id": 1 + i % 7, "offering_type": "rent", "observed_at": ts(1 + i // 7), "seq": i + 1, "status": "Available"}
            for i in range(70)]
    update_history(observations(spark, rows), empty_dimension(spark), empty_snapshots(spark))
    parts = written["digested"].select(F.spark_partition_id().alias("part"), "listing_id", "seq").collect()
    assert len(parts) == 70
    for part in {r.part for r in parts}:
        found = [(r.listing_id, r.seq) for r in parts if r.part == part]
        assert found == sorted(found)


def digests_by_time(obs):
    return H.history_rows(H.hash_rows(H.pack_details(H.consolidate_price(H.split_fields(H.chunks_by_time(obs))))))


def test_stored_positions_do_not_shuffle_the_details_again(spark, capsys):
    rows = [{"listing_id": 1, "offering_type": "rent", "observed_at": ts(1), "seq": 1, "status": "Available"}]
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        changes = H.detect_changes(digests_by_time(observations(spark, rows)), empty_snapshots(spark), empty_dimension(spark), by_time=True)
        changes.select("details_json", "change").explain("formatted")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    exchanges = capsys.readouterr().out.split(") Exchange\n")[1:]
    assert sum("details_json" in text.split("\n")[0] for text in exchanges) == 1


def test_repeated_observations_add_no_snapshot(spark):
    states = ["Available", "Rented", "Rented", "Available"]
    rows = [{"listing_id": 1, "offering_type": "rent", "observed_at": ts(1 + i), "seq": i, "status": s} for i, s in enumerate(states)]
    found = []
    for times in (1, 3):
        changes = H.detect_changes(digests_by_time(observations(spark, rows * times)), empty_snapshots(spark), empty_dimension(spark), by_time=True)
        _, new = H.append_snapshots(empty_snapshots(spark), changes)
        found.append([(r.version, r.status, r.snapshot_ts) for r in new.orderBy("version").collect()])
    assert found[0] == found[1] and [x[1] for x in found[0]] == ["Available", "Rented", "Available"]
