"""Market figures, state times and new digests, with expected rows worked out by hand."""

import datetime as dt
import json
from decimal import Decimal

from listing_engine.functions.codec import pack_text
from listing_engine.operators import history as H
from listing_engine.operators.market import listing_states, market_figures
from listing_engine.schemas import DIMENSION_DDL, SNAPSHOT_DDL

from .helpers import UTC, observations, ts

SNAPSHOT_FIELDS = [p.strip().split(" ")[0] for p in SNAPSHOT_DDL.split(", ")]


def snapshots(spark, rows):
    base = {"offering_type": "rent", "row_hash": "old", "details_jsonb": "{}"}
    return spark.createDataFrame([tuple((base | r).get(c) for c in SNAPSHOT_FIELDS) for r in rows], SNAPSHOT_DDL)


def dimension(spark, last_seen: dict):
    names = [p.strip().split(" ")[0] for p in DIMENSION_DDL.split(", ")]
    rows = [{"listing_id": i, "offering_type": "rent", "first_seen_at": ts(1), "last_seen_at": t} for i, t in last_seen.items()]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], DIMENSION_DDL)


def test_states_hold_until_the_next_one_or_the_last_sighting(spark):
    rows = [
        {"snapshot_id": 12, "listing_id": 1, "version": 2, "snapshot_ts": ts(3), "status": "Rented", "price": Decimal("10.00")},
        {"snapshot_id": 11, "listing_id": 1, "version": 1, "snapshot_ts": ts(2), "status": "Available"},
        {"snapshot_id": 13, "listing_id": 1, "version": 3, "snapshot_ts": ts(5), "status": "UNAVAILABLE"},
        {"snapshot_id": 21, "listing_id": 2, "version": 1, "snapshot_ts": ts(4), "status": "Available"},
        {"snapshot_id": 31, "listing_id": 3, "version": 1, "snapshot_ts": ts(4), "status": None},
    ]
    seen = {1: ts(5, 1) + dt.timedelta(microseconds=999_999), 2: ts(1), 9: ts(1)}
    got = {r.listing_id: r for r in listing_states(snapshots(spark, rows), dimension(spark, seen)).collect()}
    assert [(s.version, s.held_seconds) for s in got[1].states] == [(1, 86400), (2, 2 * 86400), (3, 3600)]
    assert got[1].on_market_seconds == 86400 + 3600
    assert (got[2].states[0].held_seconds, got[2].on_market_seconds) == (0, 0)
    assert (got[3].states[0].held_seconds, got[3].on_market_seconds) == (None, 0)
    assert set(got) == {1, 2, 3}


def test_monthly_figures(spark):
    february = dt.datetime(2023, 2, 3, tzinfo=UTC)

    def row(listing, at, seq, status="Available", **fields):
        return {"listing_id": listing, "offering_type": "rent", "observed_at": at, "seq": seq, "status": status} | fields

    home = {"property_type": "house", "address_city": "Oude Stad", "floor_area": 50.0}
    rows = [
        row(1, ts(1), 1, rent_price=1000.0, **home),
        row(1, ts(1), 1, rent_price=1000.0, **home),
        row(1, february, 5, price=1200.0),
        row(2, ts(2), 2, rent_price=2000.0, **home | {"address_city": "OUDE STAD", "floor_area": 0.0}),
        row(3, ts(2), 3, "Rented", rent_price=9000.0, **home),
        row(3, february, 6, "beschikbaar", rent_price=1300.0, **home),
        row(4, february, 7, price=5.0),
    ]
    got = {(r.city, r.month.month): tuple(r)[3:] for r in market_figures(observations(spark, rows)).collect()}
    assert got == {
        ("oude-stad", 1): (2, 2, 1500.0, 20.0),
        ("oude-stad", 2): (2, 0, 1250.0, 25.0),
        (None, 2): (1, 1, 5.0, None),
    }
    assert market_figures(observations(spark, [])).count() == 0


def test_new_digest_equals_that_of_the_next_equal_sighting(spark):
    seen = {"listing_id": 1, "offering_type": "rent", "observed_at": ts(1), "seq": 1, "status": "Available",
            "rent_price": 1500.0, "floor_area": 75.0, "blikvanger_enabled": True, "description": "Light  and dry"}
    want = H.hash_rows(H.split_fields(observations(spark, [seen]))).first().row_hash
    state = {"listing_id": 1, "version": 1, "snapshot_ts": ts(1), "status": "Available", "price": Decimal("1500.00")}
    plain = {"floor_area": "75", "description": "Light  and dry", "blikvanger_enabled": True, "deposit": "none"}
    packed = {"description_is_compressed": True, "description": pack_text("Light  and dry"), "blikvanger_enabled": True, "floor_area": 75}
    stored = snapshots(spark, [state | {"snapshot_id": i, "details_jsonb": json.dumps(d)} for i, d in enumerate([plain, packed])])
    out = H.rehash_history(stored)
    assert [r.row_hash for r in out.collect()] == [want, want]
    assert out.drop("row_hash").exceptAll(stored.drop("row_hash")).count() == 0
