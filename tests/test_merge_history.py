"""Two histories made one, with expected rows worked out by hand."""

from decimal import Decimal

from listing_engine.operators.merge_history import merged_dimension, merged_snapshots
from listing_engine.schemas import DIMENSION_DDL, SNAPSHOT_DDL, SNAPSHOT_ID_FACTOR

from .helpers import ts


def table(spark, ddl, rows):
    names = [p.strip().split(" ")[0] for p in ddl.split(", ")]
    return spark.createDataFrame([tuple(({"offering_type": "rent"} | r).get(c) for c in names) for r in rows], ddl)


def test_versions_run_through_both_histories(spark):
    def state(listing, old_id, at, row_hash="h"):
        return {"listing_id": listing, "snapshot_id": old_id, "snapshot_ts": at, "version": 1, "row_hash": row_hash, "details_jsonb": "{}", "price": Decimal("5.00")}

    legacy = table(spark, SNAPSHOT_DDL, [state(1, 11, ts(1)), state(1, 12, ts(3)), state(2, 21, ts(1))])
    stored = table(spark, SNAPSHOT_DDL, [state(1, 11, ts(3)), state(1, 9, ts(1, 5)), state(1, 10, ts(3)), state(3, 31, ts(1))])
    history = merged_snapshots(legacy, stored)
    got = {(r.listing_id, r.version): (r.source, r.old_snapshot_id) for r in history.collect()}
    assert got == {
        (1, 1): ("legacy", 11), (1, 2): ("stored", 9), (1, 3): ("legacy", 12), (1, 4): ("stored", 10), (1, 5): ("stored", 11),
        (2, 1): ("legacy", 21), (3, 1): ("stored", 31),
    }
    assert {r.snapshot_id - r.listing_id * SNAPSHOT_ID_FACTOR - r.version for r in history.collect()} == {0}

    old = table(spark, DIMENSION_DDL, [
        {"listing_id": 1, "address_city": "Old", "first_seen_at": ts(1), "last_seen_at": ts(2)},
        {"listing_id": 2, "address_city": "Only", "first_seen_at": ts(1), "last_seen_at": ts(1)},
    ])
    new = table(spark, DIMENSION_DDL, [
        {"listing_id": 1, "address_city": None, "last_seq": 7, "first_seen_at": ts(3), "last_seen_at": ts(9), "current_snapshot_id": 11},
        {"listing_id": 4, "first_seen_at": ts(3), "last_seen_at": ts(4), "current_snapshot_id": 5},
    ])
    out = merged_dimension(old, new, history)
    rows = {r.listing_id: (r.address_city, r.last_seq, r.since, r.until, r.current_snapshot_id)
            for r in out.selectExpr("*", "unix_seconds(first_seen_at) since", "unix_seconds(last_seen_at) until").collect()}

    def at(day):
        return int(ts(day).timestamp())

    assert rows == {
        1: (None, 7, at(1), at(9), SNAPSHOT_ID_FACTOR + 5), 2: ("Only", None, at(1), at(1), 2 * SNAPSHOT_ID_FACTOR + 1),
        4: (None, None, at(3), at(4), None),
    }
    assert merged_snapshots(legacy.limit(0), stored.limit(0)).count() == 0
