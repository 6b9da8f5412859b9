import base64
import datetime as dt
import hashlib
import zlib

from pyspark.sql import functions as F

from listing_engine.functions.periods import period_of, periods_touching
from listing_engine.operators import history as H
from listing_engine.operators import images as IMG
from listing_engine.operators import migrate as M
from listing_engine.schemas import LEGACY_DETAILS_DDL, LEGACY_LISTINGS_DDL

LEGACY_COLS = [p.strip().split(" ")[0] for p in LEGACY_LISTINGS_DDL.split(",")]
DETAIL_COLS = [p.strip().split(" ")[0] for p in LEGACY_DETAILS_DDL.split(",")]


def legacy(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in LEGACY_COLS) for r in rows], LEGACY_LISTINGS_DDL)


def details(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in DETAIL_COLS) for r in rows], LEGACY_DETAILS_DDL)


def day(d):
    return dt.datetime(2022, 1, d)


def test_legacy_hash_skips_nulls(spark):
    log = legacy(spark, [{"record_id": 1, "property_id": 5, "offering_type": "rent", "status": "Available",
                          "rent_price": 1500.0, "created_at": day(1), "updated_at": day(1)}])
    (r,) = M.backfill_snapshots(log, details(spark, [])).collect()
    assert r.row_hash == hashlib.md5(b"Available1500.00").hexdigest()
    assert r.snapshot_id == 5 * 4294967296 + 1


def test_versions_run_in_time_order_within_and_across_days(spark):
    base = {"property_id": 5, "offering_type": "rent", "updated_at": day(1)}
    at = [dt.datetime(2022, 1, 1, 9), dt.datetime(2022, 1, 1, 9), dt.datetime(2022, 1, 1, 18),
          dt.datetime(2022, 1, 3, 7), dt.datetime(2022, 1, 3, 7), dt.datetime(2022, 1, 4, 12)]
    rows = [{**base, "record_id": 10 + i, "status": "Available", "rent_price": 1000.0 + i, "created_at": t}
            for i, t in enumerate(at)]
    rows.append({**base, "record_id": 30, "status": "Available", "rent_price": 1001.0, "created_at": day(5)})
    snaps = M.backfill_snapshots(legacy(spark, rows), details(spark, [])).collect()
    got = sorted((r.version, r.price) for r in snaps)
    assert [v for v, _ in got] == [1, 2, 3, 4, 5, 6]
    assert [float(p) for _, p in got] == [1000.0, 1001.0, 1002.0, 1003.0, 1004.0, 1005.0]


def test_earliest_address_group_wins(spark):
    base = {"property_id": 5, "offering_type": "rent", "updated_at": day(1)}
    log = legacy(spark, [
        {**base, "record_id": 1, "address_street": "X", "created_at": day(1)},
        {**base, "record_id": 2, "address_street": "X", "created_at": day(2)},
        {**base, "record_id": 3, "address_street": "Y", "created_at": day(3)},
    ])
    (r,) = M.backfill_listings(log).collect()
    assert r.address_street == "X" and r.first_seen_at.day == 1 and r.last_seen_at.day == 2


def test_periods(spark):
    df = spark.createDataFrame([(1905,), (1906,), (2020,), (2021,), (None,)], "y int")
    assert [r.p for r in df.select(period_of("y").alias("p")).collect()] == [
        "before_1906", "from_1906_to_1930", "from_2011_to_2020", "after_2020", "unknown"]
    rng = spark.createDataFrame([(1930, 1931), (2000, 1995), (None, 1990)], "s int, e int")
    got = [list(r.p) for r in rng.select(periods_touching("s", "e").alias("p")).collect()]
    assert got == [["from_1906_to_1930", "from_1931_to_1944"], [], []]


def test_image_urls(spark):
    df = spark.createDataFrame([(42,), (1234567890,)], "thumbnail_id bigint")
    urls = [r.u for r in df.select(IMG.thumbnail_url(F.col("thumbnail_id"), "https://img", "medium").alias("u")).collect()]
    assert urls[0] == "https://img/000/000/042_720x480.jpg"
    small = df.select(IMG.thumbnail_url(F.col("thumbnail_id"), "https://img", "small").alias("u")).collect()[1].u
    assert small == "https://img/123/456/7890_360x240.jpg"


def test_register_images_keeps_catalog_and_earliest_sighting(spark):
    catalog = spark.createDataFrame([("u1", 1, "rent", "p1", None)],
                                    "image_url string, listing_id bigint, offering_type string, local_path string, downloaded_at timestamp")
    manifest = spark.createDataFrame(
        [("u1", 2, "rent", "x", 1), ("u2", 3, "rent", "a", 5), ("u2", 2, "rent", "b", 4), ("u3", None, "rent", "c", 1)],
        "image_url string, listing_id bigint, offering_type string, local_path string, seq bigint")
    got = {r.image_url: (r.listing_id, r.local_path) for r in IMG.register_images(catalog, manifest).collect()}
    assert got == {"u1": (1, "p1"), "u2": (2, "b")}


def test_description_packing_round_trip(spark):
    snaps = spark.createDataFrame(
        [(1, '{"description": "Mooi huis ë"}'), (2, '{"description": ""}'), (3, '{"x": 1}'), (4, '{"description": null}')],
        "snapshot_id bigint, details_jsonb string")
    packed = {r.snapshot_id: r for r in H.pack_descriptions(snaps).collect()}
    assert packed[1].description_is_compressed
    assert zlib.decompress(base64.b64decode(packed[1].description)).decode() == "Mooi huis ë"
    assert (packed[2].description, packed[2].description_is_compressed) == ("", False)
    assert packed[3].description is None and packed[4].description is None
    back = {r.snapshot_id: r.description for r in H.unpack_descriptions(H.pack_descriptions(snaps)).collect()}
    assert back == {1: "Mooi huis ë", 2: "", 3: None, 4: None}


def test_legacy_times_are_utc_in_any_session(spark):
    row = {"record_id": 1, "property_id": 5, "offering_type": "rent", "created_at": dt.datetime(2022, 3, 13, 2, 30), "updated_at": day(1)}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        log = legacy(spark, [row])
        found = M.backfill_listings(log).select(F.unix_seconds("first_seen_at")).first()[0], M.backfill_snapshots(log, details(spark, [])).select(F.unix_seconds("snapshot_ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert set(found) == {int(dt.datetime(2022, 3, 13, 2, 30, tzinfo=dt.timezone.utc).timestamp())}
