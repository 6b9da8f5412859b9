"""Pages to fetch again, with expected rows worked out by hand."""

from listing_engine.operators.retries import pages_to_retry

from .helpers import ts

TEMPLATE = "https://site.test/%d/"


def test_only_listings_without_a_good_newest_capture_are_fetched_again(spark):
    sightings = spark.createDataFrame([
        ("rent", 1, "/old/1", "2023-01-01", 9), ("rent", 1, "/new/1", "2023-01-02", 3),
        ("rent", 2, "", "2023-01-01", 4), ("rent", 3, "/3", "2023-01-01", 5),
        ("buy", 3, None, "2023-01-01", 6), ("rent", None, "/none", "2023-01-01", 7),
    ], "offering_type string, id long, detail_url string, crawl_date string, seq long")
    captures = spark.createDataFrame([
        ("rent", 1, "blocked", ts(1), 1), ("rent", 1, "ok", ts(2), 2), ("rent", 1, "empty", ts(3), 3), ("rent", 1, "blocked", ts(3), 4),
        ("rent", 3, "empty", ts(1), 5), ("rent", 3, "ok", ts(2), 6),
        ("rent", 4, "empty", ts(5), 7), ("rent", 4, "empty", ts(4), 8),
    ], "offering_type string, listing_id long, capture_state string, captured_at timestamp, seq long")
    got = pages_to_retry(sightings, captures, TEMPLATE)
    times = {tuple(r) for r in got.selectExpr("offering_type", "listing_id", "reason", "failures", "unix_seconds(last_try)", "uri").collect()}
    assert times == {
        ("rent", 1, "blocked", 2, int(ts(3).timestamp()), "/new/1"),
        ("rent", 2, "missing", 0, None, "https://site.test/2/"),
        ("buy", 3, "missing", 0, None, "https://site.test/3/"),
        ("rent", 4, "empty", 2, int(ts(5).timestamp()), "https://site.test/4/"),
    }
    assert pages_to_retry(sightings.limit(0), captures.limit(0), TEMPLATE).count() == 0
