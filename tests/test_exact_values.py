"""Values and rows that must survive every step unchanged."""

import pytest
from pyspark.sql import functions as F

from listing_engine.functions.numbers import plain_number_text
from listing_engine.functions.pages import page_facts
from listing_engine.functions.times import utc_text, utc_timestamp
from listing_engine.operators import extract as X
from listing_engine.operators import history as H
from listing_engine.operators import search as S
from listing_engine.plans.history_jobs import update_history
from listing_engine.plans.tables import read_table

from .helpers import empty_dimension, empty_snapshots, observations, page_html, pages, ts


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_filters_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    rows = read_table(spark, sf001, "observations")
    spec = S.SearchSpec(offering="rent", price_from=500, price_to=900, object_types=("house",))
    for found in (S.search(rows, spec), S.filter_price(rows.where("offering_type = 'rent'"), "rent", 500, 900)):
        pushed = plan_of(found).split("PushedFilters: [")[1].split("]")[0]
        assert "GreaterThanOrEqual(rent_price,500" in pushed and "LessThanOrEqual(rent_price,900" in pushed
        assert "EqualTo(offering_type,rent)" in pushed


def test_description_keeps_document_order():
    facts = page_facts(page_html(description="<p>One <b>two</b> three</p><p>size <3 rooms</p>"))
    assert facts["description_parts"] == ["One", "two", "three", "size <3 rooms"]


def test_unreadable_markup_is_an_error(spark):
    found = X.page_outcomes(pages(spark, ["<![foo bar]>x", page_html()]))
    assert [r.outcome for r in found.orderBy("seq").collect()] == ["error", "ok"]


def test_pages_are_parsed_once(spark):
    screened = X.extract_status(X.screen_pages(X.parse_pages(pages(spark, [page_html()]))))
    kept = X.extract_by_offering(X.extract_description(screened.where("passed")), keep=["description"])
    assert plan_of(kept).count("ArrowEvalPython") == 1


@pytest.fixture
def far_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_times_do_not_depend_on_the_session(spark, far_zone):
    df = spark.createDataFrame([(ts(1, 3),)], "t timestamp").select(
        utc_text("t").alias("text"), (utc_timestamp(F.lit("2023-01-01T03:00:00")) == F.col("t")).alias("same")
    )
    assert df.first() == ("2023-01-01T03:00:00.000000", True)


def test_small_numbers_are_exact(spark):
    values = [1.2e-10, -3.5e-7, 2.5e12, 0.5]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    assert [r[0] for r in df.orderBy("i").select(plain_number_text("v")).collect()] == ["0.00000000012", "-0.00000035", "2500000000000.0", "0.5"]


def arrivals(spark):
    """Listing 1 is seen on days 1, 5, 3: the last row arrives late."""
    rows = [(1, 1, "a"), (2, 5, "b"), (3, 3, "a")]
    return observations(spark, [
        {"listing_id": 1, "offering_type": "rent", "seq": s, "observed_at": ts(d), "status": x, "property_type": "house"} for s, d, x in rows
    ])


def test_late_observations_are_returned(spark):
    done = update_history(arrivals(spark), empty_dimension(spark), empty_snapshots(spark))
    assert [r.seq for r in done.late.collect()] == [3]
    assert sorted(r.seq for r in done.changes.collect()) == [1, 2]


@pytest.mark.parametrize("width", [1, 1 << 22])
def test_changes_in_order_of_observation(spark, width):
    rows = H.prepare_observations(arrivals(spark), width, by_time=True)
    hashed = H.history_rows(H.hash_rows(H.pack_details(H.consolidate_price(H.split_fields(rows)))))
    for policy in ("append", "reject"):
        found = H.detect_changes(hashed, empty_snapshots(spark), None, policy, width, by_time=True)
        assert {r.seq: r.change for r in found.collect()} == {1: "new", 3: "unchanged", 2: "changed"}
