"""Many searches at once, alerts from a stream, and pages at any depth."""

from pyspark.sql import functions as F

from listing_engine.operators import search as S
from listing_engine.operators.saved_searches import answer_searches, check_searches
from listing_engine.plans.tables import DEFAULT_AS_OF, read_table
from listing_engine.schemas import SAVED_SEARCHES_DDL
from listing_engine.streaming.alerts import read_alerts, start_alert_stream
from tests.helpers import observations

FIELDS = [part.split()[0] for part in SAVED_SEARCHES_DDL.split(", ")]


def searches(spark, rows):
    return spark.createDataFrame([tuple(r.get(name) for name in FIELDS) for r in rows], SAVED_SEARCHES_DDL)


def test_impossible_searches_come_back_with_reasons(spark):
    base = {"offering_type": "rent"}
    rows = [
        {}, {"price_min": 5, "price_max": 4}, {"page": 0}, {"availability": ["available", "gone"]}, {"publication_date": "7", "sort_order": "up"},
        {"construction_period": ["unknown", "never"]}, {"sort_field": "rooms"}, {"offering_type": "lease"}, {"availability": [], "price_min": 5, "price_max": 5},
    ]
    found = check_searches(searches(spark, [{**base, **r, "search_id": i} for i, r in enumerate(rows)])).orderBy("search_id").collect()
    assert [r.reasons for r in found] == [
        [], ["price"], ["page"], ["availability"], ["publication_date", "sort_order"], ["construction_period"], ["sort_field"], ["offering_type"], [],
    ]


def test_each_search_gets_what_it_gets_alone(spark):
    # Listings made up for the test.
    rows = [{"listing_id": i, "offering_type": "rent", "seq": i, "property_type": "house", "type": "single", "address_city": ("Stad", "Oud Dorp")[i % 2], "rent_price": 100.0 * i,
             "status": "available", "description": "With a GARDEN" if i % 3 else None} for i in range(40)]
    listings = observations(spark, rows)
    asked = [
        {"search_id": 1, "selected_area": ["oud dorp"], "sort_field": "price", "page": 2}, {"search_id": 2, "free_text_search": " garden  WITH ", "price_min": 1000},
        {"search_id": 3, "selected_area": ["Nergens"]}, {"search_id": 4, "sort_field": "price", "sort_order": "asc", "page": 3}, {"search_id": 5, "type": ["group"]},
    ]
    answers = answer_searches(listings, searches(spark, [{"offering_type": "rent", **a} for a in asked]), F.lit(DEFAULT_AS_OF), ["address_city"])
    pages = {}
    for r in answers.pages.orderBy("search_id", "rank").collect():
        pages.setdefault(r.search_id, (r.total, []))[1].append(r.listing_id)
    garden = [i for i in range(10, 40) if i % 3]
    assert pages == {1: (20, [9, 7, 5, 3, 1]), 2: (20, garden[:15]), 3: (0, [None]), 4: (40, list(range(30, 40))), 5: (0, [None])}
    facets = {(r.search_id, r.value): r["count"] for r in answers.facets.collect()}
    assert facets[1, "Oud Dorp"] == 20 and facets[4, "Stad"] == 20 and (3, "Stad") not in facets
    assert answers.rejected.count() == 0


def test_alerts_are_the_same_for_any_split_and_after_a_restart(spark, sf001, tmp_path):
    stored, wanted = read_table(spark, sf001, "observations"), read_table(spark, sf001, "saved_searches")
    found = {}
    for n in (1, 3):
        folder, out, checkpoint = (str(tmp_path / f"{name}-{n}") for name in ("in", "out", "checkpoint"))
        limits = stored.approxQuantile("seq", [i / n for i in range(1, n)], 0) if n > 1 else []
        for low, high in zip([-1, *limits], [*limits, float("inf")]):
            # Each part lands after the one before it has been read; the stream starts anew every time.
            stored.where((F.col("seq") > low) & (F.col("seq") <= high)).coalesce(1).write.mode("append").parquet(folder)
            start_alert_stream(spark, folder, wanted, out, checkpoint).awaitTermination()
        found[n] = sorted(map(tuple, read_alerts(spark, out).collect()))
    assert found[1] == found[3] and len({x[:3] for x in found[1]}) == len(found[1]) > 100


def test_deep_pages_equal_shallow_ones(spark, sf001, monkeypatch):
    rows = S.listing_rows(read_table(spark, sf001, "observations")).distinct().select("listing_id", "seq", "publish_date")
    want = [S.page_results(rows, page).orderBy("rank").collect() for page in (1, 7, 10_000)]
    monkeypatch.setattr(S, "TOP_ROWS", 0)
    assert [S.page_results(rows, page).orderBy("rank").collect() for page in (1, 7, 10_000)] == want
    assert len(want[1]) == 15 and not want[2]


def test_equal_rows_count_once_and_shuffle_only_what_is_read(spark):
    """Made-up rows: two equal ones, and two that differ only in which price is missing."""
    rows = spark.createDataFrame([(1, 5.0, None, "a"), (1, 5.0, None, "a"), (1, None, 5.0, "a"), (2, 5.0, None, "a")],
                                 "seq long, rent_price double, asking_price double, description string")
    distinct = S.distinct_rows(rows)
    assert sorted(map(str, distinct.collect())) == sorted(map(str, rows.distinct().collect()))
    plan = distinct.select("seq", "rent_price")._jdf.queryExecution().optimizedPlan().toString()
    assert "first(rent_price" in plan and "first(description" not in plan
