"""Jobs over whole runs, on small inputs with the expected rows worked out by hand."""

from listing_engine.operators.extract import run_summary
from listing_engine.plans import jobs as J
from listing_engine.plans.tables import DEFAULT_AS_OF
from listing_engine.schemas import QUEUE_DDL
from listing_engine.sources.captures import decode_responses
from tests.helpers import body, empty_dimension, empty_snapshots, hit, page_html, pages, responses


def test_run_summary_and_quarantine_markup(spark):
    # Pages made up for the test: good, without a price, blocked by screening, and empty.
    htmls = [page_html(), page_html(headline=""), page_html(title="Garage for rent: Laan 1"), None, page_html()]
    wanted = spark.createDataFrame([("run-1", "rent", 100 + i) for i in range(4)], "run_id string, offering_type string, listing_id long")
    outcomes = J.latest_outcomes(pages(spark, htmls), wanted)
    found = {r.listing_id: (r.outcome, r.html is not None) for r in outcomes.collect()}
    assert found[100] == ("ok", False) and found[102] == ("rejected", True) and found[103] == ("empty", False) and 104 not in found
    (summary,) = run_summary(outcomes).collect()
    assert (summary.stored + summary.tombstones, summary.empty, summary.parse_failures) == (3, 1, len([x for x, _ in found.values() if x == "rejected"]))


def test_runs_are_exported_under_their_own_areas(spark, tmp_path):
    listings = J.load_listings(decode_responses(responses(spark, [body([hit()])])))[0]
    found = pages(spark, [page_html(description="<p>\\N</p>"), page_html(), None])
    runs = spark.createDataFrame([("run-1", ["Amstel Veer", None, "'s-Gra/ven=é"]), ("run-2", ["Elders"])], "run_id string, search_areas array<string>")
    for copies in (1, 2):
        J.export_runs(listings, found, runs, str(tmp_path))
        rows = J.read_exported_details(spark, str(tmp_path)).orderBy("seq").collect()
        assert [r.seq for r in rows] == [1] * copies + [2] * copies
    assert {(r.date, r.offering_type, r.areas, r.price) for r in rows} == {("2023-01-01", "rent", "amstel veer_'s-gra/ven=é", 1500.0)}
    assert rows[0].description == "\\N" and rows[0].balcony is None
    files = list((tmp_path / "listings").rglob("*.csv"))
    assert len(files) == 2 and all(f.read_text().startswith("offering_type,run_id") for f in files)


def test_detail_run_decodes_its_responses_once(spark):
    """One made-up listing with its page; what the run returns must not read the bodies again."""
    queue = spark.createDataFrame([], QUEUE_DDL)
    captures, captured = decode_responses(responses(spark, [body([hit(id=100)])])), pages(spark, [page_html(headline="")])
    run = J.load_details(captures, captured, empty_dimension(spark), empty_snapshots(spark), queue, DEFAULT_AS_OF)
    assert [r.city for r in run.quarantine.collect()] == ["Stad"]
    assert "parse_json" not in run.quarantine._jdf.queryExecution().optimizedPlan().toString().lower()
