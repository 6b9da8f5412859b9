import gc
import tracemalloc
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import functions as F

from listing_engine.functions.numbers import clean_numeric
from listing_engine.functions.pages import _TreeBuilder, page_facts, parse_page
from listing_engine.session import ARROW_ROWS_KEY
from listing_engine.operators import extract as X

from .helpers import page_html, pages


def dl(**rows) -> str:
    return "".join(f"<dt>{k}</dt><dd>{v}</dd>" for k, v in rows.items())


def outcomes(spark, htmls, offering="rent"):
    return {r.listing_id - 100: r for r in X.page_outcomes(pages(spark, htmls, offering)).collect()}


def test_display_numbers(spark):
    vectors = {
        "€ 3,250 /maand": 3250.0, "€ 45,000 k.k.": 45000.0, "118 m²": 118.0, "118 m2": 1182.0,
        "€ 1.250,50": 125050.0, "After 2020": 2020.0, "1960-1970": None, "€ 2,500 one-off": None,
        "invalid": None, " € 980 ": 980.0, "": None,
    }
    df = spark.createDataFrame([(k,) for k in vectors] + [(None,)], "t string")
    got = {r.t: r.v for r in df.select("t", clean_numeric("t").alias("v")).collect()}
    assert got == {**vectors, None: None}


def test_capture_states_and_screening(spark):
    got = outcomes(spark, [
        None, "", "<html><body>Access check in progress</body></html>",
        page_html(title="Garage for sale: X"),
        page_html(headline="<strong>€ 300.000 to € 400.000</strong>"),
        page_html(headline="<strong>€ 1.500 total</strong>"),
        page_html(headline="<strong>Prijzen op aanvraag €</strong>"),
        page_html(features=dl(Status="<span>Available</span>")),
        "   ",
    ])
    assert [got[i].outcome for i in range(9)] == [
        "empty", "empty", "blocked", "rejected", "rejected", "rejected", "rejected", "ok", "partial",
    ]


def test_status_profiles_and_script_markup(spark):
    htmls = [
        page_html(),
        page_html(features=dl(Status="<span>SOLD under reservation</span>")),
        page_html(features=dl(Status="<span> Under offer </span>")),
        page_html(features=dl(Status="<span>Unavailable</span>")),
        page_html(features=dl(Status="<span>Sold</span>")),
    ]
    parsed = X.extract_status(X.screen_pages(X.parse_pages(pages(spark, htmls, "buy"))))
    got = [(r.status, r.profile, r.profile_known) for r in parsed.orderBy("seq").collect()]
    assert got == [
        ("Available", "available", True), ("Sold under reservation", "sold", True),
        ("Under offer", "available", True), ("Unavailable", "available", True), ("Sold", "sold", True),
    ]
    rent = X.extract_status(X.screen_pages(X.parse_pages(pages(spark, [htmls[4]], "rent")))).collect()[0]
    assert (rent.profile, rent.profile_known) == ("sold", False)


def test_field_rules(spark):
    features = dl(**{
        "Status": "<span>Rented</span>", "Living area": "<span>55 m²</span>",
        "Energy label": '<div class="lbl"><span> b </span></div>',
        "Insulation": "<span>  Wall\n  insulation</span>", "Last asking price": "<span>€ 1.040 /month</span>",
        "Listed since": "February 20, 2024", "Date of rental": "May 24, 2024", "Term": "18 days",
        "Deposit": "<span>€ 2.000</span>",
    })
    parsed = X.extract_status(X.screen_pages(X.parse_pages(pages(spark, [page_html(features=features)]))))
    (r,) = X.extract_details(parsed, X.RENT_RULES).collect()
    assert r.living_area == "55 m²" and r.energy_label == " b " and r.insulation == "Wall insulation"
    assert r.price == "€ 1.040 /month" and r.listed_since == "February 20, 2024" and r.term == "18 days"
    assert r.deposit is None and r.heating == "" and r.balcony is None and r.external_area is None


def test_description_fallbacks(spark):
    htmls = [
        page_html(description="<p> One </p><p>  </p><span>Two &amp; three</span>"),
        page_html(description="direct text only"),
        page_html(description="direct text only", meta=None),
    ]
    parsed = X.extract_description(X.parse_pages(pages(spark, htmls)))
    assert [r.description for r in parsed.orderBy("seq").collect()] == ["One Two & three", "Meta text", ""]


def test_partial_mark_and_tombstones(spark):
    htmls = [
        page_html(headline="", description="", meta=None),
        page_html(title="Bouwgrond te koop"),
        "<html><body>Access check in progress</body></html>",
    ]
    got = outcomes(spark, htmls)
    assert got[0].outcome == "partial" and got[0].detail.description == "[PARTIAL_PARSE]"
    tombs = X.make_tombstones(X.page_outcomes(pages(spark, htmls))).orderBy("seq").collect()
    assert [(t.status, t.reason) for t in tombs] == [("[PARSE_FAILED]", "rejected"), ("[PARSE_FAILED]", "blocked")]


def test_strip_pages(spark):
    htmls = [
        "<HTML><head><style>x{}</style></head><BODY class='a'><p>Hi</p><SCRIPT>var a = '<p>';</script></BODY></HTML>",
        "<div>no body<script>x</script></div>", None,
    ]
    got = [r.stripped for r in X.strip_pages(pages(spark, htmls)).orderBy("seq").collect()]
    assert got == ["<p>Hi</p>", "<div>no body</div>", ""]


def test_clean_text(spark):
    df = spark.createDataFrame(
        [("  Balcony\t", " a+ ", " many\n\n  spaces here ", None, "")],
        "balcony string, energy_label string, description string, storage string, parking string",
    )
    for c in ["house_type", "status", "insulation", "heating", "hot_water", "listed_since", "date_of_rental", "term"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    (r,) = X.clean_text(df).collect()
    assert (r.balcony, r.energy_label, r.description, r.storage, r.parking) == ("Balcony", "A+", "many spaces here", None, "")


def test_facts_of_many_pages_are_not_held_as_objects():
    """Parsing eight times the pages takes nowhere near eight times the memory (made-up pages)."""
    rows = "".join(f"<dt>Label {i}</dt><dd><span>value {i}</span></dd>" for i in range(20))
    peaks = []
    for n in (200, 1600):
        batch = pa.array([page_html(features=rows)] * n)
        tracemalloc.start()
        facts = parse_page.func(batch)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert len(facts) == n and len(facts[n - 1]["features"]) == 20
    assert peaks[1] < 2 * peaks[0]


def test_reading_a_page_leaves_nothing_to_the_garbage_collector():
    html = "<title>Flat</title><style>b{}</style><dl><dt>Status<dd><span>Rented</span><dt>Term<dd>1 year</dl><p>a<br>b"
    page_facts(html)
    gc.collect()
    gc.disable()
    try:
        facts = page_facts(html)
        assert gc.collect() == 0
    finally:
        gc.enable()
    assert facts["features"] == [
        {"label": "Status", "span": "Rented", "deep_span": "Rented", "direct": "1 year"},
        {"label": "Term", "span": None, "deep_span": None, "direct": "1 year"},
    ]


def test_workers_are_sent_few_pages_at_once(spark):
    before = spark.conf.get(ARROW_ROWS_KEY)
    try:
        for setting, expected in (("10000", "500"), ("0", "500"), ("100", "100")):
            spark.conf.set(ARROW_ROWS_KEY, setting)
            X.parse_pages(pages(spark, [page_html()]))
            assert spark.conf.get(ARROW_ROWS_KEY) == expected
    finally:
        spark.conf.set(ARROW_ROWS_KEY, before)


def test_plain_tags_read_as_the_standard_parser_reads_them(monkeypatch):
    """Made-up markup, plain and odd: the short way through plain tags changes no fact."""
    htmls = [
        page_html(), '<dl><dt>Status<dd><span class="a>b">Sold</span></dl><DIV Class=x>', "<dt>Term</dt ><dd>1<br/>2</dd>",
        '<title>a <b>c</b></title><meta name="description" content="x &amp; y"><script>"<dt>A</dt>"</script><dt>B</dt>',
        '<meta name="description" content="plain"><div data-headlessui-state="" class="listing-description-text"><p>One</p></div>',
    ]
    quick = [page_facts(html) for html in htmls]
    monkeypatch.setattr(_TreeBuilder, "parse_starttag", HTMLParser.parse_starttag)
    monkeypatch.setattr(_TreeBuilder, "parse_endtag", HTMLParser.parse_endtag)
    assert quick == [page_facts(html) for html in htmls]


def test_page_outcomes_are_made_in_small_batches_too(spark):
    before = spark.conf.get(ARROW_ROWS_KEY)
    try:
        spark.conf.set(ARROW_ROWS_KEY, "10000")
        summary = X.run_summary(X.page_outcomes(pages(spark, [page_html()] * 3)))
        assert spark.conf.get(ARROW_ROWS_KEY) == "500" and summary.count() == 1
    finally:
        spark.conf.set(ARROW_ROWS_KEY, before)
