import json

from pyspark.sql import functions as F

from listing_engine.operators import ingest as I

from .helpers import DROP, body, hit, responses


def labels(spark, bodies):
    rows = I.classify_responses(responses(spark, bodies).transform(_decode)).orderBy("seq").collect()
    return [(r.label, r.total, r.relation, r.n_hits) for r in rows]


def _decode(df):
    from listing_engine.sources.captures import decode_responses
    return decode_responses(df)


def test_response_labels_follow_the_checks_in_order(spark):
    got = labels(spark, [
        "", "{}", '{"responses":[]}', '{"responses": [{"error": {"type": "x"}}]}',
        '{"responses": [{"hits": {"total": {"value": 40, "relation": "gte"}}}]}',
        '{"responses": [{"hits": {"hits": []}}]}', '{"responses": [{"hits": {"total": {"value": 3', "[]",
        body([hit()]),
    ])
    assert got == [
        ("invalid", 0, "eq", 0), ("invalid", 0, "eq", 0), ("invalid", 0, "eq", 0), ("pagination_limit", 0, "eq", 0),
        ("no_hits", 40, "gte", 0), ("invalid", 0, "eq", 0), ("invalid", 0, "eq", 0), ("invalid", 0, "eq", 0),
        ("ok", 1, "eq", 1),
    ]


def test_validation_reasons_and_one_bad_hit_keeps_the_page(spark):
    hits = [
        hit(id=1, plot_area=DROP),
        hit(id=2, floor_area=DROP, floor_area_range=DROP),
        hit(id=3, number_of_bedrooms="twee"),
        hit(id=4, number_of_rooms="3"),
        hit(id=5, energy_label=None),
        hit(id=6, status=12),
        hit(id=7, agent=[{"id": "x"}]),
    ]
    df = I.validate_hits(I.explode_parsed_hits(_decode(responses(spark, [body(hits)]))))
    got = {r.hit_pos: list(r.errors) for r in df.collect()}
    assert got == {0: ["plot_area"], 1: [], 2: ["number_of_bedrooms"], 3: [], 4: ["energy_label"], 5: [], 6: ["agent"]}


def test_checks_read_the_fields_of_a_hit_without_searching_it_again(spark):
    hits = I.explode_parsed_hits(_decode(responses(spark, [body([hit()])])))
    checked = I.validate_hits(hits.select("_v", *[c for c in hits.columns if c != "_v"])).select("errors")
    # The plan may split the parsed hit into its fields, but reads it nowhere else.
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert "variant_get(_v#" not in plan
    assert [list(r.errors) for r in checked.collect()] == [[]]


def test_flattening_defaults_first_agent_and_empty_arrays(spark):
    hits = [
        hit(id=1),
        hit(id=2, price={"rent_price": []}, agent=[], available_media_types=[],
            address={"city": "", "street_name": "S"}),
    ]
    listings, rejected = I.load_listing_rows(_decode(responses(spark, [body(hits)])))
    rows = {r.id: r for r in listings.collect()}
    assert rejected.count() == 0
    assert rows[1].agent_name == "First" and rows[1].media_types == "photo,video" and rows[1].rent_price == 1500.0
    assert rows[1].address_district == "W1" and rows[1].crawl_date == "2023-01-01T01:00:00.000000"
    r2 = rows[2]
    assert r2.rent_price is None and r2.agent_name is None and r2.media_types == ""
    assert r2.rent_price_condition == "per_month" and r2.rent_price_type == "regular"
    assert r2.address_city == "" and r2.address_suffix is None and r2.address_is_bag is False
    assert r2.asking_price is None


def test_repeated_hits_are_kept_and_dedup_keeps_the_first(spark):
    bodies = [body([hit(id=1), hit(id=2)]), body([hit(id=2, status="x"), hit(id=3)])]
    listings, _ = I.load_listing_rows(_decode(responses(spark, bodies)))
    assert listings.count() == 4
    first = {r.id: (r.seq, r.hit_pos) for r in I.dedup_listings(listings).collect()}
    assert first == {1: (1, 0), 2: (1, 1), 3: (2, 1)}


def test_hit_source_is_compact_json_with_its_keys(spark):
    src = hit(id=9)
    df = I.explode_hits(_decode(responses(spark, [body([src])])))
    (row,) = df.collect()
    assert json.loads(row.source) == src
    assert '": ' not in row.source and '", "' not in row.source


def test_page_expansion(spark):
    from listing_engine.operators.search import expand_pages
    totals = spark.createDataFrame([("a", 100), ("b", 31), ("c", 0)], "run_id string, total bigint")
    got = {}
    for r in expand_pages(totals, 1, 3).collect():
        got.setdefault(r.run_id, []).append(r.page)
    assert got["a"] == [1, 2] and got["c"] == [1]
    got = {}
    for r in expand_pages(totals, 1, None).orderBy("page").collect():
        got.setdefault(r.run_id, []).append((r.page, r.offset))
    assert got["b"] == [(1, 0), (2, 15), (3, 30)]
