"""Reference SQL (DuckDB dialect) for the reports plain SQL can state.

Each statement reads the stored tables as views named after them and returns
the same rows as the report of the same name; the tests compare the two.
Times are compared in UTC.
"""

from __future__ import annotations

from ..schemas import DETAIL_DOCUMENT_FIELDS

LISTING_OBS = "(SELECT * FROM observations WHERE property_type IS NOT NULL)"
DISTINCT_LISTING_OBS = "(SELECT DISTINCT * FROM observations WHERE property_type IS NOT NULL)"

PERIOD_CASE = """CASE WHEN construction_year IS NULL THEN 'unknown'
  WHEN construction_year <= 1905 THEN 'before_1906'
  WHEN construction_year <= 1930 THEN 'from_1906_to_1930'
  WHEN construction_year <= 1944 THEN 'from_1931_to_1944'
  WHEN construction_year <= 1959 THEN 'from_1945_to_1959'
  WHEN construction_year <= 1970 THEN 'from_1960_to_1970'
  WHEN construction_year <= 1980 THEN 'from_1971_to_1980'
  WHEN construction_year <= 1990 THEN 'from_1981_to_1990'
  WHEN construction_year <= 2000 THEN 'from_1991_to_2000'
  WHEN construction_year <= 2010 THEN 'from_2001_to_2010'
  WHEN construction_year <= 2020 THEN 'from_2011_to_2020'
  ELSE 'after_2020' END"""

STANDARD_SEARCH_WHERE = """offering_type = 'rent'
  AND replace(lower(address_city), ' ', '-') = 'amstelveer'
  AND rent_price BETWEEN 1000 AND 2500
  AND energy_label IN ('A', 'B', 'C')
  AND property_type IN ('apartment', 'house')
  AND type = 'single'"""

SEARCH_SQL = f"""SELECT listing_id, offering_type, seq, address_city, rent_price, energy_label, property_type, type
FROM {DISTINCT_LISTING_OBS} WHERE {STANDARD_SEARCH_WHERE}"""

SORTED_SQL = f"""SELECT listing_id, offering_type, seq, publish_date,
  row_number() OVER (ORDER BY TRY_CAST(publish_date AS TIMESTAMP) DESC NULLS LAST, listing_id NULLS LAST, seq NULLS LAST) AS rank
FROM {DISTINCT_LISTING_OBS} WHERE {STANDARD_SEARCH_WHERE}"""

FACET_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS facet, CAST({f} AS VARCHAR) AS value, count(*) AS count FROM {DISTINCT_LISTING_OBS} "
    f"WHERE {STANDARD_SEARCH_WHERE} AND {f} IS NOT NULL GROUP BY {f}"
    for f in ["property_type", "energy_label", "zoning", "construction_type", "type", "status"]
)

# The matches of all saved searches that can be answered; {as_of} is the time that publication ages count back from.
SAVED_SEARCH_MATCHES_SQL = f"""SELECT s.search_id, s.sort_field, s.sort_order, coalesce(s.page, 1) AS page, o.*
FROM {{searches}} s JOIN (SELECT *, CASE WHEN offering_type = 'rent' THEN rent_price ELSE asking_price END AS price_value FROM {{rows}}) o ON o.offering_type = s.offering_type
  AND (coalesce(len(selected_area), 0) = 0
    OR list_contains(list_transform(selected_area, lambda x: replace(lower(x), ' ', '-')), replace(lower(o.address_city), ' ', '-')))
  AND list_contains(CASE WHEN coalesce(len(s.type), 0) = 0 THEN ['single'] ELSE s.type END, o.type)
  AND (price_min IS NULL OR price_value >= price_min) AND (price_max IS NULL OR price_value <= price_max)
  AND (coalesce(len(s.energy_labels), 0) = 0 OR list_contains(s.energy_labels, o.energy_label))
  AND (coalesce(len(s.object_type), 0) = 0 OR list_contains(s.object_type, o.property_type))
  AND (coalesce(len(s.zoning), 0) = 0 OR list_contains(s.zoning, o.zoning))
  AND (coalesce(len(s.availability), 0) = 0 OR list_contains(s.availability, lower(trim(o.status))))
  AND (coalesce(len(s.construction_period), 0) = 0 OR list_contains(s.construction_period, {PERIOD_CASE}))
  AND (coalesce(s.publication_date, 'no_preference') = 'no_preference'
    OR (TRY_CAST(o.publish_date AS TIMESTAMP) > {{as_of}} - to_days(CAST(s.publication_date AS INT))
      AND TRY_CAST(o.publish_date AS TIMESTAMP) <= {{as_of}}))
  AND coalesce(list_bool_and(list_transform(string_split_regex(trim(coalesce(s.free_text_search, '')), '\\s+'),
    lambda word: contains(lower(coalesce(o.description, '')), lower(word)))), true)"""

GOOD_SEARCHES = """(SELECT * FROM saved_searches WHERE offering_type IN ('rent', 'buy') AND coalesce(price_min <= price_max, true)
  AND coalesce(page, 1) >= 1 AND coalesce(publication_date, '1') IN ('no_preference', '1', '3', '5', '10')
  AND coalesce(list_has_all(['available', 'negotiations', 'unavailable'], availability), true)
  AND coalesce(sort_order, 'asc') IN ('asc', 'desc')
  AND coalesce(sort_field, 'price') IN ('relevancy_sort_order', 'publish_date', 'price', 'floor_area'))"""

SEARCH_REQUESTS_SQL = f"""WITH matches AS ({SAVED_SEARCH_MATCHES_SQL.format(searches=GOOD_SEARCHES, rows=DISTINCT_LISTING_OBS, as_of="TIMESTAMP '2024-01-31'")}),
valued AS (SELECT *, CASE WHEN sort_order = 'asc' THEN 1 ELSE -1 END * CASE sort_field WHEN 'price' THEN price_value
    WHEN 'floor_area' THEN floor_area ELSE epoch_us(TRY_CAST(publish_date AS TIMESTAMP)) END AS place FROM matches),
ranked AS (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY place NULLS LAST, listing_id NULLS LAST, seq) AS rank FROM valued),
totals AS (SELECT s.search_id, coalesce(s.page, 1) AS page, count(m.search_id) AS total FROM {GOOD_SEARCHES} s LEFT JOIN matches m USING (search_id) GROUP BY ALL)
SELECT t.search_id, total, rank, offering_type, listing_id, seq, publish_date FROM totals t
LEFT JOIN ranked r ON r.search_id = t.search_id AND rank > 15 * (t.page - 1) AND rank <= 15 * t.page"""

ALERTS_SQL = f"""WITH matches AS ({SAVED_SEARCH_MATCHES_SQL.format(searches=GOOD_SEARCHES, rows=LISTING_OBS, as_of="o.observed_at::TIMESTAMP")})
SELECT search_id, offering_type, listing_id, min(seq) AS seq, arg_min(observed_at, seq) AS observed_at,
  arg_min(struct_pack(v := status), seq).v AS status, arg_min(struct_pack(v := price_value), seq).v AS price_value
FROM matches WHERE listing_id <> 0 GROUP BY search_id, offering_type, listing_id"""

LATEST_SNAPSHOT_SQL = """SELECT offering_type, snapshot_id, listing_id, version, snapshot_ts, row_hash, status, price, details_jsonb
FROM (SELECT *, row_number() OVER (PARTITION BY offering_type, listing_id
        ORDER BY snapshot_ts DESC, version DESC, snapshot_id DESC) AS rn FROM snapshot_history) WHERE rn = 1"""

CURRENT_STATUS = """(SELECT d.offering_type, d.listing_id, s.status FROM listing_dim d
  JOIN snapshot_history s ON s.snapshot_id = d.current_snapshot_id)"""

ACTIVE = "(lower(status) LIKE '%available%' OR lower(status) LIKE '%beschikbaar%')"

ENQUEUE_SQL = f"""SELECT offering_type, listing_id, next_update_ts FROM refresh_queue
UNION ALL
SELECT DISTINCT c.offering_type, c.listing_id, TIMESTAMPTZ '2024-02-07 00:00:00+00' AS next_update_ts
FROM {CURRENT_STATUS} c WHERE {ACTIVE}
  AND NOT EXISTS (SELECT 1 FROM refresh_queue q WHERE q.offering_type = c.offering_type AND q.listing_id = c.listing_id)"""

EVICT_SQL = f"""SELECT q.offering_type, q.listing_id, q.next_update_ts FROM refresh_queue q
WHERE NOT EXISTS (SELECT 1 FROM {CURRENT_STATUS} c WHERE c.offering_type = q.offering_type
  AND c.listing_id = q.listing_id AND c.status IS NOT NULL AND NOT {ACTIVE})"""

MAINTAIN_SQL = f"""SELECT q.* FROM ({ENQUEUE_SQL}) q
WHERE NOT EXISTS (SELECT 1 FROM {CURRENT_STATUS} c WHERE c.offering_type = q.offering_type
  AND c.listing_id = q.listing_id AND c.status IS NOT NULL AND NOT {ACTIVE})"""

CLAIM_SQL = """SELECT offering_type, listing_id, next_update_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY offering_type ORDER BY next_update_ts, listing_id) AS rn
  FROM refresh_queue WHERE next_update_ts <= TIMESTAMPTZ '2024-01-31 00:00:00+00') WHERE rn <= 100"""

CLASSIFY_SQL = """WITH p AS (
  SELECT run_id, seq, offering_type,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END AS j
  FROM search_responses),
l AS (
  SELECT *, CASE
    WHEN j IS NULL OR coalesce(json_type(j, '$.responses'), 'NULL') <> 'ARRAY'
         OR json_array_length(j, '$.responses') = 0 THEN 'invalid'
    WHEN coalesce(json_type(j, '$.responses[0].hits'), 'NULL') <> 'OBJECT' THEN 'pagination_limit'
    WHEN coalesce(json_type(j, '$.responses[0].hits.total.value'), 'NULL') = 'NULL' THEN 'invalid'
    WHEN coalesce(json_type(j, '$.responses[0].hits.hits'), 'NULL') <> 'ARRAY'
         OR json_array_length(j, '$.responses[0].hits.hits') = 0 THEN 'no_hits'
    ELSE 'ok' END AS label
  FROM p)
SELECT run_id, seq, offering_type, label,
  CASE WHEN label IN ('ok', 'no_hits') THEN CAST(json_extract(j, '$.responses[0].hits.total.value') AS BIGINT) ELSE 0 END AS total,
  CASE WHEN label IN ('ok', 'no_hits') THEN json_extract_string(j, '$.responses[0].hits.total.relation') ELSE 'eq' END AS relation,
  CASE WHEN label = 'ok' THEN CAST(json_array_length(j, '$.responses[0].hits.hits') AS INTEGER) ELSE 0 END AS n_hits
FROM l"""

BACKFILL_LISTINGS_SQL = """WITH g AS (
  SELECT offering_type, property_id, property_type, address_street, address_number, address_suffix,
    address_postal_code, address_city, address_province, address_country,
    min(created_at) AS f, max(created_at) AS l, min(record_id) AS r
  FROM legacy_listings
  GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY offering_type, property_id ORDER BY f, r) AS rn FROM g)
SELECT offering_type, property_id AS listing_id, property_type, address_street, address_number, address_suffix,
  address_postal_code, address_city, address_province, address_country,
  timezone('UTC', f) AS first_seen_at, timezone('UTC', l) AS last_seen_at
FROM b WHERE rn = 1"""

VALID_OBS = "(SELECT * FROM observations WHERE listing_id IS NOT NULL AND listing_id <> 0)"


def _doc_value(field: str) -> str:
    return f"CASE WHEN {field} IS NULL THEN NULL ELSE CAST({field} AS VARCHAR) END"


# The state digest: SHA-256 of {"details":{...all values as text...},"price":"...","status":"..."}.
HASH_EXPR = (
    "sha256(CAST(to_json(struct_pack(details := struct_pack("
    + ", ".join(f"{f} := {_doc_value(f)}" for f in DETAIL_DOCUMENT_FIELDS)
    + "), price := CAST(TRY_CAST(coalesce(rent_price, asking_price, price) AS DECIMAL(10,2)) AS VARCHAR), "
    "status := status)) AS VARCHAR))"
)

HASH_ROWS_SQL = f"SELECT listing_id, offering_type, seq, {HASH_EXPR} AS row_hash FROM {VALID_OBS}"

DETECT_CHANGES_APPEND_SQL = f"""WITH h AS (
  SELECT DISTINCT o.*, {HASH_EXPR} AS row_hash FROM {VALID_OBS} o),
k AS (
  SELECT h.* FROM h LEFT JOIN listing_dim d USING (offering_type, listing_id)
  WHERE NOT coalesce(h.observed_at < d.last_seen_at OR (h.observed_at = d.last_seen_at AND h.seq <= d.last_seq), false)),
s AS (SELECT offering_type, listing_id, row_hash AS stored_hash FROM ({LATEST_SNAPSHOT_SQL}))
SELECT offering_type, listing_id, observed_at, seq, row_hash,
  CASE WHEN prev IS NULL THEN 'new' WHEN prev <> row_hash THEN 'changed' ELSE 'unchanged' END AS change
FROM (SELECT k.offering_type, k.listing_id, k.observed_at, k.seq, k.row_hash,
        coalesce(lag(k.row_hash) OVER (PARTITION BY k.offering_type, k.listing_id ORDER BY k.observed_at, k.seq), s.stored_hash) AS prev
      FROM k LEFT JOIN s USING (offering_type, listing_id))"""

FILTER_AREA_SQL = f"""SELECT listing_id, offering_type, seq, address_city FROM {LISTING_OBS}
        WHERE replace(lower(address_city), ' ', '-') IN ('amstelveer', 'zuider-dam', 'rijnburcht')"""

FILTER_OFFERING_SQL = f"SELECT listing_id, offering_type, seq, offering_type AS offering_type_copy FROM {LISTING_OBS} WHERE offering_type = 'rent'"

FILTER_PRICE_SQL = f"""SELECT listing_id, offering_type, seq, rent_price AS price_value FROM {LISTING_OBS}
        WHERE offering_type = 'rent' AND rent_price BETWEEN 1000 AND 2500"""

FILTER_AVAILABILITY_SQL = f"""SELECT listing_id, offering_type, seq, status FROM {LISTING_OBS}
        WHERE lower(trim(status)) IN ('available', 'negotiations')"""

FILTER_CONSTRUCTION_PERIOD_SQL = f"""SELECT listing_id, offering_type, seq, construction_year FROM {LISTING_OBS}
        WHERE ({PERIOD_CASE}) IN ('before_1906', 'from_1931_to_1944', 'unknown')"""

FILTER_ENERGY_LABEL_SQL = f"SELECT listing_id, offering_type, seq, energy_label FROM {LISTING_OBS} WHERE energy_label IN ('A+++', 'A', 'B')"

FILTER_OBJECT_TYPE_SQL = f"SELECT listing_id, offering_type, seq, property_type FROM {LISTING_OBS} WHERE property_type IN ('house', 'apartment')"

FILTER_ZONING_SQL = f"SELECT listing_id, offering_type, seq, zoning FROM {LISTING_OBS} WHERE zoning IN ('recreational')"

FILTER_LISTING_TYPE_SQL = f"SELECT listing_id, offering_type, seq, type FROM {LISTING_OBS} WHERE type IN ('single')"

FILTER_PUBLISHED_SQL = f"""SELECT listing_id, offering_type, seq, publish_date FROM {LISTING_OBS}
        WHERE TRY_CAST(publish_date AS TIMESTAMP) > TIMESTAMP '2024-01-26 00:00:00'
          AND TRY_CAST(publish_date AS TIMESTAMP) <= TIMESTAMP '2024-01-31 00:00:00'"""

FILTER_TEXT_SQL = f"""SELECT listing_id, offering_type, seq, description FROM {LISTING_OBS}
        WHERE lower(description) LIKE '%balcony%' AND lower(description) LIKE '%garden%'"""

COUNT_MATCHES_SQL = f"SELECT count(*) AS total, 'eq' AS relation FROM ({SEARCH_SQL})"

PAGE_RESULTS_SQL = f"SELECT * FROM ({SORTED_SQL}) WHERE rank BETWEEN 16 AND 30"

BUCKET_CONSTRUCTION_YEAR_SQL = f"""SELECT listing_id, seq, construction_year, {PERIOD_CASE} AS period
        FROM observations WHERE listing_id IS NOT NULL"""

REQUIRE_LISTING_ID_SQL = f"SELECT listing_id, offering_type, observed_at, seq FROM {VALID_OBS}"

CONSOLIDATE_PRICE_SQL = f"""SELECT listing_id, offering_type, seq,
        TRY_CAST(coalesce(rent_price, asking_price, price) AS DECIMAL(10,2)) AS price_value FROM {VALID_OBS}"""

CURRENT_STATE_SQL = """SELECT d.offering_type, d.listing_id, d.address_city, d.property_type, s.snapshot_id,
        s.snapshot_ts, s.status, s.price, s.details_jsonb
        FROM listing_dim d JOIN snapshot_history s ON s.snapshot_id = d.current_snapshot_id"""

LINK_CURRENT_SNAPSHOT_SQL = f"""SELECT d.* EXCLUDE (current_snapshot_id), l.snapshot_id AS current_snapshot_id
        FROM listing_dim d LEFT JOIN ({LATEST_SNAPSHOT_SQL}) l USING (offering_type, listing_id)"""

READ_PAGES_SQL = "SELECT run_id, seq, offering_type, listing_id, captured_at, html, coalesce(length(html), 0) AS n_chars FROM detail_pages"

FLAG_BAD_CAPTURES_SQL = """SELECT run_id, seq, offering_type, listing_id,
        CASE WHEN html IS NULL OR length(html) = 0 THEN 'empty'
             WHEN contains(html, 'Access check in progress') THEN 'blocked' ELSE 'ok' END AS capture_state
        FROM detail_pages"""

# Status, price and home are looked up per listing and month among all its rows up to then.
MARKET_SQL = f"""WITH o AS (
  SELECT DISTINCT offering_type, listing_id, observed_at, seq, property_type, address_city, floor_area, status,
    CAST(date_trunc('month', timezone('UTC', observed_at)) AS DATE) AS month,
    TRY_CAST(coalesce(rent_price, asking_price, price) AS DECIMAL(10,2)) AS price_value FROM {VALID_OBS}),
s AS (
  SELECT *, min(month) OVER (PARTITION BY offering_type, listing_id) AS first_month FROM o
  QUALIFY row_number() OVER (PARTITION BY offering_type, listing_id, month ORDER BY observed_at DESC, seq DESC) = 1),
h AS (
  SELECT s.offering_type, s.listing_id, s.month, o.address_city, o.floor_area
  FROM s JOIN o ON o.offering_type = s.offering_type AND o.listing_id = s.listing_id AND o.month <= s.month
  WHERE o.property_type IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s.offering_type, s.listing_id, s.month ORDER BY o.observed_at DESC, o.seq DESC) = 1)
SELECT s.offering_type, replace(lower(h.address_city), ' ', '-') AS city, s.month, count(*) AS listings,
  count(*) FILTER (WHERE s.month = first_month) AS new_listings,
  median(CAST(price_value AS DOUBLE)) AS median_price,
  median(CASE WHEN h.floor_area > 0 THEN CAST(price_value AS DOUBLE) / h.floor_area END) AS median_price_per_m2
FROM s LEFT JOIN h USING (offering_type, listing_id, month) WHERE {ACTIVE} GROUP BY ALL"""

TIME_ON_MARKET_SQL = f"""WITH o AS (
  SELECT DISTINCT offering_type, listing_id, observed_at, seq, status, property_type, address_city,
    coalesce({ACTIVE}, false) AS active FROM {VALID_OBS}),
v AS (
  SELECT *, lead(observed_at) OVER (PARTITION BY offering_type, listing_id ORDER BY observed_at, seq) AS following
  FROM o WHERE status <> '[PARSE_FAILED]'),
c AS (
  SELECT offering_type, listing_id, replace(lower(address_city), ' ', '-') AS city FROM o WHERE property_type IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY offering_type, listing_id ORDER BY observed_at DESC, seq DESC) = 1),
s AS (
  SELECT offering_type, listing_id, following, coalesce(following, observed_at) AS until,
    min(observed_at) OVER (PARTITION BY offering_type, listing_id) AS since FROM v WHERE active
  QUALIFY row_number() OVER (PARTITION BY offering_type, listing_id ORDER BY observed_at DESC, seq DESC) = 1),
l AS (
  SELECT offering_type, city, count(*) AS stays, count(following) AS gone,
    date_diff('day', CAST(timezone('UTC', since) AS DATE), CAST(timezone('UTC', until) AS DATE)) AS days
  FROM s LEFT JOIN c USING (offering_type, listing_id) GROUP BY ALL),
r AS (SELECT *, sum(stays) OVER (PARTITION BY offering_type, city ORDER BY days DESC) AS at_risk FROM l)
SELECT offering_type, city, days, at_risk, gone,
  product(1 - gone / at_risk) OVER (PARTITION BY offering_type, city ORDER BY days) AS share_listed FROM r WHERE gone > 0"""

ORACLE_SQL: dict[str, str] = {
    "time_on_market": TIME_ON_MARKET_SQL,
    "search_requests": SEARCH_REQUESTS_SQL,
    "stream_search_alerts": ALERTS_SQL,
    "market_report": MARKET_SQL,
    "filter_area": FILTER_AREA_SQL,
    "filter_offering": FILTER_OFFERING_SQL,
    "filter_price": FILTER_PRICE_SQL,
    "filter_availability": FILTER_AVAILABILITY_SQL,
    "filter_construction_period": FILTER_CONSTRUCTION_PERIOD_SQL,
    "filter_energy_label": FILTER_ENERGY_LABEL_SQL,
    "filter_object_type": FILTER_OBJECT_TYPE_SQL,
    "filter_zoning": FILTER_ZONING_SQL,
    "filter_listing_type": FILTER_LISTING_TYPE_SQL,
    "filter_published": FILTER_PUBLISHED_SQL,
    "filter_text": FILTER_TEXT_SQL,
    "search": SEARCH_SQL,
    "count_matches": COUNT_MATCHES_SQL,
    "facet_counts": FACET_SQL,
    "sort_results": SORTED_SQL,
    "page_results": PAGE_RESULTS_SQL,
    "bucket_construction_year": BUCKET_CONSTRUCTION_YEAR_SQL,
    "require_listing_id": REQUIRE_LISTING_ID_SQL,
    "consolidate_price": CONSOLIDATE_PRICE_SQL,
    "hash_rows": HASH_ROWS_SQL,
    "detect_changes_append": DETECT_CHANGES_APPEND_SQL,
    "latest_snapshot": LATEST_SNAPSHOT_SQL,
    "current_state": CURRENT_STATE_SQL,
    "link_current_snapshot": LINK_CURRENT_SNAPSHOT_SQL,
    "enqueue_active": ENQUEUE_SQL,
    "evict_inactive": EVICT_SQL,
    "maintain_queue": MAINTAIN_SQL,
    "claim_due": CLAIM_SQL,
    "classify_responses": CLASSIFY_SQL,
    "backfill_listings": BACKFILL_LISTINGS_SQL,
    "read_pages": READ_PAGES_SQL,
    "flag_bad_captures": FLAG_BAD_CAPTURES_SQL,
}
