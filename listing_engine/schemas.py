"""Declared schemas, column lists and vocabularies.

Inputs are always read against these schemas, never inferred, so that a
missing column or a changed type fails loudly at the scan.
"""

from __future__ import annotations

# Captured search-service answers, one JSON body per row.
RESPONSES_DDL = "run_id STRING, seq BIGINT, offering_type STRING, captured_at TIMESTAMP, body STRING"

# Captured detail pages, one HTML document per row.
PAGES_DDL = (
    "run_id STRING, seq BIGINT, offering_type STRING, captured_at TIMESTAMP, listing_id BIGINT, html STRING"
)

# The decoded body.  `_source` stays raw JSON so that each hit decodes alone.
RESPONSE_BODY_DDL = (
    "responses ARRAY<STRUCT<error: STRING, hits: STRUCT<total: STRUCT<value: BIGINT, relation: STRING>, "
    "hits: ARRAY<STRUCT<_id: STRING, _source: STRING>>>>>"
)

# Flat rent listing columns, in output order.
FLAT_COMMON_HEAD = [
    "id", "property_type", "type", "status", "zoning", "construction_type",
    "floor_area", "plot_area", "floor_area_range_min", "floor_area_range_max",
    "plot_area_range_min", "plot_area_range_max", "number_of_rooms", "number_of_bedrooms", "energy_label",
]
RENT_PRICE_COLUMNS = [
    "rent_price", "rent_price_condition", "rent_price_type", "rent_price_range_min", "rent_price_range_max",
]
BUY_PRICE_COLUMNS = ["asking_price", "asking_price_range_min", "asking_price_range_max", "price_type"]
ADDRESS_COLUMNS = [
    "address_country", "address_province", "address_city", "address_municipality", "address_district",
    "address_neighbourhood", "address_street", "address_number", "address_suffix", "address_postal_code",
    "address_is_bag",
]
FLAT_COMMON_TAIL = ADDRESS_COLUMNS + [
    "agent_name", "detail_url", "media_types", "publish_date", "blikvanger_enabled", "crawl_date",
]
FLAT_RENT_COLUMNS = FLAT_COMMON_HEAD + RENT_PRICE_COLUMNS + FLAT_COMMON_TAIL
FLAT_BUY_COLUMNS = FLAT_COMMON_HEAD + BUY_PRICE_COLUMNS + FLAT_COMMON_TAIL
# Capture metadata carried in front of the flat columns.
ORDERING_COLUMNS = ["offering_type", "run_id", "seq", "hit_pos"]
# One listing row of either offering: both price column groups, the other one NULL.
LISTING_COLUMNS = ORDERING_COLUMNS + FLAT_COMMON_HEAD + RENT_PRICE_COLUMNS + BUY_PRICE_COLUMNS + FLAT_COMMON_TAIL

LISTING_TYPES = {
    "id": "bigint", "floor_area": "double", "plot_area": "double", "floor_area_range_min": "double",
    "floor_area_range_max": "double", "plot_area_range_min": "double", "plot_area_range_max": "double",
    "number_of_rooms": "int", "number_of_bedrooms": "int", "rent_price": "double",
    "rent_price_range_min": "double", "rent_price_range_max": "double", "asking_price": "double",
    "asking_price_range_min": "double", "asking_price_range_max": "double", "address_is_bag": "boolean",
    "blikvanger_enabled": "boolean", "seq": "bigint", "hit_pos": "int",
}

# Detail record fields, as extracted (all text) and after cleaning.
DETAIL_FIELDS = [
    "price", "deposit", "living_area", "external_area", "volume", "house_type", "construction_year",
    "energy_label", "balcony", "storage", "parking", "status", "insulation", "heating", "hot_water",
    "listed_since", "date_of_rental", "term",
]
DETAIL_NUMERIC = {
    "price": "double", "deposit": "double", "living_area": "double", "external_area": "double",
    "volume": "double", "construction_year": "int",
}
DETAIL_TEXT = [
    "house_type", "balcony", "storage", "parking", "status", "insulation", "heating", "hot_water",
    "listed_since", "date_of_rental", "term",
]

# Observation: flat listing columns plus detail columns, keyed by listing_id.
OBSERVATION_DETAIL_COLUMNS = [
    "price", "deposit", "living_area", "external_area", "volume", "house_type", "construction_year",
    "balcony", "storage", "parking", "insulation", "heating", "hot_water", "description",
    "listed_since", "date_of_rental", "term",
]
OBSERVATION_DDL = (
    "listing_id BIGINT, offering_type STRING, observed_at TIMESTAMP, seq BIGINT, property_type STRING, "
    "type STRING, status STRING, zoning STRING, construction_type STRING, floor_area DOUBLE, plot_area DOUBLE, "
    "floor_area_range_min DOUBLE, floor_area_range_max DOUBLE, plot_area_range_min DOUBLE, "
    "plot_area_range_max DOUBLE, number_of_rooms INT, number_of_bedrooms INT, energy_label STRING, "
    "rent_price DOUBLE, rent_price_condition STRING, rent_price_type STRING, rent_price_range_min DOUBLE, "
    "rent_price_range_max DOUBLE, asking_price DOUBLE, asking_price_range_min DOUBLE, "
    "asking_price_range_max DOUBLE, price_type STRING, address_country STRING, address_province STRING, "
    "address_city STRING, address_municipality STRING, address_district STRING, address_neighbourhood STRING, "
    "address_street STRING, address_number STRING, address_suffix STRING, address_postal_code STRING, "
    "address_is_bag BOOLEAN, agent_name STRING, detail_url STRING, media_types STRING, publish_date STRING, "
    "blikvanger_enabled BOOLEAN, crawl_date STRING, price DOUBLE, deposit DOUBLE, living_area DOUBLE, "
    "external_area DOUBLE, volume DOUBLE, house_type STRING, construction_year INT, balcony STRING, "
    "storage STRING, parking STRING, insulation STRING, heating STRING, hot_water STRING, description STRING, "
    "listed_since STRING, date_of_rental STRING, term STRING"
)

# The 20 static fields stored once per listing in the dimension.
STATIC_FIELDS = ADDRESS_COLUMNS + [
    "latitude", "longitude", "property_type", "construction_year", "living_area", "plot_area",
    "number_of_rooms", "number_of_bedrooms", "energy_label",
]
STATIC_TYPES = {
    "latitude": "decimal(10,7)", "longitude": "decimal(10,7)", "living_area": "decimal(10,2)",
    "plot_area": "decimal(10,2)", "construction_year": "int", "number_of_rooms": "int",
    "number_of_bedrooms": "int", "address_is_bag": "boolean",
}
# The volatile fields recorded in snapshots; plot_area is in both groups and
# crawl_date is metadata that never enters a snapshot.
VOLATILE_FIELDS = [
    "type", "status", "zoning", "construction_type", "floor_area", "plot_area", "floor_area_range_min",
    "floor_area_range_max", "plot_area_range_min", "plot_area_range_max", "rent_price", "rent_price_condition",
    "rent_price_type", "rent_price_range_min", "rent_price_range_max", "asking_price", "asking_price_range_min",
    "asking_price_range_max", "price_type", "agent_name", "detail_url", "media_types", "publish_date",
    "blikvanger_enabled", "price", "deposit", "external_area", "volume", "house_type", "balcony", "storage",
    "parking", "insulation", "heating", "hot_water", "description", "listed_since", "date_of_rental", "term",
]
# Fields packed into the details document: volatile minus status and the prices.
DETAIL_DOCUMENT_FIELDS = sorted(
    f for f in VOLATILE_FIELDS if f not in ("status", "rent_price", "asking_price", "price")
)
# Those of them that are numbers.
DETAIL_DOCUMENT_NUMBERS = [f for f in DETAIL_DOCUMENT_FIELDS if f"{f} DOUBLE" in OBSERVATION_DDL.split(", ")]

DIMENSION_DDL = (
    "listing_id BIGINT, offering_type STRING, address_country STRING, address_province STRING, "
    "address_city STRING, address_municipality STRING, address_district STRING, address_neighbourhood STRING, "
    "address_street STRING, address_number STRING, address_suffix STRING, address_postal_code STRING, "
    "address_is_bag BOOLEAN, latitude DECIMAL(10,7), longitude DECIMAL(10,7), property_type STRING, "
    "construction_year INT, living_area DECIMAL(10,2), plot_area DECIMAL(10,2), number_of_rooms INT, "
    "number_of_bedrooms INT, energy_label STRING, first_seen_at TIMESTAMP, last_seen_at TIMESTAMP, "
    "last_seq BIGINT, current_snapshot_id BIGINT"
)
DIMENSION_COLUMNS = ["offering_type", "listing_id"] + STATIC_FIELDS + [
    "first_seen_at", "last_seen_at", "last_seq", "current_snapshot_id",
]

SNAPSHOT_DDL = (
    "snapshot_id BIGINT, listing_id BIGINT, offering_type STRING, version INT, snapshot_ts TIMESTAMP, "
    "row_hash STRING, status STRING, price DECIMAL(10,2), details_jsonb STRING"
)
SNAPSHOT_COLUMNS = [
    "offering_type", "snapshot_id", "listing_id", "version", "snapshot_ts", "row_hash", "status", "price",
    "details_jsonb",
]

QUEUE_DDL = "listing_id BIGINT, offering_type STRING, next_update_ts TIMESTAMP"
QUEUE_COLUMNS = ["offering_type", "listing_id", "next_update_ts"]

IMAGES_DDL = "image_url STRING, listing_id BIGINT, offering_type STRING, local_path STRING, downloaded_at TIMESTAMP"
IMAGE_COLUMNS = ["image_url", "listing_id", "offering_type", "local_path", "downloaded_at"]

LEGACY_LISTINGS_DDL = (
    "record_id BIGINT, property_id BIGINT, offering_type STRING, property_type STRING, type STRING, "
    "status STRING, zoning STRING, construction_type STRING, floor_area DOUBLE, plot_area DOUBLE, "
    "number_of_rooms INT, number_of_bedrooms INT, energy_label STRING, rent_price DOUBLE, asking_price DOUBLE, "
    "address_country STRING, address_province STRING, address_city STRING, address_street STRING, "
    "address_number STRING, address_suffix STRING, address_postal_code STRING, agent_name STRING, "
    "detail_url STRING, publish_date STRING, crawl_date STRING, created_at TIMESTAMP_NTZ, "
    "updated_at TIMESTAMP_NTZ"
)
LEGACY_DETAILS_DDL = (
    "record_id BIGINT, listing_record_id BIGINT, property_id BIGINT, price DOUBLE, deposit DOUBLE, "
    "living_area DOUBLE, external_area DOUBLE, volume DOUBLE, house_type STRING, construction_year INT, "
    "energy_label STRING, balcony STRING, storage STRING, parking STRING, status STRING, insulation STRING, "
    "heating STRING, hot_water STRING, description STRING, listed_since STRING, date_of_rental STRING, "
    "term STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)

SEARCH_RUNS_DDL = "run_id STRING, search_areas ARRAY<STRING>"
SAVED_SEARCHES_DDL = (
    "search_id BIGINT, offering_type STRING, selected_area ARRAY<STRING>, free_text_search STRING, page INT, "
    "price_min BIGINT, price_max BIGINT, energy_labels ARRAY<STRING>, type ARRAY<STRING>, sort_field STRING, "
    "sort_order STRING, publication_date STRING, object_type ARRAY<STRING>, zoning ARRAY<STRING>, "
    "availability ARRAY<STRING>, construction_period ARRAY<STRING>"
)

TABLE_DDL = {
    "search_responses": RESPONSES_DDL,
    "detail_pages": PAGES_DDL,
    "observations": OBSERVATION_DDL,
    "listing_dim": DIMENSION_DDL,
    "snapshot_history": SNAPSHOT_DDL,
    "refresh_queue": QUEUE_DDL,
    "image_catalog": IMAGES_DDL,
    "legacy_listings": LEGACY_LISTINGS_DDL,
    "legacy_details": LEGACY_DETAILS_DDL,
    "search_runs": SEARCH_RUNS_DDL,
    "saved_searches": SAVED_SEARCHES_DDL,
}

# Energy labels the search accepts, best first; the site has no F or G.
ENERGY_LABELS = ["A+++++", "A++++", "A+++", "A++", "A+", "A", "B", "C", "D", "E"]
# Object types, availability states, offerings and zoning values of the search.
OBJECT_TYPES = ["house", "apartment", "parking", "land"]
AVAILABILITY = ["available", "negotiations", "unavailable"]
OFFERINGS = ["rent", "buy"]
ZONING = ["recreational", "residential"]
# Publication-age choices, in days; "no_preference" sets no limit.
PUBLICATION_DAYS = [1, 3, 5, 10]

# Construction periods in order, as (name, first year, last year); both bounds
# inclusive, None for an open end.
CONSTRUCTION_PERIODS = [
    ("before_1906", None, 1905),
    ("from_1906_to_1930", 1906, 1930),
    ("from_1931_to_1944", 1931, 1944),
    ("from_1945_to_1959", 1945, 1959),
    ("from_1960_to_1970", 1960, 1970),
    ("from_1971_to_1980", 1971, 1980),
    ("from_1981_to_1990", 1981, 1990),
    ("from_1991_to_2000", 1991, 2000),
    ("from_2001_to_2010", 2001, 2010),
    ("from_2011_to_2020", 2011, 2020),
    ("after_2020", 2021, None),
]
UNKNOWN_PERIOD = "unknown"

# Thumbnail sizes: name -> resolution in the image URL.
IMAGE_SIZES = {"small": "360x240", "medium": "720x480", "large": "1440x960"}

# Listings per result page of the search service.
PAGE_SIZE = 15
# snapshot_id = listing_id * 2^32 + version.
SNAPSHOT_ID_FACTOR = 4294967296
