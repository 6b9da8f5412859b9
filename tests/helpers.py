"""Small inputs built in the tests."""

from __future__ import annotations

import datetime as dt
import json

from listing_engine.schemas import DIMENSION_DDL, OBSERVATION_DDL, PAGES_DDL, RESPONSES_DDL, SNAPSHOT_DDL

UTC = dt.timezone.utc
OBS_COLUMNS = [p.strip().split(" ")[0] for p in OBSERVATION_DDL.split(",")]


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2023, 1, day, hour, tzinfo=UTC)


def observations(spark, rows: list[dict]):
    full = [tuple(r.get(c) for c in OBS_COLUMNS) for r in rows]
    return spark.createDataFrame(full, OBSERVATION_DDL)


def empty(spark, ddl: str):
    return spark.createDataFrame([], ddl)


def empty_dimension(spark):
    return empty(spark, DIMENSION_DDL)


def empty_snapshots(spark):
    return empty(spark, SNAPSHOT_DDL)


def responses(spark, bodies: list[str], offering: str = "rent"):
    rows = [("run-1", i + 1, offering, ts(1, 1), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, RESPONSES_DDL)


def pages(spark, htmls: list, offering: str = "rent"):
    rows = [("run-1", i + 1, offering, ts(1, 2), 100 + i, h) for i, h in enumerate(htmls)]
    return spark.createDataFrame(rows, PAGES_DDL)


def hit(**overrides) -> dict:
    """A complete rent hit; made up for the tests."""
    source = {
        "id": 7, "object_type": "apartment", "type": "single", "status": "available", "zoning": "residential",
        "construction_type": "resale", "floor_area": [80.0], "floor_area_range": {"gte": 80.0, "lte": 80.0},
        "plot_area": [0.0], "plot_area_range": {"gte": 0.0, "lte": 0.0}, "number_of_rooms": 3,
        "number_of_bedrooms": 2, "energy_label": "A",
        "price": {"rent_price": [1500.0], "rent_price_condition": "per_month", "rent_price_type": "regular",
                  "rent_price_range": {"gte": 1500.0, "lte": 1500.0}},
        "offering_type": ["rent"],
        "address": {"country": "nl", "province": "P", "city": "Stad", "municipality": "Gem", "wijk": "W1",
                    "neighbourhood": "B", "street_name": "Laan", "house_number": "1", "house_number_suffix": None,
                    "postal_code": "1234AB", "identifiers": ["stad"], "is_bag_address": True},
        "agent": [{"id": 1, "name": "First", "association": "", "logo_type": "", "logo_id": 2, "relative_url": "/a",
                   "is_primary": False}, {"id": 3, "name": "Primary", "is_primary": True}],
        "thumbnail_id": [42], "available_media_types": ["photo", "video"],
        "object_detail_page_relative_url": "/detail/7/", "publish_date": "2024-01-29T10:00:00",
        "blikvanger": {"enabled": False},
    }
    for k, v in overrides.items():
        if v is _DROP:
            source.pop(k, None)
        else:
            source[k] = v
    return source


_DROP = object()
DROP = _DROP


def body(hits: list[dict], total: int | None = None) -> str:
    return json.dumps({"responses": [{"hits": {"total": {"value": total if total is not None else len(hits), "relation": "eq"},
                                                "hits": [{"_id": str(h.get("id")), "_source": h} for h in hits]}}]})


def page_html(title="Apartment for rent: Laan 1", headline="<strong>€ 1.500 /month</strong>", features="",
              description="<p>Nice  flat</p>", meta="Meta text") -> str:
    """A detail page in the site's layout; made up for the tests."""
    meta_tag = f'<meta name="description" content="{meta}">' if meta is not None else ""
    return (
        f"<html><head><title>{title}</title>{meta_tag}"
        '<script>var tpl = "<dt>Status</dt><dd><span>Sold</span></dd>";</script></head><body>'
        f'<div class="flex flex-col text-xl">{headline}</div>'
        f'<div data-headlessui-state="" class="listing-description-text">{description}</div>'
        f"<dl>{features}</dl></body></html>"
    )
