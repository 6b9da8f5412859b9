"""From captured search responses to flat listing rows.

``classify_responses`` labels each body, ``explode_hits`` yields one row per
hit of the first response, ``validate_hits`` checks the 22 listing fields of
each hit, ``conform_listings`` types them and fills nested defaults, and
``flatten_rent``/``flatten_buy`` produce the flat columns.  Hits are decoded
with Spark's VARIANT type, which tells a missing field from a NULL one and a
numeric string from a word, without leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import utc_text
from ..schemas import (
    BUY_PRICE_COLUMNS,
    FLAT_BUY_COLUMNS,
    FLAT_COMMON_HEAD,
    FLAT_COMMON_TAIL,
    FLAT_RENT_COLUMNS,
    LISTING_COLUMNS,
    LISTING_TYPES,
    RENT_PRICE_COLUMNS,
)

# ---------------------------------------------------------------- classification

LABEL_OK, LABEL_NO_HITS, LABEL_INVALID, LABEL_LIMIT = "ok", "no_hits", "invalid", "pagination_limit"


def classify_responses(responses: DataFrame) -> DataFrame:
    """Label each capture and read its total and relation.

    In order: an empty, non-JSON or response-less body is ``invalid``; a first
    response without hits is a ``pagination_limit``; hits without a total
    value are ``invalid``; no or an empty inner hit array is ``no_hits``;
    anything else is ``ok``.  Only the first response counts.
    """
    first = F.get(F.col("decoded.responses"), 0)
    hits = first["hits"]
    inner = hits["hits"]
    label = (
        F.when(~F.col("body_ok") | F.col("decoded.responses").isNull() | (F.size("decoded.responses") == 0), LABEL_INVALID)
        .when(first.isNull() | hits.isNull(), LABEL_LIMIT)
        .when(hits["total"]["value"].isNull(), LABEL_INVALID)
        .when(inner.isNull() | (F.size(inner) == 0), LABEL_NO_HITS)
        .otherwise(LABEL_OK)
    )
    counted = F.col("label").isin(LABEL_OK, LABEL_NO_HITS)
    return (
        responses.withColumn("label", label)
        .withColumn("total", F.when(counted, hits["total"]["value"]).otherwise(F.lit(0)).cast("bigint"))
        .withColumn("relation", F.when(counted, hits["total"]["relation"]).otherwise(F.lit("eq")))
        .withColumn("n_hits", F.when(F.col("label") == LABEL_OK, F.size(inner)).otherwise(F.lit(0)).cast("int"))
    )


def explode_parsed_hits(responses: DataFrame) -> DataFrame:
    """Hits of ok captures with ``_v``, the hit's ``_source`` parsed as VARIANT, and ``_fields``, its fields apart.

    Both are made inside the generator, so they are real columns: the many
    checks and field reads that follow share one parse and one split per hit
    instead of having them copied into each of them.
    """
    if "label" not in responses.columns:
        responses = classify_responses(responses)
    # Generate only for ok captures rather than filtering first: a filter would
    # be pushed below the decoding and parse every body once more.
    inner = F.when(F.col("label") == LABEL_OK, F.get(F.col("decoded.responses"), 0)["hits"]["hits"])
    parsed = F.transform(
        inner,
        lambda h: F.struct(
            h["_id"].alias("_id"), h["_source"].alias("_source"), F.try_parse_json(h["_source"]).alias("_v")
        ),
    )
    parsed = F.transform(parsed, lambda h: F.struct(h["_id"], h["_source"], h["_v"], _hit_fields(h["_v"]).alias("_fields")))
    exploded = responses.select(
        "run_id", "seq", "offering_type", "captured_at", F.posexplode(parsed).alias("hit_pos", "hit")
    )
    return exploded.where(F.col("hit._source").isNotNull()).select(
        "run_id", "seq", "offering_type", "captured_at", F.col("hit_pos").cast("int"),
        F.col("hit._id").alias("hit_id"), F.col("hit._source").alias("source"), F.col("hit._v").alias("_v"),
        F.col("hit._fields").alias("_fields"),
    )


def explode_hits(responses: DataFrame) -> DataFrame:
    """One row per hit of the first response of ``ok`` captures.

    ``hit_pos`` is the 0-based place in the array, counted before hits without
    ``_source`` are skipped; ``source`` is that object as compact JSON text.
    """
    return explode_parsed_hits(responses).drop("_v", "_fields")


# ---------------------------------------------------------------- validation
# Checks are SQL snippets over a VARIANT expression X, which is a column or the field of one: reading a field
# copies it, so an object is split into its fields once and not searched again for every check.

_NOT_CONTAINER = "NOT (schema_of_variant({x}) rlike '^(OBJECT|ARRAY|BOOLEAN)')"


def _text_ok(x: str) -> str:
    return f"(schema_of_variant({x}) = 'STRING' OR schema_of_variant({x}) rlike '^(STRING|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$')"


def _int_ok(x: str) -> str:
    return (
        f"(schema_of_variant({x}) = 'BIGINT' OR try_variant_get({x}, '$', 'bigint') IS NOT NULL AND {_NOT_CONTAINER.format(x=x)} "
        f"AND try_variant_get({x}, '$', 'double') = try_variant_get({x}, '$', 'bigint'))"
    )


def _float_ok(x: str) -> str:
    return f"(try_variant_get({x}, '$', 'double') IS NOT NULL AND {_NOT_CONTAINER.format(x=x)})"


def _bool_ok(x: str) -> str:
    return f"(try_variant_get({x}, '$', 'boolean') IS NOT NULL AND NOT (schema_of_variant({x}) rlike '^(OBJECT|ARRAY)'))"


def _array_ok(elem) -> callable:
    def check(x: str) -> str:
        return (
            f"coalesce(forall(try_variant_get({x}, '$', 'array<variant>'), "
            f"e -> e IS NOT NULL AND NOT is_variant_null(e) AND {elem('e')}), false)"
        )
    return check


def _split(x: str, keys) -> str:
    """The fields of an object as a struct of VARIANTs: NULL where missing; NULL as a whole for anything but an object."""
    return f"try_variant_get({x}, '$', 'struct<{', '.join(f'{key}: variant' for key in keys)}>')"


def _object_ok(fields: dict) -> callable:
    """``fields``: sub-key -> (check, nullable).  Missing sub-keys take defaults."""
    def check(x: str) -> str:
        parts = ["o IS NOT NULL"]
        for key, (sub, nullable) in fields.items():
            y = f"o.{key}"
            null_ok = f" OR is_variant_null({y})" if nullable else ""
            parts.append(f"({y} IS NULL{null_ok} OR (NOT is_variant_null({y}) AND {sub(y)}))")
        # An array of one binds the split object to a name.
        return f"coalesce(forall(array({_split(x, fields)}), o -> {' AND '.join(parts)}), false)"
    return check


_RANGE = _object_ok({"gte": (_float_ok, False), "lte": (_float_ok, False)})
_ADDRESS = _object_ok({
    "country": (_text_ok, False), "province": (_text_ok, False), "city": (_text_ok, False),
    "municipality": (_text_ok, False), "wijk": (_text_ok, False), "neighbourhood": (_text_ok, False),
    "street_name": (_text_ok, False), "house_number": (_text_ok, False),
    "house_number_suffix": (_text_ok, True), "postal_code": (_text_ok, False),
    "identifiers": (_array_ok(_text_ok), False), "is_bag_address": (_bool_ok, False),
})
_AGENT = _object_ok({
    "id": (_int_ok, False), "name": (_text_ok, False), "association": (_text_ok, False),
    "logo_type": (_text_ok, False), "logo_id": (_int_ok, False), "relative_url": (_text_ok, False),
    "is_primary": (_bool_ok, False),
})
_RENT_PRICE = _object_ok({
    "rent_price": (_array_ok(_float_ok), False), "rent_price_condition": (_text_ok, False),
    "rent_price_range": (_RANGE, False), "rent_price_type": (_text_ok, False),
})
_BUY_PRICE = _object_ok({
    "selling_price": (_array_ok(_float_ok), False), "selling_price_range": (_RANGE, False),
    "selling_price_type": (_text_ok, False),
})

# The 22 listing fields in the order errors are reported: (name, check, optional).
HIT_FIELDS = [
    ("id", _int_ok, False),
    ("object_type", _text_ok, False),
    ("type", _text_ok, False),
    ("status", _text_ok, False),
    ("zoning", _text_ok, False),
    ("construction_type", _text_ok, True),
    ("floor_area", _array_ok(_float_ok), True),
    ("floor_area_range", _RANGE, True),
    ("plot_area", _array_ok(_float_ok), False),
    ("plot_area_range", _RANGE, False),
    ("number_of_rooms", _int_ok, True),
    ("number_of_bedrooms", _int_ok, True),
    ("energy_label", _text_ok, False),
    ("price", None, False),
    ("offering_type", _array_ok(_text_ok), False),
    ("address", _ADDRESS, False),
    ("agent", _array_ok(_AGENT), False),
    ("thumbnail_id", _array_ok(_int_ok), False),
    ("available_media_types", _array_ok(_text_ok), False),
    ("object_detail_page_relative_url", _text_ok, False),
    ("publish_date", _text_ok, False),
    ("blikvanger", _object_ok({"enabled": (_bool_ok, False)}), False),
]


def _field_ok(name: str, check, optional: bool) -> Column:
    x = f"_fields.{name}"
    if name == "price":
        typed = f"CASE WHEN offering_type = 'buy' THEN {_BUY_PRICE(x)} ELSE {_RENT_PRICE(x)} END"
    else:
        typed = check(x)
    if optional:
        sql = f"({x} IS NULL OR is_variant_null({x}) OR {typed})"
    else:
        sql = f"({x} IS NOT NULL AND NOT is_variant_null({x}) AND {typed})"
    return F.coalesce(F.expr(sql), F.lit(False))


def _hit_fields(parsed: Column) -> Column:
    """The 22 listing fields of a parsed hit, apart; NULL if it is no object."""
    return F.try_variant_get(parsed, "$", f"struct<{', '.join(f'{name}: variant' for name, _, _ in HIT_FIELDS)}>")


def parse_hits(hits: DataFrame) -> DataFrame:
    """Add ``_v``, the hit's ``source`` parsed as VARIANT (NULL if not JSON)."""
    return hits.withColumn("_v", F.expr("try_parse_json(source)"))


def validate_hits(hits: DataFrame) -> DataFrame:
    """Add ``errors`` (failing field names, in field order) and ``valid``.

    A field missing or NULL is an error except for the five optional ones; a
    wrong type is an error, numeric strings count as numbers and a number in
    a text field counts as text.
    """
    parsed = hits if "_v" in hits.columns else parse_hits(hits)
    if "_fields" not in parsed.columns:
        parsed = parsed.withColumn("_fields", _hit_fields(F.col("_v")))
    not_object = F.col("_fields").isNull()
    flags = [F.when(not_object | ~_field_ok(n, c, o), F.lit(n)) for n, c, o in HIT_FIELDS]
    errors = F.filter(F.array(*flags), lambda e: e.isNotNull())
    return parsed.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0).drop("_fields")


# ---------------------------------------------------------------- conforming


def _get(path: str, typ: str) -> Column:
    return F.expr(f"try_variant_get(_v, '{path}', '{typ}')")


def _range(path: str, optional: bool) -> Column:
    rng = F.struct(
        F.coalesce(_get(f"{path}.gte", "double"), F.lit(0.0)).alias("gte"),
        F.coalesce(_get(f"{path}.lte", "double"), F.lit(0.0)).alias("lte"),
    )
    present = F.expr(f"variant_get(_v, '{path}') IS NOT NULL AND NOT is_variant_null(variant_get(_v, '{path}'))")
    return F.when(present, rng) if optional else rng


def _text(path: str, default: str | None = "") -> Column:
    value = _get(path, "string")
    return value if default is None else F.coalesce(value, F.lit(default))


def conform_listings(hits: DataFrame) -> DataFrame:
    """Type the 22 fields of valid hits, rename two and fill nested defaults.

    ``object_type`` becomes ``property_type`` and the relative URL becomes
    ``detail_page_relative_url``.  Nested defaults are ``""``, 0, false and
    the empty array, except the price condition (``per_month``), the price
    types (``regular``) and the house number suffix (NULL).  The prices of the
    other offering stay NULL.
    """
    parsed = hits if "_v" in hits.columns else parse_hits(hits)
    agents = F.expr(
        "transform(try_variant_get(_v, '$.agent', 'array<variant>'), a -> named_struct("
        "'id', coalesce(try_variant_get(a, '$.id', 'bigint'), 0L), "
        "'name', coalesce(try_variant_get(a, '$.name', 'string'), ''), "
        "'association', coalesce(try_variant_get(a, '$.association', 'string'), ''), "
        "'logo_type', coalesce(try_variant_get(a, '$.logo_type', 'string'), ''), "
        "'logo_id', coalesce(try_variant_get(a, '$.logo_id', 'bigint'), 0L), "
        "'relative_url', coalesce(try_variant_get(a, '$.relative_url', 'string'), ''), "
        "'is_primary', coalesce(try_variant_get(a, '$.is_primary', 'boolean'), false)))"
    )
    empty_d = F.array().cast("array<double>")
    prices = {
        "rent_price": F.coalesce(_get("$.price.rent_price", "array<double>"), empty_d),
        "rent_price_condition": _text("$.price.rent_price_condition", "per_month"),
        "rent_price_range": _range("$.price.rent_price_range", False),
        "rent_price_type": _text("$.price.rent_price_type", "regular"),
        "selling_price": F.coalesce(_get("$.price.selling_price", "array<double>"), empty_d),
        "selling_price_range": _range("$.price.selling_price_range", False),
        "selling_price_type": _text("$.price.selling_price_type", "regular"),
    }
    price = F.struct(*[
        F.when(F.col("offering_type") == ("rent" if name.startswith("rent") else "buy"), value).alias(name) for name, value in prices.items()
    ])
    address = F.struct(
        *[_text(f"$.address.{k}").alias(k) for k in
          ("country", "province", "city", "municipality", "wijk", "neighbourhood", "street_name", "house_number")],
        _text("$.address.house_number_suffix", None).alias("house_number_suffix"),
        _text("$.address.postal_code").alias("postal_code"),
        F.coalesce(_get("$.address.identifiers", "array<string>"), F.array().cast("array<string>")).alias("identifiers"),
        F.coalesce(_get("$.address.is_bag_address", "boolean"), F.lit(False)).alias("is_bag_address"),
    )
    listing = F.struct(
        _get("$.id", "bigint").alias("id"),
        _get("$.object_type", "string").alias("property_type"),
        _get("$.type", "string").alias("type"),
        _get("$.status", "string").alias("status"),
        _get("$.zoning", "string").alias("zoning"),
        _get("$.construction_type", "string").alias("construction_type"),
        _get("$.floor_area", "array<double>").alias("floor_area"),
        _range("$.floor_area_range", True).alias("floor_area_range"),
        _get("$.plot_area", "array<double>").alias("plot_area"),
        _range("$.plot_area_range", False).alias("plot_area_range"),
        _get("$.number_of_rooms", "int").alias("number_of_rooms"),
        _get("$.number_of_bedrooms", "int").alias("number_of_bedrooms"),
        _get("$.energy_label", "string").alias("energy_label"),
        price.alias("price"),
        _get("$.offering_type", "array<string>").alias("offering_type"),
        address.alias("address"),
        agents.alias("agent"),
        _get("$.thumbnail_id", "array<bigint>").alias("thumbnail_id"),
        _get("$.available_media_types", "array<string>").alias("available_media_types"),
        _get("$.object_detail_page_relative_url", "string").alias("detail_page_relative_url"),
        _get("$.publish_date", "string").alias("publish_date"),
        F.struct(F.coalesce(_get("$.blikvanger.enabled", "boolean"), F.lit(False)).alias("enabled")).alias("blikvanger"),
    )
    return parsed.withColumn("listing", listing)


# ---------------------------------------------------------------- flattening


def _flat_common(prefix: str = "listing") -> dict[str, Column]:
    L = F.col(prefix)
    return {
        "id": L["id"], "property_type": L["property_type"], "type": L["type"], "status": L["status"],
        "zoning": L["zoning"], "construction_type": L["construction_type"],
        "floor_area": F.get(L["floor_area"], 0), "plot_area": F.get(L["plot_area"], 0),
        "floor_area_range_min": L["floor_area_range"]["gte"], "floor_area_range_max": L["floor_area_range"]["lte"],
        "plot_area_range_min": L["plot_area_range"]["gte"], "plot_area_range_max": L["plot_area_range"]["lte"],
        "number_of_rooms": L["number_of_rooms"], "number_of_bedrooms": L["number_of_bedrooms"],
        "energy_label": L["energy_label"],
        "address_country": L["address"]["country"], "address_province": L["address"]["province"],
        "address_city": L["address"]["city"], "address_municipality": L["address"]["municipality"],
        "address_district": L["address"]["wijk"], "address_neighbourhood": L["address"]["neighbourhood"],
        "address_street": L["address"]["street_name"], "address_number": L["address"]["house_number"],
        "address_suffix": L["address"]["house_number_suffix"], "address_postal_code": L["address"]["postal_code"],
        "address_is_bag": L["address"]["is_bag_address"],
        "agent_name": F.get(L["agent"], 0)["name"],
        "detail_url": L["detail_page_relative_url"],
        "media_types": F.coalesce(F.array_join(L["available_media_types"], ","), F.lit("")),
        "publish_date": L["publish_date"], "blikvanger_enabled": L["blikvanger"]["enabled"],
        "crawl_date": utc_text("captured_at"),
    }


def _rent_prices(prefix: str = "listing") -> dict[str, Column]:
    P = F.col(prefix)["price"]
    return {
        "rent_price": F.get(P["rent_price"], 0), "rent_price_condition": P["rent_price_condition"],
        "rent_price_type": P["rent_price_type"], "rent_price_range_min": P["rent_price_range"]["gte"],
        "rent_price_range_max": P["rent_price_range"]["lte"],
    }


def _buy_prices(prefix: str = "listing") -> dict[str, Column]:
    P = F.col(prefix)["price"]
    return {
        "asking_price": F.get(P["selling_price"], 0), "asking_price_range_min": P["selling_price_range"]["gte"],
        "asking_price_range_max": P["selling_price_range"]["lte"], "price_type": P["selling_price_type"],
    }


def _typed(name: str, c: Column) -> Column:
    t = LISTING_TYPES.get(name)
    return (c.cast(t) if t else c.cast("string")).alias(name)


def flatten_rent(listings: DataFrame) -> DataFrame:
    """The 37 flat rent columns after the offering and ordering columns."""
    cols = {**_flat_common(), **_rent_prices()}
    return listings.select(
        "offering_type", "run_id", "seq", "hit_pos", *[_typed(n, cols[n]) for n in FLAT_RENT_COLUMNS]
    )


def flatten_buy(listings: DataFrame) -> DataFrame:
    """The 36 flat buy columns; the selling price becomes ``asking_price``."""
    cols = {**_flat_common(), **_buy_prices()}
    return listings.select(
        "offering_type", "run_id", "seq", "hit_pos", *[_typed(n, cols[n]) for n in FLAT_BUY_COLUMNS]
    )


def flatten_any(listings: DataFrame) -> DataFrame:
    """Both offerings at once: each row fills its own price group, the other is NULL."""
    rent, buy = _rent_prices(), _buy_prices()
    cols = _flat_common()
    is_rent = F.col("offering_type") == "rent"
    is_buy = F.col("offering_type") == "buy"
    for k, v in rent.items():
        cols[k] = F.when(is_rent, v)
    for k, v in buy.items():
        cols[k] = F.when(is_buy, v)
    return listings.select(*[_typed(n, F.col(n) if n in ("offering_type", "run_id", "seq", "hit_pos") else cols[n]) for n in LISTING_COLUMNS])


def load_listing_rows(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every valid hit as a flat listing row, and the rejected hits with reasons.

    One narrow stage: decode, explode, validate, conform, flatten.  Repeats
    are kept.
    """
    return split_hits(validate_hits(explode_parsed_hits(responses)))


def split_hits(hits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated hits as flat listing rows, and the rejected ones with reasons."""
    rejected = hits.where(~F.col("valid")).select("run_id", "seq", "offering_type", "hit_pos", "hit_id", "errors")
    listings = flatten_any(conform_listings(hits.where(F.col("valid"))))
    return listings, rejected


def dedup_listings(listings: DataFrame) -> DataFrame:
    """First sighting of each id per run: smallest ``seq``, then ``hit_pos``.

    NULL ids are dropped.  The row-number filter keeps one row per
    (run, offering, id) and is limited per task before the shuffle.
    """
    w = Window.partitionBy("run_id", "offering_type", "id").orderBy("seq", "hit_pos")
    return (
        listings.where(F.col("id").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .drop("_rn")
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates; missing columns become NULL."""
    if not batches:
        raise ValueError("no batches")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def detail_refs(
    listings: DataFrame | None, queue: DataFrame | None, url_template: str, run_id: str | None = None
) -> DataFrame:
    """The detail pages wanted: id, URI and city.

    Listing rows give their own relative URL and city; queue rows an id-based
    URI from ``url_template`` (a ``%d`` pattern) and city ``Unknown``.
    """
    parts = []
    if listings is not None:
        parts.append(listings.select(
            F.lit("listing").alias("source"), "run_id", "offering_type", F.col("id").alias("listing_id"),
            F.col("detail_url").alias("uri"), F.col("address_city").alias("city"),
        ))
    if queue is not None:
        parts.append(queue.select(
            F.lit("queue").alias("source"), F.lit(run_id).cast("string").alias("run_id"), "offering_type",
            "listing_id", F.format_string(url_template, F.col("listing_id")).alias("uri"), F.lit("Unknown").alias("city"),
        ))
    return union_batches(*parts)


def first_captures(classified: DataFrame, labels: Sequence[str] = (LABEL_OK, LABEL_NO_HITS)) -> DataFrame:
    """The first capture (smallest ``seq``) per run among the given labels."""
    w = Window.partitionBy("run_id").orderBy("seq")
    return (
        classified.where(F.col("label").isin(*labels))
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .drop("_rn")
    )


__all__ = [
    "classify_responses", "explode_hits", "validate_hits", "conform_listings", "flatten_rent", "flatten_buy",
    "flatten_any", "load_listing_rows", "dedup_listings", "union_batches", "detail_refs", "first_captures",
    "RENT_PRICE_COLUMNS", "BUY_PRICE_COLUMNS", "FLAT_COMMON_HEAD", "FLAT_COMMON_TAIL",
]
