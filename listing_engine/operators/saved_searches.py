"""Many searches as a table, answered together over one scan of the listings.

A search is joined to listings by offering, type and area, which leaves few candidates,
and all its other filters are tested within the join.  Nothing is run search by search.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.periods import period_of
from ..functions.text import slug, trim_ws
from ..functions.times import utc_timestamp
from ..plans.tables import stage
from ..schemas import AVAILABILITY, CONSTRUCTION_PERIODS, OFFERINGS, PAGE_SIZE, PUBLICATION_DAYS, UNKNOWN_PERIOD
from .ranking import rows_at_ranks
from .search import NO_PREFERENCE, facet_pairs

SORT_FIELDS = ("relevancy_sort_order", "publish_date", "price", "floor_area")
SORT_ORDERS = ("asc", "desc")


def _values(name: str) -> Column:
    """The values of a list filter; NULL, which no row can fail, if it has none."""
    values = F.array_distinct(F.array_compact(name))
    return F.when(F.size(values) > 0, values)


def check_searches(searches: DataFrame) -> DataFrame:
    """Add ``reasons``: the names of the fields that make a search impossible to answer, none for a good one."""
    periods = [*(name for name, _, _ in CONSTRUCTION_PERIODS), UNKNOWN_PERIOD]
    ages = [NO_PREFERENCE, *map(str, PUBLICATION_DAYS)]
    strange = lambda name, known: F.exists(F.array_compact(name), lambda x: ~x.isin(list(known)))
    faults = {
        "offering_type": F.col("offering_type").isNull() | ~F.col("offering_type").isin(OFFERINGS),
        "price": F.col("price_min") > F.col("price_max"),
        "page": F.col("page") < 1,
        "availability": strange("availability", AVAILABILITY),
        "publication_date": ~F.col("publication_date").isin(ages),
        "construction_period": strange("construction_period", periods),
        "sort_field": ~F.col("sort_field").isin(list(SORT_FIELDS)),
        "sort_order": ~F.col("sort_order").isin(list(SORT_ORDERS)),
    }
    return searches.withColumn("reasons", F.array_compact(F.array(*[F.when(fault, F.lit(name)) for name, fault in faults.items()])))


def match_searches(listings: DataFrame, searches: DataFrame, as_of: Column) -> DataFrame:
    """Every pair of a good search and a listing row that passes all its filters.

    ``searches`` comes from ``check_searches``; ``as_of`` is the time from which the age of a
    publication counts back and may be a column of ``listings``.  Returns search_id and the
    columns of ``listings``.  An unset filter keeps every row, but an unset type means "single".
    """
    wanted = searches.where(F.size("reasons") == 0).select(
        "search_id", F.col("offering_type").alias("s_offering"),
        F.explode(F.coalesce(_values("type"), F.array(F.lit("single")))).alias("s_type"),
        F.array_distinct(F.transform(_values("selected_area"), slug)).alias("s_areas"),
        F.col("price_min").alias("s_low"), F.col("price_max").alias("s_high"), _values("availability").alias("s_states"),
        _values("construction_period").alias("s_periods"), _values("energy_labels").alias("s_labels"),
        _values("object_type").alias("s_objects"), _values("zoning").alias("s_zones"),
        F.col("publication_date").try_cast("int").alias("s_days"),
        F.filter(F.split(F.lower("free_text_search"), r"(?U)\s+"), lambda word: word != "").alias("s_words"),
    )
    price = F.when(F.col("offering_type") == "rent", F.col("rent_price")).otherwise(F.col("asking_price"))
    rows = listings.withColumns({
        "r_area": slug("address_city"), "r_price": price, "r_state": F.lower(trim_ws("status")), "r_period": period_of("construction_year"),
        "r_text": F.lower("description"), "r_published": utc_timestamp("publish_date"), "r_as_of": as_of,
    })
    one_of = lambda values, value: F.col(values).isNull() | F.array_contains(values, F.col(value))
    priced = F.col("s_low").isNull() & F.col("s_high").isNull()
    in_range = (F.col("r_price") >= F.coalesce("s_low", "r_price")) & (F.col("r_price") <= F.coalesce("s_high", "r_price"))
    recent = (F.col("r_published") > F.col("r_as_of") - F.make_dt_interval("s_days")) & (F.col("r_published") <= F.col("r_as_of"))
    worded = F.coalesce(F.size("s_words"), F.lit(0)) <= 0
    passes = (
        (priced | in_range) & one_of("s_states", "r_state") & one_of("s_periods", "r_period") & one_of("s_labels", "energy_label")
        & one_of("s_objects", "property_type") & one_of("s_zones", "zoning") & (F.col("s_days").isNull() | recent)
        & (worded | F.forall("s_words", lambda word: F.contains(F.col("r_text"), word)))
    )
    same_kind = (F.col("offering_type") == F.col("s_offering")) & (F.col("type") == F.col("s_type"))
    local = wanted.where("s_areas IS NOT NULL").withColumn("s_area", F.explode("s_areas"))
    in_areas = rows.join(local, same_kind & (F.col("r_area") == F.col("s_area")) & passes)
    anywhere = rows.join(wanted.where("s_areas IS NULL"), same_kind & passes)
    return in_areas.select("search_id", *listings.columns).unionByName(anywhere.select("search_id", *listings.columns))


@dataclass
class SearchAnswers:
    """``pages``: the rows of the page that each search asked for; ``facets``: its matches per
    value of each facet column; ``rejected``: the searches that cannot be answered, with reasons."""

    pages: DataFrame
    facets: DataFrame
    rejected: DataFrame


def answer_searches(listings: DataFrame, searches: DataFrame, as_of: Column, facets: list[str], size: int = PAGE_SIZE) -> SearchAnswers:
    """Answer all searches at once.

    A page has search_id, total (all matches), rank, offering_type, listing_id, seq and
    publish_date.  An empty page has one row, NULL but for search_id and total.  Rows are in the
    order that the search names, newest first if none, those without a value last, and then by
    listing_id and seq.
    """
    checked = check_searches(searches)
    good = checked.where(F.size("reasons") == 0)
    matches = match_searches(listings, checked, as_of)
    kept = ["search_id", "offering_type", "listing_id", "seq", "publish_date", "rent_price", "asking_price", "floor_area"]
    matches = stage(matches.select(*dict.fromkeys([*kept, *facets])), "search-matches")

    page = F.coalesce("page", F.lit(1)).cast("long")
    specs = good.select("search_id", "sort_field", "sort_order", ((page - 1) * size + 1).alias("low"), (page * size).alias("high"))
    price = F.when(F.col("offering_type") == "rent", F.col("rent_price")).otherwise(F.col("asking_price"))
    value = F.when(F.col("sort_field") == "price", price).when(F.col("sort_field") == "floor_area", F.col("floor_area"))
    value = F.when(F.col("sort_field").isin("price", "floor_area"), value).otherwise(F.unix_micros(utc_timestamp("publish_date")).cast("double"))
    value = F.when(F.col("sort_order") == "asc", value).otherwise(-value)
    rows = matches.select(*kept).join(specs.select("search_id", "sort_field", "sort_order"), "search_id").withColumn("value", value)
    rows = rows.select("search_id", "value", "offering_type", "listing_id", "seq", "publish_date")
    order = [F.col(name).asc_nulls_last() for name in ("value", "listing_id", "seq")]
    found = rows_at_ranks(rows, "search_id", order, specs.select("search_id", "low", "high"))

    totals = specs.select("search_id").join(matches.groupBy("search_id").agg(F.count("*").alias("total")), "search_id", "left")
    pages = totals.fillna(0, ["total"]).join(found, "search_id", "left").select("search_id", "total", "rank", "offering_type", "listing_id", "seq", "publish_date")
    pairs = matches.select("search_id", F.inline(facet_pairs(matches, facets))).where("value IS NOT NULL")
    counts = pairs.groupBy("search_id", "facet", "value").agg(F.count("*").alias("count"))
    return SearchAnswers(pages, counts, checked.where(F.size("reasons") > 0).select("search_id", "reasons"))
