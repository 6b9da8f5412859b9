"""From captured detail pages to cleaned detail records.

Cheap checks run first on the raw markup (empty and blocked captures); each
remaining page is parsed once by :func:`listing_engine.functions.pages.parse_page`
and every later step is a column expression over the parsed facts: screening,
status and rule profile, field rules, description, cleaning and the partial
mark.  Failed pages become tombstones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import clean_numeric
from ..functions.pages import parse_page
from ..functions.text import collapse_ws, first_upper, trim_ws
from ..schemas import DETAIL_FIELDS, DETAIL_NUMERIC, DETAIL_TEXT
from ..session import limit_arrow_rows

PAGE_KEY = ["run_id", "seq", "offering_type", "listing_id"]
# The site's notice on pages served instead of a listing to suspected robots.
BLOCK_MARKER = "Access check in progress"
# Title words of pages that are not single residential listings.
NON_RESIDENTIAL_WORDS = ["parking", "garage", "bouwgrond", "project"]
# Headline fragments of price ranges and prices on request (case-sensitive).
PRICE_RANGE_MARKERS = ["to", "Prijzen op aanvraag"]
TOMBSTONE_STATUS = "[PARSE_FAILED]"
PARTIAL_MARK = "[PARTIAL_PARSE]"
# Pages that a Python worker is sent at once.
PAGES_PER_BATCH = 500


def flag_bad_captures(pages: DataFrame, marker: str = BLOCK_MARKER) -> DataFrame:
    """``capture_state``: ``empty`` (NULL or no characters), ``blocked`` or ``ok``."""
    state = (
        F.when(F.col("html").isNull() | (F.length("html") == 0), F.lit("empty"))
        .when(F.col("html").contains(marker), F.lit("blocked"))
        .otherwise(F.lit("ok"))
    )
    return pages.withColumn("capture_state", state)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``facts`` for good captures; the markup is parsed once per page.

    From then on the session sends its Python workers at most ``PAGES_PER_BATCH`` rows at once.
    """
    limit_arrow_rows(pages.sparkSession, PAGES_PER_BATCH)
    if "capture_state" not in pages.columns:
        pages = flag_bad_captures(pages)
    return pages.withColumn("facts", F.when(F.col("capture_state") == "ok", parse_page(F.col("html"))))


def screen_pages(parsed: DataFrame) -> DataFrame:
    """Add ``title``, ``headline``, ``reject_reason`` and ``passed``.

    Titles naming parking, garage, building plot or project are
    ``non_residential``; headlines with ``to`` or "Prijzen op aanvraag" are
    ``price_range`` (so "total" rejects too, as the rule is a substring test).
    """
    title = F.coalesce(F.col("facts.title"), F.lit(""))
    headline = F.coalesce(F.col("facts.headline"), F.lit(""))
    lowered = F.lower(title)
    non_res = None
    for w in NON_RESIDENTIAL_WORDS:
        t = lowered.contains(w)
        non_res = t if non_res is None else non_res | t
    price_range = None
    for m in PRICE_RANGE_MARKERS:
        t = headline.contains(m)
        price_range = t if price_range is None else price_range | t
    reason = F.when(non_res, F.lit("non_residential")).when(price_range, F.lit("price_range"))
    return (
        parsed.withColumn("title", title)
        .withColumn("headline", headline)
        .withColumn("reject_reason", reason)
        .withColumn("passed", reason.isNull())
    )


def feature(labels: Sequence[str], value: str = "span") -> Column:
    """The value of the first ``dt`` whose label contains one of ``labels``."""
    def matches(f):
        cond = None
        for lab in labels:
            t = f["label"].contains(lab)
            cond = t if cond is None else cond | t
        return F.coalesce(cond, F.lit(False))
    return F.get(F.filter(F.col("facts.features"), matches), 0)[value]


def feature_equal_ci(label: str, value: str = "deep_span") -> Column:
    """The value of the first ``dt`` whose label equals ``label`` ignoring case."""
    return F.get(F.filter(F.col("facts.features"), lambda f: F.lower(f["label"]) == label.lower()), 0)[value]


def extract_status(screened: DataFrame) -> DataFrame:
    """``status`` (first letter upper-cased, default Available), ``profile`` and ``profile_known``.

    The profile tests for "available", then "rented", then "sold"; anything
    else reads as available.  A rented buy page or a sold rent page has no
    profile of its own and reads common fields only.
    """
    raw = F.coalesce(feature(["Status"]), F.lit("available"))
    status = first_upper(F.lower(trim_ws(raw)))
    low = F.lower(status)
    profile = (
        F.when(low.contains("available"), F.lit("available"))
        .when(low.contains("rented"), F.lit("rented"))
        .when(low.contains("sold"), F.lit("sold"))
        .otherwise(F.lit("available"))
    )
    known = ~(
        ((F.col("offering_type") == "buy") & (profile == "rented"))
        | ((F.col("offering_type") == "rent") & (profile == "sold"))
    )
    return screened.withColumn("status", status).withColumn("profile", profile).withColumn("profile_known", known)


@dataclass(frozen=True)
class FieldRules:
    """Labels that locate each field on a page, for one offering."""

    living_area: tuple[str, ...] = ("Living area", "Area")
    external_area: tuple[str, ...] | None = None
    volume: tuple[str, ...] = ("Volume in cubic meters",)
    construction_year: tuple[str, ...] = ("Year of construction",)
    house_type: tuple[str, ...] = ("Kind of house",)
    energy_label: str = "energy label"
    balcony: tuple[str, ...] = ("Balcony/roof terrace",)
    storage: tuple[str, ...] = ("Shed / storage",)
    parking: tuple[str, ...] = ("Type of parking facilities",)
    insulation: tuple[str, ...] = ("Insulation",)
    heating: tuple[str, ...] = ("Heating",)
    hot_water: tuple[str, ...] = ("Hot water",)
    deposit: tuple[str, ...] | None = None
    last_price: tuple[str, ...] = ("Last asking price",)
    listed_since: tuple[str, ...] = ("Listed since",)
    date_of_rental: tuple[str, ...] = ("Date of rental",)
    term: tuple[str, ...] = ("Term",)
    closed_profile: str = "rented"
    extra: Mapping[str, tuple[str, ...]] = field(default_factory=dict)


# The labels of the site's rent and buy pages.
RENT_RULES = FieldRules(house_type=("Kind of house", "Type apartment"), deposit=("Deposit",), closed_profile="rented")
BUY_RULES = FieldRules(
    external_area=("Exterior space attached to the building",), date_of_rental=("Date of sale",), closed_profile="sold"
)


def _detail_columns(rules: FieldRules) -> dict[str, Column]:
    """The raw-text expression of every detail field under ``rules``."""
    null = F.lit(None).cast("string")
    profile, known = F.col("profile"), F.col("profile_known")
    available = known & (profile == "available")
    closed = known & (profile == rules.closed_profile)

    def norm(labels):
        return F.coalesce(collapse_ws(feature(labels)), F.lit(""))

    headline = F.col("facts.headline")
    return {
        "price": F.when(available, F.when(headline != "", headline)).when(closed, feature(rules.last_price)),
        "deposit": F.when(available, feature(rules.deposit)) if rules.deposit else null,
        "living_area": feature(rules.living_area),
        "external_area": feature(rules.external_area) if rules.external_area else null,
        "volume": feature(rules.volume),
        "house_type": feature(rules.house_type),
        "construction_year": feature(rules.construction_year),
        "energy_label": feature_equal_ci(rules.energy_label),
        "balcony": feature(rules.balcony),
        "storage": feature(rules.storage),
        "parking": feature(rules.parking),
        "status": F.col("status"),
        "insulation": norm(rules.insulation),
        "heating": norm(rules.heating),
        "hot_water": norm(rules.hot_water),
        "listed_since": F.when(closed, feature(rules.listed_since, "direct")),
        "date_of_rental": F.when(closed, feature(rules.date_of_rental, "direct")),
        "term": F.when(closed, feature(rules.term, "direct")),
    }


def extract_details(with_status: DataFrame, rules: FieldRules) -> DataFrame:
    """Raw text of the detail fields, chosen by the page's profile.

    Common fields always; the available profile adds the headline price (and
    the deposit where the rules have one); the closed profile (rented or
    sold) adds the last asking price and, from the ``dd``'s own text, the
    listed date, the rental or sale date and the term.
    """
    cols = _detail_columns(rules)
    return with_status.select(*PAGE_KEY, *[cols[f].cast("string").alias(f) for f in DETAIL_FIELDS])


def _offering_detail_columns() -> dict[str, Column]:
    """Each detail field under the rules of the row's own offering."""
    rent, buy = _detail_columns(RENT_RULES), _detail_columns(BUY_RULES)
    is_rent = F.col("offering_type") == "rent"
    return {f: F.when(is_rent, rent[f]).otherwise(buy[f]).cast("string") for f in DETAIL_FIELDS}


def extract_by_offering(with_status: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rent pages with the rent rules, buy pages with the buy rules, in one projection.

    ``keep`` names further columns of the pages that the result has too.
    """
    cols = _offering_detail_columns()
    known = with_status.where(F.col("offering_type").isin("rent", "buy"))
    return known.select(*PAGE_KEY, *[cols[f].alias(f) for f in DETAIL_FIELDS], *keep)


def extract_description(parsed: DataFrame) -> DataFrame:
    """The description fragments joined by one space; else the meta description; else ``""``."""
    joined = F.array_join(F.col("facts.description_parts"), " ")
    desc = F.coalesce(F.when(joined != "", joined), F.col("facts.meta_description"), F.lit(""))
    return parsed.withColumn("description", desc)


def strip_pages(pages: DataFrame, column: str = "html") -> DataFrame:
    """``stripped``: the body's inner markup without script and style elements.

    A page without a body keeps all its markup minus scripts and styles; NULL
    or empty markup gives ``""``.  Tag names match in any case.
    """
    html = F.coalesce(F.col(column), F.lit(""))
    no_code = F.regexp_replace(html, r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>", "")
    has_body = no_code.rlike(r"(?is)<body\b[^>]*>")
    body = F.regexp_extract(no_code, r"(?is)<body\b[^>]*>(.*?)(?:</body\s*>|$)", 1)
    return pages.withColumn("stripped", F.when(has_body, body).otherwise(no_code))


def clean_numbers(details: DataFrame) -> DataFrame:
    """Price, deposit, areas, volume and year as numbers; the id as ``property_id``."""
    out = details
    for name, typ in DETAIL_NUMERIC.items():
        out = out.withColumn(name, clean_numeric(name, typ))
    return out.withColumn("property_id", F.col("listing_id").cast("bigint"))


def clean_text(details: DataFrame) -> DataFrame:
    """Trim the text fields, upper-case the energy label, collapse white space in the description."""
    out = details
    for name in DETAIL_TEXT:
        out = out.withColumn(name, trim_ws(name))
    out = out.withColumn("energy_label", F.upper(trim_ws("energy_label")))
    if "description" in out.columns:
        out = out.withColumn("description", collapse_ws("description"))
    return out


def mark_partial(details: DataFrame) -> DataFrame:
    """Prefix the description with ``[PARTIAL_PARSE]`` where the cleaned price is NULL."""
    partial = F.col("price").isNull()
    marked = collapse_ws(F.concat(F.lit(PARTIAL_MARK + " "), F.coalesce(F.col("description"), F.lit(""))))
    return details.withColumn("description", F.when(partial, marked).otherwise(F.col("description"))).withColumn(
        "partial", partial
    )


def apply_cleaners(df: DataFrame, cleaners: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Apply a caller's ``Column -> Column`` function to each declared field.

    Declared fields missing from ``df`` enter as NULL; undeclared columns are
    dropped.
    """
    cols = []
    for name, fn in cleaners.items():
        src = F.col(name) if name in df.columns else F.lit(None)
        cols.append(fn(src).alias(name))
    return df.select(*cols)


# Outcomes whose markup goes to quarantine.
QUARANTINED = ("partial", "rejected", "error")


def page_outcomes(pages: DataFrame, marker: str = BLOCK_MARKER) -> DataFrame:
    """Every capture with its parsed, cleaned detail record and its outcome.

    Outcomes: ``empty``, ``blocked``, ``rejected`` (screening), ``error``
    (the page could not be parsed), ``partial`` (no price) and ``ok``.  The
    whole chain is one projection over the pages, so each page is parsed
    once and nothing is joined back.  Only pages for quarantine keep their markup.
    """
    parsed = parse_pages(flag_bad_captures(pages, marker))
    screened = extract_description(extract_status(screen_pages(parsed)))
    base = ["captured_at", "html", "capture_state", "facts", "reject_reason", "passed"]
    fields = _offering_detail_columns()
    rows = screened.select(*PAGE_KEY, *base, *[fields[f].alias(f) for f in DETAIL_FIELDS], "description")
    cleaned = mark_partial(clean_text(clean_numbers(rows)))
    detail_cols = [*DETAIL_FIELDS, "description", "property_id", "partial"]
    extracted = F.col("facts.parsed") & F.col("passed") & F.col("offering_type").isin("rent", "buy")
    joined = cleaned.select(*PAGE_KEY, *base, F.when(extracted, F.struct(*detail_cols)).alias("detail"))
    outcome = (
        F.when(F.col("capture_state") == "empty", F.lit("empty"))
        .when(F.col("capture_state") == "blocked", F.lit("blocked"))
        .when(~F.coalesce("facts.parsed", F.lit(False)), F.lit("error"))
        .when(~F.col("passed"), F.lit("rejected"))
        .when(F.col("detail").isNull(), F.lit("error"))
        .when(F.col("detail.partial"), F.lit("partial"))
        .otherwise(F.lit("ok"))
    )
    judged = joined.withColumn("outcome", outcome).drop("facts")
    return judged.withColumn("html", F.when(F.col("outcome").isin(*QUARANTINED), F.col("html")))


def latest_capture(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The latest row per key by ``captured_at``, then ``seq``."""
    w = Window.partitionBy(*key).orderBy(F.col("captured_at").desc(), F.col("seq").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def make_tombstones(outcomes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per blocked, rejected or failed page: id and status ``[PARSE_FAILED]``."""
    failed = outcomes.where(F.col("outcome").isin("blocked", "rejected", "error"))
    return failed.select(
        *PAGE_KEY, F.lit(TOMBSTONE_STATUS).alias("status"), F.col("outcome").alias("reason"), *keep
    )


def run_summary(outcomes: DataFrame) -> DataFrame:
    """Per run: stored, tombstones, blocked, parse failures, quarantined and empty pages."""
    o = F.col("outcome")
    return outcomes.groupBy("run_id").agg(
        F.count_if(o.isin("ok", "partial")).alias("stored"),
        F.count_if(o.isin("rejected", "error", "blocked")).alias("tombstones"),
        F.count_if(o == "blocked").alias("blocked"),
        F.count_if(o == "rejected").alias("parse_failures"),
        F.count_if(o.isin(*QUARANTINED)).alias("quarantined"),
        F.count_if(o == "empty").alias("empty"),
    )
