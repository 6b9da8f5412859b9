"""Searching a flat listing table: filters, counts, facets, order and pages.

Each filter is a Column predicate, so a search is one ``where`` that Catalyst
can push into the scan where the predicate is a plain comparison.  Only the
filters a specification sets are applied.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ..functions.periods import period_of
from ..functions.text import python_slug, slug, trim_ws
from ..functions.times import utc_timestamp
from ..schemas import CONSTRUCTION_PERIODS, PAGE_SIZE, PUBLICATION_DAYS, UNKNOWN_PERIOD
from ..session import ensure_checkpoint_dir
from .ranking import rows_at_ranks

NO_PREFERENCE = "no_preference"
# Results that a single task may sort to find a page.
TOP_ROWS = 10_000


def listing_rows(obs: DataFrame) -> DataFrame:
    """Observations that carry listing fields (``property_type`` set)."""
    return obs.where(F.col("property_type").isNotNull())


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Each of several equal rows once.

    Rows are equal if ``seq`` and a digest of all columns are, so only those columns that
    are read later travel in the shuffle.
    """
    # A digest skips NULLs; the flags tell which columns have none.
    values = [x for c in rows.columns for x in (F.col(c), F.col(c).isNull())]
    return rows.withColumn("_digest", F.xxhash64(*values)).dropDuplicates(["seq", "_digest"]).drop("_digest")


def area_predicate(areas: Sequence[str], city: str = "address_city") -> Column:
    """The city, lower-cased with spaces as ``-``, equals one of the area slugs."""
    return slug(city).isin([python_slug(a) for a in areas])


def offering_predicate(offering: str) -> Column:
    return F.col("offering_type") == F.lit(offering)


def price_column(offering: str) -> Column:
    """The price a search on this offering ranges over."""
    return F.col("rent_price") if offering == "rent" else F.col("asking_price")


def price_predicate(offering: str, lo: float | None, hi: float | None) -> Column:
    """Inclusive range on the offering's price; either bound may be open."""
    if lo is not None and hi is not None and lo > hi:
        raise ValueError(f"price range {lo} > {hi}")
    price = price_column(offering)
    cond = offering_predicate(offering) & price.isNotNull()
    if lo is not None:
        cond = cond & (price >= F.lit(lo))
    if hi is not None:
        cond = cond & (price <= F.lit(hi))
    return cond


def availability_predicate(values: Sequence[str], column: str = "status") -> Column:
    return F.lower(trim_ws(column)).isin([v.lower() for v in values])


def construction_period_predicate(periods: Sequence[str], year: str = "construction_year") -> Column:
    known = {name for name, _, _ in CONSTRUCTION_PERIODS} | {UNKNOWN_PERIOD}
    bad = [p for p in periods if p not in known]
    if bad:
        raise ValueError(f"unknown construction periods {bad}")
    return period_of(year).isin(list(periods))


def in_predicate(column: str, values: Sequence[str]) -> Column:
    return F.col(column).isin(list(values))


def published_predicate(days, as_of: dt.datetime, column: str = "publish_date") -> Column:
    """Published in ``(as_of - days, as_of]``; ``no_preference`` keeps everything."""
    if days in (None, NO_PREFERENCE):
        return F.lit(True)
    if days not in PUBLICATION_DAYS:
        raise ValueError(f"publication age must be one of {PUBLICATION_DAYS} or {NO_PREFERENCE!r}")
    ts = utc_timestamp(column)
    end = F.lit(as_of).cast("timestamp")
    return ts.isNotNull() & (ts > end - F.make_dt_interval(F.lit(days))) & (ts <= end)


def text_predicate(text: str | None, column: str = "description") -> Column:
    """Every white-space separated word occurs in the column, ignoring case."""
    words = (text or "").split()
    if not words:
        return F.lit(True)
    lowered = F.lower(F.col(column))
    cond = None
    for w in words:
        test = lowered.contains(w.lower())
        cond = test if cond is None else cond & test
    return F.coalesce(cond, F.lit(False))


def _keep(df: DataFrame, cond: Column) -> DataFrame:
    """Rows where the condition holds; ``where`` drops NULL, and a bare condition can reach the scan."""
    return df.where(cond)


def filter_area(df: DataFrame, areas: Sequence[str]) -> DataFrame:
    return _keep(df, area_predicate(areas))


def filter_offering(df: DataFrame, offering: str) -> DataFrame:
    return _keep(df, offering_predicate(offering))


def filter_price(df: DataFrame, offering: str, lo: float | None, hi: float | None) -> DataFrame:
    return _keep(df, price_predicate(offering, lo, hi))


def filter_availability(df: DataFrame, values: Sequence[str], column: str = "status") -> DataFrame:
    return _keep(df, availability_predicate(values, column))


def filter_construction_period(df: DataFrame, periods: Sequence[str]) -> DataFrame:
    return _keep(df, construction_period_predicate(periods))


def filter_energy_label(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    return _keep(df, in_predicate("energy_label", labels))


def filter_object_type(df: DataFrame, types: Sequence[str]) -> DataFrame:
    return _keep(df, in_predicate("property_type", types))


def filter_zoning(df: DataFrame, zones: Sequence[str]) -> DataFrame:
    return _keep(df, in_predicate("zoning", zones))


def filter_listing_type(df: DataFrame, types: Sequence[str] = ("single",)) -> DataFrame:
    return _keep(df, in_predicate("type", types))


def filter_published(df: DataFrame, days, as_of: dt.datetime) -> DataFrame:
    return _keep(df, published_predicate(days, as_of))


def filter_text(df: DataFrame, text: str | None) -> DataFrame:
    return _keep(df, text_predicate(text))


@dataclass(frozen=True)
class SearchSpec:
    """The parameters of one search; ``None`` leaves a filter unset."""

    offering: str | None = None
    areas: tuple[str, ...] | None = None
    price_from: float | None = None
    price_to: float | None = None
    availability: tuple[str, ...] | None = None
    construction_periods: tuple[str, ...] | None = None
    energy_labels: tuple[str, ...] | None = None
    object_types: tuple[str, ...] | None = None
    zoning: tuple[str, ...] | None = None
    listing_types: tuple[str, ...] | None = None
    published_days: object = None
    as_of: dt.datetime | None = None
    text: str | None = None
    availability_column: str = "status"
    extra: tuple = field(default_factory=tuple)

    def predicate(self) -> Column:
        """The conjunction of the set filters (``True`` when none is set)."""
        conds: list[Column] = []
        if self.offering is not None:
            conds.append(offering_predicate(self.offering))
        if self.areas is not None:
            conds.append(area_predicate(self.areas))
        if self.price_from is not None or self.price_to is not None:
            if self.offering is None:
                raise ValueError("a price range needs an offering")
            conds.append(price_predicate(self.offering, self.price_from, self.price_to))
        if self.availability is not None:
            conds.append(availability_predicate(self.availability, self.availability_column))
        if self.construction_periods is not None:
            conds.append(construction_period_predicate(self.construction_periods))
        if self.energy_labels is not None:
            conds.append(in_predicate("energy_label", self.energy_labels))
        if self.object_types is not None:
            conds.append(in_predicate("property_type", self.object_types))
        if self.zoning is not None:
            conds.append(in_predicate("zoning", self.zoning))
        if self.listing_types is not None:
            conds.append(in_predicate("type", self.listing_types))
        if self.published_days not in (None, NO_PREFERENCE):
            if self.as_of is None:
                raise ValueError("a publication age needs as_of")
            conds.append(published_predicate(self.published_days, self.as_of))
        if self.text:
            conds.append(text_predicate(self.text))
        out = F.lit(True)
        for c in conds:
            out = out & c
        return out


def search(df: DataFrame, spec: SearchSpec) -> DataFrame:
    """Rows passing every filter the spec sets, in one ``where``."""
    return df.where(spec.predicate())


def count_matches(df: DataFrame, spec: SearchSpec) -> DataFrame:
    """One row: the number of matches and the relation, always ``eq`` (exact)."""
    return search(df, spec).agg(F.count(F.lit(1)).alias("total")).select(
        F.col("total").cast("bigint"), F.lit("eq").alias("relation")
    )


def facet_pairs(df: DataFrame, facets: Sequence[str]) -> Column:
    """An array of (facet, value) pairs per row; array facets give one pair per element."""
    parts = []
    for name in facets:
        dtype = df.schema[name].dataType
        if isinstance(dtype, ArrayType):
            parts.append(F.transform(F.col(name), lambda v, n=name: F.struct(F.lit(n).alias("facet"), v.cast("string").alias("value"))))
        else:
            parts.append(F.array(F.struct(F.lit(name).alias("facet"), F.col(name).cast("string").alias("value"))))
    return F.flatten(F.array(*parts))


def facet_counts(df: DataFrame, spec: SearchSpec, facets: Sequence[str]) -> DataFrame:
    """Matches per value of each facet column, from one scan and one aggregation.

    NULL values are not counted; values are compared exactly.  The counts are
    combined per map task before the shuffle, so a dominant value costs one
    row per task.
    """
    matches = search(df, spec)
    pairs = matches.select(F.explode(facet_pairs(matches, facets)).alias("p")).select("p.facet", "p.value")
    return pairs.where(F.col("value").isNotNull()).groupBy("facet", "value").agg(F.count(F.lit(1)).alias("count"))


def result_order(field: str = "publish_date", ascending: bool = False) -> list[Column]:
    """By ``publish_date`` (as a time) or any other column, then listing id, then arrival.

    Newest or largest first unless ``ascending``; rows without a value come last.
    """
    value = utc_timestamp(field) if field == "publish_date" else F.col(field)
    first = value.asc_nulls_last() if ascending else value.desc_nulls_last()
    return [first, F.col("listing_id").asc_nulls_last(), F.col("seq").asc_nulls_last()]


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add the 1-based position of every row in ``order``, without a single-task window.

    Rows are range-partitioned and sorted, the result is checkpointed so that
    partition numbers are stable, and each row's rank is its partition's
    offset (a running sum over per-partition counts, one row per partition)
    plus its place within the partition.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    stable = sorted_df.checkpoint(eager=True)
    with_pid = stable.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = with_pid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    ranked = with_pid.join(F.broadcast(offsets), "_pid")
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return ranked.withColumn(name, (F.col("_offset") + within + 1).cast("bigint")).drop("_pid", "_mid", "_offset")


def sort_results(df: DataFrame, field: str = "publish_date", ascending: bool = False) -> DataFrame:
    """Every result with its rank: newest first by default, ties by listing id, then arrival."""
    return global_rank(df, result_order(field, ascending))


def page_results(df: DataFrame, page: int, size: int = PAGE_SIZE, field: str = "publish_date", ascending: bool = False) -> DataFrame:
    """One page of ordered results with ranks ``(page-1)*size+1 .. page*size``.

    The first pages are a distributed top-k.  Later ones are found by counting, so that
    no task ever holds the results before them.
    """
    if page < 1:
        raise ValueError("pages count from 1")
    order, low, high = result_order(field, ascending), (page - 1) * size + 1, page * size
    if high > TOP_ROWS:
        wanted = df.sparkSession.range(1).select(F.lit(0).alias("_all"), F.lit(low).alias("low"), F.lit(high).alias("high"))
        return rows_at_ranks(df.withColumn("_all", F.lit(0)), "_all", order, wanted).drop("_all")
    top = df.orderBy(*order).limit(high)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("rank") >= low)


def expand_pages(totals: DataFrame, start: int = 1, end: int | None = None, size: int = PAGE_SIZE) -> DataFrame:
    """One row per page a search covers, with its offset.

    ``ceil(total / size)`` pages; ``end`` is exclusive and the start page
    always appears, even for a total of 0.
    """
    pages = F.ceil(F.col("total") / F.lit(size))
    last = pages if end is None else F.least(pages, F.lit(end - 1))
    last = F.greatest(last, F.lit(start))
    out = totals.withColumn("page", F.explode(F.sequence(F.lit(start), last.cast("int"))))
    return out.withColumn("offset", ((F.col("page") - 1) * size).cast("int"))
