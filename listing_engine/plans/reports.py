"""Named reports over a folder of stored tables.

Each function takes a session and the folder holding the tables
(``<root>/<name>.parquet``) and returns a DataFrame.  Parameters default to
the standard request of the report; jobs that store results write below the
shared work folder (see :mod:`listing_engine.session`) and return what they
read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import clean_numeric
from ..functions.periods import period_of
from ..functions.text import collapse_ws, trim_ws
from ..operators import extract as X
from ..operators import history as H
from ..operators import images as IMG
from ..operators import ingest as I
from ..operators import market as MK
from ..operators import migrate as M
from ..operators import quality as Q
from ..operators import refresh as R
from ..operators import saved_searches as SS
from ..operators import search as S
from ..operators.fair_rent import expected_rents
from ..operators.merge import merge_details
from ..operators.retries import pages_to_retry
from ..schemas import DETAIL_FIELDS, DIMENSION_COLUMNS, FLAT_BUY_COLUMNS, FLAT_RENT_COLUMNS, LISTING_COLUMNS, PAGE_SIZE
from ..session import work_path
from ..sources.captures import read_pages, read_responses
from ..sources.sinks import read_csv, read_quarantine, write_csv, write_json, write_quarantine, write_table
from ..streaming import alerts as ALERTS
from ..streaming import jobs as STREAM
from ..streaming.replay import replay
from . import jobs as J
from .history_jobs import update_history
from .tables import DEFAULT_AS_OF, read_table, spread, stage, table_path

# The standard search of the reports: rentals in one town, 1000 to 2500 a
# month, energy label A to C, houses and apartments, single listings.
STANDARD_SEARCH = S.SearchSpec(
    offering="rent",
    areas=("Amstelveer",),
    price_from=1000,
    price_to=2500,
    energy_labels=("A", "B", "C"),
    object_types=("apartment", "house"),
    listing_types=("single",),
)
# Facets counted beside a search.
STANDARD_FACETS = ["property_type", "energy_label", "zoning", "construction_type", "type", "status"]
# Where listing pages and thumbnails live on the site.
DETAIL_URL_TEMPLATE = "https://www.woonplatform.test/detail/%d/"
IMAGE_BASE = "https://media.woonplatform.test/listing-media"
PAGE_COLUMNS = ["run_id", "seq", "offering_type", "listing_id"]


# ---------------------------------------------------------------- inputs


def _responses(spark, root):
    return read_responses(spark, table_path(root, "search_responses"), spread_by="seq")


def _pages(spark, root):
    return spread(read_pages(spark, table_path(root, "detail_pages")), "seq")


def _obs(spark, root):
    return read_table(spark, root, "observations")


def _listing_obs(spark, root, distinct: bool = False):
    rows = S.listing_rows(_obs(spark, root))
    return S.distinct_rows(rows) if distinct else rows


def _listings(spark, root):
    return I.load_listing_rows(_responses(spark, root))[0]


def _conformed(spark, root):
    hits = I.validate_hits(I.explode_parsed_hits(_responses(spark, root)))
    return I.conform_listings(hits.where(F.col("valid")))


def _with_status(spark, root):
    parsed = X.extract_status(X.screen_pages(X.parse_pages(_pages(spark, root))))
    return parsed.where(F.col("capture_state") == "ok")


def _passed(spark, root):
    return _with_status(spark, root).where(F.col("passed"))


def _extracted(spark, root):
    """Extracted detail text of every passed page, with its description and capture time."""
    return X.extract_by_offering(X.extract_description(_passed(spark, root)), keep=["description", "captured_at"])


def _cleaned(spark, root):
    return X.mark_partial(X.clean_text(X.clean_numbers(_extracted(spark, root))))


# ---------------------------------------------------------------- captures


def read_responses_report(spark: SparkSession, root: str) -> DataFrame:
    """Captured responses with the body decoded against the declared schema."""
    return _responses(spark, root).select("run_id", "seq", "offering_type", "captured_at", "body", "body_ok", "decoded")


def classify_responses_report(spark: SparkSession, root: str) -> DataFrame:
    """Each capture labelled ok, no_hits, invalid or pagination_limit, with total and relation."""
    return I.classify_responses(_responses(spark, root)).select(
        "run_id", "seq", "offering_type", "label", "total", "relation", "n_hits"
    )


def explode_hits_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per hit of the first response of every ok capture."""
    return I.explode_hits(_responses(spark, root))


def validate_hits_report(spark: SparkSession, root: str) -> DataFrame:
    """Every hit with its validity and the names of its failing fields."""
    hits = I.validate_hits(I.explode_parsed_hits(_responses(spark, root)))
    return hits.select("run_id", "seq", "offering_type", "hit_pos", "valid", "errors")


def flatten_rent_report(spark: SparkSession, root: str) -> DataFrame:
    """Valid rent hits as the 37 flat rent columns."""
    return I.flatten_rent(_conformed(spark, root).where(F.col("offering_type") == "rent"))


def flatten_buy_report(spark: SparkSession, root: str) -> DataFrame:
    """Valid buy hits as the 36 flat buy columns."""
    return I.flatten_buy(_conformed(spark, root).where(F.col("offering_type") == "buy"))


def conform_listings_report(spark: SparkSession, root: str) -> DataFrame:
    """Valid hits as typed nested listings: 22 fields, two renamed, nested defaults filled."""
    return _conformed(spark, root).select("run_id", "seq", "offering_type", "hit_pos", "listing")


def write_json_report(spark: SparkSession, root: str) -> DataFrame:
    """Typed nested listings exported as JSON lines and read back with their schema."""
    nested = conform_listings_report(spark, root)
    target = work_path(spark, "listings-json")
    write_json(nested, target)
    return spark.read.schema(nested.schema).json(target).select(*nested.columns)


def load_listings_report(spark: SparkSession, root: str) -> DataFrame:
    """Every valid hit as a flat listing row, stored partitioned by offering and read back."""
    target = work_path(spark, "load-listings")
    J.load_listings(_responses(spark, root), target)
    stored = spark.read.parquet(os.path.join(target, "listings"))
    return stored.select(*LISTING_COLUMNS)


def dedup_listings_report(spark: SparkSession, root: str) -> DataFrame:
    """The first sighting of each listing per run."""
    return I.dedup_listings(_listings(spark, root))


def union_batches_report(spark: SparkSession, root: str) -> DataFrame:
    """Rent and buy batches concatenated by column name."""
    conformed = _conformed(spark, root)
    rent = I.flatten_rent(conformed.where(F.col("offering_type") == "rent"))
    buy = I.flatten_buy(conformed.where(F.col("offering_type") == "buy"))
    return I.union_batches(rent, buy).select(*LISTING_COLUMNS)


def detail_refs_report(spark: SparkSession, root: str, url_template: str = DETAIL_URL_TEMPLATE) -> DataFrame:
    """Detail pages wanted: first sightings per run, and queued listings."""
    return I.detail_refs(I.dedup_listings(_listings(spark, root)), read_table(spark, root, "refresh_queue"), url_template)


def retry_pages_report(spark: SparkSession, root: str, url_template: str = DETAIL_URL_TEMPLATE) -> DataFrame:
    """Which detail pages have to be fetched again, and why?"""
    captures = X.flag_bad_captures(_pages(spark, root)).select("offering_type", "listing_id", "captured_at", "seq", "capture_state")
    return pages_to_retry(I.dedup_listings(_listings(spark, root)), stage(captures, "capture-states"), url_template)


def expand_pages_report(spark: SparkSession, root: str, start: int = 1, end: int | None = None) -> DataFrame:
    """The pages and offsets each run's search covers, from its first counted capture."""
    first = I.first_captures(I.classify_responses(_responses(spark, root)))
    return S.expand_pages(first, start, end).select("run_id", "offering_type", "total", "page", "offset")


def image_manifest_report(spark: SparkSession, root: str, base: str = IMAGE_BASE, size: str = "medium") -> DataFrame:
    """One row per thumbnail of each listing's first sighting."""
    return IMG.image_manifest(_conformed(spark, root), base, size).drop("seq")


def register_images_report(spark: SparkSession, root: str, base: str = IMAGE_BASE) -> DataFrame:
    """The image catalog plus the manifest's new URLs."""
    manifest = IMG.image_manifest(_conformed(spark, root), base)
    return IMG.register_images(read_table(spark, root, "image_catalog"), manifest)


def write_table_report(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Listing rows stored in the chosen backend and read back."""
    target = work_path(spark, "table")
    listings = _listings(spark, root)
    write_table(listings, target, fmt)
    if fmt == "csv":
        back = read_csv(spark, target, listings.schema)
    else:
        back = spark.read.schema(listings.schema).parquet(target)
    return back.select(*LISTING_COLUMNS)


def export_listing_csv_report(spark: SparkSession, root: str, areas=("Amstel Veer", "Zuiderdam")) -> DataFrame:
    """Listing rows appended as CSV by date, offering and areas, read back."""
    target = work_path(spark, "csv")
    listings = _listings(spark, root)
    framed = write_csv(listings, target, list(areas))
    schema = ", ".join(f"`{c}` string" for c in framed.columns)
    back = read_csv(spark, target, schema)
    return back.select(*[F.col(c).cast(t).alias(c) for c, t in framed.dtypes])


def export_runs_csv_report(spark: SparkSession, root: str) -> DataFrame:
    """Listing and detail rows of every search run as CSV, under the run's own areas; the detail rows read back."""
    target = work_path(spark, "runs-csv")
    J.export_runs(_listings(spark, root), _pages(spark, root), read_table(spark, root, "search_runs"), target)
    return J.read_exported_details(spark, target)


# ---------------------------------------------------------------- pages


def read_pages_report(spark: SparkSession, root: str) -> DataFrame:
    """Captured pages, markup unchanged, with their length in characters."""
    return _pages(spark, root).select("run_id", "seq", "offering_type", "listing_id", "captured_at", "html", "n_chars")


def flag_bad_captures_report(spark: SparkSession, root: str) -> DataFrame:
    """Each capture flagged empty, blocked or ok."""
    return X.flag_bad_captures(_pages(spark, root)).select(*PAGE_COLUMNS, "capture_state")


def screen_pages_report(spark: SparkSession, root: str) -> DataFrame:
    """Good captures with title, headline and the screening verdict."""
    return _with_status(spark, root).select(*PAGE_COLUMNS, "title", "headline", "passed", "reject_reason")


def extract_status_report(spark: SparkSession, root: str) -> DataFrame:
    """Status and rule profile of every page that passed screening."""
    return _passed(spark, root).select(*PAGE_COLUMNS, "status", "profile", "profile_known")


def extract_rent_details_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw detail text of rent pages."""
    return X.extract_details(_passed(spark, root).where(F.col("offering_type") == "rent"), X.RENT_RULES)


def extract_buy_details_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw detail text of buy pages."""
    return X.extract_details(_passed(spark, root).where(F.col("offering_type") == "buy"), X.BUY_RULES)


def extract_description_report(spark: SparkSession, root: str) -> DataFrame:
    """The description of every page that passed screening."""
    return X.extract_description(_passed(spark, root)).select(*PAGE_COLUMNS, "description")


def strip_pages_report(spark: SparkSession, root: str) -> DataFrame:
    """Body markup without scripts and styles, for quarantine."""
    return X.strip_pages(_pages(spark, root)).select(*PAGE_COLUMNS, "stripped")


def clean_numbers_report(spark: SparkSession, root: str) -> DataFrame:
    """Numbers from the display text of extracted pages."""
    return X.clean_numbers(_extracted(spark, root)).select(
        *PAGE_COLUMNS, "property_id", "price", "deposit", "living_area", "external_area", "volume", "construction_year"
    )


def clean_text_report(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed detail text, upper-cased labels and collapsed descriptions."""
    return X.clean_text(_extracted(spark, root)).select(
        *PAGE_COLUMNS, "house_type", "balcony", "storage", "parking", "status", "insulation", "heating", "hot_water",
        "listed_since", "date_of_rental", "term", "energy_label", "description",
    )


# Per-field cleaners of a detail record: numbers from display text, trimmed text.
DETAIL_CLEANERS = {
    **{f: (lambda c, t=t: clean_numeric(c, t)) for f, t in
       {"price": "double", "deposit": "double", "living_area": "double", "external_area": "double",
        "volume": "double", "construction_year": "int"}.items()},
    **{f: trim_ws for f in DETAIL_FIELDS if f not in ("price", "deposit", "living_area", "external_area", "volume", "construction_year", "energy_label")},
    "energy_label": lambda c: F.upper(trim_ws(c)),
    "description": collapse_ws,
    "listing_id": lambda c: c.cast("bigint"),
}


def apply_cleaners_report(spark: SparkSession, root: str) -> DataFrame:
    """Extracted pages run through the standard per-field cleaners."""
    return X.apply_cleaners(_extracted(spark, root), DETAIL_CLEANERS)


def mark_partial_report(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned detail records, the description marked where the price is missing."""
    return _cleaned(spark, root).select(*PAGE_COLUMNS, "price", "description", "partial")


def make_tombstones_report(spark: SparkSession, root: str) -> DataFrame:
    """A tombstone for every blocked, rejected or failed capture."""
    return X.make_tombstones(X.page_outcomes(_pages(spark, root)))


def merge_details_report(spark: SparkSession, root: str) -> DataFrame:
    """First sightings per run with the cleaned detail record of their latest page."""
    listings = I.dedup_listings(_listings(spark, root))
    return merge_details(listings, _cleaned(spark, root))


def _run_outcomes(spark, root):
    listings = I.dedup_listings(_listings(spark, root))
    wanted = listings.select("run_id", "offering_type", F.col("id").alias("listing_id"))
    return listings, J.latest_outcomes(_pages(spark, root), wanted)


def run_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """Per detail run: stored, tombstones, blocked, parse failures, quarantined, empty."""
    return X.run_summary(_run_outcomes(spark, root)[1])


def quarantine_pages_report(spark: SparkSession, root: str) -> DataFrame:
    """Stripped markup of failed pages, written by date, city and id and read back."""
    listings, outcomes = _run_outcomes(spark, root)
    rows = J.quarantine_rows(outcomes, listings)
    target = work_path(spark, "quarantine")
    write_quarantine(rows, target)
    return read_quarantine(spark, target)


# ---------------------------------------------------------------- observations and history


def _valid_obs(spark, root):
    return H.require_listing_id(_obs(spark, root))[0]


def split_fields_report(spark: SparkSession, root: str) -> DataFrame:
    """Each observation's static fields (stored once per listing) and volatile fields (digested)."""
    return H.split_fields(_valid_obs(spark, root)).select("listing_id", "offering_type", "seq", "static", "volatile")


def require_listing_id_report(spark: SparkSession, root: str) -> DataFrame:
    """Observations with a usable listing id."""
    return _valid_obs(spark, root).select("listing_id", "offering_type", "observed_at", "seq")


def consolidate_price_report(spark: SparkSession, root: str) -> DataFrame:
    """One price per observation."""
    return H.consolidate_price(_valid_obs(spark, root)).select("listing_id", "offering_type", "seq", "price_value")


def pack_details_report(spark: SparkSession, root: str) -> DataFrame:
    """The details document of each observation."""
    return H.pack_details(H.split_fields(_valid_obs(spark, root))).select("listing_id", "offering_type", "seq", "details_json")


def hash_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """The state digest of each observation."""
    return H.hash_rows(_valid_obs(spark, root)).select("listing_id", "offering_type", "seq", "row_hash")


def _digests(obs):
    return H.history_rows(H.hash_rows(H.pack_details(H.consolidate_price(H.split_fields(obs)))))


def _labelled(spark, root, digested, on_revert):
    return H.detect_changes(
        stage(digested, "digested"), read_table(spark, root, "snapshot_history"), read_table(spark, root, "listing_dim"), on_revert, by_time=True
    )


def _changes(spark, root, on_revert):
    prepared = H.prepare_observations(_valid_obs(spark, root), by_time=True)
    return _labelled(spark, root, H.by_listing(_digests(prepared)), on_revert)


def detect_changes_append_report(spark: SparkSession, root: str) -> DataFrame:
    """Change labels when listings may return to earlier states."""
    return _changes(spark, root, "append").select("offering_type", "listing_id", "observed_at", "seq", "row_hash", "change")


def detect_changes_reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Change labels when a listing may never return to an earlier state."""
    return _changes(spark, root, "reject").select("offering_type", "listing_id", "observed_at", "seq", "row_hash", "change")


def append_snapshots_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored snapshots plus one per new or changed observation."""
    stored = read_table(spark, root, "snapshot_history")
    # A repeated row is no change, so repeats needn't be found first, which would shuffle every raw field.
    rows = H.by_listing(H.chunks_by_time(spread(_valid_obs(spark, root), "seq")))
    _, new = H.append_snapshots(stored, _labelled(spark, root, _digests(rows).drop("static"), "append"))
    return stored.select(*new.columns).unionByName(stage(new, "snapshots-appended"))


def upsert_listings_report(spark: SparkSession, root: str) -> DataFrame:
    """The dimension after inserting new listings and moving last-seen times."""
    return H.upsert_listings(read_table(spark, root, "listing_dim"), _changes(spark, root, "append"))


def latest_snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored snapshot per listing."""
    return H.latest_snapshot(read_table(spark, root, "snapshot_history")).select(
        "offering_type", "snapshot_id", "listing_id", "version", "snapshot_ts", "row_hash", "status", "price", "details_jsonb"
    )


def link_current_snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    """The stored dimension pointed at each listing's newest snapshot."""
    return H.link_current_snapshot(read_table(spark, root, "listing_dim"), read_table(spark, root, "snapshot_history"))


def current_state_report(spark: SparkSession, root: str) -> DataFrame:
    """Each stored listing with the state of its current snapshot."""
    return H.current_state(read_table(spark, root, "listing_dim"), read_table(spark, root, "snapshot_history"))


def update_history_report(spark: SparkSession, root: str) -> DataFrame:
    """The listing dimension after applying all observations."""
    upd = update_history(_obs(spark, root), read_table(spark, root, "listing_dim"), read_table(spark, root, "snapshot_history"))
    return upd.dimension


def rehash_history_report(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the current scheme for all stored snapshots; the history with them is written to a new folder."""
    rehashed = stage(H.rehash_history(read_table(spark, root, "snapshot_history")), "snapshots-rehashed")
    return rehashed.select("snapshot_id", "offering_type", "listing_id", "version", "row_hash")


def listing_history_report(spark: SparkSession, root: str) -> DataFrame:
    """Through which states did each listing go, how long did each hold, and how long was it on the market?"""
    return MK.listing_states(read_table(spark, root, "snapshot_history"), read_table(spark, root, "listing_dim"))


def fair_rent_report(spark: SparkSession, root: str) -> DataFrame:
    """Which rentals ask much more or less than homes like them?"""
    return expected_rents(_obs(spark, root))


def market_report(spark: SparkSession, root: str) -> DataFrame:
    """What was on the market each month in each city, what was new, and at what median price?"""
    return MK.market_figures(_valid_obs(spark, root))


def time_on_market_report(spark: SparkSession, root: str) -> DataFrame:
    """How long do homes stay on the market in each city?"""
    return MK.time_on_market(_valid_obs(spark, root))


def pack_descriptions_report(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot descriptions packed for export."""
    return H.pack_descriptions(read_table(spark, root, "snapshot_history"))


def unpack_descriptions_report(spark: SparkSession, root: str) -> DataFrame:
    """Packed snapshot descriptions restored to text."""
    return H.unpack_descriptions(H.pack_descriptions(read_table(spark, root, "snapshot_history")))


def bucket_construction_year_report(spark: SparkSession, root: str) -> DataFrame:
    """The construction period of every observation with an id."""
    obs = _obs(spark, root).where(F.col("listing_id").isNotNull())
    return obs.select("listing_id", "seq", "construction_year", period_of("construction_year").alias("period"))


# ---------------------------------------------------------------- queue


def _queue_inputs(spark, root):
    return (
        read_table(spark, root, "refresh_queue"),
        read_table(spark, root, "listing_dim"),
        read_table(spark, root, "snapshot_history"),
    )


def enqueue_active_report(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """The queue plus active listings not yet queued."""
    q, d, s = _queue_inputs(spark, root)
    return R.enqueue_active(q, d, s, as_of, days)[0]


def evict_inactive_report(spark: SparkSession, root: str) -> DataFrame:
    """The queue without listings known to be off the market."""
    q, d, s = _queue_inputs(spark, root)
    return R.evict_inactive(q, d, s)[0]


def maintain_queue_report(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """The queue after enqueueing and evicting, written to a new folder and read back."""
    q, d, s = _queue_inputs(spark, root)
    new_queue, _ = J.maintain_queue_job(q, d, s, as_of, days, target=work_path(spark, "queue"))
    return new_queue


def claim_due_report(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, limit: int = 100) -> DataFrame:
    """Up to ``limit`` due listings per offering; the queue without them is written to a new folder."""
    claimed, rest = R.claim_due(read_table(spark, root, "refresh_queue"), as_of, limit)
    rest.write.parquet(work_path(spark, "queue-after-claim"))
    return claimed


def rentals_on_market(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Rentals on the market now, at what price, and when each is next refreshed.

    Applies the observations to history, reads each listing's current state
    and adds newly active listings to the refresh queue.
    """
    q, d, s = _queue_inputs(spark, root)
    upd = update_history(_obs(spark, root), d, s)
    state = H.current_state(upd.dimension, upd.snapshots)
    new_queue, _ = R.enqueue_active(q, upd.dimension, upd.snapshots, as_of, days)
    on_market = state.where((F.col("offering_type") == "rent") & R.is_active(F.col("status")))
    return on_market.join(new_queue, H.KEY, "left").select("listing_id", "status", "price", "next_update_ts")


def load_details_report(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """A detail run over all captures: the change label of every stored page."""
    q, d, s = _queue_inputs(spark, root)
    run = J.load_details(_responses(spark, root), _pages(spark, root), d, s, q, as_of,
                         quarantine_root=work_path(spark, "quarantine"))
    return run.history.changes.select("offering_type", "listing_id", "observed_at", "seq", "row_hash", "change", "status")


def refresh_due_report(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, limit: int = 100) -> DataFrame:
    """A refresh run: the refresh queue afterwards."""
    q, d, s = _queue_inputs(spark, root)
    return J.refresh_due(_pages(spark, root), d, s, q, as_of, limit).queue


def collection_cycle_report(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The queue after a detail run and a refresh run, with each listing's current status and price.

    The first run publishes its tables to a new folder, and the refresh reads only
    those.  Pages of runs that searched belong to the first run, all others to the refresh.
    """
    q, d, s = _queue_inputs(spark, root)
    responses, pages = _responses(spark, root), _pages(spark, root)
    searched = responses.select("run_id").distinct()
    loaded, refreshed = work_path(spark, "after-load"), work_path(spark, "after-refresh")
    quarantine = work_path(spark, "quarantine")
    J.publish(J.load_details(responses, pages, d, s, q, as_of, quarantine_root=quarantine), loaded)
    q, d, s = _queue_inputs(spark, loaded)
    run = J.refresh_due(pages.join(searched, "run_id", "left_anti"), d, s, q, as_of, limit=None, every_run=True)
    write_quarantine(run.quarantine, quarantine)
    J.publish(run, refreshed)
    q, d, s = _queue_inputs(spark, refreshed)
    state = H.current_state(d, s).select(*H.KEY, "status", "price")
    return q.join(state, H.KEY, "left").select(*H.KEY, "next_update_ts", "status", "price")


# ---------------------------------------------------------------- legacy and integrity


def backfill_listings_report(spark: SparkSession, root: str) -> DataFrame:
    """The dimension rebuilt from the legacy log."""
    return M.backfill_listings(read_table(spark, root, "legacy_listings"))


def backfill_snapshots_report(spark: SparkSession, root: str) -> DataFrame:
    """The history rebuilt from the legacy log and its details."""
    return M.backfill_snapshots(read_table(spark, root, "legacy_listings"), read_table(spark, root, "legacy_details"))


def migrate_legacy_report(spark: SparkSession, root: str) -> DataFrame:
    """The migrated, linked dimension, published under its final name."""
    out = J.migrate_legacy(
        read_table(spark, root, "legacy_listings"), read_table(spark, root, "legacy_details"), work_path(spark, "migrated")
    )
    return out["dimension"].select(*DIMENSION_COLUMNS)


def merge_histories_report(spark: SparkSession, root: str) -> DataFrame:
    """One continuous history per listing: the migrated legacy states, then the stored ones."""
    legacy = J.migrate_legacy(
        read_table(spark, root, "legacy_listings"), read_table(spark, root, "legacy_details"), work_path(spark, "migrated")
    )
    stored = {"dimension": read_table(spark, root, "listing_dim"), "snapshots": read_table(spark, root, "snapshot_history")}
    return J.merge_histories(legacy, stored, work_path(spark, "merged"))["snapshots"]


def check_constraints_report(spark: SparkSession, root: str) -> DataFrame:
    """Constraint violations of the stored tables."""
    return Q.check_constraints(
        read_table(spark, root, "listing_dim"), read_table(spark, root, "snapshot_history"),
        read_table(spark, root, "refresh_queue"), read_table(spark, root, "image_catalog"),
    )


# ---------------------------------------------------------------- search


def _filter_out(df: DataFrame, extra: str) -> DataFrame:
    return df.select("listing_id", "offering_type", "seq", extra)


def filter_area_report(spark: SparkSession, root: str, areas=("Amstelveer", "zuider dam", "RIJNBURCHT")) -> DataFrame:
    """Listing rows in any of the areas."""
    return _filter_out(S.filter_area(_listing_obs(spark, root), areas), "address_city")


def filter_offering_report(spark: SparkSession, root: str, offering: str = "rent") -> DataFrame:
    """Listing rows of one offering."""
    out = S.filter_offering(_listing_obs(spark, root), offering).withColumn("offering_type_copy", F.col("offering_type"))
    return _filter_out(out, "offering_type_copy")


def filter_price_report(spark: SparkSession, root: str, offering: str = "rent", lo: float = 1000, hi: float = 2500) -> DataFrame:
    """Listing rows whose offering's price lies in the range."""
    out = S.filter_price(_listing_obs(spark, root), offering, lo, hi).withColumn("price_value", S.price_column(offering))
    return _filter_out(out, "price_value")


def filter_availability_report(spark: SparkSession, root: str, values=("available", "negotiations")) -> DataFrame:
    """Listing rows in the given availability states."""
    return _filter_out(S.filter_availability(_listing_obs(spark, root), values), "status")


def filter_construction_period_report(
    spark: SparkSession, root: str, periods=("before_1906", "from_1931_to_1944", "unknown")
) -> DataFrame:
    """Listing rows built in the given periods."""
    return _filter_out(S.filter_construction_period(_listing_obs(spark, root), periods), "construction_year")


def filter_energy_label_report(spark: SparkSession, root: str, labels=("A+++", "A", "B")) -> DataFrame:
    """Listing rows with one of the labels."""
    return _filter_out(S.filter_energy_label(_listing_obs(spark, root), labels), "energy_label")


def filter_object_type_report(spark: SparkSession, root: str, types=("house", "apartment")) -> DataFrame:
    """Listing rows of the given object types."""
    return _filter_out(S.filter_object_type(_listing_obs(spark, root), types), "property_type")


def filter_zoning_report(spark: SparkSession, root: str, zones=("recreational",)) -> DataFrame:
    """Listing rows with the given zoning."""
    return _filter_out(S.filter_zoning(_listing_obs(spark, root), zones), "zoning")


def filter_listing_type_report(spark: SparkSession, root: str, types=("single",)) -> DataFrame:
    """Listing rows of the given listing types."""
    return _filter_out(S.filter_listing_type(_listing_obs(spark, root), types), "type")


def filter_published_report(spark: SparkSession, root: str, days=5, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Listing rows published within the last days."""
    return _filter_out(S.filter_published(_listing_obs(spark, root), days, as_of), "publish_date")


def filter_text_report(spark: SparkSession, root: str, text: str = "Balcony  GARDEN") -> DataFrame:
    """Listing rows whose description holds every word."""
    return _filter_out(S.filter_text(_listing_obs(spark, root), text), "description")


def search_report(spark: SparkSession, root: str, spec: S.SearchSpec = STANDARD_SEARCH) -> DataFrame:
    """Distinct listing rows passing the standard search."""
    return S.search(_listing_obs(spark, root, distinct=True), spec).select(
        "listing_id", "offering_type", "seq", "address_city", "rent_price", "energy_label", "property_type", "type"
    )


def count_matches_report(spark: SparkSession, root: str, spec: S.SearchSpec = STANDARD_SEARCH) -> DataFrame:
    """The exact number of matches of the standard search."""
    return S.count_matches(_listing_obs(spark, root, distinct=True), spec)


def facet_counts_report(spark: SparkSession, root: str, spec: S.SearchSpec = STANDARD_SEARCH) -> DataFrame:
    """Matches of the standard search per facet value."""
    return S.facet_counts(_listing_obs(spark, root, distinct=True), spec, STANDARD_FACETS)


def sort_results_report(spark: SparkSession, root: str, spec: S.SearchSpec = STANDARD_SEARCH) -> DataFrame:
    """All matches of the standard search, ranked newest first."""
    matches = S.search(_listing_obs(spark, root, distinct=True), spec)
    return S.sort_results(matches.select("listing_id", "offering_type", "seq", "publish_date"))


def page_results_report(spark: SparkSession, root: str, page: int = 2, spec: S.SearchSpec = STANDARD_SEARCH) -> DataFrame:
    """One page of the ranked matches."""
    matches = S.search(_listing_obs(spark, root, distinct=True), spec).select("listing_id", "offering_type", "seq", "publish_date")
    return S.page_results(matches, page, PAGE_SIZE)


def search_results_page(spark: SparkSession, root: str, page: int = 1, spec: S.SearchSpec = STANDARD_SEARCH) -> tuple[DataFrame, DataFrame]:
    """One search request: the page with the total on each row, and the facet counts.

    The matches are computed once and kept (memory, then disk) for the
    three answers.
    """
    from pyspark import StorageLevel

    matches = S.search(_listing_obs(spark, root, distinct=True), spec).persist(StorageLevel.MEMORY_AND_DISK)
    total = matches.agg(F.count(F.lit(1)).cast("bigint")).scalar()
    facets = S.facet_counts(matches, S.SearchSpec(), STANDARD_FACETS)
    rows = S.page_results(matches.select("listing_id", "offering_type", "seq", "publish_date"), page, PAGE_SIZE)
    out = rows.select("rank", "listing_id", "offering_type", "publish_date", total.alias("total"))
    return out, facets


def search_results_page_report(spark: SparkSession, root: str) -> DataFrame:
    """The first result page of the standard search, with its total."""
    return search_results_page(spark, root)[0]


def search_requests_report(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The page that each saved search asks for; facet counts and rejected searches are written beside it."""
    answers = SS.answer_searches(
        _listing_obs(spark, root, distinct=True), read_table(spark, root, "saved_searches"), F.lit(as_of), STANDARD_FACETS
    )
    stage(answers.facets, "search-facets")
    stage(answers.rejected, "searches-rejected")
    return answers.pages


# ---------------------------------------------------------------- streams


def _stream_paths(spark, name):
    """New folders for what lands, for the output and for the checkpoint of a stream."""
    return work_path(spark, f"{name}-feed"), work_path(spark, name), work_path(spark, f"{name}-ck")


def stream_search_alerts_report(spark: SparkSession, root: str) -> DataFrame:
    """One alert per saved search and listing, from the observations as a stream until caught up."""
    feed, out, ck = _stream_paths(spark, "search-alerts")
    searches = read_table(spark, root, "saved_searches")
    replay(_obs(spark, root), F.col("seq"), feed, lambda: ALERTS.start_alert_stream(spark, feed, searches, out, ck, max_files=None))
    return ALERTS.read_alerts(spark, out)


def stream_listings_report(spark: SparkSession, root: str) -> DataFrame:
    """Responses decoded as a stream until caught up; the listing rows written."""
    feed, out, ck = _stream_paths(spark, "stream-listings")
    replay(read_table(spark, root, "search_responses"), F.unix_micros("captured_at"), feed,
           lambda: STREAM.start_listing_stream(spark, feed, out, ck, max_files=None))
    return STREAM.read_listing_output(spark, out).select(*LISTING_COLUMNS)


def stream_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per run and listing from the deduplicating response stream."""
    feed, out, ck = _stream_paths(spark, "stream-dedup")
    replay(read_table(spark, root, "search_responses"), F.unix_micros("captured_at"), feed,
           lambda: STREAM.start_dedup_stream(spark, feed, out, ck, max_files=None))
    return spark.read.parquet(out).select("run_id", "offering_type", "id", "seq", "hit_pos", "captured_at")


def stream_history_report(spark: SparkSession, root: str) -> DataFrame:
    """The dimension after an observation stream has been applied batch by batch."""
    feed, state, ck = _stream_paths(spark, "stream-history")
    dim_path, snap_path = table_path(root, "listing_dim"), table_path(root, "snapshot_history")
    replay(_obs(spark, root), F.col("seq"), feed,
           lambda: STREAM.start_history_stream(spark, feed, dim_path, snap_path, state, ck, max_files=None))
    return STREAM.read_history_state(spark, state, dim_path, snap_path)[0].select(*DIMENSION_COLUMNS)


__all__ = [n for n in dir() if n.endswith("_report")] + ["rentals_on_market", "search_results_page"]
