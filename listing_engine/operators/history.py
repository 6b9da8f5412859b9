"""Type 2 change history of listings.

An observation is one sighting of a listing (from a result page, a detail page
or both).  Its volatile fields form the state that is digested; a new digest
becomes a snapshot, and the listing dimension keeps the static fields from the
first sighting plus first and last seen times and a pointer to the current
snapshot.

Ordering is by ``(observed_at, seq)``.  An observation at or before the last
applied position of its listing (stored in the dimension, or reached by an
earlier arrival of the same batch) is late and set aside, so replays change
nothing and any in-order split into batches gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from ..functions.jsonenc import json_object, json_value
from ..functions.numbers import plain_number_text, plain_range, to_price
from ..schemas import (
    DETAIL_DOCUMENT_FIELDS,
    DETAIL_DOCUMENT_NUMBERS,
    DIMENSION_COLUMNS,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_ID_FACTOR,
    STATIC_FIELDS,
    STATIC_TYPES,
    VOLATILE_FIELDS,
)
from .chunked import CHUNK, DEFAULT_CHUNK_WIDTH, carry_across_chunks, chunk_window, with_chunks

KEY = ["offering_type", "listing_id"]


def position() -> Column:
    """The ordering position of an observation: ``(observed_at, seq)``."""
    return F.struct(F.col("observed_at").alias("at"), F.col("seq").alias("seq"))


def require_listing_id(obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with a usable listing id, and the rest (NULL or 0) as a side output.

    An ``id`` column is renamed to ``listing_id`` first.
    """
    if "listing_id" not in obs.columns and "id" in obs.columns:
        obs = obs.withColumnRenamed("id", "listing_id")
    ok = F.col("listing_id").isNotNull() & (F.col("listing_id") != 0)
    return obs.where(ok), obs.where(~ok | F.col("listing_id").isNull())


def _field(df: DataFrame, name: str, cast: str | None = None) -> Column:
    if name in df.columns:
        c = F.col(name)
        return (c.try_cast(cast) if cast else c).alias(name)
    return F.lit(None).cast(cast or "string").alias(name)


def split_fields(obs: DataFrame) -> DataFrame:
    """Add the ``static`` (20 fields) and ``volatile`` (39 fields) structs.

    ``plot_area`` is in both; ``crawl_date`` and unknown fields are in neither.
    Static areas become DECIMAL(10,2), coordinates DECIMAL(10,7).
    """
    static = F.struct(*[_field(obs, f, STATIC_TYPES.get(f)) for f in STATIC_FIELDS])
    volatile = F.struct(*[_field(obs, f) for f in VOLATILE_FIELDS])
    return obs.withColumn("static", static).withColumn("volatile", volatile)


def consolidate_price(obs: DataFrame) -> DataFrame:
    """``price_value``: rent price, else asking price, else detail price, as DECIMAL(10,2)."""
    candidates = [F.col(c) for c in ("rent_price", "asking_price", "price") if c in obs.columns]
    return obs.withColumn("price_value", to_price(F.coalesce(*candidates)) if candidates else F.lit(None).cast("decimal(10,2)"))


def _document_types(obs: DataFrame) -> dict:
    return {f.name: f.dataType for f in obs.schema["volatile"].dataType.fields}


def pack_details(obs: DataFrame) -> DataFrame:
    """Add ``details`` (struct) and ``details_json``: the volatile fields other
    than status and prices, keys sorted, NULLs written as null, numbers in
    plain decimal notation.

    One ``to_json`` per row renders the sorted struct; rows holding a number
    Spark would print with an exponent take a slower exact rendering instead.
    Both are branches of one ``CASE WHEN``, so only the chosen one runs and
    the plan holds the input once.
    """
    if "volatile" not in obs.columns:
        obs = split_fields(obs)
    types = _document_types(obs)
    details = F.struct(*[F.col("volatile")[f].alias(f) for f in DETAIL_DOCUMENT_FIELDS])
    with_details = obs.withColumn("details", details)
    fast = F.to_json(F.col("details"), {"ignoreNullFields": "false"})
    exact = json_object((f, json_value(F.col("details")[f], types[f])) for f in DETAIL_DOCUMENT_FIELDS)
    return with_details.withColumn("details_json", F.when(_all_plain(types), fast).otherwise(exact))


def _all_plain(types: dict) -> Column:
    """True when no fractional detail value needs the exact (exponent-free) rendering."""
    plain = F.lit(True)
    for f in DETAIL_DOCUMENT_FIELDS:
        if isinstance(types[f], FractionalType):
            plain = plain & plain_range(F.col("volatile")[f])
    return plain


def hash_rows(obs: DataFrame) -> DataFrame:
    """``row_hash``: SHA-256 of ``{"details":D,"price":P,"status":S}``.

    D holds every detail value as a string (numbers in plain decimal text),
    P is the consolidated price as text.  Crawl time, arrival order and static
    fields do not enter it.
    """
    if "price_value" not in obs.columns:
        obs = consolidate_price(obs)
    if "details" not in obs.columns:
        obs = pack_details(obs)
    types = {f.name: f.dataType for f in obs.schema["details"].dataType.fields}
    status = F.col("status") if "status" in obs.columns else F.col("volatile")["status"]

    def digest(exact: bool) -> Column:
        def as_text(f):
            c = F.col("details")[f]
            if exact and isinstance(types[f], FractionalType):
                return plain_number_text(c)
            return c.cast("string")

        doc = F.struct(
            F.struct(*[as_text(f).alias(f) for f in DETAIL_DOCUMENT_FIELDS]).alias("details"),
            F.col("price_value").cast("string").alias("price"),
            status.alias("status"),
        )
        return F.sha2(F.encode(F.to_json(doc, {"ignoreNullFields": "false"}), "UTF-8"), 256)

    plain = F.lit(True)
    for f in DETAIL_DOCUMENT_FIELDS:
        if isinstance(types[f], FractionalType):
            plain = plain & plain_range(F.col("details")[f])
    return obs.withColumn("row_hash", F.when(plain, digest(False)).otherwise(digest(True)))


# What change detection and the later history steps read of a digested observation.
HISTORY_COLUMNS = [
    "offering_type", "listing_id", "observed_at", "seq", "row_hash", "status", "price_value", "details_json", "static",
]


def history_rows(hashed: DataFrame) -> DataFrame:
    """Digested observations cut to the columns history needs, so the joins and
    shuffles of change detection move a few columns, not every raw field."""
    status = F.col("status") if "status" in hashed.columns else F.col("volatile")["status"]
    cols = [status.alias("status") if c == "status" else F.col(c) for c in HISTORY_COLUMNS]
    if CHUNK in hashed.columns:
        cols.append(F.col(CHUNK))
    return hashed.select(*cols)


def by_listing(rows: DataFrame) -> DataFrame:
    """Rows sorted by listing within their partitions, for writing.

    Sightings of a listing share most of their text.  Side by side they compress well,
    in the files and in every shuffle that reads them in this order.
    """
    return rows.sortWithinPartitions(*KEY, "observed_at", "seq")


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The newest snapshot per listing: greatest ``snapshot_ts``, then version, then id.

    A row-number filter, which Spark plans as a partial per-partition group
    limit before the shuffle, so a listing with many snapshots ships one row
    per map task.
    """
    w = Window.partitionBy(*KEY).orderBy(
        F.col("snapshot_ts").desc_nulls_last(), F.col("version").desc_nulls_last(), F.col("snapshot_id").desc_nulls_last()
    )
    return snapshots.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def stored_positions(dimension: DataFrame) -> DataFrame:
    """Last applied position per listing, from the dimension."""
    return dimension.select(
        *KEY, F.struct(F.col("last_seen_at").alias("at"), F.col("last_seq").alias("seq")).alias("stored_pos")
    ).where(F.col("last_seen_at").isNotNull())


def chunks_by_time(obs: DataFrame, width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Add chunks of ``width`` seconds of observation time."""
    return with_chunks(obs, F.unix_seconds("observed_at"), width)


def prepare_observations(obs: DataFrame, width: int = DEFAULT_CHUNK_WIDTH, by_time: bool = False) -> DataFrame:
    """Exact repeats removed once, rows hash-partitioned by listing and chunk.

    Every later per-listing step (digest, late rule, change labels) reuses
    this partitioning, so the whole history update shuffles the observations
    once, and a hot listing is spread over its chunks.  ``by_time`` cuts chunks by
    observation time, in seconds, for scans in that order.
    """
    rows = chunks_by_time(obs, width) if by_time else with_chunks(obs, "seq", width)
    return rows.repartition(*KEY, CHUNK).dropDuplicates()


def drop_late(obs: DataFrame, dimension: DataFrame | None, width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Exact repeats removed once, late observations left out."""
    return mark_late(obs, dimension, width).where("NOT late").drop("late")


def drop_stored(rows: DataFrame, dimension: DataFrame | None) -> DataFrame:
    """Leave out observations at or before the stored position of their listing."""
    rows = rows.withColumn("_pos", position())
    if dimension is None:
        return rows
    stored, key = stored_positions(dimension), KEY
    if CHUNK in rows.columns:
        # Joined by chunk, the rows lie as the scans over chunks need them and aren't shuffled again.
        key = [*KEY, CHUNK]
        stored = rows.select(*key).distinct().join(stored, KEY)
    known = rows.join(stored, key, "left")
    return known.where("stored_pos IS NULL OR _pos > stored_pos").drop("stored_pos")


def mark_late(obs: DataFrame, dimension: DataFrame | None, width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Exact repeats removed once; ``late`` marks late observations.

    Late: at or before, in ``(observed_at, seq)`` order, the stored position or
    any earlier arrival (smaller ``seq``) of the same listing.  What is not late
    is in the same order by ``seq`` and by ``(observed_at, seq)``.  Rows keep
    a ``_chunk`` column for the scans that follow.
    """
    rows = obs if CHUNK in obs.columns else prepare_observations(obs, width)
    rows = rows.withColumn("_pos", position())
    rows = rows.withColumn("_prior_pos", F.max("_pos").over(chunk_window(KEY, ["seq"], "before")))
    stored = stored_positions(dimension) if dimension is not None else None
    rows = carry_across_chunks(rows, KEY, [F.max("_pos").alias("chunk_pos")], {"chunk_pos": "max"}, stored)
    if stored is None:
        rows = rows.withColumn("stored_pos", F.lit(None).cast(rows.schema["_pos"].dataType))
    # greatest() skips NULLs; a row is late when some earlier position reaches it.
    reach = F.greatest(F.col("stored_pos"), F.col("prior_chunk_pos"), F.col("_prior_pos"))
    on_time = reach.isNull() | (F.col("_pos") > reach)
    return rows.withColumn("late", ~on_time).drop("_prior_pos", "prior_chunk_pos", "stored_pos")


def detect_changes(
    hashed: DataFrame,
    snapshots: DataFrame,
    dimension: DataFrame | None = None,
    on_revert: str = "append",
    width: int = DEFAULT_CHUNK_WIDTH,
    by_time: bool = False,
) -> DataFrame:
    """Label each on-time observation ``new``, ``changed``, ``unchanged`` or ``rejected``.

    ``append``: a change is a hash different from the previous state, so a
    listing may return to an earlier state.  ``reject``: a hash may be recorded
    once per listing (stored snapshots included); a repeat is unchanged when
    it equals the current state and rejected otherwise.

    A batch is taken in order of arrival, as a stream would be, and observations
    that arrive after a later one are left out.  With ``by_time`` it is taken in
    order of observation, and only those at or before the stored position are left
    out; the rows must then have been prepared with ``by_time`` too.
    """
    if on_revert not in ("append", "reject"):
        raise ValueError("on_revert must be 'append' or 'reject'")
    rows = drop_stored(hashed, dimension) if by_time else drop_late(hashed, dimension, width)
    latest = latest_snapshot(snapshots).select(*KEY, F.col("row_hash").alias("stored_hash"))
    in_chunk = ["_pos"]
    if on_revert == "append":
        rows = rows.withColumn("_prev", F.lag("row_hash").over(Window.partitionBy(*KEY, CHUNK).orderBy(*in_chunk)))
        rows = carry_across_chunks(
            rows, KEY, [F.max_by("row_hash", "_pos").alias("last_hash")], {"last_hash": "last"}, latest
        )
        prev = F.coalesce(F.col("_prev"), F.col("prior_last_hash"), F.col("stored_hash"))
        change = (
            F.when(prev.isNull(), F.lit("new"))
            .when(prev != F.col("row_hash"), F.lit("changed"))
            .otherwise(F.lit("unchanged"))
        )
        out = rows.withColumn("change", change)
        return out.drop("_prev", "prior_last_hash", "stored_hash", "_pos")

    # reject: first occurrence of each hash per listing, counting stored ones.
    stored_hashes = snapshots.select(*KEY, "row_hash").distinct().withColumn("_stored", F.lit(True))
    occ_chunk = rows.groupBy(*KEY, CHUNK, "row_hash").agg(F.min("_pos").alias("_chunk_first"))
    occ_key = occ_chunk.groupBy(*KEY, "row_hash").agg(F.min("_chunk_first").alias("_first_pos"))
    occ_key = occ_key.join(stored_hashes, [*KEY, "row_hash"], "left")
    occ = occ_chunk.join(occ_key, [*KEY, "row_hash"], "inner").select(*KEY, CHUNK, "row_hash", "_first_pos", "_stored")
    rows = rows.join(occ, [*KEY, CHUNK, "row_hash"], "left")
    is_first = (F.col("_pos") == F.col("_first_pos")) & F.col("_stored").isNull()
    rows = rows.withColumn("_is_first", is_first)
    first_hash = F.when(F.col("_is_first"), F.col("row_hash"))
    rows = rows.withColumn(
        "_state_in_chunk",
        F.last(first_hash, ignorenulls=True).over(chunk_window(KEY, in_chunk, "through")),
    ).withColumn("_earlier_in_chunk", F.count(F.lit(1)).over(chunk_window(KEY, in_chunk, "before")))
    rows = carry_across_chunks(
        rows,
        KEY,
        [F.max_by(first_hash, F.when(F.col("_is_first"), F.col("_pos"))).alias("last_first"), F.count(F.lit(1)).alias("n")],
        {"last_first": "last", "n": "sum"},
        latest,
    )
    state = F.coalesce(F.col("_state_in_chunk"), F.col("prior_last_first"), F.col("stored_hash"))
    nothing_before = (F.col("_earlier_in_chunk") == 0) & F.col("prior_n").isNull() & F.col("stored_hash").isNull()
    change = (
        F.when(F.col("_is_first") & nothing_before, F.lit("new"))
        .when(F.col("_is_first"), F.lit("changed"))
        .when(F.col("row_hash") == state, F.lit("unchanged"))
        .otherwise(F.lit("rejected"))
    )
    out = rows.withColumn("change", change)
    return out.drop(
        "_first_pos", "_stored", "_is_first", "_state_in_chunk", "_earlier_in_chunk",
        "prior_last_first", "prior_n", "stored_hash", "_pos",
    )


def snapshot_id(listing_id, version) -> Column:
    return (F.col(listing_id) * F.lit(SNAPSHOT_ID_FACTOR) + F.col(version)).cast("bigint")


def append_snapshots(
    snapshots: DataFrame, changes: DataFrame, width: int = DEFAULT_CHUNK_WIDTH
) -> tuple[DataFrame, DataFrame]:
    """Stored snapshots plus one per new or changed observation, and the new rows alone.

    Versions continue from the listing's stored maximum in ``(observed_at,
    seq)`` order; ``snapshot_id = listing_id * 2^32 + version``.  Stored rows
    are passed through untouched.
    """
    recorded = changes.where(F.col("change").isin("new", "changed"))
    if CHUNK not in recorded.columns:
        recorded = with_chunks(recorded, "seq", width)
    stored_max = snapshots.groupBy(*KEY).agg(F.max("version").alias("stored_version"))
    recorded = recorded.withColumn(
        "_rank_in_chunk", F.row_number().over(Window.partitionBy(*KEY, CHUNK).orderBy("observed_at", "seq"))
    )
    recorded = carry_across_chunks(recorded, KEY, [F.count(F.lit(1)).alias("n")], {"n": "sum"}, stored_max)
    version = (
        F.coalesce(F.col("stored_version"), F.lit(0)) + F.coalesce(F.col("prior_n"), F.lit(0)) + F.col("_rank_in_chunk")
    ).cast("int")
    new_rows = recorded.withColumn("version", version).select(
        "offering_type",
        snapshot_id("listing_id", "version").alias("snapshot_id"),
        "listing_id",
        "version",
        F.col("observed_at").alias("snapshot_ts"),
        "row_hash",
        F.col("status") if "status" in recorded.columns else F.col("volatile")["status"].alias("status"),
        F.col("price_value").alias("price"),
        F.col("details_json").alias("details_jsonb"),
    )
    return snapshots.select(*SNAPSHOT_COLUMNS).unionByName(new_rows), new_rows


def upsert_listings(dimension: DataFrame, changes: DataFrame) -> DataFrame:
    """Insert new listings, move ``last_seen_at``/``last_seq`` of known ones.

    New keys take the static fields of their earliest observation as a whole
    (NULLs included); stored static fields never change.  Rejected
    observations move nothing.  Aggregation is partial per map task, so a hot
    listing is reduced before the shuffle.
    """
    counted = changes.where(F.col("change") != "rejected")
    if "static" not in counted.columns:
        counted = split_fields(counted)
    seen = counted.groupBy(*KEY).agg(
        F.min_by("static", position()).alias("_static"),
        F.min("observed_at").alias("_first"),
        F.max("observed_at").alias("_last"),
        F.max("seq").alias("_last_seq"),
    )
    dim = dimension.select(*DIMENSION_COLUMNS).withColumn("_known", F.lit(True))
    joined = dim.join(seen, KEY, "full_outer")
    known = F.col("_known").isNotNull()
    cols = []
    for f in STATIC_FIELDS:
        cols.append(F.when(known, F.col(f)).otherwise(F.col("_static")[f]).alias(f))
    cols += [
        F.when(known, F.col("first_seen_at")).otherwise(F.col("_first")).alias("first_seen_at"),
        F.greatest("last_seen_at", "_last").alias("last_seen_at"),
        F.greatest("last_seq", "_last_seq").alias("last_seq"),
        F.when(known, F.col("current_snapshot_id")).alias("current_snapshot_id"),
    ]
    return joined.select(*KEY, *cols).select(*DIMENSION_COLUMNS)


def link_current_snapshot(
    dimension: DataFrame, snapshots: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Point each listing at its newest snapshot, or NULL without one.

    With ``only`` (a frame of keys), the other listings keep their pointer.
    """
    latest = latest_snapshot(snapshots).select(*KEY, F.col("snapshot_id").alias("_latest_id"))
    out = dimension.join(latest, KEY, "left")
    if only is not None:
        out = out.join(only.select(*KEY).distinct().withColumn("_touched", F.lit(True)), KEY, "left")
        pointer = F.when(F.col("_touched"), F.col("_latest_id")).otherwise(F.col("current_snapshot_id"))
    else:
        pointer = F.col("_latest_id")
    return out.withColumn("current_snapshot_id", pointer).select(*DIMENSION_COLUMNS)


def current_state(dimension: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each listing with the status, price and details of its current snapshot."""
    snap = snapshots.select("snapshot_id", "snapshot_ts", "status", "price", "details_jsonb")
    dim = dimension.select(*KEY, "address_city", "property_type", F.col("current_snapshot_id").alias("snapshot_id"))
    return dim.join(snap, "snapshot_id", "inner").select(
        *KEY, "address_city", "property_type", "snapshot_id", "snapshot_ts", "status", "price", "details_jsonb"
    )


def pack_descriptions(snapshots: DataFrame) -> DataFrame:
    """Export form: non-empty descriptions packed, with ``description_is_compressed``."""
    from ..functions.codec import pack_description

    desc = F.get_json_object("details_jsonb", "$.description")
    packed = F.coalesce(desc != "", F.lit(False))
    return snapshots.select(
        "snapshot_id",
        F.when(packed, pack_description(desc)).otherwise(desc).alias("description"),
        packed.alias("description_is_compressed"),
    )


def unpack_descriptions(packed: DataFrame) -> DataFrame:
    """Import form: packed descriptions restored to text, plain ones unchanged."""
    from ..functions.codec import unpack_description

    return packed.select(
        "snapshot_id",
        unpack_description(F.col("description"), F.col("description_is_compressed")).alias("description"),
    )


def rehash_history(snapshots: DataFrame) -> DataFrame:
    """Stored snapshots with ``row_hash`` digested as ``hash_rows`` does; other columns stay.

    Imported snapshots carry digests of an older scheme.  Without new ones, the next
    sighting of a listing that hasn't changed would be recorded as a change.  Fields
    are read from ``details_jsonb`` whatever their order; a number may be written as text
    there, and what is no number becomes NULL.  Packed descriptions are unpacked first.
    """
    from ..functions.codec import unpack_description

    flag = "description_is_compressed"
    raw = F.from_json("details_jsonb", ", ".join(f"{f} STRING" for f in [*DETAIL_DOCUMENT_FIELDS, flag]))
    packed = F.coalesce(F.col("_raw")[flag] == "true", F.lit(False))
    rows = snapshots.withColumn("_raw", raw).withColumn("_description", unpack_description(F.col("_raw")["description"], packed))

    def value(name):
        text = F.col("_description") if name == "description" else F.col("_raw")[name]
        if name in DETAIL_DOCUMENT_NUMBERS:
            return F.when(text.rlike(r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"), text.try_cast("double"))
        return text

    details = F.struct(*[value(f).alias(f) for f in DETAIL_DOCUMENT_FIELDS])
    return hash_rows(rows.withColumn("details", details).withColumn("price_value", F.col("price"))).select(*snapshots.columns)
