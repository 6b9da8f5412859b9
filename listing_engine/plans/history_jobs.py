"""Applying observations to the stored history and dimension."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ..operators import history as H
from ..operators.chunked import DEFAULT_CHUNK_WIDTH
from .tables import stage


@dataclass
class HistoryUpdate:
    """Outputs of one history update."""

    dimension: DataFrame
    snapshots: DataFrame
    appended: DataFrame
    changes: DataFrame
    rejected_ids: DataFrame
    late: DataFrame


def update_history(
    observations: DataFrame,
    dimension: DataFrame,
    snapshots: DataFrame,
    on_revert: str = "append",
    width: int = DEFAULT_CHUNK_WIDTH,
    persist: bool = True,
) -> HistoryUpdate:
    """Label changes, append snapshots and upsert the dimension.

    Runs require_listing_id, consolidate_price, pack_details, hash_rows,
    detect_changes, append_snapshots, upsert_listings and
    link_current_snapshot.  Only listings with an on-time observation are
    touched; the rest of the dimension is carried over unchanged.  With
    ``persist`` the digested observations, the change labels, the appended
    snapshots and the new dimension are written to the work folder and read
    back, so later steps do not recompute them.  Late observations change
    nothing; ``late`` returns them, so that no row disappears unseen.
    """
    valid, rejected = H.require_listing_id(observations)
    prepared = H.prepare_observations(valid, width)
    hashed = H.history_rows(H.hash_rows(H.pack_details(H.consolidate_price(H.split_fields(prepared)))))
    if persist:
        # Change detection reads these rows in many branches, each pruned
        # differently; one written copy keeps them from re-running the scan,
        # the dedup shuffle and the digests once per branch.
        hashed = stage(H.by_listing(hashed), "digested")
    changes = H.detect_changes(hashed, snapshots, dimension, on_revert, width)
    if persist:
        changes = stage(changes, "changes")
    _, appended = H.append_snapshots(snapshots, changes, width)
    if persist:
        appended = stage(appended, "snapshots-appended")
    all_snapshots = snapshots.select(*appended.columns).unionByName(appended)
    upserted = H.upsert_listings(dimension, changes)
    touched = changes.where("change <> 'rejected'").select(*H.KEY)
    linked = H.link_current_snapshot(upserted, all_snapshots, only=touched)
    if persist:
        linked = stage(linked, "dimension")
    late = H.mark_late(hashed, dimension, width).where("late").select(*H.HISTORY_COLUMNS)
    return HistoryUpdate(linked, all_snapshots, appended, changes, rejected, late)
