"""A detail run followed by a refresh that reads only what the first run published."""

from listing_engine.plans import jobs as J
from listing_engine.plans.tables import read_table
from listing_engine.schemas import PAGES_DDL, QUEUE_DDL
from listing_engine.sources.captures import decode_responses

from .helpers import UTC, body, empty, empty_dimension, empty_snapshots, hit, page_html, responses, ts


def page(spark, run, seq, at, status):
    html = page_html(features=f"<dt>Status</dt><dd><span>{status}</span></dd>")
    return spark.createDataFrame([(run, seq, "rent", at, 7, html)], PAGES_DDL)


def stored(spark, folder):
    return [read_table(spark, folder, name) for name in ("listing_dim", "snapshot_history", "refresh_queue")]


def test_refresh_continues_from_the_published_tables(spark, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    run = J.load_details(decode_responses(responses(spark, [body([hit()])])), page(spark, "run-1", 10, ts(1, 2), "Available"),
                         empty_dimension(spark), empty_snapshots(spark), empty(spark, QUEUE_DDL), ts(2))
    J.publish(run, first)
    dimension, snapshots, queue = stored(spark, first)
    assert [(r.listing_id, r.next_update_ts.astimezone(UTC)) for r in queue.collect()] == [(7, ts(9))]
    assert [(r.version, r.status) for r in snapshots.collect()] == [(1, "Available")]

    early = J.refresh_due(page(spark, "run-2", 20, ts(8), "Rented"), dimension, snapshots, queue, ts(8), limit=None)
    assert early.observations.count() == 0 and early.queue.count() == 1

    J.publish(J.refresh_due(page(spark, "run-2", 20, ts(8), "Rented"), dimension, snapshots, queue, ts(9), limit=None), second)
    dimension, snapshots, queue = stored(spark, second)
    assert sorted((r.version, r.status) for r in snapshots.collect()) == [(1, "Available"), (2, "Rented")]
    (listing,) = dimension.collect()
    assert listing.address_city == "Stad" and listing.last_seen_at.astimezone(UTC) == ts(8)
    assert listing.current_snapshot_id == 7 * 2**32 + 2
    assert queue.count() == 0
