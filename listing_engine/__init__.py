"""Spark jobs for captured property-listing data.

The package turns captured search responses and detail pages into clean rental
and sales tables, answers filtered, faceted and paged searches over them, keeps
a type 2 change history per listing, maintains the refresh queue and backfills
history from older append-only tables.  Every operator is a function from
DataFrames to DataFrames; jobs in :mod:`listing_engine.plans` chain them.
"""

__all__ = ["schemas", "session"]
