"""Incremental jobs: the current catalog, the normalised observation table and the grid, kept up to date from
arriving files with Structured Streaming.

Every stream runs its micro-batches through ``foreachBatch`` and writes each batch's output to a folder named
after the batch id. A batch replayed after a failure or restart rewrites exactly the folder it wrote before,
so the tables never hold a row twice; the stream's checkpoint records which batches are done.
"""

from groundshift.streaming.catalog import CATALOG_UPSERT_STREAM_SQL, catalog_upsert_stream
from groundshift.streaming.feed import HOTSPOT_FEED_STREAM_SQL, hotspot_feed_stream
from groundshift.streaming.grid import grid_refresh_stream

__all__ = [
    "CATALOG_UPSERT_STREAM_SQL",
    "HOTSPOT_FEED_STREAM_SQL",
    "catalog_upsert_stream",
    "grid_refresh_stream",
    "hotspot_feed_stream",
]
