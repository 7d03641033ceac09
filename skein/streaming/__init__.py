"""Structured Streaming jobs that keep result tables current as rows arrive.

Aggregations run as stateful streaming aggregations in ``update`` mode: the
state store (checkpointed under the job's checkpoint folder) holds the running
value per key, and each micro-batch emits only the keys it changed.  Those rows
are written by :class:`~skein.streaming.tables.KeyedChangeLog` into a folder
named after the batch id, so a replayed batch overwrites its own output and a
restarted job neither loses nor double-counts rows.  The table's current
content is the newest row per key.
"""

from skein.streaming.jobs import (
    stream_customer_totals,
    stream_rating_histogram,
    stream_ratings_ingest,
    stream_station_min,
    stream_top_items,
    stream_weekly_chart,
    stream_word_count,
    weekly_chart,
)
from skein.streaming.tables import KeyedChangeLog

__all__ = [
    "KeyedChangeLog",
    "stream_customer_totals",
    "stream_rating_histogram",
    "stream_ratings_ingest",
    "stream_station_min",
    "stream_top_items",
    "stream_weekly_chart",
    "stream_word_count",
    "weekly_chart",
]
