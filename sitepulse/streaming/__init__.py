"""Structured Streaming jobs over arriving responses and raw snapshots.

Each job reads a file stream, keeps its progress in a checkpoint folder and
writes its results so that a restart neither loses nor repeats input:
sinks are replaced per key (dynamic partition overwrite) or de-duplicated
before appending. ``drain`` runs a started query until its input is used up.
"""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery


def drain(query: StreamingQuery) -> None:
    """Process everything available now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
