"""Start a streaming query and, for bounded runs, wait until all available input is processed."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None, path: str | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint.

    ``trigger`` defaults to ``availableNow``: process what is there, then stop
    (the query is awaited).  Pass e.g. ``{"processingTime": "5 minutes"}`` for
    a continuous query; it is then returned running.
    """
    trigger = trigger or {"availableNow": True}
    w = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    query = w.start(path) if path else w.start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise error
    return query
