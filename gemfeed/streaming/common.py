"""Helpers shared by the streaming jobs: starting a query, and using a micro-batch more than once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint; ``trigger`` defaults to processing all available input."""
    trig = trigger if trigger is not None else {"availableNow": True}
    w = writer.option("checkpointLocation", checkpoint).trigger(**trig)
    if name:
        w = w.queryName(name)
    return w.start()


def run_until_done(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
                   name: str | None = None) -> StreamingQuery:
    """Run a query over all available input and wait for it; failures are raised."""
    query = start(writer, checkpoint, trigger, name)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def each_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a batch function so the micro-batch is computed once and released after use."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()
    return run
