"""Running a foreachBatch stream until the available input is consumed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def checkpoint_location(store_root: str, job: str) -> str:
    """Where a job keeps its progress: with the tables that it was applied to, so another store starts anew."""
    return f"{store_root}/stream_progress/{job}"


def run_available(stream: DataFrame, apply: Callable[[DataFrame, int], None],
                  checkpoint: str, name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop."""
    writer = (stream.writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
