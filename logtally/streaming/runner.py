"""Starting and waiting for streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, once: bool, every: str = "10 seconds") -> StreamingQuery:
    """Start ``writer`` with its progress kept in ``checkpoint``.

    ``once`` processes everything that has arrived (in as many micro-batches as the source's
    per-batch limits give) and stops; otherwise a micro-batch starts every ``every``.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=every)
    return writer.start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries to finish, re-raising the first failure."""
    for query in queries:
        query.awaitTermination()
