"""The landed post feed read as a stream."""

from __future__ import annotations

import signal
import threading
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chirpscope.sources.files import posts_through


def read_post_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of landed post files under ``source`` with the fixed schema.

    The files are Parquet, or JSON lines when ``source`` ends in .json or .jsonl
    (as in ``landing/*.jsonl``).

    Files are taken oldest first, so a feed that lands files as posts
    arrive is read in arrival order.  A file whose types do not match the
    schema fails the stream.
    """
    return posts_through(_reader(spark, files_per_batch), source)


def read_line_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of landed text lines (column ``value``), oldest files first."""
    return _reader(spark, files_per_batch).text(source)


def _reader(spark: SparkSession, files_per_batch: int | None):
    reader = spark.readStream.option("recursiveFileLookup", "true")
    return reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader


class StreamStopping(Exception):
    """Raised in a micro-batch that begins after its stream was asked to stop; a restart runs it."""


class Door:
    """Runs the work of micro-batches until it is closed, and then turns them away before they write anything."""

    def __init__(self, work: Callable[[DataFrame, int], None]):
        self.work, self.lock, self.closed = work, threading.Lock(), False

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with self.lock:
            if self.closed:
                raise StreamStopping(f"batch {batch_id} is left for the next start")
            self.work(batch, batch_id)

    def close(self) -> None:
        """Wait for the running batch's work and let no other begin."""
        with self.lock:
            self.closed = True


def run(writer, available_now: bool = True, processing_time: str | None = None):
    """Start a configured ``DataStreamWriter``; with ``available_now`` run it to the end of the data."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "60 seconds").start()


def run_until_stopped(query) -> None:
    """Wait for a running query; on SIGTERM or Ctrl-C finish and commit the running micro-batch, then return."""
    asked = threading.Event()
    before = {s: signal.signal(s, lambda *_: asked.set()) for s in (signal.SIGTERM, signal.SIGINT)}
    try:
        while not asked.is_set() and not query.awaitTermination(1):
            pass
        if asked.is_set():
            stop_gracefully(query)
    finally:
        for s, handler in before.items():
            signal.signal(s, handler)


def stop_gracefully(query, poll_seconds: float = 0.1) -> None:
    """Stop once the running micro-batch, if any, is finished and committed.

    A batch is committed by its own trigger, before the next one begins.  Should the next
    begin before the query is stopped, the query's ``door`` keeps it from doing any work.
    """
    door = getattr(query, "door", None)
    if door:
        door.close()
    while query.isActive and query.status.get("isTriggerActive"):
        time.sleep(poll_seconds)
    query.stop()
