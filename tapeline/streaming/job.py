"""Streaming query execution: checkpointing, triggers and write retries."""

import json
import signal
import threading
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapeline.defaults import TRIGGER_INTERVAL
from tapeline.retry import RetryPolicy
from tapeline.sources.folders import Folder, ManagedFolder
from tapeline.sources.tables import Batch, Source, Table, Version

BatchWriter = Callable[[DataFrame, Batch], None]

_FIRST_SEEN = "first_seen"


@dataclass(frozen=True)
class StreamJob:
    """Runs a streaming query. ``progress`` is a durable checkpoint folder unique to that query.

    Without a trigger ``interval``, the query processes all available data and then stops.
    """

    progress: str
    interval: str | None = TRIGGER_INTERVAL
    retry: RetryPolicy = RetryPolicy()

    def follow(self, source: Source, rewrites: bool = True) -> DataFrame:
        """Read ``source`` as a stream that tolerates retention cleanup and compaction.

        A table's version at the first start is saved in the checkpoint, so a batch contains the
        same rows when it is replayed after a rewrite. See ``Table.stream`` for ``rewrites``.
        """
        if not isinstance(source, Table):
            return source.stream()
        checkpoint_folder = Folder(source.spark, self.progress)
        if _FIRST_SEEN not in checkpoint_folder.names():
            staging_folder = ManagedFolder(checkpoint_folder, "draft")
            source.version().save(staging_folder)
            staging_folder.move_to(checkpoint_folder / _FIRST_SEEN)
        return source.stream(Version.load(checkpoint_folder / _FIRST_SEEN), rewrites)

    def start(
        self,
        stream: DataFrame,
        writer: BatchWriter,
        on_failure: Callable[[Batch], None] | None = None,
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``writer``, which must be idempotent.

        When the last attempt fails, ``on_failure`` is called and the query fails without advancing
        its checkpoint. Batches are identified by query id rather than checkpoint path: a query
        with a fresh checkpoint starts again at batch 0 and must not be mistaken for a replay.
        """

        @cache
        def get_query_id() -> str:
            metadata = Folder(stream.sparkSession, self.progress).read_text("metadata")
            return json.loads(metadata)["id"]

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch = Batch(get_query_id(), batch_id)
            try:
                self.write_batch(writer, batch_df, batch)
            except Exception:
                if on_failure is not None:
                    on_failure(batch)
                raise

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", self.progress)
            .trigger(**trigger)
            .start()
        )

    def write_batch(self, writer: BatchWriter, rows: DataFrame, batch: Batch) -> None:
        self.retry.run(lambda: writer(rows, batch))


def drain(*queries: StreamingQuery) -> None:
    """Wait until the queries have processed all available data, then stop them."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def run_until_signalled(*queries: StreamingQuery) -> None:
    """Wait for the queries to end, or stop them on SIGINT or SIGTERM. Call from the main thread.

    A failed query does not stop the others; its error is raised once all have terminated. An
    interrupted batch leaves no partial output and is reprocessed on the next start.
    """
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while any(query.isActive for query in queries) and not stop_event.wait(0.2):
            pass
    finally:
        for query in queries:
            query.stop()
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
    if not stop_event.is_set():
        for query in queries:
            query.awaitTermination()
