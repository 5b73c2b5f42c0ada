"""Streaming consumers of the topic.

No consumer uses a watermark, so late ticks are never dropped. Every record is written exactly
once to either the store or the consumer's quarantine table, even across retries and restarts.
"""

import math
import time
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tapeline.functions.times import moment, utc_now
from tapeline.operators.archiving import to_archive_rows
from tapeline.operators.entries import format_ticks, to_hot_entries
from tapeline.operators.offsets import (
    advance_offsets,
    get_end_offsets,
    filter_from_offsets,
    assign_rate_limited_batches,
)
from tapeline.operators.wire import (
    ARCHIVE_ACCEPT_CONDITION,
    HOT_ACCEPT_CONDITION,
    decode_ticks,
    drop_accepted_payloads,
)
from tapeline.session import cached, run_concurrently
from tapeline.sources.archive import Archive
from tapeline.sources.folders import set_aside
from tapeline.sources.hot_store import HotStore
from tapeline.sources.tables import Batch, Source, Table
from tapeline.streaming.job import StreamJob
from tapeline.streaming.metrics import IngestMetrics

# Takes a batch's rows, its number and an existing, empty folder to write Parquet into.
FolderWriter = Callable[[DataFrame, int, str], None]
# Forwards stored rows to a downstream system. Rows may be redelivered after a retry or restart.
ForwardCallback = Callable[[DataFrame], None]


def start_archive_consumer(
    topic: Source,
    archive: Archive,
    quarantine: Table,
    job: StreamJob,
    start_at: DataFrame | None = None,
    forward: ForwardCallback | None = None,
) -> StreamingQuery:
    """Append the topic's ticks to the archive with generated ids, creating the archive if needed.

    ``start_at`` gives the ``next_offset`` per partition at which to take over from a stopped
    consumer. Offsets are then committed with every batch and take precedence over ``start_at``,
    so even a run with a new checkpoint folder does not write duplicates.
    ``forward`` receives each batch's rows with their ids, for example to load them into a database.
    """
    if archive.revision() == 0:
        archive.upgrade()

    def write_batch(records: DataFrame, batch: Batch) -> None:
        end_offsets = None
        if start_at is not None:
            start_offsets = archive.bookmarks() if archive.has_bookmarks() else start_at
            records = filter_from_offsets(records, start_offsets)
            end_offsets = advance_offsets(start_offsets, records)
        with cached(drop_accepted_payloads(decode_ticks(records))) as decoded:
            # The insert commits the offsets, so rejected records must be written first.
            quarantine.append(
                decoded.filter(f"NOT ({ARCHIVE_ACCEPT_CONDITION})"), batch
            )
            archive.insert(to_archive_rows(decoded), batch, end_offsets)
        if forward is not None:
            forward(archive.last_inserted())

    return job.start(job.follow(topic, rewrites=False), write_batch)


def start_hot_consumer(
    topic: Source,
    store: HotStore,
    quarantine: Table,
    job: StreamJob,
    metrics: IngestMetrics | None = None,
    forward: ForwardCallback | None = None,
    max_records: int | None = None,
) -> StreamingQuery:
    """Format the topic's ticks and append them to their series in the hot store.

    A batch's entries share one write timestamp, which refreshes their series' TTL. ``forward``
    also receives each batch's entries, for example to push them to an external stream store.
    Prefer limiting batch size at the source if it supports a record limit. ``max_records`` is for
    sources that can only limit by file count, and may change between restarts.
    """

    def write_batch(records: DataFrame, batch: Batch) -> None:
        if forward is None and _is_batch_committed(batch, store, quarantine, metrics):
            return
        start_time = time.monotonic()
        with cached(drop_accepted_payloads(decode_ticks(records))) as decoded:
            # Write timestamps define arrival order, so they must increase across sub-batches.
            stored_at = col("processed_at") + lit(timedelta(microseconds=batch.piece))
            entries = to_hot_entries(
                format_ticks(decoded.filter(HOT_ACCEPT_CONDITION)), stored_at
            )

            # Counting materializes the cache. Otherwise the concurrent jobs would each try to
            # populate it, decoding the same records on different executors.
            counts = decoded.selectExpr(
                f"count_if({HOT_ACCEPT_CONDITION})", "count(reject_reason)"
            )
            accepted_count, rejected_count = counts.first()

            def quarantine_rejected() -> None:
                if rejected_count:
                    quarantine.append(
                        decoded.filter(f"NOT ({HOT_ACCEPT_CONDITION})"), batch
                    )

            run_concurrently(
                records.sparkSession,
                quarantine_rejected,
                lambda: store.append(entries, batch),
            )
            if forward is not None:
                forward(entries)
        if metrics is not None:
            metrics.record(
                batch, accepted_count, rejected_count, time.monotonic() - start_time
            )

    def write_sub_batches(records: DataFrame, batch: Batch) -> None:
        limit = _resolve_max_records(batch, max_records, store, quarantine)
        if limit is None:
            write_batch(records, batch)
            return
        with set_aside(
            assign_rate_limited_batches(records, limit), partition_by="batch_no"
        ) as batched_df:
            for sub_batch_index in range(math.ceil(batched_df.count() / limit)):
                sub_batch_df = batched_df.filter(f"batch_no = {sub_batch_index}").drop(
                    "batch_no"
                )
                write_batch(sub_batch_df, replace(batch, piece=sub_batch_index))

    if max_records is not None and max_records < 1:
        raise ValueError("A batch must be allowed at least one record")
    stream = job.follow(topic, rewrites=False).withColumn("processed_at", utc_now())
    on_failure = metrics.record_failure if metrics else None
    return job.start(stream, write_sub_batches, on_failure)


def _is_batch_committed(
    batch: Batch, store: Table, quarantine: Table, metrics: Table | None
) -> bool:
    """Return whether a replayed batch is known to be fully committed.

    Metrics are recorded last. Without them, a batch missing from the quarantine table must be
    decoded again to check for rejected records.
    """
    return store.has(batch) and (quarantine if metrics is None else metrics).has(batch)


def _resolve_max_records(
    batch: Batch, requested: int | None, store: Table, quarantine: Table
) -> int | None:
    """Return the sub-batch size limit: ``requested``, unless the batch was started with another.

    A sub-batch is identified by its index, which only maps to the same records under the same
    limit. A new limit is therefore committed to the store before any write uses it.
    """
    limit_key = f"cap of {batch.query_id}"
    version = store.version()
    saved_limit = version.notes.get(limit_key) or None
    if saved_limit == requested or version.has(batch) or quarantine.has(batch):
        return saved_limit
    with store.new_part() as part:
        part.notes[limit_key] = requested or 0
    return requested


def start_live_reader(
    topic: Source, sink: Table, job: StreamJob, joined_at: datetime | None = None
) -> StreamingQuery:
    """Copy new records to ``sink`` byte for byte, skipping the topic's backlog.

    On the first start, the end offsets (current or as of ``joined_at``) are saved as the sink's
    bookmarks. A restart therefore also picks up records published while the reader was down.
    """
    if not sink.has_bookmarks():
        with sink.new_part() as part:
            part.write_bookmarks(get_end_offsets(topic.read(), before=joined_at))
    offsets = sink.bookmarks()

    stream = job.follow(topic, rewrites=False)
    if joined_at is not None:
        stream = stream.filter(col("logged_at") >= moment(joined_at))
    return job.start(
        stream,
        lambda rows, batch: sink.append(filter_from_offsets(rows, offsets), batch),
    )


def write_parquet(rows: DataFrame, number: int, folder: str) -> None:
    """Append ``rows`` to ``folder`` as Parquet. This is the default ``FolderWriter``."""
    rows.write.parquet(folder, mode="append")


def start_batch_sink(
    source: Source, table: Table, job: StreamJob, writer: FolderWriter = write_parquet
) -> StreamingQuery:
    """Call ``writer`` on each micro-batch and commit its output to ``table``.

    Each attempt uses a new staging folder, so a failed attempt leaves no partial output.
    """

    def write_batch(rows: DataFrame, batch: Batch) -> None:
        if not table.has(batch):
            with table.new_part(batch) as part:
                writer(rows, batch.number, part.folder.path)

    return job.start(job.follow(source, rewrites=False), write_batch)
