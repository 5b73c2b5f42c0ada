"""Deliver series to subscribers as a historical snapshot followed by live updates.

Deliveries are written to an outbox table for a gateway to push. The source store must emit
entries in seq order within each ticker and partition, as a ``HotStore`` does.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tapeline.defaults import SERIES_TTL
from tapeline.functions.messages import historical_message, live_message
from tapeline.functions.times import moment
from tapeline.operators.arrival import (
    arrival_order_sql,
    filter_after_high_water_marks,
    to_arrival_series,
    lane,
)
from tapeline.operators.joins import join_lookup
from tapeline.operators.retention import expire_idle
from tapeline.operators.serving import build_history_chunks
from tapeline.sources.folders import set_aside
from tapeline.sources.tables import Batch, Layout, Part, Source, Table
from tapeline.streaming.job import StreamJob

_LAYOUT = Layout(
    "ticker STRING, seq BIGINT, phase STRING, pos BIGINT, message_no BIGINT, entry_id STRING,"
    " price DOUBLE, volume INT, created_at STRING, processed_at TIMESTAMP_NTZ, partition_id BIGINT",
    sort_by=("ticker", "pos"),
    bookmark_schema=(
        "ticker STRING, lane BIGINT, last_seq BIGINT, last_pos BIGINT, last_message_no BIGINT"
    ),
)
_COUNTER_COLUMNS = ("seq", "pos", "message_no")


class Outbox(Table):
    """A table of delivered entries, with bookmarks tracking progress per symbol and ``lane``.

    Both are committed atomically. Every subscribed symbol also has a bookmark with a null ``lane``.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _LAYOUT)

    def admit_at(self, cursors: DataFrame, entries: DataFrame) -> None:
        """Subscribe each new ``ticker`` after its ``cursor_seq``, or from the start if null."""
        with self.new_part() as part, set_aside(
            self._newcomers(cursors, part)
        ) as new_symbols:
            part.is_needed = not new_symbols.isEmpty()
            if part.is_needed:
                self._finish_admission(
                    part,
                    _build_initial_bookmarks(new_symbols, "cursor_seq", 0),
                    entries,
                )

    def admit_with_history(
        self,
        subscriptions: DataFrame,
        entries: DataFrame,
        replay: bool = False,
        ttl: timedelta | None = None,
    ) -> None:
        """Subscribe each new ``ticker``, sending its snapshot as of ``joined_at`` as message 1.

        The snapshot ends at the latest entry stored by that time. If ``ttl`` is set, entries that
        had expired are excluded. Symbols that are already subscribed are not affected.
        """
        with self.new_part() as part, set_aside(
            self._newcomers(subscriptions, part)
        ) as new_symbols:
            part.is_needed = not new_symbols.isEmpty()
            if not part.is_needed:
                return
            history = _get_history_entries(to_arrival_series(entries).rows, new_symbols)
            snapshot = (
                history if ttl is None else expire_idle(history, col("joined_at"), ttl)
            )
            numbered = to_arrival_series(snapshot.drop("entry_id")).numbered("pos")
            part.write(
                numbered.selectExpr("*", "'history' AS phase", "1 AS message_no")
            )

            initial_bookmarks = _build_initial_bookmarks(new_symbols, "NULL", 1)
            if replay:
                bookmarks = _advance_bookmarks(
                    initial_bookmarks, part.read().drop("seq")
                )
            else:
                bookmarks = _advance_bookmarks(
                    initial_bookmarks, part.read(), *([] if ttl is None else [history])
                )
            self._finish_admission(part, bookmarks, entries)

    def deliver(
        self, entries: DataFrame, batch: Batch | None = None, to_all: bool = False
    ) -> None:
        """Deliver new entries as live messages for subscribed symbols, or for all if ``to_all``.

        The bookmarks filter out entries redelivered after a retention sweep or store compaction.
        """
        if self.has(batch):
            return
        with self.new_part(batch) as part:
            bookmarks = self.bookmarks(part.base)
            part.write(_build_live_deliveries(entries, bookmarks, to_all))
            part.write_bookmarks(_advance_bookmarks(bookmarks, part.read()))

    def messages(self, sent_at: Column) -> DataFrame:
        """Return outgoing JSON messages, sequenced per ticker by ``message_no`` and ``chunk_no``.

        A long history is split into chunks. An empty history produces one message with no entries.
        """
        delivered, empty_histories = self._deliveries_and_empty_histories()
        chunks = build_history_chunks(delivered.filter("phase = 'history'"))
        live = delivered.filter("phase = 'live'")
        return (
            chunks.selectExpr("ticker", "1L AS message_no", "chunk_no", "message")
            .union(
                empty_histories.select(
                    "ticker", lit(1), lit(1), historical_message("NULL")
                )
            )
            .union(live.select("ticker", "message_no", lit(1), live_message(sent_at)))
        )

    def message_totals(self) -> DataFrame:
        """Return the entry count, total volume and ``seq`` range of each message."""
        delivered, empty_histories = self._deliveries_and_empty_histories()
        empty_messages = empty_histories.selectExpr(
            "ticker", "1L AS message_no", "'history' AS phase"
        )
        return (
            delivered.unionByName(empty_messages, allowMissingColumns=True)
            .groupBy("ticker", "message_no", "phase")
            .agg(
                expr("count(seq) AS entry_count"),
                expr("nvl(sum(volume), 0) AS total_volume"),
                expr("min(seq) AS first_seq"),
                expr("max(seq) AS last_seq"),
            )
        )

    def _deliveries_and_empty_histories(self) -> tuple[DataFrame, DataFrame]:
        version = self.version()
        # A symbol has more messages than entries only if its first message was empty.
        counters = _get_latest_counters(self.bookmarks(version))
        return self.read(version), counters.filter("last_message_no > last_pos")

    def _newcomers(self, symbols: DataFrame, part: Part) -> DataFrame:
        return symbols.join(self.bookmarks(part.base), "ticker", "left_anti")

    def _finish_admission(
        self, part: Part, new_bookmarks: DataFrame, entries: DataFrame
    ) -> None:
        """Save the new symbols' bookmarks and backfill entries the stream has already consumed."""
        existing_bookmarks = self.bookmarks(part.base)
        if not part.base.batches:
            part.write_bookmarks(existing_bookmarks.unionByName(new_bookmarks))
            return
        with set_aside(new_bookmarks) as staged_bookmarks:
            part.write(_build_live_deliveries(entries, staged_bookmarks, to_all=False))
            part.write_bookmarks(
                existing_bookmarks.unionByName(
                    _advance_bookmarks(staged_bookmarks, part.read())
                )
            )


def _build_initial_bookmarks(
    symbols: DataFrame, last_seq_sql: str, last_message_no: int
) -> DataFrame:
    return symbols.selectExpr(
        "ticker",
        "bigint(NULL) AS lane",
        f"bigint({last_seq_sql}) AS last_seq",
        "0L AS last_pos",
        f"{last_message_no}L AS last_message_no",
    )


def _get_history_entries(entries: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return each subscribed ticker's entries up to the latest one stored by its ``joined_at``."""
    order_key = arrival_order_sql(entries)
    cutoffs = (
        join_lookup(entries, subscriptions, ["ticker"])
        .filter("processed_at <= joined_at")
        .groupBy("ticker", "joined_at")
        .agg(expr(f"max({order_key}) AS _end"))
    )
    return (
        join_lookup(entries, cutoffs, ["ticker"])
        .filter(f"{order_key} <= _end")
        .drop("_end")
    )


def _build_live_deliveries(
    entries: DataFrame, bookmarks: DataFrame, to_all: bool
) -> DataFrame:
    series_rows = to_arrival_series(entries).rows
    candidates = join_lookup(
        series_rows,
        _get_latest_counters(bookmarks),
        ["ticker"],
        "left" if to_all else "inner",
    )
    return (
        to_arrival_series(filter_after_high_water_marks(candidates, bookmarks))
        .distinct()
        .numbered("nth")
        .selectExpr(
            "*",
            "'live' AS phase",
            "nvl(last_pos, 0) + nth AS pos",
            "nvl(last_message_no, 0) + nth AS message_no",
        )
    )


def _get_latest_counters(bookmarks: DataFrame) -> DataFrame:
    return bookmarks.groupBy("ticker").agg(
        expr("max(last_pos) AS last_pos"),
        expr("max(last_message_no) AS last_message_no"),
    )


def _advance_bookmarks(bookmarks: DataFrame, *processed_dfs: DataFrame) -> DataFrame:
    """Advance bookmarks to the highest processed ``seq, pos, message_no``, where present."""
    for entries in processed_dfs:
        counter_cols = [
            col(name).alias(f"last_{name}")
            for name in _COUNTER_COLUMNS
            if name in entries.columns
        ]
        updates = entries.select("ticker", lane(entries), *counter_cols)
        bookmarks = bookmarks.unionByName(updates, allowMissingColumns=True)
    return bookmarks.groupBy("ticker", "lane").agg(
        *(expr(f"max(last_{name}) AS last_{name}") for name in _COUNTER_COLUMNS)
    )


def get_latest_cursors(subscriptions: DataFrame) -> DataFrame:
    """Return the cursor of each symbol's latest subscription, keyed by ``ticker``."""
    return subscriptions.groupBy(col("symbol").alias("ticker")).agg(
        expr("max_by(cursor_seq, struct(connected_at, subscription_id)) AS cursor_seq")
    )


def get_first_connection_times(
    subscriptions: DataFrame, opened_at: datetime
) -> DataFrame:
    """Return each symbol's first connection time at or after ``opened_at``, keyed by ``ticker``."""
    return (
        subscriptions.filter(col("connected_at") >= moment(opened_at))
        .groupBy(col("symbol").alias("ticker"))
        .agg(expr("min(connected_at) AS joined_at"))
    )


def start_tail(
    store: Source, cursors: DataFrame, outbox: Outbox, job: StreamJob
) -> StreamingQuery:
    """Stream each symbol from its cursor. Already subscribed symbols resume from their bookmarks."""
    outbox.admit_at(cursors, store.read())
    return job.start(job.follow(store), outbox.deliver)


def start_history_then_live(
    store: Source,
    symbols: DataFrame,
    connected_at: datetime,
    outbox: Outbox,
    job: StreamJob,
    replay: bool = False,
    ttl: timedelta | None = None,
) -> StreamingQuery:
    """Deliver each new symbol's history, then stream live entries from exactly where it ended.

    With ``replay``, the live phase starts at the first entry, so the history is delivered twice.
    """
    subscriptions = symbols.select(
        "ticker", moment(connected_at).alias("joined_at")
    ).distinct()
    outbox.admit_with_history(subscriptions, store.read(), replay, ttl)
    return job.start(job.follow(store), outbox.deliver)


def start_delivery_to_all(
    store: Source, outbox: Outbox, job: StreamJob
) -> StreamingQuery:
    """Deliver every entry of every series as a live message."""
    return job.start(job.follow(store), partial(outbox.deliver, to_all=True))


def start_open_feed(
    store: Source,
    outbox: Outbox,
    subscriptions: Source,
    opened_at: datetime,
    job: StreamJob,
    ttl: timedelta = SERIES_TTL,
) -> StreamingQuery:
    """Stream the store and the subscriptions together, subscribing symbols on demand.

    A symbol is added permanently on its first subscription at or after ``opened_at``. Its unexpired
    history is delivered first, even if empty, followed by its live entries. A subscription must not
    arrive before the entries that were already stored when it was created.
    """

    def process_batch(events: DataFrame, batch: Batch) -> None:
        outbox.admit_with_history(
            get_first_connection_times(events, opened_at), store.read(), ttl=ttl
        )
        outbox.deliver(
            events.filter("symbol IS NULL").drop("symbol", "connected_at"), batch
        )

    requests = job.follow(subscriptions).select("symbol", "connected_at")
    return job.start(
        job.follow(store).unionByName(requests, allowMissingColumns=True), process_batch
    )
