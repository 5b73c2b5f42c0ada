"""Plans that serve hot store data to subscribers."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapeline.defaults import (
    CHUNK_SIZE,
    MAX_ENTRY_AGE,
    MAX_SERIES_LENGTH,
    PAGE_SIZE,
    SERIES_TTL,
)
from tapeline.functions.times import epoch_micros, moment
from tapeline.operators import conflation, serving
from tapeline.plans import RECORDING_END
from tapeline.site import Site
from tapeline.sources.dataset import read, get_table_source
from tapeline.sources.folders import create_scratch_folder
from tapeline.sources.stream_clients import JournalClient
from tapeline.sources.stream_store import bound_series, push_entries
from tapeline.sources.tables import Layout
from tapeline.streaming import subscriptions
from tapeline.streaming.job import drain
from tapeline.streaming.replay import (
    Replay,
    run_replays,
    compute_quantile_boundaries,
    replay_by_store_time,
)

OPENING_TIME = datetime(2025, 3, 27)
CONNECTION_TIME = datetime(2025, 3, 28)

HISTORY_EXPORT_LAYOUT = Layout(
    "ticker STRING, chunk_no BIGINT, entry_count BIGINT, first_seq BIGINT, last_seq BIGINT,"
    " message STRING"
)

_PRICE_TEXT = (
    "replace(replace(CAST(price AS VARCHAR), 'nan', 'NaN'), 'inf', 'Infinity')"
)
_ENTRY_JSON = f"""json_object(
    'price', {_PRICE_TEXT}, 'volume', CAST(volume AS VARCHAR), 'created_at', created_at,
    'processed_at', strftime(processed_at, '%Y-%m-%dT%H:%M:%S.%f')
)"""
_HISTORICAL_MESSAGE = f"""'{{"type":"historical","data":['
    || coalesce(string_agg({_ENTRY_JSON}, ',' ORDER BY seq) FILTER (seq IS NOT NULL), '')
    || ']}}'"""


def latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest entry for each symbol, by arrival order."""
    return serving.latest_quote(read(spark, data_dir, "hot_entries"))


LATEST_QUOTE_SQL = """
SELECT ticker, seq, price, volume, created_at, processed_at FROM hot_entries
QUALIFY seq = max(seq) OVER (PARTITION BY ticker)
"""


def list_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct series in the hot store."""
    return serving.list_series(read(spark, data_dir, "hot_entries"))


LIST_SERIES_SQL = (
    "SELECT DISTINCT ticker, 'stock:' || ticker AS series_key FROM hot_entries"
)


def series_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry count, sequence range and last write time of each hot store series."""
    return serving.series_lengths(read(spark, data_dir, "hot_entries"))


SERIES_LENGTHS_SQL = """
SELECT ticker, 'stock:' || ticker AS series_key, count(*) AS entry_count, min(seq) AS first_seq,
    max(seq) AS last_seq, max(processed_at) AS last_stored_at
FROM hot_entries GROUP BY ticker
"""


def scan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored history of each subscribed symbol, oldest first."""
    symbols = read(spark, data_dir, "subscriptions").selectExpr("symbol AS ticker")
    history = serving.scan_history(read(spark, data_dir, "hot_entries"), symbols)
    return history.selectExpr("ticker AS symbol", "pos", *serving.ENTRY_VALUE_COLUMNS)


SCAN_HISTORY_SQL = """
SELECT ticker AS symbol, row_number() OVER (PARTITION BY ticker ORDER BY seq) AS pos,
    price, volume, created_at, processed_at
FROM hot_entries WHERE ticker IN (SELECT symbol FROM subscriptions)
"""


def page_after(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the next page of entries after each subscriber's cursor."""
    entries = read(spark, data_dir, "hot_entries")
    return serving.page_after(
        entries, read(spark, data_dir, "subscriptions"), page_size
    )


PAGE_AFTER_SQL = f"""
SELECT subscription_id,
    CAST(row_number() OVER (PARTITION BY subscription_id ORDER BY seq) AS INTEGER) AS pos,
    seq, entry_id, price, volume, created_at
FROM subscriptions JOIN hot_entries ON ticker = symbol
WHERE cursor_seq IS NULL OR seq > cursor_seq
QUALIFY pos <= {PAGE_SIZE}
"""


def newest_first_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each symbol's entries as display lines, in reverse arrival order."""
    return serving.build_newest_first_feed(read(spark, data_dir, "hot_entries"))


NEWEST_FIRST_FEED_SQL = f"""
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY seq DESC) AS pos, seq,
    'Price: $' || {_PRICE_TEXT} || ' | Volume: ' || volume || ' | Time: ' || created_at AS feed_line
FROM hot_entries
"""


def live_messages(
    spark: SparkSession, data_dir: str, sent_at: datetime = RECORDING_END
) -> DataFrame:
    """Serialize each entry as the JSON message pushed to subscribers."""
    return serving.live_messages(read(spark, data_dir, "hot_entries"), moment(sent_at))


LIVE_MESSAGES_SQL = f"""
SELECT ticker, seq, CAST(json_object(
    'id', entry_id, 'data', {_ENTRY_JSON},
    'timestamp', '{RECORDING_END.isoformat(timespec="microseconds")}'
) AS VARCHAR) AS message
FROM hot_entries
"""


def history_snapshot(
    spark: SparkSession, data_dir: str, now: datetime = RECORDING_END
) -> DataFrame:
    """Build the ``historical`` message sent to new subscribers, one per routed symbol."""
    entries = read(spark, data_dir, "hot_entries")
    return serving.build_history_snapshot(
        entries, read(spark, data_dir, "symbol_routes"), now
    )


HISTORY_SNAPSHOT_SQL = f"""
WITH retained AS (
    FROM hot_entries
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY seq DESC) <= {MAX_SERIES_LENGTH}
        AND processed_at >= TIMESTAMP '{RECORDING_END - MAX_ENTRY_AGE}'
)
SELECT ticker, count(seq) AS entry_count, {_HISTORICAL_MESSAGE} AS message
FROM symbol_routes LEFT JOIN retained USING (ticker) GROUP BY ticker
"""


def history_snapshot_chunks(
    spark: SparkSession, data_dir: str, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Export each series as chunked ``historical`` messages and return the exported rows."""
    export = Site.scratch(spark, "export").table("history", HISTORY_EXPORT_LAYOUT)
    export.append(
        serving.build_history_chunks(read(spark, data_dir, "hot_entries"), chunk_size)
    )
    return export.read()


HISTORY_SNAPSHOT_CHUNKS_SQL = f"""
WITH chunked AS (
    SELECT *, (row_number() OVER (PARTITION BY ticker ORDER BY seq) - 1) // {CHUNK_SIZE} + 1
        AS chunk_no
    FROM hot_entries
)
SELECT ticker, chunk_no, count(*) AS entry_count, min(seq) AS first_seq, max(seq) AS last_seq,
    {_HISTORICAL_MESSAGE} AS message
FROM chunked GROUP BY ticker, chunk_no
"""


def tail_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail each subscribed symbol from its latest cursor and return the delivered entries."""
    site = Site.scratch(spark, "tail")
    cursors = subscriptions.get_latest_cursors(read(spark, data_dir, "subscriptions"))
    with Replay(
        read(spark, data_dir, "hot_entries").drop("series_key"), "seq"
    ) as store:
        run_replays(
            subscriptions.start_tail(store, cursors, site.outbox, site.job("tail")),
            store,
        )
    return site.outbox.read().selectExpr(
        "ticker AS symbol", "seq", "pos", "entry_id", "price", "volume", "created_at"
    )


TAIL_SERIES_SQL = """
WITH cursors AS (
    SELECT symbol, cursor_seq FROM subscriptions
    QUALIFY row_number() OVER (
        PARTITION BY symbol ORDER BY connected_at DESC, subscription_id DESC
    ) = 1
)
SELECT symbol, seq, row_number() OVER (PARTITION BY symbol ORDER BY seq) AS pos,
    entry_id, price, volume, created_at
FROM cursors JOIN hot_entries ON ticker = symbol
WHERE cursor_seq IS NULL OR seq > cursor_seq
"""


def history_then_live(
    spark: SparkSession,
    data_dir: str,
    connected_at: datetime = CONNECTION_TIME,
    replay: bool = False,
) -> DataFrame:
    """Send one subscriber per series a snapshot, then live updates. Return the outbox rows."""
    return (
        _run_history_then_live(spark, data_dir, connected_at, replay)
        .read()
        .drop("partition_id")
    )


def _run_history_then_live(
    spark: SparkSession, data_dir: str, connected_at: datetime, replay: bool
) -> subscriptions.Outbox:
    site = Site.scratch(spark, "serve")
    store = get_table_source(spark, data_dir, "hot_entries")
    symbols = serving.list_series(store.read())
    query = subscriptions.start_history_then_live(
        store, symbols, connected_at, site.outbox, site.job("serve"), replay
    )
    drain(query)
    return site.outbox


HISTORY_THEN_LIVE_SQL = f"""
WITH phased AS (
    SELECT *, bool_or(processed_at <= TIMESTAMP '{CONNECTION_TIME}')
        OVER (PARTITION BY ticker ORDER BY seq DESC) AS in_history
    FROM hot_entries
)
SELECT ticker, seq, if(in_history, 'history', 'live') AS phase, row_number() OVER so_far AS pos,
    1 + count(*) FILTER (NOT in_history) OVER so_far AS message_no,
    if(in_history, NULL, entry_id) AS entry_id, price, volume, created_at, processed_at
FROM phased WINDOW so_far AS (PARTITION BY ticker ORDER BY seq)
"""


def subscriber_messages(
    spark: SparkSession,
    data_dir: str,
    connected_at: datetime = CONNECTION_TIME,
    sent_at: datetime = RECORDING_END,
) -> DataFrame:
    """Return the JSON messages sent to each series' subscriber, in order: history, then live."""
    return _run_history_then_live(spark, data_dir, connected_at, replay=False).messages(
        moment(sent_at)
    )


SUBSCRIBER_MESSAGES_SQL = f"""
WITH delivered AS ({HISTORY_THEN_LIVE_SQL})
SELECT ticker, CAST(1 AS BIGINT) AS message_no, coalesce((pos - 1) // {CHUNK_SIZE}, 0) + 1
    AS chunk_no, {_HISTORICAL_MESSAGE} AS message
FROM (SELECT DISTINCT ticker FROM delivered)
LEFT JOIN (FROM delivered WHERE phase = 'history') USING (ticker)
GROUP BY ticker, chunk_no
UNION ALL
SELECT ticker, message_no, 1, message
FROM delivered JOIN ({LIVE_MESSAGES_SQL}) USING (ticker, seq) WHERE phase = 'live'
"""


def join_running_feed(
    spark: SparkSession,
    data_dir: str,
    opened_at: datetime = OPENING_TIME,
    ttl: timedelta = SERIES_TTL,
) -> DataFrame:
    """Serve a feed that accepts new symbols while running and return per-message totals.

    A symbol is added on its first subscription at or after ``opened_at``. Its first message holds
    the history that had not expired by then, and each later entry is sent as a separate message.
    """
    site = Site.scratch(spark, "open-feed")
    requests = read(spark, data_dir, "subscriptions").select("symbol", "connected_at")
    first_connections = subscriptions.get_first_connection_times(requests, opened_at)
    boundaries = compute_quantile_boundaries(
        first_connections, epoch_micros("joined_at"), slices=3
    )
    with (
        replay_by_store_time(read(spark, data_dir, "hot_entries"), boundaries) as store,
        Replay(
            requests, epoch_micros("connected_at"), cuts=boundaries
        ) as request_replay,
    ):
        job = site.job("feed")
        query = subscriptions.start_open_feed(
            store, site.outbox, request_replay, opened_at, job, ttl
        )
        run_replays(query, store, request_replay)
    return site.outbox.message_totals().withColumnRenamed("ticker", "symbol")


JOIN_RUNNING_FEED_SQL = f"""
WITH joiners AS (
    SELECT symbol, min(connected_at) AS joined_at FROM subscriptions
    WHERE connected_at >= TIMESTAMP '{OPENING_TIME}' GROUP BY symbol
),
phased AS (
    SELECT *, bool_or(processed_at <= joined_at)
        OVER (PARTITION BY symbol ORDER BY seq DESC) AS past
    FROM joiners JOIN hot_entries ON ticker = symbol
),
idle AS (
    SELECT *, coalesce(lead(processed_at) OVER (PARTITION BY symbol ORDER BY seq), joined_at)
        > processed_at + INTERVAL {int(SERIES_TTL.total_seconds())} SECONDS AS expires_here
    FROM phased WHERE past
),
history AS (
    FROM idle QUALIFY NOT bool_or(expires_here) OVER (PARTITION BY symbol ORDER BY seq DESC)
)
SELECT symbol, CAST(1 AS BIGINT) AS message_no, 'history' AS phase, count(seq) AS entry_count,
    CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume,
    min(seq) AS first_seq, max(seq) AS last_seq
FROM joiners LEFT JOIN history USING (symbol) GROUP BY symbol
UNION ALL
SELECT symbol, 1 + row_number() OVER (PARTITION BY symbol ORDER BY seq), 'live', 1, volume, seq, seq
FROM phased WHERE NOT past
"""


def hot_to_stream_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run pushing every series to an external store and return what the client received."""
    journal_uri = create_scratch_folder(spark, "journal").uri()
    push_entries(
        read(spark, data_dir, "hot_entries"), lambda: JournalClient(journal_uri)
    )
    return JournalClient.received(spark, journal_uri)


HOT_TO_STREAM_STORE_SQL = """
SELECT 'stock:' || ticker AS series_key,
    row_number() OVER (PARTITION BY ticker ORDER BY seq) AS pos,
    price, volume, created_at, strftime(processed_at, '%Y-%m-%dT%H:%M:%S.%f') AS processed_at,
    86400 AS ttl_seconds
FROM hot_entries
"""


def bound_stream_store(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RECORDING_END,
    max_length: int = MAX_SERIES_LENGTH,
    max_age: timedelta = MAX_ENTRY_AGE,
) -> DataFrame:
    """Dry-run loading and trimming an external store and return retention stats per series."""
    client_factory = partial(
        JournalClient, create_scratch_folder(spark, "journal").uri()
    )
    push_entries(read(spark, data_dir, "hot_entries"), client_factory)
    return bound_series(spark, client_factory, now, max_length, max_age)


BOUND_STREAM_STORE_SQL = f"""
WITH decided AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY seq DESC) <= {MAX_SERIES_LENGTH}
            AS fits,
        processed_at >= TIMESTAMP '{RECORDING_END - MAX_ENTRY_AGE}' AS recent
    FROM hot_entries
)
SELECT 'stock:' || ticker AS series_key, count(*) AS size_before,
    count(*) FILTER (NOT fits) AS dropped_by_length,
    count(*) FILTER (fits AND NOT recent) AS dropped_by_age,
    count(*) FILTER (fits AND recent) AS size_after,
    CAST(coalesce(sum(volume) FILTER (fits AND recent), 0) AS BIGINT) AS total_volume,
    min(processed_at) FILTER (fits AND recent) AS oldest_stored_at
FROM decided GROUP BY ticker
"""


def conflate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conflate the feed for slow subscribers, skipping moves under 0.5% from the last sent price."""
    return conflation.conflate_feed(read(spark, data_dir, "hot_entries"))


CONFLATE_FEED_SQL = """
WITH RECURSIVE priced AS (
    SELECT ticker, seq, price, row_number() OVER (PARTITION BY ticker ORDER BY seq) AS pos
    FROM hot_entries WHERE isfinite(price) AND price > 0
),
walk AS (
    SELECT *, price AS anchor, true AS sent FROM priced WHERE pos = 1
    UNION ALL
    SELECT priced.*,
        if(priced.price / anchor >= 1.005 OR priced.price / anchor <= 0.995, priced.price, anchor),
        priced.price / anchor >= 1.005 OR priced.price / anchor <= 0.995
    FROM walk JOIN priced ON priced.ticker = walk.ticker AND priced.pos = walk.pos + 1
)
SELECT ticker, seq, price,
    pos - lag(pos, 1, 0) OVER (PARTITION BY ticker ORDER BY pos) - 1 AS skipped_count
FROM walk WHERE sent
"""
