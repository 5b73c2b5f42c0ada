"""Hot store queries that serve history, pages, quotes and messages to subscribers.

Entries are always ordered by arrival. ``symbols`` is any DataFrame with a ``ticker`` column.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    lit,
    max_by,
    sort_array,
    struct,
    to_json,
)

from tapeline.defaults import (
    CHUNK_SIZE,
    MAX_ENTRY_AGE,
    MAX_SERIES_LENGTH,
    PAGE_SIZE,
    SERIES_TTL,
)
from tapeline.functions.messages import (
    entry_fields,
    feed_line,
    historical_message,
    live_message,
    series_key,
)
from tapeline.functions.times import moment
from tapeline.operators.arrival import (
    arrival_order_sql,
    arrival_columns,
    to_arrival_series,
)
from tapeline.operators.joins import join_lookup, join_salted
from tapeline.operators.retention import mark_expired, trim_age, trim_length
from tapeline.operators.series import SPAN_COLUMN, Series
from tapeline.session import materialize

ENTRY_VALUE_COLUMNS = ("price", "volume", "created_at", "processed_at")

_MIN_LONG = -(2**63)


def filter_by_symbols(entries: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the entries whose ticker exactly matches one in ``symbols``."""
    return join_lookup(
        entries, symbols.select("ticker").distinct(), ["ticker"], "left_semi"
    )


def list_series(entries: DataFrame) -> DataFrame:
    """Return each distinct ticker with its series key."""
    return entries.select("ticker").distinct().withColumn("series_key", series_key())


def series_lengths(entries: DataFrame) -> DataFrame:
    """Return the entry count, first and last seq, and last append time of each series."""
    lengths = entries.groupBy("ticker").agg(
        expr("count(*) AS entry_count"),
        expr("min(seq) AS first_seq"),
        expr("max(seq) AS last_seq"),
        expr("max(processed_at) AS last_stored_at"),
    )
    return lengths.select(
        "ticker", series_key().alias("series_key"), *lengths.columns[1:]
    )


def latest_quote(entries: DataFrame) -> DataFrame:
    """Return each ticker's latest entry by arrival order, not event time. Supports streaming."""
    return (
        entries.groupBy("ticker")
        .agg(
            max_by(
                struct("seq", *ENTRY_VALUE_COLUMNS), expr(arrival_order_sql(entries))
            ).alias("latest")
        )
        .select("ticker", "latest.*")
    )


def scan_history(entries: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return all entries for ``symbols``, with ``pos`` counting from the oldest."""
    return to_arrival_series(filter_by_symbols(entries, symbols)).numbered("pos")


def build_newest_first_feed(entries: DataFrame) -> DataFrame:
    """Format each entry as a display line, with ``pos`` counting from the newest."""
    numbered = to_arrival_series(entries).reversed().numbered("pos")
    return numbered.select("ticker", "pos", "seq", feed_line().alias("feed_line"))


def page_after(
    entries: DataFrame, subscriptions: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the next ``page_size`` entries strictly after each subscription's ``cursor_seq``.

    A null cursor starts from the beginning, since 0 is a valid position. Cursors are unioned with
    the entries, and only spans that a page may overlap are sorted. Their entries are bucketed into
    page-sized blocks. A page falls within two known blocks, which bounds the join fan-out.
    """
    if page_size < 1:
        raise ValueError("A page must hold at least one entry")
    subscription_cursors = subscriptions.selectExpr(
        "subscription_id", "symbol AS ticker", f"nvl(cursor_seq, {_MIN_LONG}) AS seq"
    )
    cursor_rows = subscription_cursors.selectExpr(
        "ticker", "seq", "true AS is_cursor"
    ).distinct()
    entry_rows = entries.select(
        "ticker", "seq", "entry_id", "price", "volume", "created_at"
    )
    entry_rows = entry_rows.withColumn("is_cursor", lit(False))
    combined = entry_rows.unionByName(cursor_rows, allowMissingColumns=True)
    candidates = Series.by_offset(combined, ["ticker"], "seq", "is_cursor").near(
        "is_cursor", page_size
    )
    with_blocks = materialize(
        candidates.withColumn("block", expr(f"earlier div {page_size}"))
    )

    cursor_positions = with_blocks.filter("is_cursor").selectExpr(
        "ticker", "seq", "earlier AS passed", "block"
    )
    block_requests = join_lookup(
        subscription_cursors, cursor_positions, ["ticker", "seq"]
    ).selectExpr(
        "subscription_id",
        "ticker",
        "passed",
        "explode(array(block, block + 1)) AS block",
    )
    block_entries = with_blocks.filter("NOT is_cursor")
    return (
        join_salted(
            block_requests, block_entries, ["ticker", "block"], fan_out=page_size
        )
        .withColumn("pos", expr("CAST(earlier - passed + 1 AS INT)"))
        .filter(f"pos BETWEEN 1 AND {page_size}")
        .select(
            "subscription_id", "pos", "seq", "entry_id", "price", "volume", "created_at"
        )
    )


def live_messages(entries: DataFrame, sent_at: Column) -> DataFrame:
    """Serialize each entry as the JSON message ``{id, data, timestamp}``. Supports streaming."""
    return entries.select("ticker", "seq", live_message(sent_at).alias("message"))


def build_history_snapshot(
    entries: DataFrame,
    symbols: DataFrame,
    now: datetime,
    max_length: int = MAX_SERIES_LENGTH,
    max_age: timedelta = MAX_ENTRY_AGE,
) -> DataFrame:
    """Build one ``historical`` message of retained entries per symbol, even if it has none.

    ``max_length`` limits the entries per message. Spans are serialized separately, and only the
    final concatenation runs in one task. For unbounded histories, use ``build_history_chunks``.
    """
    symbol_entries = filter_by_symbols(to_arrival_series(entries).rows, symbols)
    retained = trim_age(trim_length(symbol_entries, max_length), now, max_age)
    entry_json = to_json(entry_fields()).alias("items")
    serialized = to_arrival_series(
        retained.select("ticker", *arrival_columns(symbol_entries), entry_json)
    )
    span_fragments = serialized.summarize(
        expr("count(*) AS entry_count"), _concat_sorted_items("seq")
    )
    histories = span_fragments.groupBy("ticker").agg(
        expr("sum(entry_count) AS entry_count"), _concat_sorted_items(SPAN_COLUMN)
    )
    # Force a sort-merge join: Spark assumes strings are short and might broadcast large messages.
    return (
        symbols.select("ticker")
        .distinct()
        .join(histories.hint("merge"), "ticker", "left")
        .withColumn("message", historical_message("items"))
        .selectExpr("ticker", "nvl(entry_count, 0) AS entry_count", "message")
    )


def build_history_chunks(entries: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Split each series into consecutive ``historical`` messages of up to ``chunk_size`` entries."""
    if chunk_size < 1:
        raise ValueError("A chunk must hold at least one entry")
    return (
        to_arrival_series(entries)
        .numbered("earlier", start=0)
        .withColumn("items", to_json(entry_fields()))
        .groupBy("ticker", expr(f"earlier div {chunk_size} + 1 AS chunk_no"))
        .agg(
            expr("count(*) AS entry_count"),
            expr("min(seq) AS first_seq"),
            expr("max(seq) AS last_seq"),
            _concat_sorted_items("earlier"),
        )
        .withColumn("message", historical_message("items"))
        .drop("items")
    )


def _concat_sorted_items(order_col: str) -> Column:
    sorted_items = sort_array(collect_list(struct(order_col, "items")))["items"]
    return array_join(sorted_items, ",").alias("items")


def build_status_board(
    entries: DataFrame, symbols: DataFrame, now: datetime, ttl: timedelta = SERIES_TTL
) -> DataFrame:
    """Return each symbol's series state (absent, expired or live) and latest quote as of ``now``."""
    stored_entries = filter_by_symbols(
        entries.filter(col("processed_at") <= moment(now)), symbols
    )
    unexpired_sort_key = expr(f"IF(expired, NULL, {arrival_order_sql(entries)})")
    series_stats = (
        mark_expired(stored_entries, now, ttl)
        .groupBy("ticker")
        .agg(
            expr("count_if(NOT expired) AS kept"),
            expr("count_if(expired) AS lost"),
            max_by(struct(*ENTRY_VALUE_COLUMNS), unexpired_sort_key).alias("quote"),
        )
    )
    return (
        symbols.select("ticker")
        .distinct()
        .join(series_stats, "ticker", "left")
        .selectExpr(
            "ticker",
            "CASE WHEN kept > 0 THEN 'live' WHEN lost > 0 THEN 'expired' ELSE 'absent' END"
            " AS series_state",
            "nvl(kept, 0) AS entry_count",
            "nvl(lost, 0) AS expired_count",
            "quote.*",
        )
    )


def build_quote_board(
    routes: DataFrame, archive: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return the archive and hot store tick counts and latest quote for each listed symbol."""
    archive_counts = archive.groupBy("ticker").agg(expr("count(*) AS archived_count"))
    hot_stats = entries.groupBy("ticker").agg(
        expr("count(*) AS hot_count"),
        expr(
            f"max_by(struct(price, volume, created_at), {arrival_order_sql(entries)}) AS quote"
        ),
    )
    return (
        routes.join(archive_counts, "ticker", "left")
        .join(hot_stats, "ticker", "left")
        .fillna(0, ["archived_count", "hot_count"])
        .select("ticker", "partition_id", "archived_count", "hot_count", "quote.*")
    )
