"""Streaming monitors for tick deduplication, price alerts and hot store write latency."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tapeline.functions.times import (
    partition_date_sql,
    from_epoch,
    micros_between,
    moment,
)
from tapeline.functions.values import is_valid_price
from tapeline.operators.arrival import (
    arrival_columns,
    filter_after_high_water_marks,
    to_arrival_series,
    lane,
    lane_time,
)
from tapeline.operators.joins import join_lookup
from tapeline.operators.wire import decode_valid_ticks
from tapeline.schemas import RECORD_OFFSET_COLUMNS, TICK_FIELDS
from tapeline.sources.compaction import compact_when_fragmented
from tapeline.sources.folders import set_aside
from tapeline.sources.tables import Batch, Layout, Source, Table
from tapeline.streaming.job import StreamJob

DISTINCT_TICKS_LAYOUT = Layout(
    "ticker STRING, created_at TIMESTAMP_NTZ, price DOUBLE, volume INT, tick_date DATE",
    partition_by="tick_date",
    sort_by=("ticker", "created_at", "price", "volume"),
    derived={"tick_date": partition_date_sql("created_at")},
)
PRICE_ALERTS_LAYOUT = Layout(
    "ticker STRING, seq BIGINT, price DOUBLE, previous_price DOUBLE, price_ratio DOUBLE",
    bookmark_schema=(
        "ticker STRING, lane BIGINT, last_seq BIGINT, last_price DOUBLE, last_at TIMESTAMP_NTZ"
    ),
)
# Topic records set only logged_at, hot entries only processed_at, and matched pairs set both.
DELAY_EVENTS_LAYOUT = Layout(
    "ticker STRING, msg_offset BIGINT, partition_id BIGINT, logged_at TIMESTAMP_NTZ,"
    " processed_at TIMESTAMP_NTZ, seen_on DATE",
    partition_by="seen_on",
    sort_by=("logged_at", "processed_at", "ticker", "msg_offset"),
    derived={"seen_on": partition_date_sql("nvl(logged_at, processed_at)")},
)
_DELAY_EVENT_TIME_COLUMNS = ("logged_at", "processed_at")


def start_deduplication(topic: Source, target: Table, job: StreamJob) -> StreamingQuery:
    """Deduplicate ticks into ``target``, regardless of how late a duplicate arrives.

    Duplicates are looked up in the target table, so no state accumulates in the executors. Each
    batch is compared only with stored ticks in the time range it covers on each day.
    """

    def process_batch(records: DataFrame, batch: Batch) -> None:
        ticks = decode_valid_ticks(records).withColumn(
            "created_at", from_epoch("created_at")
        )
        with set_aside(ticks.select(*TICK_FIELDS).distinct()) as incoming:
            # Both sides are distinct. A small batch is broadcast, so the table is only scanned.
            duplicates = get_dedup_candidates(incoming, target).join(
                incoming, list(TICK_FIELDS), "left_semi"
            )
            target.append(
                incoming.join(duplicates, list(TICK_FIELDS), "left_anti"), batch
            )
        compact_when_fragmented(target)

    return job.start(job.follow(topic, rewrites=False), process_batch)


def get_dedup_candidates(ticks: DataFrame, target: Table) -> DataFrame:
    """Return the ``target`` rows within the per-day ``created_at`` ranges of ``ticks``."""
    bounds = F.min("created_at"), F.max("created_at")
    daily_ranges = sorted(
        ticks.groupBy(expr(partition_date_sql("created_at"))).agg(*bounds).collect()
    )
    existing = target.read_partitions(day for day, _, _ in daily_ranges).select(
        *TICK_FIELDS
    )
    return existing.filter(
        _in_any_range("created_at", [(start, end) for _, start, end in daily_ranges])
    )


def _in_any_range(time_col: str, ranges: Sequence[tuple[datetime, datetime]]) -> Column:
    """Build a range predicate for Parquet pushdown, using a balanced OR tree to limit depth."""
    if len(ranges) > 1:
        middle = len(ranges) // 2
        return _in_any_range(time_col, ranges[:middle]) | _in_any_range(
            time_col, ranges[middle:]
        )
    return col(time_col).between(*map(moment, ranges[0])) if ranges else lit(False)


def start_price_alerts(
    store: Source,
    alerts: Table,
    job: StreamJob,
    min_ratio: float = 0.95,
    max_ratio: float = 1.05,
) -> StreamingQuery:
    """Append an alert when ``price / previous_price`` is outside ``[min_ratio, max_ratio]``.

    Each ticker's last price is stored in the alerts table's bookmarks. Unlike per-key streaming
    state, this lets a hot ticker's batch be processed in parallel across tasks.
    """

    def process_batch(entries: DataFrame, batch: Batch) -> None:
        if alerts.has(batch):
            return
        with alerts.new_part(batch) as part:
            bookmarks = alerts.bookmarks(part.base)
            new_entries = filter_after_high_water_marks(entries, bookmarks)
            last_prices = bookmarks.groupBy("ticker").agg(
                expr(
                    "max_by(last_price, struct(last_at, lane, last_seq)) AS last_price"
                )
            )
            part.write(
                to_arrival_series(
                    join_lookup(new_entries, last_prices, ["ticker"], "left")
                )
                .distinct()
                .previous(earlier_in_batch="price")
                .withColumn(
                    "previous_price", coalesce("earlier_in_batch", "last_price")
                )
                .withColumn("price_ratio", expr("price / previous_price"))
                .filter(~col("price_ratio").between(min_ratio, max_ratio))
            )
            updates = entries.select(
                "ticker", lane(entries), "seq", "price", lane_time(entries)
            )
            part.write_bookmarks(
                bookmarks.union(updates)
                .groupBy("ticker", "lane")
                .agg(
                    expr("max(last_seq) AS last_seq"),
                    expr("max_by(last_price, last_seq) AS last_price"),
                    expr("max(last_at) AS last_at"),
                )
            )

    valid_entries = job.follow(store).filter(is_valid_price())
    return job.start(
        valid_entries.select("ticker", "price", *arrival_columns(valid_entries)),
        process_batch,
    )


def start_delay_monitor(
    topic: Source,
    store: Source,
    routes: DataFrame,
    delay_events: Table,
    job: StreamJob,
    max_delay: timedelta = timedelta(minutes=10),
) -> StreamingQuery:
    """Match each topic record with its hot entry, if the entry was stored within ``max_delay``.

    Either side may arrive first or arbitrarily late. A stream-stream join would either need a
    watermark, which drops late rows, or keep a stalled consumer's entire backlog in state. Instead,
    both sides are appended to ``delay_events``, and each batch reads only time ranges it can match.
    """

    def process_batch(events: DataFrame, batch: Batch) -> None:
        topic_events = events.filter("logged_at IS NOT NULL").drop("ticker")
        store_events = events.filter("logged_at IS NULL")
        incoming = join_lookup(topic_events, routes, ["partition_id"]).unionByName(
            store_events
        )
        matches = _find_new_matches(
            incoming, get_match_candidates(incoming, delay_events, max_delay), max_delay
        )
        with set_aside(incoming.unionByName(matches)) as staged_events:
            delay_events.append(staged_events, batch)
        compact_when_fragmented(delay_events)

    records = job.follow(topic, rewrites=False).select(
        *RECORD_OFFSET_COLUMNS, "logged_at"
    )
    entries = job.follow(store).selectExpr(
        "ticker", "seq AS msg_offset", "processed_at"
    )
    return job.start(
        records.unionByName(entries, allowMissingColumns=True), process_batch
    )


def get_match_candidates(
    incoming: DataFrame, delay_events: Table, max_delay: timedelta
) -> DataFrame:
    """Return stored records and entries that are close enough in time to match an incoming row."""
    logged_at = col("logged_at")
    processed_at = col("processed_at")
    tolerance = lit(max_delay)
    bound_exprs = (
        agg_fn(name).cast("string")
        for name in _DELAY_EVENT_TIME_COLUMNS
        for agg_fn in (F.min, F.max)
    )
    windows = incoming.withColumn(
        "earliest", coalesce(logged_at, processed_at - tolerance)
    )
    windows = windows.withColumn("latest", col("earliest") + tolerance)
    windows = windows.selectExpr(
        "*", "explode(sequence(date(earliest), date(latest))) AS day"
    )
    *bounds, days = windows.agg(
        *bound_exprs, collect_set(expr(partition_date_sql("day")))
    ).first()
    min_logged_at, max_logged_at, min_processed_at, max_processed_at = (
        lit(bound).cast("timestamp_ntz") for bound in bounds
    )
    return delay_events.read_partitions(days).filter(
        (
            logged_at.isNull()
            & processed_at.between(min_logged_at, max_logged_at + tolerance)
        )
        | (
            processed_at.isNull()
            & logged_at.between(min_processed_at - tolerance, max_processed_at)
        )
    )


def _find_new_matches(
    incoming: DataFrame, candidates: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Return record-entry pairs within ``max_delay`` with at least one side in ``incoming``."""
    logged_at = col("logged_at")
    processed_at = col("processed_at")
    tolerance = lit(max_delay)
    return (
        incoming.withColumn("is_new", lit(True))
        .unionByName(candidates, allowMissingColumns=True)
        .groupBy("ticker", "msg_offset")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("is_new", "partition_id", *_DELAY_EVENT_TIME_COLUMNS)
            )
        )
        .filter(col("is_new") & processed_at.between(logged_at, logged_at + tolerance))
        .drop("is_new")
    )


def compute_store_delays(delay_events: DataFrame) -> DataFrame:
    """Return one row per observed record with an on-time flag and, if on time, its store delay."""
    return (
        delay_events.filter("logged_at IS NOT NULL")
        .groupBy(*RECORD_OFFSET_COLUMNS, "ticker")
        .agg(
            expr("count(processed_at) > 0 AS on_time"),
            F.min(micros_between(*_DELAY_EVENT_TIME_COLUMNS)).alias("delay_micros"),
        )
    )
