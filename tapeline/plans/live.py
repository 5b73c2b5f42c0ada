"""Tables and alerts updated incrementally as recorded rows are replayed in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.functions.times import epoch_micros
from tapeline.plans.shared_sql import DECODED_CTE, TRADES_CTE
from tapeline.schemas import RECORD_OFFSET_COLUMNS
from tapeline.site import Site
from tapeline.sources.dataset import read
from tapeline.sources.summary_table import SummaryTable
from tapeline.streaming import monitors, summaries
from tapeline.streaming.replay import Replay, run_replays


def _build_topic_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(
        read(spark, data_dir, "topic_records").drop("topic", "msg_key"), "msg_offset"
    )


def _build_hot_entry_replay(spark: SparkSession, data_dir: str) -> Replay:
    entries = read(spark, data_dir, "hot_entries").drop(
        "series_key", "entry_id", "created_at"
    )
    return Replay(entries, epoch_micros("processed_at"))


def _run_summary_stream(
    spark: SparkSession, replay: Replay, table_cls: type[SummaryTable]
) -> DataFrame:
    with replay:
        deployment = Site.scratch(spark, "summary")
        table = table_cls(spark, deployment.path("summary"))
        run_replays(
            summaries.start_summary(replay, table, deployment.job("summary")), replay
        )
    return table.report()


def stream_quote_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest quote per ticker from the topic and return the final table."""
    return _run_summary_stream(
        spark, _build_topic_replay(spark, data_dir), summaries.Quotes
    )


STREAM_QUOTE_UPSERT_SQL = f"""
WITH {DECODED_CTE}
SELECT ticker, partition_id, msg_offset, price, volume, CAST(whole_second AS VARCHAR) AS created_at,
    count(*) OVER (PARTITION BY ticker) AS update_count
FROM sound
QUALIFY row_number() OVER (
    PARTITION BY ticker ORDER BY logged_at DESC, msg_offset DESC, partition_id DESC
) = 1
"""


def stream_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute OHLCV bars from the topic and return them after updates for late ticks."""
    return _run_summary_stream(
        spark, _build_topic_replay(spark, data_dir), summaries.LiveBars
    )


STREAM_PRICE_BARS_SQL = f"""
WITH {DECODED_CTE}
SELECT ticker, time_bucket(INTERVAL 5 MINUTES, whole_second) AS bar_start,
    first(price ORDER BY seconds, partition_id, msg_offset) AS open_price,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY seconds, partition_id, msg_offset) AS close_price,
    CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS tick_count
FROM sound WHERE price > 0 AND volume > 0 GROUP BY ticker, bar_start
"""


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and VWAP per symbol over a one-hour window sliding every 15 minutes."""
    return _run_summary_stream(
        spark, _build_hot_entry_replay(spark, data_dir), summaries.SlidingVwap
    )


STREAM_SLIDING_VWAP_SQL = """
WITH spread AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, processed_at) - to_minutes(unnest([0, 15, 30, 45]))
        AS period_start
    FROM hot_entries WHERE isfinite(price) AND price > 0 AND volume > 0
)
SELECT ticker, period_start, count(*) AS tick_count, CAST(sum(volume) AS BIGINT) AS total_volume,
    sum(price * volume) / sum(volume) AS vwap
FROM spread GROUP BY ticker, period_start
"""


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's entries, starting a new session after a gap of over 30 minutes."""
    return _run_summary_stream(
        spark, _build_hot_entry_replay(spark, data_dir), summaries.ActivitySessions
    )


STREAM_ACTIVITY_SESSIONS_SQL = """
WITH paused AS (
    SELECT *, processed_at - INTERVAL 30 MINUTES
        > lag(processed_at) OVER (PARTITION BY ticker ORDER BY processed_at) AS after_pause
    FROM hot_entries
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY ticker ORDER BY processed_at)
        AS spell
    FROM paused
)
SELECT ticker, min(processed_at) AS first_at, max(processed_at) AS last_at,
    count(*) AS entry_count, CAST(sum(volume) AS BIGINT) AS total_volume
FROM numbered GROUP BY ticker, spell
"""


def upsert_daily_bars(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Incrementally upsert daily bars from the archive by ID range and return the bars."""
    archive = read(spark, data_dir, "stocks")
    daily_bars = summaries.DailyBars(
        spark, Site.scratch(spark, "daily-bars").path("bars")
    )
    for last_id in archive.approxQuantile(
        "id", [i / num_batches for i in range(1, num_batches)], 0.01
    ):
        daily_bars.catch_up(archive, int(last_id))
    daily_bars.catch_up(archive)
    return daily_bars.report()


UPSERT_DAILY_BARS_SQL = f"""
WITH {TRADES_CTE}
SELECT ticker, tick_date, first(price ORDER BY created_at, id) AS open_price,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY created_at, id) AS close_price,
    CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS tick_count
FROM trades GROUP BY ticker, tick_date
"""


def stream_dedupe_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticks resent by producers and return the distinct ticks."""
    deployment = Site.scratch(spark, "distinct")
    distinct_ticks = deployment.table("passed", monitors.DISTINCT_TICKS_LAYOUT)
    with _build_topic_replay(spark, data_dir) as topic:
        run_replays(
            monitors.start_deduplication(
                topic, distinct_ticks, deployment.job("distinct")
            ),
            topic,
        )
    return distinct_ticks.read().drop("tick_date")


STREAM_DEDUPE_TICKS_SQL = f"""
WITH {DECODED_CTE} SELECT DISTINCT ticker, exact_at AS created_at, price, volume FROM sound
"""


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for price changes of more than 5% between a symbol's consecutive entries."""
    deployment = Site.scratch(spark, "alerts")
    alerts = deployment.table("alerts", monitors.PRICE_ALERTS_LAYOUT)
    prices = read(spark, data_dir, "hot_entries").select("ticker", "seq", "price")
    with Replay(prices, "seq") as store:
        run_replays(
            monitors.start_price_alerts(store, alerts, deployment.job("alerts")), store
        )
    return alerts.read()


STREAM_PRICE_ALERTS_SQL = """
SELECT ticker, seq, price, lag(price) OVER (PARTITION BY ticker ORDER BY seq) AS previous_price,
    price / previous_price AS price_ratio
FROM hot_entries WHERE isfinite(price) AND price > 0
QUALIFY price_ratio > 1.05 OR price_ratio < 0.95
"""


def stream_store_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the topic and hot store to check if each record was stored within ten minutes."""
    deployment = Site.scratch(spark, "delays")
    delay_events = deployment.table("sightings", monitors.DELAY_EVENTS_LAYOUT)
    routes = read(spark, data_dir, "symbol_routes")
    records = read(spark, data_dir, "topic_records").select(
        *RECORD_OFFSET_COLUMNS, "logged_at"
    )
    with Replay(records, "msg_offset") as topic, _build_hot_entry_replay(
        spark, data_dir
    ) as store:
        query = monitors.start_delay_monitor(
            topic, store, routes, delay_events, deployment.job("delays")
        )
        run_replays(query, topic, store)
    return monitors.compute_store_delays(delay_events.read())


STREAM_STORE_DELAY_SQL = """
SELECT partition_id, msg_offset, symbol_routes.ticker, seq IS NOT NULL AS on_time,
    epoch_us(processed_at) - epoch_us(logged_at) AS delay_micros
FROM topic_records JOIN symbol_routes USING (partition_id)
LEFT JOIN hot_entries ON hot_entries.ticker = symbol_routes.ticker AND seq = msg_offset
    AND processed_at BETWEEN logged_at AND logged_at + INTERVAL 10 MINUTES
"""
