"""Reports on feed health and serving layer load."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.operators import audits, subscribers
from tapeline.plans.shared_sql import DECODED_CTE, TIMED_ENTRIES_CTE
from tapeline.sources.dataset import read


def routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with a ticker, key or partition mismatch, which breaks per-symbol ordering."""
    records = read(spark, data_dir, "topic_records")
    return audits.routing_audit(records, read(spark, data_dir, "symbol_routes"))


ROUTING_AUDIT_SQL = f"""
WITH {DECODED_CTE},
keyed AS (SELECT *, try_cast(try(decode(msg_key)) AS JSON) AS key FROM sound)
SELECT keyed.partition_id, msg_offset, ticker, symbol_routes.partition_id AS expected_partition,
    expected_partition IS NULL AS unlisted,
    coalesce(expected_partition != keyed.partition_id, false) AS misrouted,
    NOT coalesce(json_type(key) = 'VARCHAR' AND (key ->> '$') = ticker, false) AS bad_key
FROM keyed LEFT JOIN symbol_routes USING (ticker)
WHERE unlisted OR misrouted OR bad_key
"""


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys and JSON types in the topic's payloads per day to detect schema drift."""
    return audits.payload_field_census(read(spark, data_dir, "topic_records"))


PAYLOAD_FIELD_CENSUS_SQL = f"""
WITH {DECODED_CTE},
members AS (
    SELECT CAST(logged_at AS DATE) AS log_date, unnest(json_keys(payload)) AS field_name,
        unnest(json_type(payload, '$.*')) AS kind
    FROM payloads WHERE json_type(payload) = 'OBJECT'
)
SELECT log_date, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS record_count, field_name IN ('ticker', 'price', 'volume', 'created_at') AS in_schema
FROM members GROUP BY ALL
"""


def archive_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the archive per ticker: null counts, implausible values, ranges and active days."""
    archive = read(spark, data_dir, "stocks")
    return audits.archive_quality_profile(
        archive, read(spark, data_dir, "symbol_routes")
    )


ARCHIVE_QUALITY_PROFILE_SQL = """
SELECT ticker, coalesce(ticker IN (SELECT ticker FROM symbol_routes), false) AS is_listed,
    count(*) AS row_count, count(*) - count(price) AS null_prices,
    count(*) - count(volume) AS null_volumes, count(*) - count(created_at) AS null_times,
    count(*) FILTER (price <= 0 OR NOT isfinite(price) OR volume <= 0) AS odd_rows,
    min(price) FILTER (isfinite(price)) AS min_price,
    max(price) FILTER (isfinite(price)) AS max_price,
    min(created_at) AS first_at, max(created_at) AS last_at,
    count(DISTINCT CAST(created_at AS DATE)) AS active_days
FROM stocks GROUP BY ticker
"""


def reconcile_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched, topic-only and archive-only ticks per symbol and day."""
    records = read(spark, data_dir, "topic_records")
    return audits.reconcile_topic_archive(records, read(spark, data_dir, "stocks"))


RECONCILE_TOPIC_ARCHIVE_SQL = f"""
WITH {DECODED_CTE},
logged AS (SELECT ticker, price, volume, created_at FROM archivable),
archived AS (SELECT ticker, price, volume, created_at FROM stocks WHERE created_at IS NOT NULL),
sides AS (
    SELECT *, 'both' AS side FROM (FROM logged INTERSECT ALL FROM archived)
    UNION ALL SELECT *, 'topic' FROM (FROM logged EXCEPT ALL FROM archived)
    UNION ALL SELECT *, 'archive' FROM (FROM archived EXCEPT ALL FROM logged)
)
SELECT ticker, CAST(created_at AS DATE) AS tick_date,
    count(*) FILTER (side = 'both') AS matched_count,
    count(*) FILTER (side = 'topic') AS topic_only,
    count(*) FILTER (side = 'archive') AS archive_only
FROM sides GROUP BY ticker, tick_date
"""


def reconcile_hot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each served hot store entry to the archive rows for the same tick."""
    entries = read(spark, data_dir, "hot_entries")
    return audits.reconcile_hot_archive(entries, read(spark, data_dir, "stocks"))


RECONCILE_HOT_ARCHIVE_SQL = f"""
WITH {TIMED_ENTRIES_CTE}
SELECT hot.ticker, seq, count(id) AS match_count, min(id) AS archive_id
FROM timed_entries AS hot LEFT JOIN stocks
    ON stocks.ticker = hot.ticker AND stocks.price = hot.price AND stocks.volume = hot.volume
    AND stocks.created_at BETWEEN event_at AND event_at + INTERVAL 1 SECOND
GROUP BY hot.ticker, seq
"""


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries that arrived after a newer tick for the same symbol, causing a stale quote."""
    return audits.late_ticks(read(spark, data_dir, "hot_entries"))


LATE_TICKS_SQL = f"""
WITH {TIMED_ENTRIES_CTE}
SELECT ticker, seq, event_at,
    max(event_at) OVER (
        PARTITION BY ticker ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_before,
    date_diff('second', event_at, newest_before) AS seconds_behind
FROM timed_entries QUALIFY event_at < newest_before
"""


def sink_write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly throughput, retries, dropped batches and write latency for both consumers."""
    return audits.sink_write_report(read(spark, data_dir, "write_attempts"))


SINK_WRITE_REPORT_SQL = """
WITH attempts AS (SELECT DISTINCT * FROM write_attempts),
batches AS (
    SELECT consumer, batch_id, date_trunc('hour', min(started_at)) AS hour_start,
        max(attempt) > 1 AS retried, count(error_text) AS failures,
        min(attempt) FILTER (error_text IS NULL) AS attempt
    FROM attempts GROUP BY consumer, batch_id
)
SELECT consumer, hour_start, count(*) AS batch_count, count(*) FILTER (retried) AS retried_batches,
    count(*) FILTER (attempt IS NULL) AS unwritten_batches,
    CAST(sum(failures) AS BIGINT) AS failed_attempts,
    CAST(coalesce(sum(row_count), 0) AS BIGINT) AS rows_written,
    avg(duration_s) FILTER (isfinite(duration_s)) AS mean_write_s,
    max(duration_s) FILTER (isfinite(duration_s)) AS max_write_s
FROM batches LEFT JOIN attempts USING (consumer, batch_id, attempt)
GROUP BY consumer, hour_start
"""


def subscription_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the historical and live entries each subscriber connection should receive."""
    subscriptions = read(spark, data_dir, "subscriptions")
    return subscribers.subscription_deliveries(
        subscriptions, read(spark, data_dir, "hot_entries")
    )


SUBSCRIPTION_DELIVERIES_SQL = """
SELECT subscription_id, count(*) FILTER (processed_at <= connected_at) AS history_count,
    count(*) FILTER (processed_at > connected_at) AS live_count, max(seq) AS last_seq
FROM subscriptions LEFT JOIN hot_entries ON ticker = symbol
    AND processed_at <= greatest(connected_at, coalesce(closed_at, 'infinity'))
GROUP BY subscription_id
"""


def peak_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's peak concurrent subscriber count and when it was first reached."""
    return subscribers.peak_subscribers(read(spark, data_dir, "subscriptions"))


PEAK_SUBSCRIBERS_SQL = """
WITH lasting AS (FROM subscriptions WHERE closed_at IS NULL OR closed_at > connected_at),
crowds AS (
    SELECT symbol, connected_at, (
        SELECT count(*) FROM lasting AS other
        WHERE other.symbol = own.symbol AND other.connected_at <= own.connected_at
            AND coalesce(other.closed_at, 'infinity') > own.connected_at
    ) AS open_now
    FROM lasting AS own
)
SELECT symbol, count(*) AS subscription_count, max(open_now) AS peak_open,
    first(connected_at ORDER BY open_now DESC, connected_at) AS peak_at
FROM crowds GROUP BY symbol
"""
