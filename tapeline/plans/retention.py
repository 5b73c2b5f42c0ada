"""Hot store retention and maintenance: trimming, TTL expiry, compaction and rebuilding."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tapeline.defaults import MAX_ENTRY_AGE, MAX_SERIES_LENGTH, SERIES_TTL
from tapeline.operators import retention, serving
from tapeline.plans import RECORDING_END
from tapeline.site import Site
from tapeline.sources.compaction import compact
from tapeline.sources.dataset import read
from tapeline.streaming import drills

_ENTRY_COLUMNS = ("ticker", "seq", *serving.ENTRY_VALUE_COLUMNS)

_CUTOFF = f"TIMESTAMP '{RECORDING_END - MAX_ENTRY_AGE}'"
_NEWEST_FIRST_WINDOW = "OVER (PARTITION BY ticker ORDER BY seq DESC)"
_EXPIRY_CTE = f"""
idle AS (
    SELECT *, lag(processed_at, 1, TIMESTAMP '{RECORDING_END}') {_NEWEST_FIRST_WINDOW}
        > processed_at + INTERVAL {int(SERIES_TTL.total_seconds())} SECONDS AS expires_here
    FROM stored
),
marked AS (SELECT *, bool_or(expires_here) {_NEWEST_FIRST_WINDOW} AS expired FROM idle)"""


def trim_length(spark: SparkSession, data_dir: str, max_length: int = 100) -> DataFrame:
    """Return the latest ``max_length`` entries of each series."""
    return retention.trim_length(
        read(spark, data_dir, "hot_entries").select(*_ENTRY_COLUMNS), max_length
    )


TRIM_LENGTH_SQL = f"""
SELECT {", ".join(_ENTRY_COLUMNS)} FROM hot_entries QUALIFY row_number() {_NEWEST_FIRST_WINDOW} <= 100
"""


def trim_age(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RECORDING_END,
    max_age: timedelta = MAX_ENTRY_AGE,
) -> DataFrame:
    """Return the entries stored at or after ``now - max_age``."""
    return retention.trim_age(
        read(spark, data_dir, "hot_entries").select(*_ENTRY_COLUMNS), now, max_age
    )


TRIM_AGE_SQL = f"SELECT {', '.join(_ENTRY_COLUMNS)} FROM hot_entries WHERE processed_at >= {_CUTOFF}"


def expire_idle(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RECORDING_END,
    ttl: timedelta = SERIES_TTL,
) -> DataFrame:
    """Return the unexpired entries. An entire series expires after ``ttl`` without an append."""
    return retention.expire_idle(
        read(spark, data_dir, "hot_entries").select(*_ENTRY_COLUMNS), now, ttl
    )


EXPIRE_IDLE_SQL = f"""
WITH stored AS (FROM hot_entries), {_EXPIRY_CTE}
SELECT {", ".join(_ENTRY_COLUMNS)} FROM marked WHERE NOT expired
"""


def series_status_board(
    spark: SparkSession, data_dir: str, now: datetime = RECORDING_END
) -> DataFrame:
    """Return each listed symbol's series status and latest entry at ``now``, after TTL expiry."""
    entries = read(spark, data_dir, "hot_entries")
    return serving.build_status_board(
        entries, read(spark, data_dir, "symbol_routes"), now
    )


SERIES_STATUS_BOARD_SQL = f"""
WITH stored AS (FROM hot_entries WHERE processed_at <= TIMESTAMP '{RECORDING_END}'), {_EXPIRY_CTE},
counts AS (
    SELECT ticker, count(*) FILTER (NOT expired) AS entry_count,
        count(*) FILTER (expired) AS expired_count, max(seq) FILTER (NOT expired) AS seq
    FROM symbol_routes LEFT JOIN marked USING (ticker) GROUP BY ticker
)
SELECT ticker,
    CASE WHEN entry_count > 0 THEN 'live' WHEN expired_count > 0 THEN 'expired' ELSE 'absent' END
        AS series_state,
    entry_count, expired_count, price, volume, created_at, processed_at
FROM counts LEFT JOIN stored USING (ticker, seq)
"""


def sweep_retention(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RECORDING_END,
    max_length: int = MAX_SERIES_LENGTH,
    max_age: timedelta = MAX_ENTRY_AGE,
) -> DataFrame:
    """Trim a hot store copy by length, then by age, and return series sizes before and after."""
    store = Site.scratch(spark, "sweep").hot_store
    store.append(read(spark, data_dir, "hot_entries"))
    return store.sweep(now, max_length, max_age)


SWEEP_RETENTION_SQL = f"""
WITH decided AS (
    SELECT *, row_number() {_NEWEST_FIRST_WINDOW} <= {MAX_SERIES_LENGTH} AND processed_at >= {_CUTOFF}
        AS kept
    FROM hot_entries
)
SELECT ticker, count(*) AS size_before, count(*) FILTER (kept) AS size_after,
    min(seq) FILTER (kept) AS first_seq, max(seq) FILTER (kept) AS last_seq
FROM decided GROUP BY ticker
"""


def compact_hot_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the small files problem by writing entries in hourly files, then compact them.

    Returns the compacted store's totals per ticker and day.
    """
    store = Site.scratch(spark, "compact").hot_store
    drills.append_in_hourly_files(store, read(spark, data_dir, "hot_entries"))
    compact(store)
    return (
        store.read()
        .groupBy("ticker", expr("date(processed_at) AS store_date"))
        .agg(
            expr("count(*) AS entry_count"),
            expr("sum(volume) AS total_volume"),
            expr("min(seq) AS first_seq"),
            expr("max(seq) AS last_seq"),
        )
    )


COMPACT_HOT_STORE_SQL = """
SELECT ticker, CAST(processed_at AS DATE) AS store_date, count(*) AS entry_count,
    CAST(sum(volume) AS BIGINT) AS total_volume, min(seq) AS first_seq, max(seq) AS last_seq
FROM hot_entries GROUP BY ticker, store_date
"""


def rebuild_hot_from_archive(
    spark: SparkSession, data_dir: str, now: datetime = RECORDING_END
) -> DataFrame:
    """Rebuild a lost hot store from the last day of archived ticks and return its entries."""
    store = Site.scratch(spark, "rebuild").hot_store
    store.rebuild(read(spark, data_dir, "stocks"), now)
    return store.read().select(
        "ticker", "seq", "series_key", "entry_id", *serving.ENTRY_VALUE_COLUMNS
    )


REBUILD_HOT_FROM_ARCHIVE_SQL = f"""
WITH kept AS (
    FROM stocks
    WHERE ticker IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
        AND created_at >= {_CUTOFF}
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY id DESC) <= {MAX_SERIES_LENGTH}
)
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY id) - 1 AS seq,
    'stock:' || ticker AS series_key,
    epoch_ms(TIMESTAMP '{RECORDING_END}') || '-' || seq AS entry_id,
    price, volume, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
    TIMESTAMP '{RECORDING_END}' AS processed_at
FROM kept
"""
