"""Common table expressions shared by the plans' DuckDB queries."""

# Archive rows that are valid for analysis.
TRADES_CTE = """
trades AS (
    SELECT *, CAST(created_at AS DATE) AS tick_date FROM stocks
    WHERE ticker IS NOT NULL AND created_at IS NOT NULL
        AND isfinite(price) AND price > 0 AND volume > 0
)"""

# Each topic record with its decoded tick and reject reason. DuckDB's JSON parser accepts NaN,
# Infinity and trailing commas, so a regex checks for them outside string literals.
DECODED_CTE = r"""
texts AS (SELECT *, try(decode(msg_value)) AS text FROM topic_records),
payloads AS (
    SELECT *, CASE WHEN json_valid(text) AND NOT regexp_matches(
        regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
    ) THEN text END AS payload
    FROM texts
),
fields AS (
    SELECT *,
        json_type(payload, '$.ticker') AS ticker_type,
        json_type(payload, '$.price') AS price_type,
        json_type(payload, '$.volume') AS volume_type,
        json_type(payload, '$.created_at') AS time_type,
        try_cast(payload ->> '$.price' AS DOUBLE) AS any_price,
        try_cast(payload ->> '$.created_at' AS DOUBLE) AS any_time,
        CASE WHEN ticker_type = 'VARCHAR' THEN payload ->> '$.ticker' END AS ticker,
        CASE WHEN price_type IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(any_price)
            THEN any_price END AS price,
        CASE WHEN volume_type IN ('BIGINT', 'UBIGINT')
            THEN try_cast(payload ->> '$.volume' AS INTEGER) END AS volume,
        CASE WHEN time_type IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite(any_time)
            THEN any_time END AS seconds
    FROM payloads
),
decoded AS (
    SELECT *,
        CASE WHEN seconds >= 0 AND seconds < 253402300800
            THEN make_timestamp(CAST(floor(seconds) AS BIGINT) * 1000000) END AS whole_second,
        whole_second + to_microseconds(CAST((seconds - floor(seconds)) * 1e6 AS BIGINT))
            AS exact_at,
        CASE
            WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN text IS NULL THEN 'bad_encoding'
            WHEN payload IS NULL THEN 'bad_json'
            WHEN json_type(payload) != 'OBJECT' THEN 'not_object'
            WHEN ticker_type || price_type || volume_type || time_type IS NULL THEN 'missing_field'
            WHEN ticker IS NULL AND ticker_type != 'NULL' OR price IS NULL AND price_type != 'NULL'
                OR volume IS NULL AND volume_type != 'NULL'
                OR seconds IS NULL AND time_type != 'NULL' THEN 'bad_type'
            WHEN whole_second IS NULL THEN 'bad_time'
            WHEN ticker IS NULL OR price IS NULL OR volume IS NULL THEN 'null_field'
        END AS reject_reason
    FROM fields
),
sound AS (SELECT * FROM decoded WHERE reject_reason IS NULL),
archivable AS (
    SELECT partition_id, msg_offset, ticker, price, volume, exact_at AS created_at
    FROM decoded WHERE coalesce(reject_reason, 'null_field') = 'null_field'
)"""

# Publishable raw ticks with their target partition and their price rounded to cents.
PUBLISHABLE_CTE = """
publishable AS (
    SELECT partition_id, ticker, volume, created_at,
        coalesce(
            round_even(try_cast(price::VARCHAR AS DECIMAL(35, 20)) * 100, 0)::DOUBLE / 100, price
        ) AS price
    FROM producer_ticks JOIN symbol_routes USING (ticker)
    WHERE coalesce(isfinite(price), true) AND coalesce(isfinite(created_at), true)
)"""

# The latest committed offset per consumer and partition.
COMMITTED_OFFSETS_CTE = """
positions AS (
    SELECT consumer, partition_id, next_offset FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY consumer, partition_id ORDER BY committed_at DESC, next_offset DESC NULLS LAST
    ) = 1
)"""

# Hot entries with their parsed event time, which is null if the timestamp string is malformed.
TIMED_ENTRIES_CTE = r"""
timed_entries AS (
    SELECT *, CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END AS event_at
    FROM hot_entries
)"""
