"""Explicit schemas for the feed's tables. None are inferred; all TIMESTAMP_NTZ values are UTC."""

TICK_FIELDS = ("ticker", "price", "volume", "created_at")
RECORD_OFFSET_COLUMNS = ("partition_id", "msg_offset")

# A raw producer tick, with the event time in fractional epoch seconds.
TICK = "ticker STRING, price DOUBLE, volume INT, created_at DOUBLE"

ROUTE = "ticker STRING, partition_id BIGINT"

RECORD = (
    "partition_id BIGINT, msg_offset BIGINT, topic STRING, msg_key BINARY, msg_value BINARY, "
    "logged_at TIMESTAMP_NTZ"
)

ARCHIVE_ROW = (
    "id BIGINT, ticker STRING, price DOUBLE, volume INT, created_at TIMESTAMP_NTZ"
)

# `seq` is the source record's offset. "Latest", "newest" and "after" always refer to arrival order.
HOT_ENTRY = (
    "ticker STRING, series_key STRING, seq BIGINT, entry_id STRING, price DOUBLE, volume INT, "
    "created_at STRING, processed_at TIMESTAMP_NTZ"
)

SUBSCRIPTION = (
    "subscription_id BIGINT, symbol STRING, connected_at TIMESTAMP_NTZ, closed_at TIMESTAMP_NTZ, "
    "cursor_seq BIGINT"
)

ARCHIVE_LOOKUP = "lookup_id BIGINT, stock_id BIGINT, ticker STRING, as_of TIMESTAMP_NTZ"

OFFSET_COMMIT = "consumer STRING, partition_id BIGINT, next_offset BIGINT, committed_at TIMESTAMP_NTZ"

# The next offset to read or write in a partition.
PARTITION_OFFSET = "partition_id BIGINT, next_offset BIGINT"

WRITE_ATTEMPT = (
    "batch_id BIGINT, consumer STRING, attempt INT, started_at TIMESTAMP_NTZ, duration_s DOUBLE, "
    "row_count INT, error_text STRING"
)

# Quarantine tables store rejected rows unmodified, along with the reject reason.
REJECTED_RECORD = f"{RECORD}, reject_reason STRING"
REJECTED_TICK = f"{TICK}, reject_reason STRING"
REJECTED_ARCHIVE_ROW = f"{ARCHIVE_ROW}, reject_reason STRING"
