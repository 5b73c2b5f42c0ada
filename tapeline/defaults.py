"""Default names and limits shared by the feed's producers, consumers and subscribers."""

from datetime import timedelta

TOPIC_NAME = "stock_data"
SERIES_PREFIX = "stock:"
PRICE_SCALE = 2

# Ingest
TRIGGER_INTERVAL = "1 second"
MAX_BATCH_RECORDS = 1_000
WRITE_ATTEMPTS = 3
INSERT_GROUP_ROWS = 50

# Hot store retention
MAX_SERIES_LENGTH = 1_000_000
MAX_ENTRY_AGE = timedelta(days=1)
SERIES_TTL = timedelta(days=1)

# Serving
PAGE_SIZE = 100
CHUNK_SIZE = 1_000
