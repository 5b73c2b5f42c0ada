"""Standalone plans for each transformation between raw ticks, topic records and stored rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.times import moment, format_timestamp, whole_second
from tapeline.operators import archiving, entries, routing, wire
from tapeline.plans import RECORDING_END
from tapeline.plans.shared_sql import DECODED_CTE
from tapeline.schemas import RECORD_OFFSET_COLUMNS, TICK_FIELDS
from tapeline.session import cached, materialize
from tapeline.site import Site
from tapeline.sources.dataset import read
from tapeline.sources.tables import Layout

REPAIRED_TICKS_LAYOUT = Layout(
    "partition_id BIGINT, msg_offset BIGINT, ticker STRING, price DOUBLE, volume INT,"
    " created_at TIMESTAMP_NTZ, repaired_fields STRING"
)


def route_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw tick its ticker's partition, and a reject reason if it is unpublishable."""
    ticks = read(spark, data_dir, "producer_ticks")
    return routing.route_partitions(ticks, read(spark, data_dir, "symbol_routes"))


ROUTE_PARTITIONS_SQL = """
SELECT ticker, price, volume, created_at, partition_id,
    CASE WHEN partition_id IS NULL THEN 'unknown_ticker'
        WHEN NOT isfinite(price) OR NOT isfinite(created_at) THEN 'not_finite' END AS reject_reason
FROM producer_ticks LEFT JOIN symbol_routes USING (ticker)
"""


def encode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each publishable raw tick to message key and value bytes."""
    accepted = routing.round_prices(
        route_partitions(spark, data_dir).filter("reject_reason IS NULL")
    )
    return wire.encode_ticks(accepted).select("partition_id", "msg_key", "msg_value")


def drop_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out tombstones and topic records with empty values."""
    return wire.drop_empty(read(spark, data_dir, "topic_records"))


DROP_EMPTY_SQL = """
SELECT partition_id, msg_offset, topic, msg_key, msg_value, logged_at
FROM topic_records WHERE octet_length(msg_value) > 0
"""


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only topic records whose value is valid JSON of any type."""
    return wire.drop_malformed(read(spark, data_dir, "topic_records"))


DROP_MALFORMED_SQL = f"""
WITH {DECODED_CTE}
SELECT partition_id, msg_offset, topic, msg_key, msg_value, logged_at
FROM payloads WHERE payload IS NOT NULL
"""


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic record into a tick, with nulls for fields that cannot be parsed."""
    decoded = wire.decode_ticks(read(spark, data_dir, "topic_records"))
    created_text = format_timestamp(whole_second("created_at")).alias("created_text")
    return decoded.select(*RECORD_OFFSET_COLUMNS, *TICK_FIELDS, created_text)


DECODE_TICKS_SQL = f"""
WITH {DECODED_CTE}
SELECT partition_id, msg_offset, ticker, price, volume, seconds AS created_at,
    CAST(whole_second AS VARCHAR) AS created_text
FROM decoded
"""


def classify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate topic records, quarantine the rejects and return each record's validation result."""
    classified = materialize(
        wire.drop_accepted_payloads(
            wire.classify_records(read(spark, data_dir, "topic_records"))
        )
    )
    quarantine = Site.scratch(spark, "classify").quarantine("classifier")
    quarantine.append(classified.filter("reject_reason IS NOT NULL"))
    return classified.select(
        *RECORD_OFFSET_COLUMNS, "reject_reason", "archive_ok", "hot_ok"
    )


CLASSIFY_RECORDS_SQL = f"""
WITH {DECODED_CTE}
SELECT partition_id, msg_offset, reject_reason,
    coalesce(reject_reason, 'null_field') = 'null_field' AS archive_ok,
    reject_reason IS NULL AS hot_ok
FROM decoded
"""


def repair_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejects caused only by quoted numbers or epoch milliseconds; quarantine the rest."""
    site = Site.scratch(spark, "repair")
    recovered_table = site.table("recovered", REPAIRED_TICKS_LAYOUT)
    decoded = wire.decode_ticks(read(spark, data_dir, "topic_records"))
    with cached(
        wire.repair_ticks(decoded.filter("reject_reason IS NOT NULL"))
    ) as repair_results:
        recovered_table.append(repair_results.filter("repaired_fields IS NOT NULL"))
        site.quarantine("repair").append(
            repair_results.filter("repaired_fields IS NULL")
        )
    return recovered_table.read()


REPAIR_REJECTS_SQL = rf"""
WITH {DECODED_CTE},
mended AS (
    SELECT partition_id, msg_offset, ticker,
        concat_ws(',', if(price IS NULL, 'price', NULL), if(volume IS NULL, 'volume', NULL),
            if(exact_at IS NULL, 'created_at', NULL)) AS repaired_fields,
        CASE WHEN price_type = 'VARCHAR'
                AND regexp_full_match(payload ->> '$.price', '-?\d+(\.\d+)?')
            THEN any_price ELSE price END AS new_price,
        CASE WHEN volume_type = 'VARCHAR' AND regexp_full_match(payload ->> '$.volume', '-?\d+')
            THEN try_cast(payload ->> '$.volume' AS INTEGER) ELSE volume END AS new_volume,
        CASE WHEN seconds >= 253402300800 AND seconds < 253402300800000
            THEN make_timestamp(CAST(CAST(seconds AS DECIMAL(30, 9)) * 1000 AS BIGINT))
            ELSE exact_at END AS created_at
    FROM decoded WHERE reject_reason IS NOT NULL
)
SELECT partition_id, msg_offset, ticker, new_price AS price, new_volume AS volume, created_at,
    repaired_fields
FROM mended
WHERE ticker IS NOT NULL AND isfinite(new_price) AND new_volume IS NOT NULL
    AND created_at IS NOT NULL
"""


def format_ticks(
    spark: SparkSession, data_dir: str, time_zone: str = "UTC"
) -> DataFrame:
    """Return the topic's valid ticks with event times formatted to second precision."""
    ticks = wire.decode_valid_ticks(read(spark, data_dir, "topic_records"))
    return entries.format_ticks(ticks, time_zone).select(
        *RECORD_OFFSET_COLUMNS, *TICK_FIELDS
    )


FORMAT_TICKS_SQL = f"""
WITH {DECODED_CTE}
SELECT partition_id, msg_offset, ticker, price, volume, CAST(whole_second AS VARCHAR) AS created_at
FROM sound
"""


def to_hot_entries(
    spark: SparkSession, data_dir: str, now: datetime = RECORDING_END
) -> DataFrame:
    """Convert the topic's valid ticks to hot entries, using ``now`` as the processing time."""
    return entries.to_hot_entries(format_ticks(spark, data_dir), moment(now))


TO_HOT_ENTRIES_SQL = f"""
WITH {DECODED_CTE}
SELECT partition_id, msg_offset AS seq, ticker, price, volume,
    CAST(whole_second AS VARCHAR) AS created_at, 'stock:' || ticker AS series_key,
    TIMESTAMP '{RECORDING_END}' AS processed_at, epoch_ms(processed_at) || '-' || seq AS entry_id
FROM sound
"""


def to_archive_rows(
    spark: SparkSession, data_dir: str, time_zone: str = "UTC"
) -> DataFrame:
    """Convert the topic's ticks to archive rows, without assigning IDs."""
    decoded = wire.decode_ticks(read(spark, data_dir, "topic_records"))
    return archiving.to_archive_rows(decoded, time_zone)


TO_ARCHIVE_ROWS_SQL = f"WITH {DECODED_CTE} SELECT * FROM archivable"


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to the topic's ticks, starting after the existing archive's max ID."""
    last_id = read(spark, data_dir, "stocks").agg(F.max("id")).first()[0]
    return archiving.assign_ids(
        materialize(to_archive_rows(spark, data_dir)), max(last_id or 0, 0)
    )
