"""Topic publishing and the end-to-end pipeline from raw ticks to the quote board."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from tapeline import schemas
from tapeline.functions.times import from_epoch
from tapeline.plans.shared_sql import PUBLISHABLE_CTE
from tapeline.site import Site, run_feed
from tapeline.sources.dataset import read
from tapeline.streaming import producers
from tapeline.streaming.replay import Replay, run_replays


def publish_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw ticks to a new topic and return its records as text and parsed fields."""
    deployment = Site.scratch(spark, "publish")
    producers.publish_ticks(
        read(spark, data_dir, "producer_ticks"),
        read(spark, data_dir, "symbol_routes"),
        deployment.topic,
        deployment.quarantine("publisher", schemas.REJECTED_TICK),
    )
    return deployment.topic.read().selectExpr(
        *schemas.RECORD_OFFSET_COLUMNS,
        "topic",
        "string(msg_key) AS key_text",
        "string(msg_value) AS value_text",
        f"inline(array(from_json(string(msg_value), '{schemas.TICK}')))",
    )


# Number formatting in `value_text` depends on the JSON serializer.
PUBLISH_TICKS_SQL = f"""
WITH {PUBLISHABLE_CTE}
SELECT partition_id,
    row_number() OVER (PARTITION BY partition_id ORDER BY created_at, price, volume, ticker) - 1
        AS msg_offset,
    'stock_data' AS topic, CAST(to_json(ticker) AS VARCHAR) AS key_text,
    ticker, price, volume, created_at
FROM publishable
"""


def republish_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive into a new topic in ID order and return the published ticks."""
    deployment = Site.scratch(spark, "republish")
    routes = read(spark, data_dir, "symbol_routes")
    quarantine = deployment.quarantine("republisher", schemas.REJECTED_ARCHIVE_ROW)
    job = deployment.job("republisher")
    with Replay(read(spark, data_dir, "stocks"), "id") as archive:
        run_replays(
            producers.start_republisher(
                archive, routes, deployment.topic, quarantine, job
            ),
            archive,
        )

    # Parse the timestamp as a decimal to preserve microsecond precision for large epoch values.
    tick_schema = "ticker STRING, price DOUBLE, volume INT, created_at DECIMAL(20, 6)"
    return (
        deployment.topic.read()
        .withColumn("tick", from_json(col("msg_value").cast("string"), tick_schema))
        .select(*schemas.RECORD_OFFSET_COLUMNS, "tick.*")
        .withColumn("created_at", from_epoch("created_at"))
    )


REPUBLISH_ARCHIVE_SQL = """
SELECT partition_id, row_number() OVER (PARTITION BY partition_id ORDER BY id) - 1 AS msg_offset,
    ticker, price, volume, created_at
FROM stocks JOIN symbol_routes USING (ticker)
WHERE created_at IS NOT NULL AND coalesce(isfinite(price), true)
"""


def ticks_to_quote_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send raw ticks through the topic into both stores and return each listed symbol's quote."""
    ticks = read(spark, data_dir, "producer_ticks")
    routes = read(spark, data_dir, "symbol_routes")
    return run_feed(ticks, routes, Site.scratch(spark, "feed"))


TICKS_TO_QUOTE_BOARD_SQL = f"""
WITH {PUBLISHABLE_CTE},
stored AS (
    SELECT ticker, count(*) AS archived_count,
        count(*) FILTER (price IS NOT NULL AND volume IS NOT NULL) AS hot_count,
        max({{created_at: created_at, price: price, volume: volume}})
            FILTER (price IS NOT NULL AND volume IS NOT NULL) AS quote
    FROM publishable WHERE created_at >= 0 AND created_at < 253402300800
    GROUP BY ticker
)
SELECT ticker, partition_id, coalesce(archived_count, 0) AS archived_count,
    coalesce(hot_count, 0) AS hot_count, quote.price, quote.volume,
    CAST(make_timestamp(CAST(floor(quote.created_at) AS BIGINT) * 1000000) AS VARCHAR) AS created_at
FROM symbol_routes LEFT JOIN stored USING (ticker)
"""
