"""Topic operations and monitoring: replay, batching, lag, offset gaps, rewinds and inactivity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.defaults import MAX_BATCH_RECORDS
from tapeline.operators import offsets
from tapeline.plans.shared_sql import COMMITTED_OFFSETS_CTE
from tapeline.schemas import RECORD_OFFSET_COLUMNS
from tapeline.sources.dataset import read


def replay_partition(
    spark: SparkSession, data_dir: str, partition_id: int | None = None
) -> DataFrame:
    """Replay a partition in order from its earliest offset. Defaults to the lowest partition ID."""
    records = read(spark, data_dir, "topic_records")
    if partition_id is None:
        partition_id = records.agg(F.min("partition_id")).first()[0]
    return offsets.replay_partition(records, partition_id)


REPLAY_PARTITION_SQL = """
SELECT partition_id, msg_offset, row_number() OVER (ORDER BY msg_offset) AS pos,
    try(decode(msg_value)) AS value_text, logged_at
FROM topic_records WHERE partition_id = (SELECT min(partition_id) FROM topic_records)
"""


def rate_limited_batches(
    spark: SparkSession, data_dir: str, max_records: int = MAX_BATCH_RECORDS
) -> DataFrame:
    """Assign each backlog record to an ingest batch of at most ``max_records`` records."""
    record_offsets = read(spark, data_dir, "topic_records").select(
        *RECORD_OFFSET_COLUMNS
    )
    return offsets.assign_rate_limited_batches(record_offsets, max_records)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer's lag per partition."""
    commits = read(spark, data_dir, "offset_commits")
    return offsets.consumer_lag(commits, read(spark, data_dir, "topic_records"))


CONSUMER_LAG_SQL = f"""
WITH {COMMITTED_OFFSETS_CTE},
due AS (
    SELECT *, unnest((SELECT list(DISTINCT consumer) FROM offset_commits)) AS consumer
    FROM topic_records
)
SELECT consumer, partition_id, next_offset, max(msg_offset) + 1 AS end_offset,
    count(*) FILTER (coalesce(msg_offset >= next_offset, true)) AS pending_records,
    min(logged_at) FILTER (coalesce(msg_offset >= next_offset, true)) AS oldest_pending_at
FROM due LEFT JOIN positions USING (consumer, partition_id)
GROUP BY consumer, partition_id, next_offset
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each partition's missing offsets, which consumers skip silently."""
    return offsets.offset_gaps(read(spark, data_dir, "topic_records"))


OFFSET_GAPS_SQL = """
WITH steps AS (
    SELECT *, coalesce(
        msg_offset - lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) - 1, 0
    ) AS gap
    FROM topic_records
)
SELECT partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) AS record_count, count(*) FILTER (gap > 0) AS gap_count,
    CAST(sum(gap) AS BIGINT) AS missing_offsets, max(gap) AS largest_gap,
    first(msg_offset - gap ORDER BY gap DESC, msg_offset) FILTER (gap > 0) AS largest_gap_start
FROM steps GROUP BY partition_id
"""


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewound a consumer's offset and count the records it would reprocess."""
    commits = read(spark, data_dir, "offset_commits")
    return offsets.commit_rewinds(commits, read(spark, data_dir, "topic_records"))


COMMIT_REWINDS_SQL = """
WITH rewinds AS (
    SELECT consumer, partition_id, committed_at,
        lag(max(next_offset)) OVER (PARTITION BY consumer, partition_id ORDER BY committed_at)
            AS from_offset,
        max(next_offset) AS to_offset
    FROM offset_commits WHERE next_offset IS NOT NULL
    GROUP BY consumer, partition_id, committed_at
    QUALIFY to_offset < from_offset
)
SELECT *, (
    SELECT count(*) FROM topic_records
    WHERE partition_id = rewinds.partition_id AND msg_offset >= to_offset
        AND msg_offset < from_offset
) AS replayed_records
FROM rewinds
"""


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods longer than an hour in which a routed symbol's producer sent no records."""
    records = read(spark, data_dir, "topic_records")
    return offsets.feed_silences(records, read(spark, data_dir, "symbol_routes"))


FEED_SILENCES_SQL = """
WITH heard AS (SELECT ticker, logged_at FROM topic_records JOIN symbol_routes USING (partition_id)),
times AS (
    FROM heard
    UNION SELECT ticker, (SELECT min(logged_at) FROM topic_records) FROM symbol_routes
    UNION SELECT ticker, (SELECT max(logged_at) FROM topic_records) FROM symbol_routes
),
spells AS (
    SELECT ticker, logged_at AS silent_from,
        lead(logged_at) OVER (PARTITION BY ticker ORDER BY logged_at) AS silent_to
    FROM times
)
SELECT *, (epoch_us(silent_to) - epoch_us(silent_from)) / 1e6 AS silent_seconds,
    NOT EXISTS (FROM heard WHERE ticker = spells.ticker AND logged_at > silent_from) AS ongoing
FROM spells WHERE silent_to > silent_from + INTERVAL 1 HOUR
"""
