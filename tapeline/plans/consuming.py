"""Streaming pipelines that consume the topic into the stores, with and without fault injection."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tapeline.operators.offsets import get_committed_offsets
from tapeline.operators.serving import ENTRY_VALUE_COLUMNS
from tapeline.plans.shared_sql import DECODED_CTE, COMMITTED_OFFSETS_CTE
from tapeline.retry import RetryPolicy
from tapeline.site import FanOut, Site, start_live_path
from tapeline.sources.dataset import read, get_table_source
from tapeline.sources.topic import RECORD_LAYOUT
from tapeline.streaming import consumers, drills
from tapeline.streaming.job import drain
from tapeline.streaming.replay import Replay, run_replays, replay_by_log_time

JOIN_TIME = datetime(2025, 4, 1)


def topic_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the earliest offsets into an empty archive and return its rows."""
    deployment = Site.scratch(spark, "archive")
    topic = get_table_source(spark, data_dir, "topic_records")
    quarantine = deployment.quarantine("archive")
    job = deployment.job("archive")
    drain(consumers.start_archive_consumer(topic, deployment.archive, quarantine, job))
    return deployment.archive.consumed()


# IDs are generated, so the query omits them.
TOPIC_TO_ARCHIVE_SQL = f"WITH {DECODED_CTE} SELECT * FROM archivable"


def resume_archive_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the archive consumer from its committed offsets and return the appended rows."""
    deployment = Site.scratch(spark, "resume-archive")
    deployment.archive.upgrade()
    deployment.archive.load(read(spark, data_dir, "stocks"))

    commits = read(spark, data_dir, "offset_commits").filter("consumer = 'archive'")
    query = consumers.start_archive_consumer(
        get_table_source(spark, data_dir, "topic_records"),
        deployment.archive,
        deployment.quarantine("archive"),
        deployment.job("archive"),
        start_at=get_committed_offsets(commits),
    )
    drain(query)
    return deployment.archive.consumed()


RESUME_ARCHIVE_FROM_COMMITS_SQL = f"""
WITH {DECODED_CTE}, {COMMITTED_OFFSETS_CTE}
SELECT archivable.*
FROM archivable LEFT JOIN (FROM positions WHERE consumer = 'archive') USING (partition_id)
WHERE next_offset IS NULL OR msg_offset >= next_offset
"""


def topic_to_hot(
    spark: SparkSession, data_dir: str, max_records: int | None = None
) -> DataFrame:
    """Consume the topic into an empty hot store and return its entries.

    Each micro-batch is limited to 1,000 input files and, if set, ``max_records`` records.
    """
    deployment = Site.scratch(spark, "hot")
    topic = replace(
        get_table_source(spark, data_dir, "topic_records"), max_files_per_batch=1_000
    )
    store = deployment.hot_store
    quarantine = deployment.quarantine("hot")
    job = deployment.job("hot")
    drain(
        consumers.start_hot_consumer(
            topic, store, quarantine, job, max_records=max_records
        )
    )
    return store.read().select(
        "partition_id", "seq", "ticker", "series_key", "entry_id", *ENTRY_VALUE_COLUMNS
    )


# The processing time, and therefore the entry ID, depend on when the job runs.
TOPIC_TO_HOT_SQL = f"""
WITH {DECODED_CTE}
SELECT partition_id, msg_offset AS seq, ticker, 'stock:' || ticker AS series_key, price, volume,
    CAST(whole_second AS VARCHAR) AS created_at
FROM sound
"""


def topic_to_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through the hot store to one subscriber per ticker and return deliveries.

    Misrouted records are delivered normally and do not block the stream.
    """
    deployment = Site.scratch(spark, "live-path")
    with replay_by_log_time(read(spark, data_dir, "topic_records")) as topic:
        run_replays(start_live_path(topic, deployment), topic)
    return deployment.outbox.read().selectExpr(
        "partition_id",
        "seq AS msg_offset",
        "ticker",
        "pos",
        "price",
        "volume",
        "created_at",
    )


# A ticker's delivery order across partitions depends on micro-batch boundaries.
TOPIC_TO_SUBSCRIBERS_SQL = f"""
WITH {DECODED_CTE}
SELECT partition_id, msg_offset, ticker, price, volume, CAST(whole_second AS VARCHAR) AS created_at
FROM sound
"""


def resume_hot_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a hot consumer crash between a write and its checkpoint commit, then restart it.

    Returns per-series totals, which match those of a run without the crash.
    """
    deployment = Site.scratch(spark, "resume-hot")
    store = deployment.hot_store
    quarantine = deployment.quarantine("hot")
    job = deployment.job("hot")
    with Replay(read(spark, data_dir, "topic_records"), "msg_offset") as topic:
        if topic.slice_count:
            crashing_job = drills.make_crashing_job(
                job, after_batch=topic.slice_count // 2
            )
            with drills.planned_crash():
                run_replays(
                    consumers.start_hot_consumer(
                        topic, store, quarantine, crashing_job
                    ),
                    topic,
                )
        topic.release_next()
        run_replays(consumers.start_hot_consumer(topic, store, quarantine, job), topic)
    return (
        store.read()
        .groupBy("ticker")
        .agg(
            expr("count(*) AS entry_count"),
            expr("sum(volume) AS total_volume"),
            expr("min(seq) AS first_seq"),
            expr("max(seq) AS last_seq"),
        )
    )


RESUME_HOT_AFTER_STOP_SQL = f"""
WITH {DECODED_CTE}
SELECT ticker, count(*) AS entry_count, CAST(sum(volume) AS BIGINT) AS total_volume,
    min(msg_offset) AS first_seq, max(msg_offset) AS last_seq
FROM sound GROUP BY ticker
"""


def fan_out_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out to both stores, simulate a hot consumer crash midway, and restart it at the end.

    Returns a summary of stored and rejected records per store and partition.
    """
    deployment = Site.scratch(spark, "fan-out")
    with Replay(
        read(spark, data_dir, "topic_records"), "msg_offset", slices=2
    ) as topic:
        topic.release_next()
        crashing_job = drills.make_crashing_job(deployment.job("hot"), after_batch=0)
        with FanOut(topic, deployment).start(jobs={"hot": crashing_job}) as fan_out:
            if topic.slice_count:
                with drills.planned_crash():
                    fan_out.queries["hot"].processAllAvailable()
            run_replays(fan_out.queries["archive"], topic)
            fan_out.restart_failed()
            drain(fan_out.queries["hot"])
    return fan_out.report()


FAN_OUT_STORES_SQL = f"""
WITH {DECODED_CTE},
verdicts AS (
    SELECT 'archive' AS store_name, *, coalesce(reject_reason, 'null_field') = 'null_field' AS kept
    FROM decoded
    UNION ALL
    SELECT 'hot', *, reject_reason IS NULL FROM decoded
)
SELECT store_name, partition_id, count(*) FILTER (kept) AS stored_count,
    count(*) FILTER (NOT kept) AS rejected_count,
    CAST(coalesce(sum(volume) FILTER (kept), 0) AS BIGINT) AS total_volume,
    max(msg_offset) FILTER (kept) AS last_offset
FROM verdicts GROUP BY store_name, partition_id
"""


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hot consumer with per-batch metrics and return the metrics table's totals."""
    deployment = Site.scratch(spark, "metrics")
    store = deployment.hot_store
    quarantine = deployment.quarantine("hot")
    job = deployment.job("hot")
    with Replay(read(spark, data_dir, "topic_records"), "msg_offset") as topic:
        run_replays(
            consumers.start_hot_consumer(
                topic, store, quarantine, job, deployment.metrics
            ),
            topic,
        )
    return deployment.metrics.totals()


# The batch count and write time vary between runs.
INGEST_METRICS_SQL = f"""
WITH {DECODED_CTE}
SELECT count(*) AS received_count, count(*) - count(reject_reason) AS processed_count,
    count(reject_reason) AS rejected_count, CAST(0 AS BIGINT) AS error_count
FROM decoded
"""


def read_live(
    spark: SparkSession, data_dir: str, subscribed_at: datetime = JOIN_TIME
) -> DataFrame:
    """Stream the topic from the latest offsets as of ``subscribed_at`` and return the records."""
    deployment = Site.scratch(spark, "live")
    topic = get_table_source(spark, data_dir, "topic_records")
    sink = deployment.table("inbox", RECORD_LAYOUT)
    drain(
        consumers.start_live_reader(
            topic, sink, deployment.job("reader"), subscribed_at
        )
    )
    return sink.read().drop("topic")


READ_LIVE_SQL = f"""
SELECT partition_id, msg_offset, msg_key, msg_value, logged_at FROM topic_records
QUALIFY coalesce(
    msg_offset > max(msg_offset) FILTER (logged_at < TIMESTAMP '{JOIN_TIME}')
        OVER (PARTITION BY partition_id),
    true
)
"""


def read_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic from the earliest offsets and return the records."""
    deployment = Site.scratch(spark, "backlog")
    topic = get_table_source(spark, data_dir, "topic_records")
    sink = deployment.table("inbox", RECORD_LAYOUT)
    drain(consumers.start_batch_sink(topic, sink, deployment.job("reader")))
    return sink.read()


READ_BACKLOG_SQL = """
SELECT partition_id, msg_offset, topic, msg_key, msg_value, logged_at FROM topic_records
"""


def retrying_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the topic through a writer that fails twice on one batch after writing rows.

    Returns the sink's totals per partition. The outage is simulated, so the retry backoff is
    kept short.
    """
    deployment = Site.scratch(spark, "retry")
    sink = deployment.table("copy", RECORD_LAYOUT)
    job = replace(deployment.job("copy"), retry=RetryPolicy(first_wait_s=0.01))
    with Replay(read(spark, data_dir, "topic_records"), "msg_offset") as topic:
        writer = drills.Outage(
            consumers.write_parquet, topic.slice_count // 2, failures=2
        )
        run_replays(consumers.start_batch_sink(topic, sink, job, writer), topic)
    if topic.slice_count:
        writer.require_over()
    return (
        sink.read()
        .groupBy("partition_id")
        .agg(
            expr("count(*) AS record_count"),
            expr("min(msg_offset) AS first_offset"),
            expr("max(msg_offset) AS last_offset"),
            expr("nvl(sum(length(msg_value)), 0) AS value_bytes"),
        )
    )


RETRYING_SINK_SQL = """
SELECT partition_id, count(*) AS record_count, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes
FROM topic_records GROUP BY partition_id
"""
