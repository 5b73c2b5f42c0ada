"""Tests for topic publishing, rate-limited reads, and Kafka option and column mapping."""

import math
from collections import Counter
from contextlib import nullcontext
from datetime import UTC, datetime

import pytest

from tapeline import schemas
from tapeline.operators.offsets import assign_rate_limited_batches
from tapeline.operators.routing import build_routes
from tapeline.operators.series import SPAN_COLUMN
from tapeline.plans.wire import assign_ids
from tapeline.session import SPAN_ROWS
from tapeline.sources import dataset
from tapeline.sources.compaction import compact
from tapeline.sources.tables import Layout, ParquetSource
from tapeline.sources.topic import FolderTopic, KafkaTopic, from_kafka, to_kafka
from tapeline.streaming import drills, producers
from tapeline.streaming.job import drain
from tests.rows import NOON, create_df, records, values


@pytest.fixture
def routes(spark):
    return build_routes(spark, ["A", "B"])


def ticks(spark, timestamps, ticker="A"):
    return create_df(
        spark, schemas.TICK, [(ticker, 1.234, 5, float(ts)) for ts in timestamps]
    )


def test_rejected_ticks_are_quarantined_unchanged(spark, site, routes):
    quarantine = site.quarantine("publisher", schemas.REJECTED_TICK)
    ticks_df = ticks(spark, [1, math.inf]).union(ticks(spark, [2], ticker="a"))
    producers.publish_ticks(ticks_df, routes, site.topic, quarantine)
    assert values(site.topic.read(), "msg_value") == [
        b'{"ticker":"A","price":1.23,"volume":5,"created_at":1.0}'
    ]
    assert values(quarantine.read(), "ticker", "price", "reject_reason") == [
        ("A", 1.234, "not_finite"),
        ("a", 1.234, "unknown_ticker"),
    ]


def test_rate_limited_read_preserves_offset_order_across_publishes(
    spark, site, routes, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    source = site.table("incoming", Layout(schemas.TICK))
    quarantine = site.quarantine("publisher", schemas.REJECTED_TICK)
    for should_compact in (False, True, False):
        source.append(ticks(spark, range(40)))
        drain(
            producers.start_publisher(
                source, routes, site.topic, quarantine, site.job("out")
            )
        )
        if should_compact:
            compact(site.topic)

    batches = []
    stream_df = FolderTopic(
        spark, site.topic.folder.path, max_files_per_batch=5
    ).stream()
    drain(
        site.job("in").start(
            stream_df, lambda df, _: batches.append(values(df, "msg_offset"))
        )
    )
    assert len(batches) > 2
    assert sum(batches, []) == list(range(120))


def test_republisher_resumes_without_duplicates(spark, site, routes):
    quarantine = site.quarantine("republisher", schemas.REJECTED_ARCHIVE_ROW)
    site.archive.upgrade()
    job = site.job("republisher")
    for ids, current_job in (
        [(2, 1), drills.make_crashing_job(job, after_batch=0)],
        [(3,), job],
    ):
        site.archive.load(
            create_df(spark, schemas.ARCHIVE_ROW, [(n, "B", 1.0, n, NOON) for n in ids])
        )
        with nullcontext() if current_job is job else drills.planned_crash():
            drain(
                producers.start_republisher(
                    site.archive, routes, site.topic, quarantine, current_job
                )
            )
        compact(site.archive)
    published_df = site.topic.read().selectExpr(
        "msg_offset", "int(get_json_object(string(msg_value), '$.volume')) AS volume"
    )
    assert values(published_df) == [(0, 1), (1, 2), (2, 3)]


def republish(site, routes, df):
    """Append ``df`` to the source, drain the republisher and return ``(query, quarantine)``."""
    source = site.table("recorded", Layout(schemas.ARCHIVE_ROW))
    source.append(df)
    quarantine = site.quarantine("republisher", schemas.REJECTED_ARCHIVE_ROW)
    query = producers.start_republisher(
        source, routes, site.topic, quarantine, site.job("again")
    )
    drain(query)
    return query, quarantine


def create_spaced_ids_df(spark, row_count, step):
    return spark.range(0, row_count * step, step).selectExpr(
        "id",
        "'A' AS ticker",
        "sqrt(id) AS price",
        f"TIMESTAMP_NTZ '{NOON}' AS created_at",
    )


def test_republisher_scans_each_batch_only_twice(spark, site, routes):
    query, _ = republish(site, routes, create_spaced_ids_df(spark, 50_000, step=1))
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * 50_000
    assert values(site.topic.bookmarks()) == [(0, 50_000)]


def test_republisher_limits_span_count_for_sparse_ids(spark, site, routes, monkeypatch):
    span_counts = []

    def count_spans(series, batch):
        span_counts.append(series.rows.select(SPAN_COLUMN).distinct().count())

    monkeypatch.setattr(site.topic, "publish", count_spans)
    republish(site, routes, create_spaced_ids_df(spark, 50_000, step=20_000))
    assert len(span_counts) == 1 and span_counts[0] <= 2 * 50_000 / SPAN_ROWS.default


def test_republisher_handles_nulls_duplicate_rows_and_duplicate_ids(
    spark, site, routes
):
    valid_rows = [
        (None, "A", 1.0, 0, NOON),
        (1, "A", None, None, NOON),
        (1, "B", 1.0, 1, NOON),
    ]
    reject_reasons = {
        (None, None, None, None, None): "unknown_ticker",
        (2, "A", 1.0, 2, None): "bad_time",
        (2, "A", 1.0, 3, None): "bad_time",
        (3, "B", math.inf, 4, NOON): "not_finite",
        (4, "a", 1.0, 5, NOON): "unknown_ticker",
    }
    df = create_df(spark, schemas.ARCHIVE_ROW, [*valid_rows, *reject_reasons] * 2)
    for batch_df in (df.filter("id IS NULL"), df, df, df.limit(0)):
        _, quarantine = republish(site, routes, batch_df)

    # A row with a null id cannot be ordered within its partition, so its offset is null.
    assert values(site.topic.read(), *schemas.RECORD_OFFSET_COLUMNS) == [
        (0, None),
        (0, 1),
        (1, 0),
    ]
    assert values(quarantine.read()) == [
        (*row, reason) for row, reason in reject_reasons.items()
    ]
    assert quarantine.version().notes["last_id"] == 4
    assert site.topic.version().last_part == quarantine.version().last_part == 0


def test_batches_are_full_ordered_and_independent_of_row_order(
    spark, awkward_dir, as_if_huge
):
    offsets_df = dataset.read(spark, awkward_dir, "topic_records").select(
        *schemas.RECORD_OFFSET_COLUMNS
    )
    columns = (*schemas.RECORD_OFFSET_COLUMNS, "batch_no")
    batched_rows = values(assign_rate_limited_batches(offsets_df, 7), *columns)
    assert batched_rows == values(
        assign_rate_limited_batches(offsets_df.repartition(5), 7), *columns
    )
    assert batched_rows == sorted(batched_rows, key=lambda row: (row[0], row[2]))
    assert Counter(row[2] for row in batched_rows) == Counter(
        n // 7 for n in range(offsets_df.count())
    )


def test_ids_continue_from_archive_max_in_offset_order(spark, awkward_dir, as_if_huge):
    last_id = max(values(dataset.read(spark, awkward_dir, "stocks"), "id"))
    rows = values(assign_ids(spark, awkward_dir), *schemas.RECORD_OFFSET_COLUMNS, "id")
    assert rows == sorted(rows, key=lambda row: (row[0], row[2]))
    assert sorted(row[2] - last_id for row in rows) == list(range(1, len(rows) + 1))


def test_topic_stored_as_partitioned_parquet_can_be_streamed(spark, site):
    records_df = records(spark, [(0, 4), (7, 0)])
    records_df.write.parquet(site.path("recorded"), partitionBy="partition_id")
    source = ParquetSource(spark, site.path("recorded"), schemas.RECORD)
    drain(site.job("copy").start(source.stream(), site.topic.append))
    assert (
        values(site.topic.read())
        == values(source.read(), *records_df.columns)
        == values(records_df)
    )


def test_kafka_options(spark):
    topic = KafkaTopic(spark, "broker.invalid:9092", start="latest")
    assert topic.stream_options()["failOnDataLoss"] == "true"
    assert "maxOffsetsPerTrigger" not in topic.stream_options()
    assert topic.for_live_use().stream_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "stock_data",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "1000",
        "maxRecordsPerPartition": "1000000",
        "failOnDataLoss": "false",
    }
    single_partition_options = KafkaTopic(
        spark, "broker.invalid:9092", partition=3
    ).read_options()
    assert single_partition_options["assign"] == '{"stock_data": [3]}'
    assert "subscribe" not in single_partition_options


def test_kafka_column_mapping_round_trip(spark):
    sent_df = to_kafka(ticks(spark, [1]).selectExpr("*", "3L AS partition_id"))
    assert sent_df.dtypes == [
        ("key", "binary"),
        ("value", "binary"),
        ("partition", "int"),
    ]

    kafka_schema = (
        f"{sent_df.schema.toDDL()}, topic STRING, offset BIGINT, timestamp TIMESTAMP"
    )
    logged_at = datetime(2025, 3, 9, 2, 30)
    row = (*sent_df.first(), "stock_data", 8, logged_at.replace(tzinfo=UTC))
    received_df = from_kafka(create_df(spark, kafka_schema, [row]))
    assert received_df.dtypes == create_df(spark, schemas.RECORD, []).dtypes
    assert values(received_df) == [(3, 8, "stock_data", b'"A"', row[1], logged_at)]
