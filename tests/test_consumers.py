"""Consumers never lose or duplicate records on failure. Corrupt payloads are synthetic."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tapeline import retry, schemas
from tapeline.retry import RetryPolicy
from tapeline.site import FanOut, start_live_path
from tapeline.sources.compaction import compact
from tapeline.sources.topic import RECORD_LAYOUT, FolderTopic
from tapeline.streaming import consumers, drills
from tapeline.streaming.job import drain
from tests.awkward_feed import payload
from tests.rows import create_df, records, values

NO_BACKOFF_RETRY = RetryPolicy(first_wait_s=0)
FIRST_BATCH = [(0, 0), (0, 2, b"\xff"), (0, 3), (1, 7, payload(price="null"))]
SECOND_BATCH = [(0, 4), (1, 9)]


@pytest.fixture
def topic(spark, site):
    site.topic.append(records(spark, FIRST_BATCH))
    return site.topic


def test_default_retry_backoff_is_two_then_four_seconds(monkeypatch):
    waits = []
    monkeypatch.setattr(retry.time, "sleep", waits.append)
    with pytest.raises(ZeroDivisionError):
        RetryPolicy().run(lambda: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        RetryPolicy().run(lambda: 1 / 0, retry_on=ConnectionError)
    assert waits == [2, 4]


def test_archive_ids_stay_sequential_after_crash(spark, site, topic):
    quarantine = site.quarantine("archive")
    job = site.job("archive")
    crashing_job = drills.make_crashing_job(job, after_batch=0)
    with pytest.raises(StreamingQueryException):
        drain(
            consumers.start_archive_consumer(
                topic, site.archive, quarantine, crashing_job
            )
        )
    topic.append(records(spark, SECOND_BATCH))
    forwarded = []

    def forward(df):
        forwarded.append(values(df, "id"))

    drain(
        consumers.start_archive_consumer(
            topic, site.archive, quarantine, job, forward=forward
        )
    )

    stored = values(site.archive.read(), "partition_id", "id", "msg_offset")
    assert [offset for _, _, offset in stored] == [0, 3, 4, 7, 9]
    assert forwarded == [[1, 2, 3], [4, 5]]
    assert values(quarantine.read(), "msg_offset", "msg_value", "reject_reason") == [
        (2, b"\xff", "bad_encoding")
    ]


def test_archive_resumes_without_duplicates_when_checkpoint_is_missing(
    spark, site, topic
):
    start_offsets = create_df(spark, schemas.PARTITION_OFFSET, [(0, 1), (1, None)])
    quarantine = site.quarantine("archive")
    for run in ("first", "second"):
        job = site.job(run)
        drain(
            consumers.start_archive_consumer(
                topic, site.archive, quarantine, job, start_offsets
            )
        )
        assert values(site.archive.read(), "msg_offset") == [3, 7]
        assert values(site.archive.bookmarks()) == [(0, 4), (1, 8)]
    assert quarantine.read().count() == 1


def test_hot_consumer_metrics_count_failed_batch_and_its_records_once(site, topic):
    job = replace(site.job("hot"), retry=NO_BACKOFF_RETRY)
    args = (topic, site.hot_store, site.quarantine("hot"), job, site.metrics)
    seen_ids = []

    def failing_forward(df):
        seen_ids.append(values(df, "entry_id"))
        raise ConnectionError

    started_at = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    with pytest.raises(StreamingQueryException):
        drain(consumers.start_hot_consumer(*args, forward=failing_forward))
    drain(
        consumers.start_hot_consumer(
            *args, lambda df: seen_ids.append(values(df, "entry_id"))
        )
    )

    assert site.metrics.totals().first()[:5] == (4, 2, 2, 1, 1)
    assert seen_ids == [values(site.hot_store.read(), "entry_id")] * 4
    for entry in site.hot_store.read().collect():
        millis = (entry.processed_at - datetime(1970, 1, 1)) // timedelta(
            milliseconds=1
        )
        assert entry.entry_id == f"{millis}-{entry.seq}"
        assert timedelta(0) <= entry.processed_at - started_at < timedelta(minutes=10)


def test_decoded_batch_is_cached_before_hot_store_write(site, topic, monkeypatch):
    cache_loaded = []

    def record_cache_state(df, batch):
        source = df._jdf.queryExecution().withCachedData().collectLeaves().head()
        cache_loaded.append(source.cacheBuilder().isCachedColumnBuffersLoaded())

    store = site.hot_store
    monkeypatch.setattr(store, "append", record_cache_state)
    drain(
        consumers.start_hot_consumer(
            topic, store, site.quarantine("hot"), site.job("hot")
        )
    )
    assert cache_loaded == [True]


def test_live_path_handles_nulls_duplicates_and_batches_without_ticks(spark, site):
    site.interval = "0 seconds"
    invalid_batch = [(0, 0, None), (0, 0, None), (0, 1, payload(ticker="null"))]
    for batch in (invalid_batch, [], [(0, 2), (0, 2), (0, 3)]):
        site.topic.append(records(spark, batch))
        drain(*start_live_path(site.topic, site))

    assert values(site.quarantine("hot").read(), "reject_reason") == ["empty"] * 2 + [
        "null_field"
    ]
    assert values(site.hot_store.read(), "seq") == [2, 2, 3]
    assert values(site.outbox.read(), "pos", "seq") == [(1, 2), (2, 3)]


@pytest.mark.parametrize(
    ("logged", "has_metrics"),
    [(FIRST_BATCH, True), (SECOND_BATCH, True), (FIRST_BATCH, False)],
)
def test_completed_batch_is_not_reread_after_crash(spark, site, logged, has_metrics):
    site.topic.append(records(spark, logged))
    store = site.hot_store
    quarantine = site.quarantine("hot")
    job = site.job("hot")
    args = (site.topic, store, quarantine)
    metrics = site.metrics if has_metrics else None
    with drills.planned_crash():
        drain(
            consumers.start_hot_consumer(
                *args, drills.make_crashing_job(job, after_batch=0), metrics
            )
        )
    restarted = consumers.start_hot_consumer(*args, job, metrics)
    drain(restarted)

    assert [(p.batchId, p.numInputRows) for p in restarted.recentProgress] == [(0, 0)]
    assert store.read().count() + quarantine.read().count() == len(logged)


@pytest.mark.parametrize("failing", ["store", "quarantine", "metrics"])
def test_partially_written_batch_is_completed_after_restart(
    site, topic, monkeypatch, failing
):
    tables = {"store": site.hot_store, "quarantine": site.quarantine("hot")}
    if failing == "metrics":
        tables["metrics"] = site.metrics
    job = replace(site.job("hot"), retry=RetryPolicy(attempts=1))
    args = (topic, tables["store"], tables["quarantine"], job, tables.get("metrics"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(tables[failing], "append", lambda *_: 1 / 0)
        drain(consumers.start_hot_consumer(*args))
    drain(consumers.start_hot_consumer(*args))

    assert values(tables["store"].read(), "seq") == [0, 3]
    assert values(tables["quarantine"].read(), "msg_offset") == [2, 7]
    assert values(site.metrics.read(), "processed") == (
        [2] if failing == "metrics" else []
    )


def test_chunked_batch_resumes_after_failure_without_duplicate_writes(spark, site):
    site.topic.append(records(spark, [(0, offset) for offset in (9, 2, 5, 0, 7)]))
    job = replace(site.job("hot"), retry=NO_BACKOFF_RETRY)
    forwarded = []

    def fail_once(df):
        forwarded.append(values(df, "seq"))
        if len(forwarded) == 2:
            raise ConnectionError

    args = (site.topic, site.hot_store, site.quarantine("hot"), job, site.metrics)
    drain(consumers.start_hot_consumer(*args, forward=fail_once, max_records=2))
    assert forwarded == [[0, 2], [5, 7], [0, 2], [5, 7], [9]]
    assert values(site.hot_store.read(), "seq") == [0, 2, 5, 7, 9]
    assert values(site.metrics.read(), "piece", "processed") == [(0, 2), (1, 2), (2, 1)]


@pytest.mark.parametrize(
    ("first_cap", "second_cap"), [(2, 1_000), (4, 1), (2, None), (None, 3)]
)
def test_restart_with_different_max_records_writes_exactly_once(
    spark, site, first_cap, second_cap
):
    site.topic.append(
        records(spark, [(0, offset) for offset in range(5)] + [(0, 5, b"")])
    )
    job = replace(site.job("hot"), retry=RetryPolicy(attempts=1))
    args = (site.topic, site.hot_store, site.quarantine("hot"), job, site.metrics)
    with pytest.raises(StreamingQueryException):
        drain(consumers.start_hot_consumer(*args, lambda _: 1 / 0, first_cap))
    site.topic.append(records(spark, [(0, 6), (0, 7)]))
    drain(consumers.start_hot_consumer(*args, max_records=second_cap))

    assert values(site.hot_store.read(), "seq") == [0, 1, 2, 3, 4, 6, 7]
    assert values(site.quarantine("hot").read(), "msg_offset") == [5]
    assert site.metrics.totals().first()[:3] == (8, 7, 1)
    chunk_sizes = values(site.metrics.read().filter("batch_no = 1"), "processed")
    assert chunk_sizes == ([1, 1] if second_cap == 1 else [2])


def test_compacted_topic_is_not_reprocessed(spark, site, topic):
    for batch in ([], SECOND_BATCH):
        topic.append(records(spark, batch))
        compact(FolderTopic(spark, topic.folder.path))
        with FanOut(topic, site).start() as fan_out:
            drain(*fan_out.queries.values())
    assert values(site.hot_store.read(), "seq") == [0, 3, 4, 9]
    assert values(site.archive.read(), "msg_offset") == [0, 3, 4, 7, 9]


def test_archive_consumer_continues_while_hot_consumer_is_down(spark, site, topic):
    site.interval = "0 seconds"
    crashing_job = drills.make_crashing_job(site.job("hot"), after_batch=0)
    with FanOut(topic, site).start(jobs={"hot": crashing_job}) as fan_out:
        archive_query = fan_out.queries["archive"]
        with pytest.raises(StreamingQueryException):
            fan_out.queries["hot"].processAllAvailable()
        topic.append(records(spark, SECOND_BATCH))
        archive_query.processAllAvailable()
        assert (site.archive.read().count(), site.hot_store.read().count()) == (5, 2)

        assert fan_out.restart_failed() == ["hot"]
        fan_out.queries["hot"].processAllAvailable()
        assert fan_out.queries["archive"] is archive_query and archive_query.isActive
    assert values(site.hot_store.read(), "seq") == [0, 3, 4, 9]


def test_sink_commits_no_rows_or_offsets_when_retries_are_exhausted(site, topic):
    sink = site.table("copy", RECORD_LAYOUT)
    job = replace(site.job("copy"), retry=NO_BACKOFF_RETRY)
    writer = drills.Outage(consumers.write_parquet, batch_number=0, failures=3)
    with pytest.raises(StreamingQueryException):
        drain(consumers.start_batch_sink(topic, sink, job, writer))
    assert sink.read().isEmpty()
    drain(consumers.start_batch_sink(topic, sink, job, writer))
    assert values(sink.read()) == values(topic.read())


def test_live_reader_skips_initial_backlog_but_catches_up_after_restart(
    spark, site, topic
):
    inbox = site.table("inbox", RECORD_LAYOUT)
    drain(consumers.start_live_reader(topic, inbox, site.job("live")))
    topic.append(records(spark, [(0, 900), (2, 0, None)]))
    drain(consumers.start_live_reader(topic, inbox, site.job("live")))
    assert values(inbox.read(), *schemas.RECORD_OFFSET_COLUMNS) == [(0, 900), (2, 0)]


def test_fault_injection_propagates_unexpected_errors(site, topic):
    job = replace(site.job("broken"), retry=RetryPolicy(attempts=1))
    with pytest.raises(StreamingQueryException), drills.planned_crash():
        drain(job.start(topic.stream(), lambda df, batch: 1 / 0))


def test_fault_injection_raises_if_failure_is_not_triggered(site, topic):
    sink = site.table("copy", RECORD_LAYOUT)
    crashing_job = drills.make_crashing_job(site.job("copy"), 1)
    outage = drills.Outage(consumers.write_parquet, batch_number=1, failures=2)
    with pytest.raises(drills.DrillError), drills.planned_crash():
        drain(consumers.start_batch_sink(topic, sink, crashing_job, outage))
    with pytest.raises(drills.DrillError):
        outage.require_over()
