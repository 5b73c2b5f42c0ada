"""Test subscriptions, incremental summaries and monitors across batches, restarts and rewrites."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tapeline import schemas
from tapeline.operators.routing import build_routes
from tapeline.operators.serving import latest_quote
from tapeline.retry import RetryPolicy
from tapeline.sources.compaction import compact
from tapeline.sources.hot_store import HotStore
from tapeline.sources.tables import Batch
from tapeline.streaming import drills, monitors, subscriptions, summaries
from tapeline.streaming.job import drain
from tapeline.streaming.replay import Replay, run_replays
from tests.awkward_feed import payload
from tests.rows import NOON, entries, create_df, records, values

LATER = NOON + timedelta(hours=1)


def test_replay_delivers_all_rows_in_multiple_ordered_batches(spark, site):
    site.interval, batches = "0 seconds", []
    with Replay(spark.range(90).repartition(4), "id") as replay:
        job = site.job("copy")
        run_replays(
            job.start(replay.stream(), lambda df, _: batches.append(values(df))), replay
        )
    assert len(batches) == 3
    assert sum(batches, []) == list(range(90))


def test_tail_delivers_no_duplicates_after_crash_and_compaction(spark, site):
    store, job = site.hot_store, site.job("tail")
    cursors = create_df(
        spark, "ticker STRING, cursor_seq BIGINT", [("A", 0), ("B", None)]
    )
    store.append(entries(spark, [("A", 0), ("A", 1), ("other", 0)]))
    drain(subscriptions.start_tail(store, cursors, site.outbox, job))

    store.append(entries(spark, [("A", 5), ("B", 0)]))
    compact(store)
    with drills.planned_crash():
        drain(
            subscriptions.start_tail(
                store, cursors, site.outbox, drills.make_crashing_job(job, 1)
            )
        )
    store.append(entries(spark, [("A", 6)]))
    drain(subscriptions.start_tail(store, cursors, site.outbox, job))

    delivered = values(site.outbox.read(), "ticker", "pos", "seq")
    assert delivered == [("A", 1, 1), ("A", 2, 5), ("A", 3, 6), ("B", 1, 0)]


@pytest.mark.parametrize(("replay", "live"), [(False, [9, 10]), (True, [0, 1, 9, 10])])
def test_history_is_delivered_before_live_updates(spark, site, replay, live):
    symbols = build_routes(spark, ["A", "unknown"])
    for batch in (
        [("A", 0, LATER), ("A", 1, NOON), ("A", 9, LATER)],
        [("A", 10), ("B", 0)],
    ):
        site.hot_store.append(entries(spark, batch))
        query = subscriptions.start_history_then_live(
            site.hot_store, symbols, NOON, site.outbox, site.job("serve"), replay
        )
        drain(query)
    assert values(site.outbox.read(), "message_no", "phase", "seq") == [
        (1, "history", 0),
        (1, "history", 1),
        *((message_no, "live", seq) for message_no, seq in enumerate(live, start=2)),
    ]


def test_stale_or_replayed_records_do_not_overwrite_quote(spark, site):
    quotes = summaries.Quotes(spark, site.path("quotes"))
    newer = records(spark, [(0, 8, payload(price="2"))])
    older = records(spark, [(0, 7)])
    for batch_id, df in [(0, newer), (1, older), (1, older)]:
        quotes.merge(df, Batch("query", batch_id))
    assert values(quotes.report(), "msg_offset", "price", "update_count") == [
        (8, 2.0, 2)
    ]


def test_late_tick_updates_its_bar_and_rewrites_only_its_partition(spark, site):
    bars = summaries.DailyBars(spark, site.path("bars"))
    rows = [(1, "A", 5.0, 1, LATER), (2, "A", 6.0, 1, NOON + timedelta(days=40))]
    bars.catch_up(create_df(spark, schemas.ARCHIVE_ROW, rows))
    for _ in range(2):
        bars.catch_up(
            create_df(spark, schemas.ARCHIVE_ROW, [*rows, (3, "A", 4.0, 2, NOON)])
        )

    assert bars.last_id() == 3
    columns = ("open_price", "close_price", "total_volume")
    assert values(bars.report(), *columns) == [(4.0, 5.0, 3), (6.0, 6.0, 1)]
    assert [Path(path).name for path in bars.superseded()] == ["tick_month=2024-01-01"]
    bars.discard_own_superseded()
    assert not bars.superseded() and bars.report().count() == 2


def test_deduplication_state_persists_across_restarts(spark, site):
    distinct_ticks = site.table("passed", monitors.DISTINCT_TICKS_LAYOUT)
    for offset, value in enumerate(
        [payload(), payload(price="1.50"), payload(volume="4")]
    ):
        site.topic.append(records(spark, [(0, offset, value), (1, offset, value)]))
        drain(
            monitors.start_deduplication(
                site.topic, distinct_ticks, site.job("distinct")
            )
        )
    assert values(distinct_ticks.read(), "volume") == [3, 4]


def test_last_price_persists_across_restarts(spark, site):
    alerts = site.table("alerts", monitors.PRICE_ALERTS_LAYOUT)
    for prices in ({0: 100.0, 1: 105.0, 2: -1.0}, {3: 99.0}):
        site.hot_store.append(
            entries(spark, [("A", n, NOON, p) for n, p in prices.items()])
        )
        drain(monitors.start_price_alerts(site.hot_store, alerts, site.job("alerts")))
    assert values(alerts.read(), "seq", "previous_price") == [(3, 105.0)]


def test_delay_monitor_matches_late_and_out_of_order_events(spark, site):
    delay_events = site.table("sightings", monitors.DELAY_EVENTS_LAYOUT)
    routes = build_routes(spark, ["A"])
    job = site.job("delays")
    deadline = NOON + timedelta(minutes=10)
    next_year = NOON + timedelta(days=365)
    batches = [
        ([(0, 0), (0, 2)], [("A", 1, NOON), ("A", 2, next_year)]),
        ([(0, 1), (0, 3)], []),
        ([], [("A", 0, deadline)]),
    ]
    for topic_rows, store_rows in batches:
        site.topic.append(records(spark, topic_rows))
        site.hot_store.append(entries(spark, store_rows))
        drain(
            monitors.start_delay_monitor(
                site.topic, site.hot_store, routes, delay_events, job
            )
        )
    delays = values(
        monitors.compute_store_delays(delay_events.read()), "msg_offset", "delay_micros"
    )
    assert delays == [(0, 600_000_000), (1, 0), (2, None), (3, None)]


def test_latest_quote_supports_streaming_input(spark, site):
    site.hot_store.append(entries(spark, [("A", 4), ("A", 1), ("B", 0)]))
    writer = (
        latest_quote(site.hot_store.stream())
        .writeStream.format("memory")
        .queryName("quotes")
    )
    drain(
        writer.start(
            outputMode="complete", checkpointLocation=site.job("quotes").progress
        )
    )
    assert values(spark.table("quotes"), "ticker", "seq") == [("A", 4), ("B", 0)]


def test_summary_does_not_double_count_compacted_entries(spark, site):
    sessions = summaries.ActivitySessions(spark, site.path("sessions"))
    maintenance_store = HotStore(spark, site.hot_store.folder.path)
    for seq in range(3):
        site.hot_store.append(entries(spark, [("A", seq)]))
        compact(maintenance_store)
        drain(summaries.start_summary(site.hot_store, sessions, site.job("sessions")))
        maintenance_store.sweep(NOON)
    assert values(sessions.report(), "entry_count") == [3]


def test_replayed_batch_is_complete_after_concurrent_store_rewrite(spark, site):
    store = site.hot_store
    job = replace(site.job("tail"), retry=RetryPolicy(attempts=1))
    cursors = create_df(spark, "ticker STRING, cursor_seq BIGINT", [("A", None)])
    store.append(entries(spark, [("A", 0)]))
    with store.new_part(rewrite=True) as rewritten:
        store.append(entries(spark, [("A", 1)]))
        failing_outbox = subscriptions.Outbox(spark, site.outbox.folder.path)
        failing_outbox.deliver = lambda df, batch: 1 / 0
        with pytest.raises(StreamingQueryException):
            drain(subscriptions.start_tail(store, cursors, failing_outbox, job))
        rewritten.write(store.read(rewritten.base))
    drain(subscriptions.start_tail(store, cursors, site.outbox, job))
    assert values(site.outbox.read(), "seq") == [0, 1]


def test_new_symbol_can_be_added_to_existing_outbox(spark, site):
    def serve(*symbols):
        store = site.hot_store
        symbols = build_routes(spark, symbols)
        job = site.job("serve")
        drain(
            subscriptions.start_history_then_live(
                store, symbols, NOON, site.outbox, job
            )
        )

    site.hot_store.append(
        entries(spark, [("A", 0), ("A", 1, LATER), ("B", 0), ("B", 1, LATER)])
    )
    serve("A")
    site.hot_store.append(entries(spark, [("A", 2, LATER), ("B", 2, LATER)]))
    serve("B", "A")
    assert values(site.outbox.read(), "ticker", "seq", "phase", "message_no") == [
        (ticker, seq, "live" if seq else "history", seq + 1)
        for ticker in "AB"
        for seq in range(3)
    ]


def test_expired_series_delivers_empty_snapshot_then_only_new_entries(spark, site):
    now = NOON + timedelta(days=9)
    ttl = timedelta(days=1)
    store = site.hot_store
    symbols = build_routes(spark, ["A"])
    job = site.job("serve")
    store.append(entries(spark, [("A", 0), ("A", 1, now + ttl)]))
    drain(
        subscriptions.start_history_then_live(
            store, symbols, now, site.outbox, job, ttl=ttl
        )
    )
    assert values(site.outbox.message_totals()) == [
        ("A", 1, "history", 0, 0, None, None),
        ("A", 2, "live", 1, 3, 1, 1),
    ]


def test_monitors_prune_history_to_batch_time_range(spark, site):
    times = [NOON, LATER, NOON + timedelta(days=5), NOON.replace(year=9999)]
    ticks = create_df(
        spark, schemas.ARCHIVE_ROW, [(0, "A", 1.0, 1, time) for time in times]
    )
    distinct_ticks = site.table("passed", monitors.DISTINCT_TICKS_LAYOUT)
    distinct_ticks.append(ticks)
    candidates = monitors.get_dedup_candidates(
        ticks.filter("hour(created_at) = 13"), distinct_ticks
    )
    assert values(candidates, "created_at") == [LATER]
    assert {Path(file).parent.name for file in candidates.inputFiles()} == {
        "tick_date=2024-01-02"
    }
    assert (
        values(monitors.get_dedup_candidates(ticks, distinct_ticks), "created_at")
        == times
    )

    delay_events = site.table("sightings", monitors.DELAY_EVENTS_LAYOUT)
    delay_events.append(ticks.withColumnRenamed("created_at", "logged_at"))
    batch_df = create_df(
        spark, "logged_at TIMESTAMP_NTZ, processed_at TIMESTAMP_NTZ", [(None, LATER)]
    )
    pending = monitors.get_match_candidates(
        batch_df, delay_events, timedelta(minutes=10)
    )
    assert values(pending, "logged_at") == [LATER]
    assert {Path(file).parent.name for file in pending.inputFiles()} == {
        "seen_on=2024-01-02"
    }
