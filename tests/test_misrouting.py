"""A misrouted record carries another partition's offset, which must not block later records."""

from functools import partial

import pytest

from tapeline.operators import retention, serving
from tapeline.operators.wire import decode_valid_ticks
from tapeline.site import start_live_path
from tapeline.sources import dataset
from tapeline.sources.stream_clients import JournalClient
from tapeline.sources.stream_store import push_entries
from tapeline.streaming import monitors
from tapeline.streaming.consumers import start_hot_consumer
from tapeline.streaming.job import drain
from tapeline.streaming.replay import run_replays, replay_by_log_time
from tapeline.streaming.subscriptions import start_tail
from tests.awkward_feed import payload
from tests.rows import create_df, records, values


def test_ticks_after_misrouted_record_reach_every_reader(spark, site, tmp_path_factory):
    store = site.hot_store
    alerts = site.table("alerts", monitors.PRICE_ALERTS_LAYOUT)
    journal = str(tmp_path_factory.mktemp("journal"))
    forward = partial(push_entries, connect=partial(JournalClient, journal))
    cursors = create_df(spark, "ticker STRING, cursor_seq BIGINT", [("ABC", None)])
    for batch in ([(0, 1, "10"), (7, 5_000, "20")], [(0, 2, "30")], [(0, 3, "40")]):
        site.topic.append(
            records(spark, [(*pos, payload(price=price)) for *pos, price in batch])
        )
        quarantine = site.quarantine("hot")
        job = site.job("hot")
        drain(start_hot_consumer(site.topic, store, quarantine, job, forward=forward))
        drain(
            start_tail(store, cursors, site.outbox, site.job("tail")),
            monitors.start_price_alerts(store, alerts, site.job("alerts")),
        )

    expected = [(1, 10), (2, 20), (3, 30), (4, 40)]
    assert values(site.outbox.read(), "pos", "price") == expected
    assert values(JournalClient.received(spark, journal), "pos", "price") == expected
    assert (
        values(serving.scan_history(store.read(), cursors), "pos", "price") == expected
    )
    assert values(alerts.read(), "previous_price", "price") == [
        (10, 20),
        (20, 30),
        (30, 40),
    ]
    assert [row.seq for row in store.series("ABC").collect()] == [1, 5_000, 2, 3]
    assert values(serving.latest_quote(store.read()), "seq") == [3]
    assert values(retention.trim_length(store.read(), 2), "seq") == [2, 3]


@pytest.mark.parametrize(
    "scale", ["sf0.01", pytest.param("sf0.1", marks=pytest.mark.exhaustive)]
)
def test_subscribers_receive_all_valid_recorded_ticks_in_order(
    spark, site, data_root, scale
):
    site.interval = "0 seconds"
    recorded = dataset.read(spark, str(data_root / scale), "topic_records")
    with replay_by_log_time(recorded) as topic:
        run_replays(start_live_path(topic, site), topic)

    delivered = site.outbox.read()
    assert site.outbox.version().last_part >= 2
    assert values(delivered, "partition_id", "seq") == values(
        decode_valid_ticks(recorded), "partition_id", "msg_offset"
    )
    assert delivered.count() + site.quarantine("hot").read().count() == recorded.count()

    pdf = delivered.toPandas().sort_values(["ticker", "pos"])
    assert (pdf.pos == pdf.groupby("ticker").cumcount() + 1).all()
    assert pdf.groupby(["ticker", "partition_id"]).seq.is_monotonic_increasing.all()
    quotes = values(serving.latest_quote(site.hot_store.read()), "ticker", "seq")
    assert dict(quotes) == pdf.groupby("ticker").seq.last().to_dict()
