"""Check reports on a small synthetic dataset against manually calculated results."""

import json
import math
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tapeline.plans.catalog import discover_plans
from tapeline.site import Site
from tests.awkward_feed import payload, write_feed
from tests.rows import values

PLANS = discover_plans()
DAY = date(2025, 3, 10)
NEXT_DAY = date(2025, 3, 11)


def at(hours, minutes=0, seconds=0):
    return datetime(2025, 3, 10) + timedelta(
        hours=hours, minutes=minutes, seconds=seconds
    )


def tick(ticker, price, volume, event_time, per_second=1):
    epoch_seconds = event_time.replace(tzinfo=UTC).timestamp()
    return payload(
        f'"{ticker}"', json.dumps(price), str(volume), str(epoch_seconds * per_second)
    )


INPUT_TABLES = {
    "symbol_routes": [("A", 0), ("B", 1)],
    "topic_records": [
        (0, 10, "stock_data", b'"A"', tick("A", 10, 1, at(9)), at(9)),
        (0, 11, "stock_data", b"A", tick("A", 12, 3, at(9, 0, 30)), at(10)),
        (0, 14, "stock_data", b'"B"', tick("B", 5, 2, at(9, 30)), at(12)),
        (
            0,
            17,
            "stock_data",
            b'"A"',
            tick("A", "7.5", 1, at(9), per_second=1_000),
            at(12),
        ),
        (0, 18, "stock_data", None, b"junk", at(12)),
    ],
    "stocks": [
        (1, "A", 10, 1, at(9)),
        (2, "A", 12, 3, at(9, 0, 30)),
        (3, "A", 6, 4, at(12)),
        (4, "A", 30, 2, at(18)),
        (5, "A", 15, 5, at(24)),
        (6, "B", 8, 1, at(9)),
        (7, "B", 4, 1, at(10)),
        (8, "B", -1, None, None),
    ],
    "hot_entries": [
        ("A", "stock:A", 10, "1-10", 10, 1, "2025-03-10 09:00:00", at(9)),
        ("A", "stock:A", 11, "1-11", 12, 3, "2025-03-10 09:00:29", at(10)),
        ("A", "stock:A", 12, "1-12", 9, 1, "2025-03-10 08:59:00", at(11)),
    ],
    "subscriptions": [
        (1, "A", at(9), at(10), None),
        (2, "A", at(10), None, None),
        (3, "A", at(10, 30), at(10, 45), None),
        (4, "a", at(9), at(8), None),
    ],
    "archive_lookups": [
        (1, 7, "A", at(12)),
        (2, None, "A", None),
        (3, None, "B", at(8)),
    ],
    "offset_commits": [
        ("hot", 0, 18, at(9)),
        ("hot", 0, 11, at(10)),
        ("archive", 0, None, at(9)),
    ],
    "write_attempts": [
        (1, "hot", 1, at(9, 59), 2, 10, ""),
        *[(1, "hot", 2, at(10, 1), 4, 10, None)] * 2,
        (2, "hot", 1, at(9, 30), 1, 5, "down"),
        (3, "hot", 1, at(9, 10), 2, 7, None),
    ],
}

EXPECTED = {
    "consumer_lag": [("archive", 0, None, 19, 5, at(9)), ("hot", 0, 11, 19, 4, at(10))],
    "commit_rewinds": [("hot", 0, at(10), 18, 11, 3)],
    "offset_gaps": [(0, 10, 18, 5, 2, 4, 2, 12)],
    "feed_silences": [
        ("A", at(10), at(12), 7_200, False),
        ("B", at(9), at(12), 10_800, True),
    ],
    "routing_audit": [
        (0, 11, "A", 0, False, False, True),
        (0, 14, "B", 1, False, True, False),
    ],
    "payload_field_census": [
        (DAY, "created_at", "number", 4, True),
        (DAY, "price", "number", 3, True),
        (DAY, "price", "string", 1, True),
        (DAY, "ticker", "string", 4, True),
        (DAY, "volume", "number", 4, True),
    ],
    "archive_quality_profile": [
        ("A", True, 5, 0, 0, 0, 0, 6, 30, at(9), at(24), 2),
        ("B", True, 3, 0, 1, 1, 1, -1, 8, at(9), at(10), 1),
    ],
    "reconcile_topic_archive": [
        ("A", DAY, 2, 0, 2),
        ("A", NEXT_DAY, 0, 0, 1),
        ("B", DAY, 0, 1, 2),
    ],
    "reconcile_hot_archive": [("A", 10, 1, 1), ("A", 11, 1, 2), ("A", 12, 0, None)],
    "late_ticks": [("A", 12, at(8, 59), at(9, 0, 29), 89)],
    "sink_write_report": [("hot", at(9), 3, 1, 1, 2, 17, 3.0, 4.0)],
    "subscription_deliveries": [
        (1, 1, 1, 11),
        (2, 2, 1, 12),
        (3, 2, 0, 11),
        (4, 0, 0, None),
    ],
    "peak_subscribers": [("A", 3, 2, at(10, 30))],
    "repair_rejects": [(0, 17, "A", 7.5, 1, at(9), "price,created_at")],
    "minute_bars": [
        ("A", at(9), 10, 12, 10, 12, 4, 2, 11.5),
        ("A", at(12), 6, 6, 6, 6, 4, 1, 6),
        ("A", at(18), 30, 30, 30, 30, 2, 1, 30),
        ("A", at(24), 15, 15, 15, 15, 5, 1, 15),
        ("B", at(9), 8, 8, 8, 8, 1, 1, 8),
        ("B", at(10), 4, 4, 4, 4, 1, 1, 4),
    ],
    "daily_summary": [
        ("A", DAY, 30, None, None, 13, (10 * 30 + 12 * 10_770 + 36 * 21_600) / 54_000),
        ("A", NEXT_DAY, 15, 30, 0.5, 15, 15),
        ("B", DAY, 4, None, None, 6, (8 + 4 * 14) / 15),
    ],
    "hourly_price_grid": [
        ("A", at(9), 10, at(9), False),
        *(("A", at(hour), 12, at(9, 0, 30), hour > 10) for hour in (10, 11)),
        *(("A", at(hour), 6, at(12), hour > 12) for hour in range(12, 18)),
        *(("A", at(hour), 30, at(18), hour > 18) for hour in range(18, 24)),
        *(("A", at(hour), 15, at(24), hour > 24) for hour in range(24, 48)),
        ("B", at(9), 8, at(9), False),
        *(("B", at(hour), 4, at(10), hour > 10) for hour in range(10, 34)),
    ],
    "realized_volatility": [
        ("A", DAY, 2, math.hypot(math.log(6 / 12), math.log(30 / 6))),
        ("B", DAY, 1, math.log(2)),
    ],
    "top_movers": [
        (DAY, "gainer", 1, "A", 10, 30, 3),
        (DAY, "loser", 1, "B", 8, 4, 0.5),
    ],
    "volume_rollup": [
        ("all", None, None, 7, 2, 17, 217),
        ("day", None, DAY, 6, 2, 12, 142),
        ("day", None, NEXT_DAY, 1, 1, 5, 75),
        ("ticker", "A", None, 5, 1, 15, 205),
        ("ticker", "B", None, 2, 1, 2, 12),
        ("ticker_day", "A", DAY, 4, 1, 10, 130),
        ("ticker_day", "A", NEXT_DAY, 1, 1, 5, 75),
        ("ticker_day", "B", DAY, 2, 1, 2, 12),
    ],
    "running_vwap": [
        *[(1, "A", 1, 10), (2, "A", 4, 11.5), (3, "A", 8, 8.75), (4, "A", 10, 13)],
        *[(5, "A", 5, 15), (6, "B", 1, 8), (7, "B", 2, 6)],
    ],
    "max_drawdown": [
        ("A", at(9, 0, 30), 12, at(12), 6, 0.5),
        ("B", at(9), 8, at(10), 4, 0.5),
    ],
    "bad_prints": [(4, "A", at(18), 30, 10)],
    "price_as_of": [(1, 3, 6, at(12)), (2, 5, 15, at(24)), (3, None, None, None)],
}


@pytest.fixture(scope="module")
def recording(tmp_path_factory):
    return write_feed(tmp_path_factory.mktemp("worked"), INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, recording, name):
    assert values(PLANS[name](spark, recording)) == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in EXPECTED[name]
    ]


def test_moving_average_bands_start_at_twentieth_tick(spark, tmp_path):
    stocks = [(n, "A", 9 + 2 * (n % 2), 1, at(n)) for n in range(20)]
    bands_df = PLANS["moving_average_bands"](
        spark, write_feed(tmp_path, {"stocks": stocks})
    )
    assert values(bands_df.dropna()) == [(19, "A", *map(pytest.approx, (10, 12, 8)))]


@pytest.mark.parametrize(
    ("name", "quarantine", "reasons"),
    [
        ("classify_records", "classifier", {17: "bad_type", 18: "bad_json"}),
        ("repair_rejects", "repair", {18: "bad_json"}),
    ],
)
def test_rejects_are_quarantined_unchanged(
    spark, site, recording, monkeypatch, name, quarantine, reasons
):
    monkeypatch.setattr(Site, "scratch", lambda *_: site)
    PLANS[name](spark, recording)
    assert values(site.quarantine(quarantine).read()) == [
        (*row, reasons[row[1]])
        for row in INPUT_TABLES["topic_records"]
        if row[1] in reasons
    ]


def test_recorded_ticks_round_trip_through_python_json(spark, data_root):
    data_dir = Path(data_root, "sf0.001")
    routes = dict(
        zip(*pq.read_table(data_dir / "symbol_routes.parquet").to_pydict().values())
    )
    expected = Counter(
        (routes[row["ticker"]], row["ticker"], row["volume"], row["created_at"])
        for row in pq.read_table(data_dir / "producer_ticks.parquet").to_pylist()
        if row["ticker"] in routes
        and math.isfinite((row["price"] or 0) + (row["created_at"] or 0))
    )
    actual = Counter()
    for partition, key, value in PLANS["encode_ticks"](spark, str(data_dir)).collect():
        decoded = json.loads(value)
        assert decoded["ticker"] == json.loads(key)
        assert decoded["price"] is None or decoded["price"] == round(
            decoded["price"], 2
        )
        actual[
            partition, decoded["ticker"], decoded["volume"], decoded["created_at"]
        ] += 1
    assert actual == expected and expected
