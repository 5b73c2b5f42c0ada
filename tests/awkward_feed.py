"""A small test dataset of edge cases. All data, including the corrupt payloads, is synthetic.

Only the tables' unique-key and not-null constraints hold. The data is skewed (one ticker has a
third of the rows), one tick is heavily duplicated, and no timestamp column follows arrival order.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tapeline.sources.dataset import TABLE_SCHEMAS

LISTED_TICKERS = [
    "HOT",
    "ABC",
    "TWIN",
    "FLAT",
    "",
    'Q"\\/:=%',
    "株📈",
    "￮",
    "IDLE",
    "NEVER",
]
UNLISTED_TICKERS = ["hot", "HOT ", "É", "É", "null", "X" * 400]
EDGE_CASE_PRICES = [0.0, -3.25, math.nan, math.inf, -math.inf, 1e6, 0.001]
EDGE_CASE_VOLUMES = [0, -7, 2**31 - 1, -(2**31)]
EDGE_CASE_TIMESTAMPS = [
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2025, 3, 9, 2, 30, 0, 250_000),
    datetime(2025, 3, 22),
    datetime(2025, 3, 28),
    datetime(2025, 3, 27, 23, 59, 59, 999_000),
    datetime(2025, 3, 29),
    datetime(2025, 3, 30, 2, 30),
    datetime(2300, 1, 1, 0, 0, 0, 1),
]
EDGE_CASE_TIMESTAMP_STRINGS = [
    "",
    "2025-03-28",
    "2025-03-28T10:00:00",
    "2025-3-28 10:00:00 ",
    "2025-02-30 10:00:00",
    "2025-03-28 10:00:00.5",
    "2025-03-28 10:00:00\n",
    'not a "time"',
]


def payload(
    ticker='"ABC"', price="1.5", volume="3", created_at="1743120000.25", more=""
) -> bytes:
    """Build a record payload from the raw JSON text of each field."""
    fields = f'"ticker": {ticker}, "price": {price}, "volume": {volume}, "created_at": {created_at}'
    return f"{{{fields}{more}}}".encode()


# (payload, expected reject reason) pairs. The reason is None for valid payloads.
EDGE_CASE_PAYLOADS = [
    (payload(), None),
    (
        payload(
            more=', "venue": {"price": "x"}, "flags": [1], "odd": true, "n\\u00e9": null'
        ),
        None,
    ),
    (payload(ticker='"\\u0041BC"', price="15e-1", created_at="1.74312000025E9"), None),
    (payload(price="-1", volume="0", created_at="0"), None),
    (payload(price="123456789012345678901234567890", volume="-2147483648"), None),
    (payload(created_at="1743120000.9999998"), None),
    (payload(created_at="253402300799.5"), None),
    (
        b' {"created_at":5,\n"volume":2147483647,"pric\\u0065":2,"ticker":"NaN,}"}\n',
        None,
    ),
    (None, "empty"),
    (b"", "empty"),
    (payload().replace(b"ABC", b"A\xffC"), "bad_encoding"),
    (payload().replace(b"ABC", b"\xed\xa0\x80"), "bad_encoding"),
    (b" ", "bad_json"),
    (b'{"ticker":', "bad_json"),
    (b"relay busy", "bad_json"),
    (payload().replace(b'"', b"'"), "bad_json"),
    (payload(price="NaN"), "bad_json"),
    (payload(more=', "x": -Infinity'), "bad_json"),
    (payload(more=","), "bad_json"),
    (payload(volume="03"), "bad_json"),
    (payload(price="1."), "bad_json"),
    (payload(ticker='"A\tB"'), "bad_json"),
    (b"42", "not_object"),
    (b"null", "not_object"),
    (b"[" + payload() + b"]", "not_object"),
    (json.dumps(payload().decode()).encode(), "not_object"),
    (b"{}", "missing_field"),
    (payload().replace(b"ticker", b"Ticker"), "missing_field"),
    (b'{"ticker": 5, "price": 1, "created_at": 1}', "missing_field"),
    (payload(ticker="5"), "bad_type"),
    (payload(ticker='["ABC"]'), "bad_type"),
    (payload(price="true"), "bad_type"),
    (payload(price="1e999"), "bad_type"),
    (payload(price='"1.5"'), "bad_type"),
    (payload(price='"-007"', volume='"-08"', created_at="1743120000250.5"), "bad_type"),
    (payload(price='"1.5\\n"'), "bad_type"),
    (payload(price='"NaN"'), "bad_type"),
    (payload(price='"1,5"'), "bad_type"),
    (payload(price=f'"{"9" * 400}"'), "bad_type"),
    (payload(price='"1.5"', volume="null"), "bad_type"),
    (payload(volume='"3"'), "bad_type"),
    (payload(volume='" 3"'), "bad_type"),
    (payload(volume='"3000000000"'), "bad_type"),
    (payload(volume="3.0"), "bad_type"),
    (payload(volume="1e2"), "bad_type"),
    (payload(volume="2147483648"), "bad_type"),
    (payload(created_at='"1743120000"'), "bad_type"),
    (payload(created_at="null"), "bad_time"),
    (payload(created_at="-0.5", price="null"), "bad_time"),
    (payload(created_at="253402300800"), "bad_time"),
    (payload(created_at="1743120000250"), "bad_time"),
    (payload(created_at="1e300"), "bad_time"),
    (payload(ticker="null"), "null_field"),
    (payload(price="null"), "null_field"),
    (payload(volume="null"), "null_field"),
]

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "DOUBLE": pa.float64(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
_PARTITION_BY_TICKER = {
    ticker: 3 + index * 10**10 for index, ticker in enumerate(LISTED_TICKERS)
}


def write_feed(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the dataset as one Parquet file per table. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        types = {
            column: _ARROW_TYPES[sql_type]
            for column, sql_type in map(str.split, schema.split(","))
        }
        rows = [dict(zip(types, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(types)), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class EdgeCaseFeed(random.Random):
    def tables(self) -> dict[str, list[tuple]]:
        ticks = self.ticks()
        records = self.records(ticks[::4])
        entries = self.entries(ticks[::4], records)
        tables = {
            "symbol_routes": list(_PARTITION_BY_TICKER.items()),
            "producer_ticks": self.raw_ticks(ticks[::5]),
            "topic_records": records,
            "stocks": [
                (stock_id, *tick) for stock_id, tick in zip(self.ids(len(ticks)), ticks)
            ],
            "hot_entries": entries,
            "subscriptions": [self.subscription(i, entries) for i in range(90)],
            "archive_lookups": [self.lookup(i, ticks) for i in range(120)],
            "offset_commits": [self.commit(records) for _ in range(200)] * 2,
            "write_attempts": self.attempts(),
        }
        for rows in tables.values():
            self.shuffle(rows)
        return tables

    def mostly(self, default, *alternatives, chance=0.1):
        return self.choice(alternatives) if self.random() < chance else default

    def ids(self, count: int) -> list[int]:
        return self.sample(range(-9, 3000), count)

    def ticker(self) -> str:
        return self.mostly(
            self.mostly(self.choice(LISTED_TICKERS[:-1]), *UNLISTED_TICKERS),
            "HOT",
            chance=1 / 3,
        )

    def time(self, first_day: int, num_days: int) -> datetime:
        aligned_offset = timedelta(
            days=first_day - 1, minutes=30 * self.randrange(num_days * 48)
        )
        jitter = timedelta(
            microseconds=self.mostly(0, self.randrange(10**9), chance=0.6)
        )
        return datetime(2025, 3, 1) + aligned_offset + jitter

    def ticks(self) -> list[tuple]:
        ticks = []
        for _ in range(1300):
            ticker = self.ticker()
            created_at = self.mostly(
                self.time(1, 28), *EDGE_CASE_TIMESTAMPS, chance=0.04
            )
            trend = 100 + 5 * math.sin(created_at.day) * (
                ticker in ("HOT", "TWIN", "株📈")
            )
            price = 7.0 if ticker == "FLAT" else self.randrange(100) / 100 + int(trend)
            tick = (
                ticker,
                self.mostly(price, *EDGE_CASE_PRICES),
                self.mostly(100, *EDGE_CASE_VOLUMES),
                created_at,
            )
            ticks.append(tuple(self.mostly(value, None, chance=0.02) for value in tick))
        return ticks + [("HOT", 100.25, 100, datetime(2025, 3, 28, 12))] * 200

    def raw_ticks(self, ticks: list[tuple]) -> list[tuple]:
        return [
            (
                ticker,
                price and price + 0.0012,
                volume,
                self.mostly(_to_epoch_seconds(created_at), math.nan, 1e15),
            )
            for ticker, price, volume, created_at in ticks
        ]

    def records(self, ticks: list[tuple]) -> list[tuple]:
        fields = ("ticker", "price", "volume", "created_at")
        keyed_payloads = [
            (
                tick[0],
                json.dumps(
                    dict(zip(fields, (*tick[:3], _to_epoch_seconds(tick[3]))))
                ).encode(),
            )
            for tick in ticks
        ]
        keyed_payloads += [("ABC", value) for value, _ in EDGE_CASE_PAYLOADS]
        last_offsets = {_PARTITION_BY_TICKER["TWIN"]: 2**60}
        records = []
        for ticker, value in keyed_payloads:
            partition = self.mostly(
                _PARTITION_BY_TICKER.get(ticker, 77), 77, 3, chance=0.03
            )
            last_offsets[partition] = last_offsets.get(partition, -1) + self.mostly(
                1, 2, 40, chance=0.2
            )
            key = json.dumps(ticker, ensure_ascii=self.random() < 0.5).encode()
            key = self.mostly(
                key, None, b"HOT", b'"HOT"', b" " + key, key + b"x", b"\xff"
            )
            logged_at = self.mostly(self.time(27, 7), datetime(2025, 4, 1))
            records.append(
                (
                    partition,
                    last_offsets[partition],
                    "stock_data",
                    key,
                    value,
                    logged_at,
                )
            )
        return records

    def entries(self, ticks: list[tuple], records: list[tuple]) -> list[tuple]:
        entries = {}
        for tick, (_, seq, _, _, _, logged_at) in zip(ticks, records):
            if None in tick:
                continue
            ticker, price, volume, created_at = tick
            delay = timedelta(
                seconds=self.choice([-1, 0, 2.5, 600, 600.000001, -86_400 * 4])
            )
            processed_at = self.mostly(logged_at + delay, *EDGE_CASE_TIMESTAMPS[2:])
            processed_at = self.time(20, 2) if ticker == "IDLE" else processed_at
            created_at_str = self.mostly(
                created_at.isoformat(" ", "seconds"), *EDGE_CASE_TIMESTAMP_STRINGS
            )
            entry = (
                ticker,
                f"stock:{ticker}",
                seq,
                f"1-{seq}",
                price,
                volume,
                created_at_str,
                processed_at,
            )
            entries[ticker, seq] = entry
        return list(entries.values())

    def subscription(self, subscription_id: int, entries: list[tuple]) -> tuple:
        entry = self.choice(entries)
        connected_at = self.mostly(self.time(27, 3), entry[-1], chance=0.3)
        closed_at = self.mostly(
            self.time(28, 4), None, connected_at, entry[-1], chance=0.4
        )
        cursor = self.mostly(
            entry[2], None, None, 0, -5, entry[2] + 1, 2**63 - 1, chance=0.6
        )
        return (
            subscription_id,
            self.mostly(entry[0], "unknown"),
            connected_at,
            closed_at,
            cursor,
        )

    def lookup(self, lookup_id: int, ticks: list[tuple]) -> tuple:
        ticker, _, _, created_at = self.choice(ticks)
        stock_id = self.mostly(self.randrange(3000), None, 17, chance=0.5)
        as_of = self.mostly(
            created_at, None, self.time(1, 28), datetime(1900, 1, 1), chance=0.6
        )
        return lookup_id, stock_id, self.mostly(ticker, None, "unknown"), as_of

    def commit(self, records: list[tuple]) -> tuple:
        partition, offset = self.choice(records)[:2]
        consumer = self.mostly(self.choice(["archive", "hot"]), "Archive")
        next_offset = self.mostly(offset, None, offset + 1, chance=0.4)
        return consumer, self.mostly(partition, 5), next_offset, self.time(27, 1)

    def attempts(self) -> list[tuple]:
        attempts = [
            (
                batch_id,
                consumer,
                attempt,
                self.time(9, 1),
                self.mostly(self.random(), None, math.nan, math.inf, chance=0.3),
                self.mostly(50, None, 2**31 - 1, chance=0.3),
                self.choice([None, None, "", "timed out"]),
            )
            for batch_id in range(40)
            for consumer in ("archive", "hot")
            for attempt in (1, 2, 3)
            if self.random() < 0.5
        ]
        return attempts + attempts[::7]


def _to_epoch_seconds(timestamp: datetime | None) -> float | None:
    return timestamp and (timestamp - datetime(1970, 1, 1)).total_seconds()
