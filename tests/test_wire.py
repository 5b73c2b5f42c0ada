"""Tests for encoding, decoding and validation. All corrupt payloads are synthetic."""

import json
import math
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeline import schemas
from tapeline.functions import times
from tapeline.operators import serving, wire
from tapeline.operators.archiving import assign_ids, to_archive_rows
from tapeline.operators.entries import format_ticks, to_hot_entries
from tapeline.operators.routing import route_partitions, build_routes
from tests.awkward_feed import EDGE_CASE_PAYLOADS, payload
from tests.comparison import get_physical_plan
from tests.rows import create_df, records, values

FINITE = st.floats(allow_nan=False, allow_infinity=False)
TICKS = st.tuples(
    st.none() | st.text(),
    st.none() | FINITE,
    st.none() | st.integers(-(2**31), 2**31 - 1),
    st.none() | FINITE,
)


def decode(spark, payloads):
    return wire.decode_ticks(
        records(spark, [(0, n, value) for n, value in enumerate(payloads)])
    )


def test_edge_case_payloads_have_expected_reject_reasons(spark):
    payloads, reasons = zip(*EDGE_CASE_PAYLOADS)
    assert values(decode(spark, payloads), "msg_offset", "reject_reason") == [
        *enumerate(reasons)
    ]


def test_invalid_field_does_not_affect_other_fields(spark):
    decoded_df = decode(spark, [payload(price='"1.5"', created_at="7")])
    assert values(decoded_df, *schemas.TICK_FIELDS) == [("ABC", None, 3, 7.0)]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(ticks=st.lists(TICKS, min_size=20, max_size=40))
def test_encode_decode_round_trip(spark, ticks):
    numbered_df = create_df(
        spark, f"n INT, {schemas.TICK}", ((n, *tick) for n, tick in enumerate(ticks))
    )
    encoded_df = wire.encode_ticks(numbered_df).select("n", "msg_key", "msg_value")
    for tick, row in zip(
        ticks, wire.decode_ticks(encoded_df).orderBy("n").collect(), strict=True
    ):
        assert (row.ticker, row.price, row.volume, row.created_at) == tick
        assert list(json.loads(row.msg_value).items()) == list(
            zip(schemas.TICK_FIELDS, tick)
        )
        assert (row.msg_key and json.loads(row.msg_key)) == tick[0]


def test_fast_path_matches_json_parser(spark):
    numbers = [
        "0",
        "-0",
        "-0.0",
        "0.1",
        "1.7E9",
        "1E-5",
        "123456789012345678",
        "0." + "3" * 20,
    ]
    canonical_payloads = [
        payload(ticker=ticker, price=number, created_at=number, volume=volume)
        for number in numbers
        for ticker in ('""', '" a:,} "', '"株📈"')
        for volume in ("0", "-999999999")
    ]
    columns = ("msg_offset", *schemas.TICK_FIELDS, "reject_reason")
    padded_payloads = [b" " + value for value in canonical_payloads]
    assert values(decode(spark, canonical_payloads), *columns) == values(
        decode(spark, padded_payloads), *columns
    )


def test_filtered_payload_is_parsed_once(spark, awkward_dir):
    records_df = spark.read.parquet(f"{awkward_dir}/topic_records.parquet")
    plan = get_physical_plan(
        wire.decode_valid_ticks(records_df).filter("price > 0 AND volume > 0")
    )
    assert plan.count("parseJson") == 1


def test_single_tick_end_to_end(spark):
    tick_df = create_df(spark, schemas.TICK, [("AAPL", 101.25, 300, 1704067200.75)])
    routed_df = route_partitions(tick_df, build_routes(spark, ["AAPL", "GOOGL"]))
    encoded_df = wire.encode_ticks(routed_df)
    record_df = encoded_df.selectExpr(
        "partition_id", "7L AS msg_offset", "msg_key", "msg_value"
    )
    assert values(record_df, "partition_id", "msg_key") == [(0, b'"AAPL"')]

    decoded_df = wire.decode_ticks(record_df)
    assert values(
        assign_ids(to_archive_rows(decoded_df)), "id", *schemas.TICK_FIELDS
    ) == [(1, "AAPL", 101.25, 300, datetime(2024, 1, 1, 0, 0, 0, 750_000))]

    stored_at = datetime(2024, 1, 1, 0, 0, 1)
    sent_at = datetime(2024, 1, 1, 0, 0, 2)
    entry_df = to_hot_entries(format_ticks(decoded_df), times.moment(stored_at))
    fields = (
        '{"price":"101.25","volume":"300","created_at":"2024-01-01 00:00:00",'
        '"processed_at":"2024-01-01T00:00:01.000000"}'
    )
    assert values(entry_df, "series_key", "entry_id") == [
        ("stock:AAPL", "1704067201000-7")
    ]
    assert values(
        serving.live_messages(entry_df, times.moment(sent_at)), "message"
    ) == [
        f'{{"id":"1704067201000-7","data":{fields},"timestamp":"2024-01-01T00:00:02.000000"}}'
    ]
    symbols_df = build_routes(spark, ["AAPL", "AMZN"])
    assert values(serving.build_history_snapshot(entry_df, symbols_df, sent_at)) == [
        ("AAPL", 1, f'{{"type":"historical","data":[{fields}]}}'),
        ("AMZN", 0, '{"type":"historical","data":[]}'),
    ]
    assert values(serving.build_newest_first_feed(entry_df), "feed_line") == [
        "Price: $101.25 | Volume: 300 | Time: 2024-01-01 00:00:00"
    ]


def test_archive_rounds_to_microseconds_and_hot_store_truncates_to_seconds(spark):
    decoded_df = decode(spark, [payload(created_at="1704067199.9999998")])
    assert values(to_archive_rows(decoded_df), "created_at") == [datetime(2024, 1, 1)]
    assert values(format_ticks(decoded_df), "created_at") == ["2023-12-31 23:59:59"]
    assert values(format_ticks(decoded_df, "Asia/Tokyo"), "created_at") == [
        "2024-01-01 08:59:59"
    ]


def test_from_epoch_matches_python_datetime(spark):
    seconds = [1741487400 + step / 2**22 for step in range(0, 2**22, 4099)] + [
        0.0,
        5e-7,
        1.5e-6,
    ]
    df = create_df(spark, "s DOUBLE", [(s,) for s in [*seconds, math.nan, 1e300]])
    expected = [datetime(1970, 1, 1) + timedelta(seconds=s) for s in seconds] + [
        None,
        None,
    ]
    assert [row[0] for row in df.select(times.from_epoch("s")).collect()] == expected


def test_build_routes_rejects_duplicate_symbols(spark):
    with pytest.raises(ValueError):
        build_routes(spark, ["AAPL", "AAPL"])


def test_drop_malformed_requires_single_complete_json_value(spark):
    valid_payloads = [
        b'{"a": 1, "a": 2}',
        b" [1, {}] \n",
        b"null",
        b'"text"',
        b"-1.5e3",
        payload(),
    ]
    malformed_payloads = [
        *(
            b"503 Service Unavailable",
            b"null pointer",
            b"{} junk",
            b"{}{}",
            b"1,2",
            b"1] junk",
        ),
        *(
            None,
            b"",
            b" ",
            b"NaN",
            b"{'a': 1}",
            b"[1,]",
            b"01",
            b'["\\x"]',
            b'["\t"]',
            b'"\xff"',
        ),
    ]
    records_df = records(
        spark,
        [(0, n, value) for n, value in enumerate(valid_payloads + malformed_payloads)],
    )
    assert values(wire.drop_malformed(records_df), "msg_value") == sorted(
        valid_payloads
    )
