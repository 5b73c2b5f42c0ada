"""Tests for pushing series to an external store, using fakes that open no connections."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tapeline.retry import RetryPolicy
from tapeline.sources.folders import Folder
from tapeline.sources.stream_clients import JournalClient, RedisClient
from tapeline.sources.stream_store import StreamEntry, bound_series, push_entries
from tests.rows import NOON, entries, values


def make_flaky_journal_connector(folder: Path, failures: int):
    """Return a journal client factory whose first ``failures`` appends write, then raise."""
    failure_counter_file = folder / "_lost_replies"
    failure_counter_file.write_text("")

    class FlakyClient(JournalClient):
        def append(self, *args):
            super().append(*args)
            if len(failure_counter_file.read_text()) < failures:
                failure_counter_file.write_text(failure_counter_file.read_text() + "x")
                raise ConnectionError("no reply")

    return lambda: FlakyClient(str(folder))


def push_test_entries(spark, folder, failures):
    entries_df = entries(
        spark, [("A", seq, NOON, float(seq)) for seq in (4, 0, 9, 2, 7)]
    )
    client_factory = make_flaky_journal_connector(folder, failures)
    push_entries(
        entries_df, client_factory, group_size=2, retry=RetryPolicy(first_wait_s=0)
    )


def test_push_retries_two_connection_errors_without_loss_or_duplicates(spark, tmp_path):
    push_test_entries(spark, tmp_path, failures=2)
    received_df = JournalClient.received(spark, str(tmp_path))
    assert values(received_df, "pos", "price") == [
        (1, 0),
        (2, 2),
        (3, 4),
        (4, 7),
        (5, 9),
    ]


def test_push_fails_on_third_connection_error(spark, tmp_path):
    with pytest.raises(PythonException, match="no reply"):
        push_test_entries(spark, tmp_path, failures=3)


def test_journal_accepts_uri_with_spaces(spark, tmp_path):
    journal_uri = Folder(spark, str(tmp_path / "dry run")).create().uri()
    push_entries(entries(spark, [("A", 0)]), lambda: JournalClient(journal_uri))
    assert values(JournalClient.received(spark, journal_uri), "series_key") == [
        "stock:A"
    ]


def test_series_are_trimmed_by_length_then_age_at_boundary_values(spark, tmp_path):
    client_factory = partial(JournalClient, str(tmp_path))
    expired_time = NOON - timedelta(milliseconds=1)
    input_rows = [
        ("A", 0),
        ("A", 1, expired_time),
        ("A", 2),
        ("A", 3),
        ("B", 0, expired_time),
    ]
    push_entries(entries(spark, input_rows), client_factory)
    trim = partial(
        bound_series, spark, client_factory, NOON + timedelta(days=1), max_length=3
    )
    assert values(trim()) == [
        ("stock:A", 4, 1, 1, 2, 6, NOON),
        ("stock:B", 1, 0, 1, 0, 0, None),
    ]
    assert values(trim()) == [
        ("stock:A", 2, 0, 0, 2, 6, NOON),
        ("stock:B", 0, 0, 0, 0, 0, None),
    ]


def test_trim_ignores_unrelated_keys_and_propagates_errors(spark, tmp_path):
    def make_read_only_connector(*keys):
        class ReadOnlyClient(JournalClient):
            def keys(self):
                return keys

            def trim_length(self, *args):
                raise PermissionError("read only")

        return partial(ReadOnlyClient, str(tmp_path))

    assert bound_series(
        spark, make_read_only_connector("session:1", "stocks"), NOON
    ).isEmpty()
    with pytest.raises(PythonException, match="read only"):
        bound_series(spark, make_read_only_connector("stock:A"), NOON)


class FakeRedis:
    """In-memory fake of the commands ``RedisClient`` uses, backed by one stream and one hash."""

    def __init__(self):
        self.stream, self.hash, self.expiries = [], {}, []

    def xrevrange(self, key, count):
        return self.stream[::-1][:count]

    def xrange(self, key, min, count):
        after_id = (-1, -1) if min == "-" else parse_id(min.removeprefix("("))
        return [entry for entry in self.stream if parse_id(entry[0]) > after_id][:count]

    def xlen(self, key):
        return len(self.stream)

    def xtrim(self, key, approximate, maxlen=None, minid=0):
        assert not approximate
        latest_entries = self.stream[::-1][:maxlen][::-1]
        self.stream = [
            entry for entry in latest_entries if parse_id(entry[0]) >= (minid, 0)
        ]

    def xadd(self, key, fields, id):
        assert all(
            parse_id(id) > parse_id(existing_id) for existing_id, _ in self.stream
        )
        self.stream.append((id, fields))

    def hgetall(self, key):
        return self.hash

    def hset(self, key, mapping):
        self.hash = {str(name): str(value) for name, value in mapping.items()}

    def expire(self, key, seconds):
        self.expiries.append((key, seconds))

    def pipeline(self, transaction):
        return self

    def execute(self):
        pass


def parse_id(entry_id):
    return tuple(map(int, entry_id.split("-")))


def send(redis, *batch):
    """Append ``(lane, seq, stored_millis)`` entries, using each entry's seq as its volume."""
    stream_entries = [
        StreamEntry("stock:A", *entry, 1.5, entry[1], "", "") for entry in batch
    ]
    RedisClient(redis).append("stock:A", stream_entries, 86_400)


def test_redis_ids_increase_and_duplicates_are_skipped():
    redis = FakeRedis()
    send(redis, (0, 0, 500), (0, 3, 400))
    send(redis, (0, 3, 400), (0, 4, 600))
    assert [entry_id for entry_id, _ in redis.stream] == ["500-0", "500-3", "600-4"]
    assert redis.expiries == [("stock:A", 86_400), ("offsets:stock:A", 86_400)] * 2


def test_misrouted_entry_does_not_block_later_redis_appends():
    redis = FakeRedis()
    for entry in [
        (0, 1, 500),
        (7, 5_000, 500),
        (7, 5_000, 500),
        (0, 2, 500),
        (0, 3, 600),
    ]:
        send(redis, entry)
    assert [fields["volume"] for _, fields in redis.stream] == [1, 5_000, 2, 3]


def test_redis_trims_are_exact():
    client = RedisClient(redis := FakeRedis())
    send(redis, *((0, seq, 500 + seq) for seq in range(5)))
    client.trim_length("stock:A", 4)
    assert client.length("stock:A") == 4
    client.trim_age("stock:A", 502)
    assert [fields["volume"] for fields in client.entries("stock:A")] == [2, 3, 4]


def test_redis_outage_raises_connection_error():
    with pytest.raises(ConnectionError):
        RedisClient(None, outages=(AttributeError,)).append("stock:A", [], 1)
