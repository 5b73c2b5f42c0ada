"""Boundary tests for hot store ordering, retention and compaction."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tapeline import schemas
from tapeline.operators import retention, serving
from tapeline.sources.compaction import compact
from tapeline.sources.hot_store import HotStore
from tapeline.sources.tables import Part
from tapeline.streaming import drills
from tapeline.streaming.job import drain
from tests.comparison import get_physical_plan
from tests.rows import NOON, entries, create_df, values

NOW = datetime(2024, 1, 3)
ENTRIES = {
    "a": ("AAPL", 0, datetime(2024, 1, 1, 23, 59, 59, 999_000)),
    "b": ("AAPL", 1, datetime(2024, 1, 2)),
    "c": ("AAPL", 9, datetime(2024, 1, 2, 12, 0, 1)),
    "d": ("AAPL", 10, datetime(2024, 1, 2, 12, 0, 1)),
    "e": ("AAPL", 11, datetime(2024, 1, 2, 18)),
    "f": ("GOOGL", 0, datetime(2024, 1, 1, 6)),
    "g": ("MSFT", 0, datetime(2023, 12, 30)),
    "h": ("MSFT", 1, datetime(2024, 1, 2, 9)),
    "i": ("TSLA", 0, datetime(2024, 1, 1)),
    "j": ("TSLA", 1, datetime(2024, 1, 2)),
}


def get_entry_labels(df):
    labels = {entry[:2]: label for label, entry in ENTRIES.items()}
    return "".join(labels[key] for key in values(df, "ticker", "seq"))


def list_data_files(store):
    return list(Path(store.folder.path).rglob("*.parquet"))


@pytest.fixture
def stored(spark):
    return entries(spark, ENTRIES.values())


@pytest.fixture
def store(site, stored):
    for predicate in ("seq = 0", "seq > 0"):
        site.hot_store.append(stored.filter(predicate))
    return site.hot_store


def test_latest_quote_uses_arrival_order(stored):
    assert get_entry_labels(serving.latest_quote(stored)) == "efhj"


def test_pagination_distinguishes_zero_cursor_from_null(spark, stored):
    readers = [
        (n, "AAPL", NOON, None, cursor) for n, cursor in enumerate([None, 0, 5, 10, 11])
    ]
    pages = serving.page_after(
        stored, create_df(spark, schemas.SUBSCRIPTION, readers), page_size=2
    )
    assert values(pages, "subscription_id", "seq") == [
        (0, 0),
        (0, 1),
        (1, 1),
        (1, 9),
        (2, 9),
        (2, 10),
        (3, 11),
    ]


@pytest.mark.parametrize(
    ("length", "kept"), [(0, ""), (3, "cdefghij"), (5, "abcdefghij")]
)
def test_trim_length(stored, length, kept):
    assert get_entry_labels(retention.trim_length(stored, length)) == kept


def test_age_cutoff_is_inclusive_and_truncated_to_milliseconds(stored):
    assert (
        get_entry_labels(retention.trim_age(stored, NOW + timedelta(microseconds=999)))
        == "bcdehj"
    )


def test_idle_series_expires_and_restarts_on_next_entry(stored):
    assert get_entry_labels(retention.expire_idle(stored, NOW)) == "abcdehij"


def test_single_symbol_read_prunes_other_buckets(spark, store):
    reopened = HotStore(spark, store.folder.path, buckets=3)
    assert [row.seq for row in reopened.series("AAPL").collect()] == [0, 1, 9, 10, 11]
    assert (
        len({Path(file).parent.name for file in reopened.series("AAPL").inputFiles()})
        == 1
    )
    assert "EqualTo(ticker,AAPL)" in get_physical_plan(
        reopened.series("AAPL"), "formatted"
    )


def test_sweep_removes_entries_and_reports_emptied_series(spark, store):
    assert values(store.sweep(NOW, max_length=3)) == [
        ("AAPL", 5, 3, 9, 11),
        ("GOOGL", 1, 0, None, None),
        ("MSFT", 2, 1, 1, 1),
        ("TSLA", 2, 1, 1, 1),
    ]
    assert (
        get_entry_labels(spark.read.parquet(*map(str, list_data_files(store))))
        == "cdehj"
    )
    assert store.sweep(NOW, max_length=3).filter("size_before != size_after").isEmpty()


def test_sweep_can_expire_idle_series_and_empty_the_store(store):
    store.sweep(NOW, max_age=timedelta(days=9), ttl=timedelta(days=1))
    assert get_entry_labels(store.read()) == "abcdehij"
    assert values(store.sweep(NOW + timedelta(days=9)), "size_after") == [0, 0, 0]
    assert not list_data_files(store)


def test_sweep_is_noop_with_nothing_to_trim(store):
    before = list_data_files(store), store.version()
    assert (
        store.sweep(NOW, max_age=timedelta(days=9))
        .filter("size_before != size_after")
        .isEmpty()
    )
    assert (list_data_files(store), store.version()) == before


def test_sweep_rewrites_only_parts_at_retention_boundary(spark, site):
    store, hour = site.hot_store, timedelta(hours=1)
    for seqs in ([0], [1, 2, 3], [4], [5]):
        store.append(entries(spark, [("A", seq, NOON + seq * hour) for seq in seqs]))
    for min_seq, live_parts in [(2, [4, 2, 3]), (3, [5, 2, 3]), (5, [6, 3])]:
        maintenance_store = HotStore(spark, store.folder.path)
        maintenance_store.sweep(NOON + min_seq * hour, max_age=timedelta(0))
        assert store.version().live == live_parts

        streamed = []
        job = site.job(f"copy-{min_seq}")
        drain(
            job.start(store.stream(), lambda df, _: streamed.extend(values(df, "seq")))
        )
        assert streamed == values(store.read(), "seq") == list(range(min_seq, 6))
    active_dirs = {file.parents[1] for file in list_data_files(store)} - set(
        map(Path, store.superseded())
    )
    assert [part_dir.name for part_dir in active_dirs] == ["part=3"]


@pytest.mark.parametrize("hours", [2, 3, 120])
def test_hourly_files_are_compacted_regardless_of_size(spark, site, hours):
    store = site.hot_store
    rows = [("A", hour, NOON + timedelta(hours=hour)) for hour in range(hours)]
    drills.append_in_hourly_files(store, entries(spark, rows))
    assert len(list_data_files(store)) == hours
    compact(store)
    assert len(list_data_files(store)) == 1


def test_compaction_preserves_entries_and_reduces_file_count(store):
    before = values(store.read())
    files_before = len(list_data_files(store))
    compact(store)
    assert values(store.read()) == before
    assert len(list_data_files(store)) < files_before


def test_compaction_with_data_loss_is_not_committed(store, monkeypatch):
    original_write = Part.write
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="would change"
    ):
        patch.setattr(
            Part, "write", lambda part, df: original_write(part, df.filter("seq != 9"))
        )
        compact(store)
    compact(store)
    assert get_entry_labels(store.read()) == "abcdefghij"


def test_rebuild_overwrites_store(spark, store):
    rows = [(n, "AAPL", float(n), 1, NOON) for n in (30, 10, 20)] + [
        (40, "AAPL", None, 1, NOON)
    ]
    for _ in range(2):
        store.rebuild(create_df(spark, schemas.ARCHIVE_ROW, rows), NOW, max_length=2)
        assert values(store.read(), "ticker", "seq", "price") == [
            ("AAPL", 0, 20),
            ("AAPL", 1, 30),
        ]
