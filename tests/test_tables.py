"""Check that table parts commit atomically under replays, failures and concurrent writes."""

from pathlib import Path

import pytest

from tapeline.sources.compaction import compact
from tapeline.sources.folders import ManagedFolder
from tapeline.sources.tables import Batch, ConcurrentWriteError, Layout, Table
from tapeline.streaming.job import drain
from tests.rows import NOON, values

NUMBERS_LAYOUT = Layout("id BIGINT", bookmark_schema="id BIGINT")


@pytest.fixture
def table(site):
    return site.table("numbers, spelled oddly", NUMBERS_LAYOUT)


@pytest.fixture
def other_job(site):
    """Return a second handle to the same table, simulating another process."""
    return site.table("numbers, spelled oddly", NUMBERS_LAYOUT)


def list_superseded_partitions(table):
    return [
        name
        for path in table.superseded()
        if (name := Path(path).name).startswith("part=")
    ]


def test_new_table_is_empty(table):
    assert table.read().dtypes == [("id", "bigint")]
    assert values(table.read()) == values(table.bookmarks()) == []


def test_append_is_idempotent_per_query_and_batch_id(spark, table):
    for query_id in ("first", "first", "second"):
        table.append(spark.range(2), Batch(query_id, 0))
    assert values(table.read()) == [0, 0, 1, 1]


def test_failed_write_leaves_no_files(spark, table):
    with pytest.raises(ZeroDivisionError), table.new_part() as part:
        part.write(spark.range(2))
        raise ZeroDivisionError
    assert not list(Path(table.folder.path).rglob("*.parquet"))


def test_rewrite_preserves_concurrent_appends(spark, table, other_job):
    table.append(spark.range(4))
    with table.new_part(rewrite=True) as part:
        other_job.append(spark.range(10, 11))
        part.write(table.read(part.base).filter("id > 1"))
    assert values(other_job.read()) == [2, 3, 10]


def test_conflicting_rewrite_raises_concurrent_write_error(spark, table, other_job):
    table.append(spark.range(4))
    with pytest.raises(ConcurrentWriteError), table.new_part(rewrite=True) as part:
        part.write(spark.range(1))
        other_job.replace(spark.range(2))
    assert values(table.read()) == [0, 1]


def test_commit_retries_with_next_part_number_on_conflict(
    spark, table, other_job, monkeypatch
):
    stale_version = table.version()
    with table.new_part() as part:
        part.write(spark.range(1))
        other_job.append(spark.range(5, 6))
        versions = iter([stale_version, other_job.version()])
        monkeypatch.setattr(table, "version", lambda: next(versions))
    assert values(other_job.read()) == [0, 5]


def test_writer_deletes_only_its_own_superseded_parts(spark, table, other_job):
    other_job.append(spark.range(1))
    table.append(spark.range(1))
    table.replace(spark.range(7, 8))
    assert list_superseded_partitions(table) == ["part=0", "part=1"]
    table.discard_own_superseded()
    assert list_superseded_partitions(table) == ["part=0"]
    assert values(table.read()) == [7]


def test_compaction_is_incremental(spark, table, site):
    for start_id in (0, 10):
        table.append(spark.range(start_id, start_id + 2))
        table.append(spark.range(start_id + 2, start_id + 3))
        compact(table)
    compact(table)
    files = Path(table.folder.path).rglob("*.parquet")
    assert sorted(file.parent.name for file in files) == ["part=2", "part=5"]

    streamed_ids = []
    drain(
        site.job("copy").start(
            table.stream(), lambda df, _: streamed_ids.extend(values(df))
        )
    )
    assert streamed_ids == values(table.read()) == [0, 1, 2, 10, 11, 12]


def test_maintenance_fails_on_missing_table(table, site):
    with pytest.raises(FileNotFoundError):
        compact(table)
    with pytest.raises(FileNotFoundError):
        site.hot_store.sweep(NOON)


def test_rewrite_preserves_bookmarks(spark, table):
    with table.new_part() as part:
        part.write_bookmarks(spark.range(3, 4))
    table.replace(spark.range(1))
    table.discard_own_superseded()
    assert (values(table.bookmarks()), values(table.read())) == ([3], [0])


def test_appends_and_reads_avoid_directory_listing(
    spark, table, other_job, monkeypatch
):
    table.append(spark.range(1))
    monkeypatch.delattr(Table, "_part_numbers")
    for row_id in range(1, 6):
        (table if row_id % 2 else other_job).append(spark.range(row_id, row_id + 1))
    assert values(other_job.read()) == list(range(6))
    assert len((table.folder / "_claims").names()) == 4


def test_part_number_claimed_by_crashed_writer_is_reused(spark, table, monkeypatch):
    table.append(spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ManagedFolder, "move_to", lambda *_: 1 / 0)
        table.append(spark.range(5, 6))
    table.append(spark.range(1, 2))
    assert (values(table.read()), table.version().last_part) == ([0, 1], 1)
