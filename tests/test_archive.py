"""Tests for archive schema migrations, ID assignment, merges and database loading."""

import math
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from tapeline import schemas
from tapeline.operators.archiving import to_archive_rows, find_unique_violations
from tapeline.operators.wire import decode_ticks
from tapeline.retry import RetryPolicy
from tapeline.sources.archive import ConstraintError
from tapeline.sources.database import get_configured_database
from tapeline.sources.tables import Part
from tapeline.streaming.job import drain
from tests.awkward_feed import payload
from tests.comparison import get_physical_plan
from tests.rows import LARGE_SCALE_CONF, NOON, create_df, records, values


def create_archive_df(spark, *ids_and_tickers):
    return create_df(
        spark, schemas.ARCHIVE_ROW, [(*pair, 1.5, 3, NOON) for pair in ids_and_tickers]
    )


@pytest.fixture
def archive(site):
    site.archive.upgrade()
    return site.archive


def test_upgrade_is_idempotent(archive):
    initial_version = archive.version()
    archive.upgrade()
    archive.upgrade(to=1)
    assert archive.version() == initial_version


def test_insert_computes_input_stats_once_and_does_not_reread_output(
    spark, site, archive, monkeypatch
):
    ticks_df = spark.range(50_000).selectExpr(
        "id % 3 AS partition_id",
        "id AS msg_offset",
        "sqrt(id) AS price",
        f"TIMESTAMP_NTZ '{NOON}' AS created_at",
    )
    ticks_df.write.parquet(site.path("ticks"))
    stream_df = spark.readStream.schema(ticks_df.schema).parquet(site.path("ticks"))
    parts_read, original_read = [], Part.read
    monkeypatch.setattr(
        Part, "read", lambda part: parts_read.append(part) or original_read(part)
    )
    query = site.job("insert").start(stream_df, archive.insert)
    drain(query)

    # Expect three input scans: one for lane statistics, one for span sizes and one for the write.
    scan_count = (
        sum(progress.numInputRows for progress in query.recentProgress) / 50_000
    )
    assert (scan_count, len(parts_read)) == (3, 0)
    assert values(archive.read(), "id") == list(range(1, 50_001))
    assert archive.version().notes["last_id"] == 50_000


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF])
def test_ids_are_consecutive_with_nulls_duplicates_and_empty_batches(
    spark, archive, configure, settings
):
    for key, value in settings.items():
        configure(key, value)
    edge_cases = [
        (0, 1),
        (0, 1),
        (0, None),
        (None, 4),
        (None, None),
        (1, 0, payload(ticker="null")),
    ]
    for batch, last_id in [
        ([], 0),
        (edge_cases, 6),
        ([(0, 2, None)], 6),
        ([(0, 3)], 7),
    ]:
        archive.insert(to_archive_rows(decode_ticks(records(spark, batch))))
        assert archive.version().notes["last_id"] == last_id
    assert values(archive.read(), "id") == list(range(1, 8))


def test_duplicate_ticker_blocks_downgrade(spark, archive):
    archive.load(create_archive_df(spark, (1, "A"), (2, "A"), (3, "a")))
    initial_version = archive.version()
    with pytest.raises(ConstraintError) as exc_info:
        archive.downgrade()
    assert exc_info.value.violations == 1
    assert archive.version() == initial_version


def test_first_revision_enforces_unique_ticker_and_final_downgrade_drops_table(
    spark, archive
):
    archive.load(create_archive_df(spark, (1, "ABC"), (2, None), (3, None)))
    archive.downgrade()
    with pytest.raises(ConstraintError):
        archive.insert(to_archive_rows(decode_ticks(records(spark, [(0, 0)]))))
    assert (archive.revision(), archive.read().count()) == (1, 3)

    archive.downgrade()
    assert (archive.revision(), archive.read().count()) == (0, 0)
    with pytest.raises(FileNotFoundError):
        archive.load(create_archive_df(spark, (4, "B")))


@pytest.mark.parametrize("bad_id", [1, None])
def test_load_rejects_duplicate_or_null_id(spark, archive, bad_id):
    archive.load(create_archive_df(spark, (1, "A")))
    with pytest.raises(ConstraintError):
        archive.load(create_archive_df(spark, (2, "B"), (bad_id, "C")))
    assert values(archive.read(), "id") == [1]


def test_detects_duplicate_ids_at_block_boundaries(spark):
    duplicate_ids = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    ids = [*duplicate_ids, *duplicate_ids, *range(1, 63), 65, 127, 128, 2**40]
    df = create_archive_df(spark, *((row_id, None) for row_id in ids))
    assert values(find_unique_violations(df), "first_id", "row_count") == [
        (n, 2) for n in duplicate_ids
    ]


def test_find_by_id_and_ticker(spark, archive):
    archive.load(create_archive_df(spark, (0, "A"), (1, "A"), (2, "")))
    assert values(archive.find(ticker=""), "id") == [2]
    assert values(archive.find(0, "A"), "id") == [0]
    assert "EqualTo(id,0), EqualTo(ticker,A)" in get_physical_plan(
        archive.find(0, "A"), "formatted"
    )


def test_backfill_is_idempotent(spark, archive):
    archive.load(
        create_df(
            spark, schemas.ARCHIVE_ROW, [(70, None, 1.5, 3, datetime(1970, 1, 1))]
        )
    )
    existing = payload(ticker="null", created_at="0")
    new = payload(price="null")
    for _ in range(2):
        archive.backfill(records(spark, [(0, 0, existing), (1, 0, new), (0, 5, new)]))
        assert values(archive.read(), "id", "msg_offset") == [(70, None), (71, 5)]


def test_deduplication_is_idempotent(spark, archive):
    rows = [(n, None, math.nan, 3, NOON) for n in (9, 4, 6)] + [(5, "A", 1.5, 3, None)]
    archive.load(create_df(spark, schemas.ARCHIVE_ROW, rows))
    for _ in range(2):
        archive.deduplicate()
        assert values(archive.read(), "id", "copy_count") == [(4, 3), (5, 1)]


@pytest.fixture
def database(spark):
    return replace(
        get_configured_database(spark), group_rows=2, retry=RetryPolicy(first_wait_s=0)
    )


def test_database_load_is_idempotent(spark, database):
    database.load(create_archive_df(spark, (2, "A " * 20_000)))
    df = create_archive_df(spark, (1, None), (2, "A " * 20_000), (3, "株📈"))
    database.load(df)
    assert values(database.read()) == values(df)


def test_failed_database_write_is_rolled_back_and_retried_twice(
    spark, database, caplog
):
    short_varchar_db = replace(database, text_type="VARCHAR(3)")
    df = create_archive_df(spark, *((n, "A") for n in range(9)))
    with pytest.raises(Exception, match="truncation"):
        short_varchar_db.load(
            df.withColumn("ticker", expr("IF(id = 8, 'too long', ticker)"))
        )
    assert short_varchar_db.read().isEmpty()
    assert sum(record.name == "tapeline.retry" for record in caplog.records) == 2


def test_rejects_unsafe_table_name(database):
    with pytest.raises(ValueError):
        replace(database, table="stocks; DROP TABLE stocks")
