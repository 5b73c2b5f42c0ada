"""Building, looking up, validating and deduplicating rows of the long-term archive."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, shiftright, struct
from pyspark.sql.types import IntegralType

from tapeline.functions.times import from_epoch, to_local_time
from tapeline.operators.joins import join_lookup
from tapeline.operators.offsets import BucketStats, assign_sequence_numbers
from tapeline.operators.series import Series
from tapeline.operators.wire import ARCHIVE_ACCEPT_CONDITION
from tapeline.schemas import RECORD_OFFSET_COLUMNS, TICK_FIELDS


def to_archive_rows(decoded: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Convert accepted records to archive rows, rounding timestamps to the nearest microsecond."""
    return (
        decoded.filter(ARCHIVE_ACCEPT_CONDITION)
        .select(*RECORD_OFFSET_COLUMNS, *TICK_FIELDS)
        .withColumn("created_at", to_local_time(from_epoch("created_at"), timezone))
    )


def assign_ids(
    df: DataFrame, last_id: int = 0, stats: BucketStats | None = None
) -> DataFrame:
    """Assign consecutive ids after ``last_id``, in offset order within each partition."""
    return assign_sequence_numbers(df, "id", start=last_id + 1, lanes=stats)


def lookup_by_id(archive: DataFrame, lookups: DataFrame) -> DataFrame:
    """Look up the archive rows for each request with a non-null ``stock_id``.

    The archive is filtered to the requested ids first, which avoids shuffling it for small batches.
    """
    requests = lookups.filter("stock_id IS NOT NULL").select("lookup_id", "stock_id")
    ticks = archive.selectExpr("id AS stock_id", "true AS is_found", *TICK_FIELDS)
    matched = join_lookup(
        ticks, requests.select("stock_id").distinct(), ["stock_id"], "left_semi"
    )
    return join_lookup(requests, matched, ["stock_id"], "left").selectExpr(
        "lookup_id", "stock_id", "nvl(is_found, false) AS is_found", *TICK_FIELDS
    )


def lookup_by_ticker(archive: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return each requested ticker's full history, numbered by time (nulls last), then id."""
    ticks = archive.selectExpr("id", *TICK_FIELDS, "created_at IS NULL AS undated")
    matched = join_lookup(
        ticks, lookups.select("ticker").distinct(), ["ticker"], "left_semi"
    )
    history = Series.by_sample(matched, ["ticker"], ["undated", "created_at", "id"])
    return history.numbered("pos").select(
        "id", "ticker", "pos", "price", "volume", "created_at"
    )


def find_unique_violations(
    archive: DataFrame, keys: Sequence[str] = ("id", "ticker")
) -> DataFrame:
    """Find duplicate values in each key column, ignoring nulls."""

    def find_duplicates(key: str) -> DataFrame:
        candidates = archive.filter(col(key).isNotNull())
        if isinstance(candidates.schema[key].dataType, IntegralType):
            candidates = _find_duplicate_candidates(candidates, key)
        return (
            candidates.groupBy(col(key).alias("value"))
            .agg(
                expr("count(*) AS row_count"),
                expr("min(id) AS first_id"),
                expr("max(id) AS last_id"),
            )
            .filter("row_count > 1")
            .selectExpr(
                f"'{key}' AS key_name", "string(value) AS key_value", "* EXCEPT (value)"
            )
        )

    return reduce(DataFrame.unionByName, map(find_duplicates, keys))


def _find_duplicate_candidates(df: DataFrame, key: str) -> DataFrame:
    """Return the rows in each block of 64 consecutive key values that contains a duplicate.

    A bitmask per block detects duplicates, so uniqueness is verified without shuffling every id.
    """
    with_block = df.withColumn("block", shiftright(key, 6))
    distinct_count = f"bit_count(bit_or(shiftleft(1L, int({key} & 63))))"
    blocks = with_block.groupBy("block").agg(
        expr(f"count(*) > {distinct_count} AS repeats")
    )
    return join_lookup(with_block, blocks.filter("repeats"), ["block"], "left_semi")


def deduplicate_ticks(archive: DataFrame) -> DataFrame:
    """Deduplicate ticks, keeping the row with the smallest id and counting its copies.

    An existing ``copy_count`` from an earlier run is summed, so the operation is idempotent.
    """
    copies = "nvl(copy_count, 1)" if "copy_count" in archive.columns else "1"
    extra_cols = [
        name
        for name in archive.columns
        if name not in ("id", "copy_count", *TICK_FIELDS)
    ]
    return archive.groupBy(*TICK_FIELDS).agg(
        expr("min(id) AS id"),
        expr(f"sum({copies}) AS copy_count"),
        *(min_by(name, "id").alias(name) for name in extra_cols),
    )


def find_missing_ticks(candidates: DataFrame, archive: DataFrame) -> DataFrame:
    """Return distinct ``candidates`` missing from the archive, each at its first topic position.

    The comparison is null-safe. Both sides are deduplicated before the join, so heavily repeated
    ticks do not become hot keys.
    """
    tick = struct(*TICK_FIELDS).alias("tick")
    first_seen = candidates.groupBy(*TICK_FIELDS).agg(
        F.min(struct(*RECORD_OFFSET_COLUMNS)).alias("position")
    )
    archived = archive.select(*TICK_FIELDS).distinct()
    return (
        first_seen.select(tick, "position")
        .join(archived.select(tick), "tick", "left_anti")
        .select("position.*", "tick.*")
    )
