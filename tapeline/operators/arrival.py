"""Arrival ordering of the entries in a series.

``seq`` is an offset within one topic partition. A misrouted record has an offset from another
partition, which is not comparable with the series' own offsets. Entries with a ``partition_id`` are
therefore ordered by store time, then partition, then ``seq``. Entries without one, as in a
recording or a rebuilt store, are ordered by ``seq`` alone and sort first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tapeline.operators.joins import join_lookup
from tapeline.operators.series import SPAN_COLUMN, Series

_LANE_TIME = "IF(partition_id IS NULL, NULL, processed_at)"
_ORIGIN = f"{_LANE_TIME} AS stored_at, partition_id"


def arrival_order_sql(entries: DataFrame) -> str:
    """Return the SQL sort key that orders each series by arrival."""
    return f"struct({_ORIGIN}, seq)" if _has_partition_id(entries) else "seq"


def arrival_columns(entries: DataFrame) -> list[str]:
    """Return the columns that determine an entry's position in its series."""
    origin_cols = ["processed_at", "partition_id"] if _has_partition_id(entries) else []
    return [
        name for name in (*origin_cols, "seq", SPAN_COLUMN) if name in entries.columns
    ]


def to_arrival_series(entries: DataFrame) -> Series:
    """Build a per-ticker ``Series`` in arrival order, reusing existing spans if present."""
    if SPAN_COLUMN in entries.columns:
        return Series(entries, ("ticker",), ("seq",))
    series = Series.by_offset(entries, ["ticker"], "seq")
    if not _has_partition_id(entries):
        return series
    with_span = series.rows.withColumn(
        SPAN_COLUMN, expr(f"struct({_ORIGIN}, {SPAN_COLUMN})")
    )
    return Series(with_span, series.keys, series.order)


def lane(entries: DataFrame) -> Column:
    """Return the topic partition that an entry's ``seq`` belongs to, or -1 if it has none."""
    return expr(
        "nvl(partition_id, -1L)" if _has_partition_id(entries) else "-1L"
    ).alias("lane")


def lane_time(entries: DataFrame) -> Column:
    """Return the timestamp for ordering across partitions, or null if an entry has no partition."""
    return expr(
        _LANE_TIME if _has_partition_id(entries) else "CAST(NULL AS TIMESTAMP_NTZ)"
    )


def filter_after_high_water_marks(entries: DataFrame, marks: DataFrame) -> DataFrame:
    """Keep entries above the high-water mark (``last_seq``) for their ``ticker`` and ``lane``.

    A mark with a null ``lane`` is the ticker's default for partitions without their own mark.
    """
    partition_marks = marks.selectExpr("ticker", "lane", "last_seq AS _lane_mark")
    default_marks = marks.filter("lane IS NULL").selectExpr(
        "ticker", "last_seq AS _general_mark"
    )
    joined = join_lookup(
        entries.select("*", lane(entries)), partition_marks, ["ticker", "lane"], "left"
    )
    return (
        join_lookup(joined, default_marks, ["ticker"], "left")
        .filter("nvl(seq > nvl(_lane_mark, _general_mark), true)")
        .select(*entries.columns)
    )


def _has_partition_id(entries: DataFrame) -> bool:
    return "partition_id" in entries.columns
