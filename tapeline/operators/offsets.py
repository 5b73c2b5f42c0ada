"""Topic offset tracking: committed offsets, consumer lag and gap detection."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_set, explode, expr, lead, struct

from tapeline.defaults import MAX_BATCH_RECORDS
from tapeline.functions.times import moment, period_start, seconds_between
from tapeline.functions.values import hash_bucket, decode_utf8
from tapeline.operators.joins import join_lookup
from tapeline.operators.series import SPAN_COLUMN, Series, count_below, is_sparse
from tapeline.session import materialize

_NUM_BUCKETS = 256


@dataclass(frozen=True)
class BucketStats:
    """Record counts per hash bucket, and whether any partition has sparse offsets."""

    sizes: dict[int, int]
    sparse: bool

    @property
    def record_count(self) -> int:
        return sum(self.sizes.values())


def compute_bucket_stats(records: DataFrame) -> BucketStats:
    """Compute the statistics needed to number ``records``, in a single scan."""
    rows = (
        _add_bucket_column(records)
        .groupBy("_lane", "partition_id")
        .agg(expr("count(*) AS size"), is_sparse(records, "msg_offset"))
        .groupBy("_lane")
        .agg(expr("sum(size) AS size"), expr("any(sparse) AS sparse"))
        .collect()
    )
    return BucketStats(
        {bucket: size for bucket, size, _ in rows}, any(row.sparse for row in rows)
    )


def _add_bucket_column(records: DataFrame) -> DataFrame:
    return records.withColumn("_lane", hash_bucket(_NUM_BUCKETS, "partition_id"))


def assign_sequence_numbers(
    records: DataFrame,
    output_col: str,
    start: int = 0,
    lanes: BucketStats | None = None,
) -> DataFrame:
    """Assign contiguous sequence numbers, preserving offset order within each partition.

    Partitions are hashed into a fixed number of buckets that are numbered in parallel. Only the
    bucket sizes are collected to the driver, to compute each bucket's starting number. Pass
    ``lanes`` to reuse bucket statistics already computed for these records.
    """
    lanes = lanes or compute_bucket_stats(records)
    bucket_starts = [start]
    for bucket in range(_NUM_BUCKETS - 1):
        bucket_starts.append(bucket_starts[-1] + lanes.sizes.get(bucket, 0))

    bucketed = _add_bucket_column(records)
    spans = Series.by_offset(
        bucketed, ["partition_id"], "msg_offset", sparse=lanes.sparse
    ).rows
    bucket_spans = spans.withColumn(SPAN_COLUMN, struct("partition_id", SPAN_COLUMN))
    numbered = Series(bucket_spans, ("_lane",), ("msg_offset",)).numbered(
        output_col, start=0
    )
    start_sql = f"array({', '.join(f'{bucket_start}L' for bucket_start in bucket_starts)})[_lane]"
    return numbered.withColumn(output_col, expr(f"{output_col} + {start_sql}")).drop(
        "_lane"
    )


def assign_rate_limited_batches(
    records: DataFrame, max_records: int = MAX_BATCH_RECORDS
) -> DataFrame:
    """Add ``batch_no``, filling batches to ``max_records`` and preserving per-partition order."""
    if max_records < 1:
        raise ValueError("A batch must be allowed at least one record")
    numbered = assign_sequence_numbers(records, "batch_no")
    return numbered.withColumn("batch_no", expr(f"batch_no div {max_records}"))


def replay_partition(records: DataFrame, partition_id: int) -> DataFrame:
    """Return one partition's records with 1-based positions and values decoded as UTF-8."""
    partition = records.filter(col("partition_id") == partition_id).select(
        "partition_id",
        "msg_offset",
        decode_utf8("msg_value").alias("value_text"),
        "logged_at",
    )
    numbered = Series.by_offset(partition, ["partition_id"], "msg_offset").numbered(
        "pos"
    )
    return numbered.select(
        "partition_id", "msg_offset", "pos", "value_text", "logged_at"
    )


def get_end_offsets(records: DataFrame, before: datetime | None = None) -> DataFrame:
    """Return each partition's last offset + 1, among records logged before ``before`` if given."""
    if before is not None:
        records = records.filter(col("logged_at") < moment(before))
    return records.groupBy("partition_id").agg(
        expr("max(msg_offset) + 1 AS next_offset")
    )


def advance_offsets(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Advance each partition's offset past the processed ``records``."""
    next_offsets = records.selectExpr("partition_id", "msg_offset + 1 AS next_offset")
    return (
        next_offsets.unionByName(offsets.select("partition_id", "next_offset"))
        .groupBy("partition_id")
        .agg(expr("max(next_offset) AS next_offset"))
    )


def filter_from_offsets(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep records at or after their partition's ``next_offset``, or all of them if it has none."""
    joined = join_lookup(
        records, offsets.select("partition_id", "next_offset"), ["partition_id"], "left"
    )
    return joined.filter("next_offset IS NULL OR msg_offset >= next_offset").drop(
        "next_offset"
    )


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset per consumer and partition, taking the highest on ties."""
    return commits.groupBy("consumer", "partition_id").agg(
        expr("max(struct(committed_at, next_offset)).next_offset AS next_offset")
    )


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return the pending record count and oldest pending log time per consumer and partition.

    Records are scanned once, regardless of the number of consumers. They are pre-aggregated into
    ranges between adjacent committed offsets, then each consumer's unread ranges are summed.
    """
    offsets = get_committed_offsets(commits)
    boundaries = offsets.groupBy("partition_id").agg(
        expr("collect_set(next_offset) AS marks")
    )
    consumers = commits.agg(collect_set("consumer")).scalar()
    range_stats = (
        join_lookup(records, boundaries, ["partition_id"], "left")
        .groupBy(
            "partition_id",
            expr("array_max(filter(marks, m -> m <= msg_offset)) AS mark"),
        )
        .agg(
            expr("count(*) AS records"),
            expr("max(msg_offset) AS last_offset"),
            expr("min(logged_at) AS oldest_at"),
        )
    )
    is_pending = "next_offset IS NULL OR last_offset >= next_offset"
    return (
        range_stats.withColumn("consumers", consumers)
        .withColumn("consumer", explode("consumers"))
        .join(offsets, ["consumer", "partition_id"], "left")
        .groupBy("consumer", "partition_id", "next_offset")
        .agg(
            expr("max(last_offset) + 1 AS end_offset"),
            expr(f"sum(IF({is_pending}, records, 0)) AS pending_records"),
            expr(f"min(IF({is_pending}, oldest_at, NULL)) AS oldest_pending_at"),
        )
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Summarize the missing offset ranges between each partition's first and last record."""
    offsets = Series.by_offset(
        records.select("partition_id", "msg_offset"), ["partition_id"], "msg_offset"
    )
    # Pre-aggregate by gap length so that finding the largest gap only reads a few rows.
    gap_stats = (
        offsets.previous(previous_offset="msg_offset")
        .groupBy(
            "partition_id", expr("nvl(msg_offset - previous_offset - 1, 0) AS gap")
        )
        .agg(
            expr("count(*) AS records"),
            expr("min(msg_offset) AS lowest"),
            expr("max(msg_offset) AS highest"),
        )
    )
    return gap_stats.groupBy("partition_id").agg(
        expr("min(lowest) AS first_offset"),
        expr("max(highest) AS last_offset"),
        expr("sum(records) AS record_count"),
        expr("sum(IF(gap > 0, records, 0)) AS gap_count"),
        expr("sum(gap * records) AS missing_offsets"),
        expr("max(gap) AS largest_gap"),
        expr("max_by(lowest - gap, nullif(gap, 0)) AS largest_gap_start"),
    )


def commit_rewinds(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return commits that rewound an offset, with the number of retained records to replay."""
    commit_keys = ["consumer", "partition_id", "committed_at"]
    offsets = materialize(
        commits.filter("next_offset IS NOT NULL")
        .groupBy(*commit_keys)
        .agg(expr("max(next_offset) AS to_offset"))
    )
    rewinds = materialize(
        Series.by_sample(offsets, ["consumer", "partition_id"], ["committed_at"])
        .previous(from_offset="to_offset")
        .filter("to_offset < from_offset")
    )
    endpoints = rewinds.selectExpr(
        "*", "explode(array(from_offset, to_offset)) AS msg_offset"
    )
    ranks = count_below(
        records, endpoints, "partition_id", "msg_offset", "records_below"
    )
    return (
        join_lookup(endpoints, ranks, ["partition_id", "msg_offset"])
        .groupBy(*commit_keys, "from_offset", "to_offset")
        .agg(expr("max(records_below) - min(records_below) AS replayed_records"))
    )


def feed_silences(
    records: DataFrame, routes: DataFrame, threshold: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return intervals longer than ``threshold`` in which a routed ticker's partition was idle.

    The topic's first and last log times bound every partition. A qualifying gap cannot fit inside
    a period of length ``threshold``, so only each period's first and last timestamps are compared.
    The window therefore processes one row per period, regardless of the record count.
    """
    periods = materialize(
        records.groupBy("partition_id", period_start("logged_at", threshold))
        .agg(expr("min(logged_at) AS first_at"), expr("max(logged_at) AS last_at"))
        .select("partition_id", "first_at", "last_at")
    )
    topic_time_range = periods.selectExpr("array(min(first_at), max(last_at))").scalar()
    boundary_rows = (
        routes.withColumn("edges", topic_time_range)
        .selectExpr("ticker", "explode(edges) AS first_at")
        .selectExpr("ticker", "first_at", "first_at AS last_at", "true AS is_frame")
    )
    active_periods = periods.join(routes, "partition_id").selectExpr(
        "ticker", "first_at", "last_at", "false AS is_frame"
    )
    ticker_window = Window.partitionBy("ticker").orderBy(
        "first_at", "last_at", "is_frame"
    )
    return (
        active_periods.unionByName(boundary_rows)
        .select(
            "ticker",
            col("last_at").alias("silent_from"),
            lead("first_at").over(ticker_window).alias("silent_to"),
            lead("is_frame").over(ticker_window).alias("ongoing"),
        )
        .withColumn("silent_seconds", seconds_between("silent_from", "silent_to"))
        .filter(f"silent_seconds > {threshold.total_seconds()}")
        .select("ticker", "silent_from", "silent_to", "silent_seconds", "ongoing")
    )
