"""Hot store retention policies: maximum length, maximum age and idle TTL."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, lit

from tapeline.defaults import MAX_ENTRY_AGE, MAX_SERIES_LENGTH, SERIES_TTL
from tapeline.functions.times import moment
from tapeline.operators.arrival import (
    arrival_order_sql,
    arrival_columns,
    to_arrival_series,
)
from tapeline.operators.joins import join_lookup
from tapeline.operators.series import SPAN_COLUMN
from tapeline.session import materialize


def trim_length(entries: DataFrame, max_length: int = MAX_SERIES_LENGTH) -> DataFrame:
    """Keep exactly the ``max_length`` newest entries of each series.

    Avoids shuffling the entries: row counts locate the newest entry to evict from each oversized
    series, and a filter then applies that cutoff.
    """
    if max_length < 0:
        raise ValueError("The maximum length cannot be negative")
    sort_key = arrival_order_sql(entries)
    newest_first = to_arrival_series(
        entries.select("ticker", *arrival_columns(entries))
    ).reversed()
    cutoffs = materialize(
        newest_first.nth(max_length + 1).selectExpr("ticker", f"{sort_key} AS _cut")
    )
    return (
        join_lookup(entries, cutoffs, ["ticker"], "left")
        .filter(f"_cut IS NULL OR {sort_key} > _cut")
        .select(*entries.columns)
    )


def trim_age(
    entries: DataFrame, now: datetime, max_age: timedelta = MAX_ENTRY_AGE
) -> DataFrame:
    """Keep entries processed at or after ``now - max_age``, regardless of event time.

    The cutoff is truncated to milliseconds to match the processing time in an entry id.
    """
    cutoff = now - max_age
    cutoff -= timedelta(microseconds=cutoff.microsecond % 1_000)
    return entries.filter(col("processed_at") >= moment(cutoff))


def mark_expired(
    entries: DataFrame, now: datetime | Column, ttl: timedelta = SERIES_TTL
) -> DataFrame:
    """Add an ``expired`` flag for entries whose series was later idle for longer than ``ttl``.

    Each append resets the TTL of the whole series. An active series retains entries of any age,
    while an idle one expires entirely and restarts on the next append. ``now`` may be a column
    with one timestamp per series.

    A span whose processing times cover at most ``ttl`` can only expire at its end, which can be
    determined from span summaries. Only entries of low-traffic series therefore need sorting.
    """
    sort_key = f"struct({SPAN_COLUMN}, seq)"
    ttl_interval = lit(ttl)
    series = to_arrival_series(entries)
    spans = materialize(
        series.summarize(
            (F.max("processed_at") - F.min("processed_at") > ttl_interval).alias(
                "is_long"
            ),
            expr("min_by(processed_at, seq) AS first_at"),
            expr("max_by(processed_at, seq) AS processed_at"),
            expr("max(seq) AS seq"),
            F.max(moment(now) if isinstance(now, datetime) else now).alias("now"),
        )
    )

    def find_expiries(appends: DataFrame, next_at: Column) -> DataFrame:
        gaps = appends.withColumn("pause", next_at - col("processed_at"))
        return gaps.filter(col("pause") > ttl_interval).select(*series.span_keys, "seq")

    long_spans = spans.filter("is_long").select(*series.span_keys)
    long_span_entries = join_lookup(
        series.rows, long_spans, series.span_keys, "left_semi"
    )
    expiries = (
        find_expiries(
            spans, coalesce(lead("first_at").over(series.across_spans), "now")
        )
        .union(
            find_expiries(
                long_span_entries, lead("processed_at").over(series.within_span)
            )
        )
        .groupBy("ticker")
        .agg(expr(f"max({sort_key}) AS _expired_through"))
    )
    return join_lookup(series.rows, expiries, ["ticker"], "left").selectExpr(
        *entries.columns, f"nvl({sort_key} <= _expired_through, false) AS expired"
    )


def expire_idle(
    entries: DataFrame, now: datetime | Column, ttl: timedelta = SERIES_TTL
) -> DataFrame:
    """Keep entries appended after their series' most recent TTL expiry."""
    return mark_expired(entries, now, ttl).filter("NOT expired").drop("expired")
