"""Feed health checks: routing, schema drift, data quality and reconciliation between stores."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    btrim,
    col,
    count_if,
    explode,
    expr,
    lit,
    transform_values,
    try_parse_json,
    when,
)

from tapeline.functions.times import parse_timestamp, period_start, seconds_between
from tapeline.functions.values import is_finite, is_valid_price, json_type, decode_utf8
from tapeline.operators.archiving import to_archive_rows
from tapeline.operators.joins import join_lookup, join_salted
from tapeline.operators.series import Series
from tapeline.operators.wire import (
    FAST_PATH_PAYLOAD_PATTERN,
    decode_ticks,
    decode_valid_ticks,
)
from tapeline.schemas import RECORD_OFFSET_COLUMNS, TICK_FIELDS
from tapeline.session import repartition_small_input

_UNESCAPED_JSON_STRING = r'^"[^"\\\x00-\x1f]*+"\z'
_ANY_JSON_STRING = r'^[ \t\r\n]*+"(?:[^"\\]++|\\.)*+"[ \t\r\n]*+\z'

_EXPECTED_JSON_TYPES = "map('ticker', 'string', 'price', 'number', 'volume', 'number', 'created_at', 'number')"


def routing_audit(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Find valid records with an unlisted ticker, a wrong partition or a mismatched message key."""
    key = decode_utf8("msg_key")
    key_ticker = when(key.rlike(_UNESCAPED_JSON_STRING), btrim(key, lit('"'))).when(
        key.rlike(_ANY_JSON_STRING), try_parse_json(key).cast("string")
    )
    expected = routes.selectExpr("ticker", "partition_id AS expected_partition")
    ticks = decode_valid_ticks(records).select(
        *RECORD_OFFSET_COLUMNS, "ticker", key_ticker.alias("key_ticker")
    )
    return (
        join_lookup(ticks, expected, ["ticker"], "left")
        .selectExpr(
            *RECORD_OFFSET_COLUMNS,
            "ticker",
            "expected_partition",
            "expected_partition IS NULL AS unlisted",
            "nvl(expected_partition != partition_id, false) AS misrouted",
            "key_ticker IS DISTINCT FROM ticker AS bad_key",
        )
        .filter("unlisted OR misrouted OR bad_key")
    )


def payload_field_census(records: DataFrame) -> DataFrame:
    """Count JSON object payloads by day, top-level field and JSON type.

    Payloads matching the producers' fast-path format share one schema, so they skip parsing.
    """
    fields = "try_cast(try_parse_json(text) AS MAP<STRING, VARIANT>)"
    types = when(
        col("text").rlike(FAST_PATH_PAYLOAD_PATTERN), expr(_EXPECTED_JSON_TYPES)
    ).otherwise(transform_values(expr(fields), lambda _, value: json_type(value)))
    return (
        repartition_small_input(records)
        .select(
            expr("date(logged_at) AS log_date"), decode_utf8("msg_value").alias("text")
        )
        .select("log_date", explode(types).alias("field_name", "json_type"))
        .groupBy("log_date", "field_name", "json_type")
        .agg(expr("count(*) AS record_count"))
        .withColumn("in_schema", col("field_name").isin(*TICK_FIELDS))
    )


def archive_quality_profile(archive: DataFrame, routes: DataFrame) -> DataFrame:
    """Profile nulls, invalid values, ranges and active days per ticker, including a null ticker."""
    finite_price = when(is_finite("price"), col("price"))
    profile = archive.groupBy("ticker").agg(
        expr("count(*) AS row_count"),
        expr("count_if(price IS NULL) AS null_prices"),
        expr("count_if(volume IS NULL) AS null_volumes"),
        expr("count_if(created_at IS NULL) AS null_times"),
        count_if(~is_valid_price() | expr("volume <= 0")).alias("odd_rows"),
        F.min(finite_price).alias("min_price"),
        F.max(finite_price).alias("max_price"),
        expr("min(created_at) AS first_at"),
        expr("max(created_at) AS last_at"),
        expr("count(DISTINCT date(created_at)) AS active_days"),
    )
    return profile.join(routes, "ticker", "left").selectExpr(
        "ticker", "partition_id IS NOT NULL AS is_listed", *profile.columns[1:]
    )


def reconcile_topic_archive(records: DataFrame, archive: DataFrame) -> DataFrame:
    """Count matched, topic-only and archive-only ticks per ticker and day.

    Duplicates are matched one-to-one. Both sides are counted in a single aggregation, not joined.
    """
    topic_ticks = to_archive_rows(decode_ticks(records)).selectExpr(
        *TICK_FIELDS, "true AS in_topic"
    )
    archive_ticks = archive.filter("created_at IS NOT NULL").selectExpr(
        *TICK_FIELDS, "false AS in_topic"
    )
    return (
        topic_ticks.unionByName(archive_ticks)
        .groupBy(*TICK_FIELDS)
        .agg(
            expr("count_if(in_topic) AS logged"),
            expr("count_if(NOT in_topic) AS archived"),
        )
        .groupBy("ticker", expr("date(created_at) AS tick_date"))
        .agg(
            expr("sum(least(logged, archived)) AS matched_count"),
            expr("sum(greatest(logged - archived, 0)) AS topic_only"),
            expr("sum(greatest(archived - logged, 0)) AS archive_only"),
        )
    )


def reconcile_hot_archive(entries: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the count and smallest id of the archive rows matching each hot store entry.

    The hot store truncates timestamps to the second, while the archive rounds to the nearest
    microsecond, which can be the next whole second. Archive rows on a whole second are therefore
    also keyed by the previous second, turning a range join into an equi-join.
    """
    join_keys = ["ticker", "price", "volume", "second"]
    hot_ticks = entries.withColumn("second", parse_timestamp("created_at")).select(
        "seq", *join_keys
    )
    days = hot_ticks.selectExpr("date(second) AS day").distinct()
    archive_ticks = (
        archive.withColumn(
            "own_second", period_start("created_at", timedelta(seconds=1))
        )
        .selectExpr(
            "*",
            "explode(IF(created_at = own_second, array(own_second, own_second - INTERVAL 1 SECOND),"
            " array(own_second))) AS second",
        )
        .selectExpr("id", *join_keys, "date(second) AS day")
    )
    matches = (
        join_lookup(archive_ticks, days, ["day"], "left_semi")
        .groupBy(*join_keys)
        .agg(expr("count(*) AS match_count"), expr("min(id) AS archive_id"))
    )
    return join_salted(hot_ticks, matches, join_keys, "left").selectExpr(
        "ticker", "seq", "nvl(match_count, 0) AS match_count", "archive_id"
    )


def late_ticks(entries: DataFrame) -> DataFrame:
    """Find entries that arrived after a newer tick of their symbol and so showed a stale quote."""
    events = entries.select(
        "ticker", "seq", parse_timestamp("created_at").alias("event_at")
    )
    return (
        Series.by_offset(events, ["ticker"], "seq")
        .running(maxima={"newest_before": "event_at"})
        .filter("event_at < newest_before")
        .withColumn(
            "seconds_behind", seconds_between("event_at", "newest_before").cast("long")
        )
    )


def sink_write_report(attempts: DataFrame) -> DataFrame:
    """Report hourly batches, retries, failures and latency per consumer; retried rows count once."""
    batches = (
        attempts.distinct()
        .groupBy("consumer", "batch_id")
        .agg(
            expr("min(started_at) AS started_at"),
            expr("max(attempt) > 1 AS retried"),
            expr("count(error_text) AS failures"),
            expr("bool_or(error_text IS NULL) AS written"),
            expr(
                "min_by(row_count, IF(error_text IS NULL, attempt, NULL)) AS row_count"
            ),
            expr(
                "min_by(duration_s, IF(error_text IS NULL, attempt, NULL)) AS duration_s"
            ),
        )
    )
    duration = when(is_finite("duration_s"), col("duration_s"))
    return (
        batches.withColumn("hour_start", period_start("started_at", timedelta(hours=1)))
        .groupBy("consumer", "hour_start")
        .agg(
            expr("count(*) AS batch_count"),
            expr("count_if(retried) AS retried_batches"),
            expr("count_if(NOT written) AS unwritten_batches"),
            expr("sum(failures) AS failed_attempts"),
            expr("nvl(sum(row_count), 0) AS rows_written"),
            avg(duration).alias("mean_write_s"),
            F.max(duration).alias("max_write_s"),
        )
    )
