"""Approximate aggregations and sampling with bounded memory usage."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tapeline.functions.times import parse_timestamp, period_start, seconds_between
from tapeline.operators.joins import join_lookup
from tapeline.schemas import TICK_FIELDS

DAILY_SKETCH_SCHEMA = "tick_date DATE, row_count BIGINT, sketch BINARY"

# 2^16 registers: at most 64 KiB per sketch, for a standard error of 0.4 percent.
_SKETCH_BITS = 16
_SAMPLE_SALTS = 64


def estimate_price_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate each ticker's p5, p50 and p95 price, with a rank error of at most 0.1 percent."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return _estimate_quantiles(
        trades, "ticker", "price", "tick_count", quantiles, accuracy=1_000
    )


def estimate_delay_quantiles(entries: DataFrame) -> DataFrame:
    """Estimate hourly percentiles of the delay from event time to processing time, in seconds."""
    delays = (
        entries.withColumn("event_at", parse_timestamp("created_at"))
        .withColumn("delay_s", seconds_between("event_at", "processed_at"))
        .withColumn("hour_start", period_start("processed_at", timedelta(hours=1)))
    )
    quantiles = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}
    return _estimate_quantiles(
        delays, "hour_start", "delay_s", "entry_count", quantiles, accuracy=5_000
    )


def _estimate_quantiles(
    df: DataFrame,
    key: str,
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, float],
    accuracy: int,
) -> DataFrame:
    estimates = percentile_approx(value_col, list(quantiles.values()), accuracy).alias(
        "estimates"
    )
    return (
        df.groupBy(key)
        .agg(count(value_col).alias(count_col), estimates)
        .filter(f"{count_col} > 0")
        .selectExpr(
            key,
            count_col,
            *(f"estimates[{i}] AS {name}" for i, name in enumerate(quantiles)),
        )
    )


def build_daily_sketches(archive: DataFrame) -> DataFrame:
    """Return each day's count of complete rows and a HyperLogLog sketch of their distinct ticks."""
    return (
        archive.filter(" AND ".join(f"{name} IS NOT NULL" for name in TICK_FIELDS))
        .groupBy(expr("date(created_at) AS tick_date"))
        .agg(
            expr("count(*) AS row_count"),
            hll_sketch_agg(xxhash64(*TICK_FIELDS), _SKETCH_BITS).alias("sketch"),
        )
    )


def distinct_ticks(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into row counts and distinct tick estimates by day and Monday-based week."""
    return (
        sketches.selectExpr(
            "row_count",
            "sketch",
            "stack(2, 'day', tick_date, 'week', tick_date - weekday(tick_date))"
            " AS (grain, period_start)",
        )
        .groupBy("grain", "period_start")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS estimate"),
        )
        .selectExpr(
            "* EXCEPT (estimate)", "least(estimate, row_count) AS distinct_ticks"
        )
    )


def sample_ticks(
    archive: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` rows per ticker and add their sampling weights.

    Rows are ranked by a hash of the seed and their id, and the lowest hashes are selected. Each task
    emits only its local top-k, and a second top-k over groups of tasks bounds the input to the final
    ranking, even for the busiest ticker. The result does not depend on partitioning.
    """
    ticks = archive.filter("ticker IS NOT NULL").select("id", *TICK_FIELDS)
    sampled = ticks.withColumns(
        {"lot": xxhash64(lit(seed), "id"), "salt": spark_partition_id() % _SAMPLE_SALTS}
    )
    for partition_cols in (["ticker", "salt"], ["ticker"]):
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy("lot", "id")
        )
        sampled = sampled.withColumn("place", rank).filter(f"place <= {sample_size}")

    weights = ticks.groupBy("ticker").agg(
        expr(f"count(*) / least(count(*), {sample_size}) AS weight")
    )
    return join_lookup(sampled, weights, ["ticker"]).select(
        "id", *TICK_FIELDS, "weight"
    )
