"""Hourly tick count forecasts per symbol, based on daily and weekly seasonality."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, hour, lit, sequence

from tapeline.functions.times import moment, period_start
from tapeline.operators.bars import filter_listed
from tapeline.session import materialize

HOUR = timedelta(hours=1)

# Smoothing kernel over an hour and the two hours on either side.
_SMOOTHING_WEIGHTS = (1, 2, 3, 2, 1)
# Tick counts at which a symbol's observed pattern and the prior are weighted equally. The priors
# are a uniform hourly distribution and the market's share of weekend ticks.
_HOURLY_PRIOR_TICKS = 12
_WEEKEND_PRIOR_TICKS = 500


def forecast_load(
    archive: DataFrame,
    routes: DataFrame,
    start: datetime,
    training_weeks: int = 3,
    horizon: timedelta = timedelta(weeks=1),
) -> DataFrame:
    """Return hourly forecast and actual ticks per listed symbol over ``horizon`` from ``start``.

    The model is fitted only on the ``training_weeks`` before ``start``.
    """
    train_start = moment(start - timedelta(weeks=training_weeks))
    end = moment(start + horizon)
    hourly_counts = materialize(
        filter_listed(archive, routes)
        .filter((col("created_at") >= train_start) & (col("created_at") < end))
        .withColumn("hour_start", period_start("created_at", HOUR))
        .groupBy("ticker", "hour_start")
        .agg(expr("count(*) AS ticks"))
    )
    rates = fit_rates(
        hourly_counts.filter(col("hour_start") < moment(start)), training_weeks
    )
    hours = sequence(moment(start), moment(start + horizon - HOUR), lit(HOUR))
    return (
        routes.select("ticker", explode(hours).alias("hour_start"))
        .withColumn("hour", hour("hour_start"))
        .join(rates, ["ticker", "hour"], "left")
        .join(hourly_counts, ["ticker", "hour_start"], "left")
        .selectExpr(
            "ticker",
            "hour_start",
            "nvl(ticks, 0) AS actual_ticks",
            "nvl(IF(weekday(hour_start) >= 5, weekend_rate, weekday_rate), 0) AS forecast_ticks",
        )
    )


def fit_rates(hourly_counts: DataFrame, weeks: int) -> DataFrame:
    """Estimate weekday and weekend tick rates per ticker and hour of day."""
    capped_counts = materialize(_cap_bursts(hourly_counts))
    market_weekend_share = capped_counts.selectExpr(
        "sum(weekend_ticks) / sum(ticks)"
    ).scalar()
    symbol_stats = (
        capped_counts.groupBy("ticker")
        .agg(
            expr("sum(ticks) AS total"),
            expr("sum(weekend_ticks) AS on_weekends"),
            expr("map_from_entries(collect_list(struct(hour, ticks))) AS by_hour"),
        )
        .withColumn("default_share", market_weekend_share)
    )
    radius = len(_SMOOTHING_WEIGHTS) // 2
    smoothed = " + ".join(
        f"{weight / sum(_SMOOTHING_WEIGHTS)}D * nvl(by_hour[pmod(hour + {i - radius}, 24)], 0)"
        for i, weight in enumerate(_SMOOTHING_WEIGHTS)
    )
    symbol_weight = f"total / (total + {_HOURLY_PRIOR_TICKS})"
    return (
        symbol_stats.withColumn("hour", expr("explode(sequence(0, 23))"))
        .selectExpr(
            "ticker",
            "hour",
            f"({symbol_weight} * ({smoothed}) + (1 - {symbol_weight}) * total / 24) / {weeks} AS per_week",
            f"(on_weekends + default_share * {_WEEKEND_PRIOR_TICKS})"
            f" / (total + {_WEEKEND_PRIOR_TICKS}) AS weekend_share",
        )
        .selectExpr(
            "ticker",
            "hour",
            "per_week * (1 - weekend_share) / 5 AS weekday_rate",
            "per_week * weekend_share / 2 AS weekend_rate",
        )
    )


def _cap_bursts(hourly_counts: DataFrame) -> DataFrame:
    """Return total and weekend tick counts per ticker and hour of day, with bursts capped.

    Each day is capped at about twice the second busiest, so one-off bursts do not look seasonal.
    """
    return (
        hourly_counts.groupBy("ticker", expr("hour(hour_start) AS hour"))
        .agg(
            expr(
                "collect_list(struct(ticks, weekday(hour_start) >= 5 AS weekend)) AS days"
            )
        )
        .withColumn(
            "ceiling", expr("2 * nvl(get(sort_array(days.ticks, false), 1), 0) + 5")
        )
        .selectExpr(
            "ticker",
            "hour",
            "aggregate(days, 0L, (n, day) -> n + least(day.ticks, ceiling)) AS ticks",
            "aggregate(days, 0L, (n, day) -> n + IF(day.weekend, least(day.ticks, ceiling), 0))"
            " AS weekend_ticks",
        )
    )
