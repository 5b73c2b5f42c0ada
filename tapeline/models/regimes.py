"""Classification of hours into calm and turbulent volatility regimes.

Hourly volatility is normalized by the symbol's own baseline, so volatile symbols are not always
labeled turbulent. A two-component Gaussian mixture is then fitted to the log ratios across the
market; the component with the higher mean is the turbulent regime.
"""

import math
from datetime import timedelta
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    ln,
    rint,
    sqrt,
    try_divide,
    when,
)

from tapeline.functions.times import epoch_micros, period_start, seconds_between
from tapeline.operators.bars import log_returns
from tapeline.operators.comovement import MAX_RETURN
from tapeline.session import materialize

RETURN_PERIOD = timedelta(minutes=5)

# Regimes persist, so pool each hour with those within this range. This also steadies sparse hours.
_SMOOTHING_WINDOW = timedelta(hours=3)
# Regimes are largely market-wide. The market level is a prior worth this many returns.
_MARKET_WEIGHT = 20

_BIN_WIDTH = 0.01
_MAX_ITERATIONS = 10_000


def hourly_volatility(trades: DataFrame) -> DataFrame:
    """Compute the mean absolute return per ticker and hour, scaled to one return period.

    Returns grow with the square root of time, so sparse hours would look turbulent without scaling.
    ``relative_volatility`` compares the surrounding hours with the ticker's overall mean. It is 0
    for hours with no price movement, which are excluded from all means.

    Every hour with a trade has a row. Implausibly large returns, such as those from a misplaced
    decimal point, are excluded from volatility and counted in ``outlier_count``.
    """
    by_ticker = Window.partitionBy("ticker")
    periods = (
        seconds_between("previous_start", "bar_start") / RETURN_PERIOD.total_seconds()
    )
    is_outlier = F.abs("log_return") > MAX_RETURN
    baseline = try_divide(
        F.sum("movement").over(by_ticker), F.sum("weight").over(by_ticker)
    )
    hourly_stats = materialize(
        log_returns(trades, RETURN_PERIOD, with_first=True)
        .withColumn("scaled", when(~is_outlier, F.abs("log_return") / sqrt(periods)))
        .withColumn("hour_start", period_start("bar_start", timedelta(hours=1)))
        .groupBy("ticker", "hour_start")
        .agg(
            expr("count(scaled) AS return_count"),
            count_if(is_outlier).alias("outlier_count"),
            expr("sum(scaled) AS movement"),
        )
        .withColumn("weight", expr("IF(movement > 0, return_count, 0)"))
        .withColumn("usual_returns", coalesce(col("movement") / baseline, lit(0.0)))
    )
    market = hourly_stats.groupBy("hour_start").agg(
        expr("try_divide(sum(usual_returns), sum(weight)) AS market_level")
    )

    radius_micros = _SMOOTHING_WINDOW // timedelta(microseconds=1)
    window = by_ticker.orderBy(epoch_micros("hour_start")).rangeBetween(
        -radius_micros, radius_micros
    )
    ticker_sum = F.sum("usual_returns").over(window)
    prior = avg("market_level").over(window)
    pooled = (ticker_sum + prior * _MARKET_WEIGHT) / (
        F.sum("weight").over(window) + _MARKET_WEIGHT
    )
    return hourly_stats.join(market, "hour_start").select(
        "ticker",
        "hour_start",
        "return_count",
        "outlier_count",
        expr("movement / nullif(return_count, 0) AS volatility"),
        when(col("movement") == 0, 0.0).otherwise(pooled).alias("relative_volatility"),
    )


def label_regimes(hourly_stats: DataFrame) -> DataFrame:
    """Add ``turbulent_probability`` and ``regime``.

    Hours without price movement are labeled calm. If volatility does not vary, all hours are calm.
    """
    hourly_stats = materialize(hourly_stats)
    has_movement = col("relative_volatility") > 0
    log_vol = ln("relative_volatility")
    # The fit only needs a fine-grained histogram, whose size is bounded by the range of a double.
    bins = hourly_stats.filter(has_movement).groupBy(
        rint(log_vol / _BIN_WIDTH) * _BIN_WIDTH
    )
    histogram = sorted(bins.count().collect())

    probability = lit(0.0)
    if len(histogram) > 1:
        calm, turbulent = fit_regimes(*np.transpose(histogram))
        # The higher-variance component dominates both tails, so clip at the other component's mean.
        if turbulent.variance > calm.variance:
            log_vol = greatest(log_vol, lit(calm.mean))
        else:
            log_vol = least(log_vol, lit(turbulent.mean))
        odds_of_calm = exp(calm.log_weight(log_vol) - turbulent.log_weight(log_vol))
        probability = when(has_movement, 1 / (1 + odds_of_calm)).otherwise(0.0)
    return hourly_stats.withColumn("turbulent_probability", probability).withColumn(
        "regime", expr("IF(turbulent_probability > 0.5, 'turbulent', 'calm')")
    )


class Regime(NamedTuple):
    """A Gaussian mixture component over log relative volatility."""

    mean: float
    variance: float
    share: float

    def log_weight(self, log_vol: Column | np.ndarray) -> Column | np.ndarray:
        log_coefficient = math.log(self.share / math.sqrt(self.variance))
        return log_coefficient - (log_vol - self.mean) ** 2 / (2 * self.variance)


def fit_regimes(log_vols: np.ndarray, counts: np.ndarray) -> list[Regime]:
    """Fit [calm, turbulent] by expectation-maximization, initialized with a split at the mean."""

    def fit_component(weights: np.ndarray) -> Regime:
        mean = np.average(log_vols, weights=weights)
        variance = np.average((log_vols - mean) ** 2, weights=weights) + _BIN_WIDTH**2
        return Regime(float(mean), float(variance), float(weights.sum() / counts.sum()))

    upper_prob = (log_vols > np.average(log_vols, weights=counts)).astype(float)
    for _ in range(_MAX_ITERATIONS):
        lower = fit_component(counts * (1 - upper_prob))
        upper = fit_component(counts * upper_prob)
        log_odds = upper.log_weight(log_vols) - lower.log_weight(log_vols)
        previous_prob = upper_prob
        upper_prob = (1 + np.tanh(log_odds / 2)) / 2
        if np.abs(upper_prob - previous_prob).max() < 1e-8:
            break
    return sorted([lower, upper])
