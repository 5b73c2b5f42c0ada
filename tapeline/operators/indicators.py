"""Indicators computed over each ticker's trades in time order."""

import math
import sys
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    collect_list,
    expr,
    first,
    lag,
    row_number,
    stddev_pop,
    struct,
)

from tapeline.functions.times import epoch_micros
from tapeline.operators.bars import TIME_ORDER
from tapeline.operators.joins import join_lookup
from tapeline.operators.series import Series
from tapeline.session import materialize

EMA_PERIODS = {"ema_fast": 12, "ema_slow": 26}


def running_vwap(trades: DataFrame) -> DataFrame:
    """Compute the day's cumulative volume and volume-weighted average price at each trade."""
    dated_trades = trades.selectExpr("*", "date(created_at) AS tick_date")
    return (
        Series.by_sample(dated_trades, ["ticker", "tick_date"], TIME_ORDER)
        .running(sums={"running_volume": "volume", "turnover": "price * volume"})
        .selectExpr(
            "id",
            "ticker",
            "running_volume",
            "turnover / running_volume AS running_vwap",
        )
    )


def moving_average_bands(
    trades: DataFrame, length: int = 20, num_std: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands over the last ``length`` trades; null until the window is full."""

    def build_rolling_stats(ordered_window: WindowSpec) -> dict[str, Column]:
        rolling_window = ordered_window.rowsBetween(1 - length, 0)
        return {
            "is_full": row_number().over(ordered_window) >= length,
            "mean": avg("price").over(rolling_window),
            "width": stddev_pop("price").over(rolling_window) * num_std,
        }

    return (
        Series.by_sample(trades.drop("volume"), ["ticker"], TIME_ORDER)
        .sliding(length - 1, build_rolling_stats)
        .selectExpr(
            "id",
            "ticker",
            "IF(is_full, mean, NULL) AS mean_price",
            "IF(is_full, mean + width, NULL) AS upper_band",
            "IF(is_full, mean - width, NULL) AS lower_band",
        )
    )


def max_drawdown(trades: DataFrame) -> DataFrame:
    """Return each ticker's largest peak-to-trough decline, taking the earliest on ties."""
    # `earliness` breaks price ties so that the running maximum keeps the earliest peak.
    with_tiebreaker = trades.withColumn("earliness", -epoch_micros("created_at"))
    return (
        Series.by_sample(with_tiebreaker, ["ticker"], TIME_ORDER)
        .running(maxima={"peak": "struct(price, earliness, created_at)"})
        .groupBy("ticker")
        .agg(
            expr(
                "min(struct(price / peak.price AS ratio, created_at, id, price, peak)) AS low"
            )
        )
        .selectExpr(
            "ticker",
            "low.peak.created_at AS peak_at",
            "low.peak.price AS peak_price",
            "low.created_at AS trough_at",
            "low.price AS trough_price",
            "1 - low.ratio AS drawdown",
        )
    )


def bad_prints(trades: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return trades more than ``factor`` times above or below their ticker's daily median price.

    The exact lower median is derived from a cumulative count over distinct prices, which avoids
    collecting a whole day's trades in one task.
    """
    day_keys = ["ticker", "tick_date"]
    dated_trades = trades.selectExpr("*", "date(created_at) AS tick_date")
    counts = materialize(
        dated_trades.groupBy(*day_keys, "price").agg(expr("count(*) AS trades"))
    )
    median_ranks = counts.groupBy(*day_keys).agg(
        expr("(sum(trades) + 1) div 2 AS middle")
    )
    cumulative = Series.by_sample(counts, day_keys, ["price"]).running(
        sums={"through": "trades"}
    )
    medians = (
        join_lookup(cumulative, median_ranks, day_keys)
        .where("through - trades < middle AND middle <= through")
        .selectExpr(*day_keys, "price AS median_price")
    )
    return (
        join_lookup(dated_trades, medians, day_keys)
        .where(f"price > median_price * {factor}D OR price < median_price / {factor}D")
        .select("id", "ticker", "created_at", "price", "median_price")
    )


def price_as_of(trades: DataFrame, lookups: DataFrame) -> DataFrame:
    """As-of join each lookup to its ticker's latest trade at or before ``as_of``.

    A null ``as_of`` matches the latest trade overall, and lookups without a ticker are dropped.
    Lookups and trades are unioned and sorted by time, then the latest trade is forward-filled.
    """
    requests = lookups.where("ticker IS NOT NULL").selectExpr(
        "ticker", "as_of AS at", "lookup_id"
    )
    candidates = join_lookup(
        trades, requests.select("ticker").distinct(), ["ticker"], "left_semi"
    )
    timeline = (
        candidates.selectExpr("ticker", "created_at AS at", "id", "price")
        .unionByName(requests, allowMissingColumns=True)
        .selectExpr("*", "at IS NULL AS unlimited")
    )
    # Trades have a null lookup_id, so they sort before lookups with the same timestamp.
    return (
        Series.by_sample(timeline, ["ticker"], ["unlimited", "at", "lookup_id", "id"])
        .running(
            maxima={"latest": "nvl2(id, struct(at, id, price), NULL)"},
            only="id IS NULL",
        )
        .selectExpr(
            "lookup_id", "latest.id AS tick_id", "latest.price", "latest.at AS tick_at"
        )
    )


def price_ema(trades: DataFrame, periods: Mapping[str, int] = EMA_PERIODS) -> DataFrame:
    """Compute exponential moving averages at each trade, with weights ``2 / (period + 1)``.

    The recurrence is linear, so each span's contribution can be aggregated independently. These
    partial sums give each span's initial EMAs, and the spans are then processed in parallel.
    """
    weights = {name: 2 / (period + 1) for name, period in periods.items()}
    series = Series.by_sample(trades.drop("volume"), ["ticker"], TIME_ORDER)
    ema_schema = ", ".join(f"{name} DOUBLE" for name in weights)
    spans = series.rows.repartition(*series.span_keys)
    return (
        spans.join(
            _compute_initial_emas(series, spans, weights), series.span_keys, "left"
        )
        .withColumn("starts_span", row_number().over(series.within_span) == 1)
        .select("id", "ticker", "price", "starts_span", *weights)
        .mapInArrow(
            partial(_compute_ema_batches, weights=weights),
            f"id BIGINT, ticker STRING, {ema_schema}",
        )
    )


def _compute_initial_emas(
    series: Series, spans: DataFrame, weights: Mapping[str, float]
) -> DataFrame:
    """Return the EMAs just before each span, seeding a ticker's first span with its first price."""
    decays = {name: f"{1 - weight}D" for name, weight in weights.items()}
    span_sums = (
        spans.withColumn("age", row_number().over(series.reversed().within_span) - 1)
        .groupBy(*series.span_keys)
        .agg(
            expr("count(*) AS size"),
            expr("max_by(price, age) AS first_price"),
            *(
                expr(f"sum(price * (1 - {d}) * pow({d}, age)) AS {n}")
                for n, d in decays.items()
            ),
        )
        .withColumns(
            {
                "through": F.sum("size").over(series.across_spans),
                "origin": first("first_price").over(series.across_spans),
            }
        )
    )
    # Weights of rows beyond this lookback underflow a double.
    lookback = math.ceil(
        math.log(sys.float_info.min) / math.log1p(-min(weights.values()))
    )
    window = Window.partitionBy("ticker").orderBy("through").rangeBetween(-lookback, 0)
    end_emas = span_sums.withColumn(
        "near", collect_list(struct("through", *weights)).over(window)
    )
    end_emas = end_emas.withColumns(
        {
            name: expr(
                f"aggregate(near, origin * pow({decay}, through),"
                f" (total, s) -> total + s.{name} * pow({decay}, through - s.through))"
            )
            for name, decay in decays.items()
        }
    )
    return end_emas.select(
        *series.span_keys,
        *(
            coalesce(lag(n).over(series.across_spans), "origin").alias(n)
            for n in weights
        ),
    )


def _compute_ema_batches(
    batches: Iterator[pa.RecordBatch], weights: Mapping[str, float]
) -> Iterator[pa.RecordBatch]:
    """Compute EMAs over sorted spans, carrying state for spans that cross batch boundaries."""
    last_emas = dict.fromkeys(weights, math.nan)
    for batch in batches:
        is_span_start = batch["starts_span"].to_numpy(zero_copy_only=False)
        starts = np.union1d(0, np.flatnonzero(is_span_start))
        output_batch = batch.select(["id", "ticker"])
        for name, weight in weights.items():
            seeds = np.where(
                is_span_start[starts], batch[name].to_numpy()[starts], last_emas[name]
            )
            prices = batch["price"].to_numpy().copy()
            prices[starts] = seeds + weight * (prices[starts] - seeds)
            runs = (pd.Series(run) for run in np.split(prices, starts[1:]))
            emas = np.concatenate(
                [run.ewm(alpha=weight, adjust=False).mean() for run in runs]
            )
            output_batch = output_batch.append_column(name, pa.array(emas))
            last_emas[name] = emas[-1]
        yield output_batch
