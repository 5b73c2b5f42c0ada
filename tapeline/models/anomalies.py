"""Per-symbol anomaly scoring of incoming ticks to detect feed faults.

Each tick has three log-scale features:

``move``  absolute change from the previous price
``size``  trade volume
``pace``  gap from the previous event time; both feed stalls and clock errors increase it

Differences use the closer of the two previous values, so recovery from a fault is not flagged as a
second fault. A symbol's first prices in the topic are compared with its last two archived prices.
Time may have passed between them, so only the change in excess of the allowed drift counts.

A score is the deviation from the symbol's median, scaled by (95th percentile - median). Quantiles
keep the baseline robust to faults in the archive itself.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    least,
    lit,
    ln,
    log1p,
    max_by,
    percentile_approx,
    struct,
)

from tapeline.functions.times import MICROS_PER_SECOND, epoch_micros, from_epoch
from tapeline.operators.bars import TIME_ORDER
from tapeline.operators.joins import join_lookup
from tapeline.operators.series import Series
from tapeline.operators.wire import decode_valid_ticks
from tapeline.schemas import RECORD_OFFSET_COLUMNS, TICK_FIELDS
from tapeline.session import materialize

# Minimum scale per feature, for symbols whose history has little variance.
_MIN_SCALES = {"move": 0.001, "size": 0.5, "pace": 0.5}
# Tick count at which symbol and market quantiles are weighted equally.
_MIN_TICKS = 20
# Cap on allowed drift: more than doubling or halving always counts as a move.
_MAX_DRIFT = math.log(2)

# Fault threshold for each feature's score. Price moves have by far the heaviest tail.
FAULT_SCORES = {"move": 10.0, "size": 4.0, "pace": 3.0}


def fit_normal_ranges(trades: DataFrame) -> DataFrame:
    """Compute each feature's median and 95th percentile per ticker and market-wide (null ticker).

    ``last_prices`` and the allowed ``drift`` from them are on a log scale.
    """
    price_quantiles = percentile_approx("log_price", [0.05, 0.95], 1_000)
    last_two = expr("struct(log_price AS last, previous_log_price AS second_last)")
    return (
        _add_features(trades, TIME_ORDER)
        .rollup("ticker")
        .agg(
            expr("count(*) AS known_ticks"),
            max_by(last_two, struct(*TIME_ORDER)).alias("last_prices"),
            least(2 * (price_quantiles[1] - price_quantiles[0]), lit(_MAX_DRIFT)).alias(
                "drift"
            ),
            *(
                percentile_approx(m, [0.5, 0.95], 1_000).alias(f"{m}_range")
                for m in _MIN_SCALES
            ),
        )
    )


def score_records(records: DataFrame, normal_ranges: DataFrame) -> DataFrame:
    """Score each valid record against its symbol's preceding ticks in arrival order.

    ``anomaly_score`` is the highest ratio of a feature score to its threshold, so 1 or more is a
    fault. ``suspected_fault`` names that feature, or is ``impossible`` for a non-positive price or
    volume. Symbols without history fall back to the market-wide ranges.
    """
    normal_ranges = materialize(normal_ranges)
    market = normal_ranges.filter("ticker IS NULL").selectExpr("struct(*)").scalar()
    ticks = materialize(
        decode_valid_ticks(records)
        .select(*RECORD_OFFSET_COLUMNS, "logged_at", *TICK_FIELDS)
        .withColumn("created_at", from_epoch("created_at"))
    )
    features = _add_features(ticks, ["logged_at", "msg_offset", "partition_id"])
    score_structs = ", ".join(
        f"struct({name}_score / {threshold} AS score, '{name}' AS measure)"
        for name, threshold in FAULT_SCORES.items()
    )
    is_invalid = "price <= 0 OR volume <= 0"
    return (
        join_lookup(features, normal_ranges, ["ticker"], "left")
        .withColumns({"market": market, "move": least("move", _move_from_archive())})
        .withColumns({f"{name}_score": _score(name) for name in _MIN_SCALES})
        .withColumn("worst", expr(f"greatest({score_structs})"))
        .selectExpr(
            *RECORD_OFFSET_COLUMNS,
            *TICK_FIELDS,
            *(f"{name}_score" for name in _MIN_SCALES),
            f"greatest(worst.score, IF({is_invalid}, 1, 0)) AS anomaly_score",
            f"CASE WHEN {is_invalid} THEN 'impossible' WHEN worst.score >= 1 THEN worst.measure END"
            " AS suspected_fault",
        )
    )


def _add_features(ticks: DataFrame, order_by: Sequence[str]) -> DataFrame:
    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        def min_lag_diff(name: str) -> Column:
            return least(
                *(F.abs(col(name) - lag(name, n).over(window)) for n in (1, 2))
            )

        return {
            "move": min_lag_diff("log_price"),
            "pace": log1p(min_lag_diff("seconds")),
            "previous_log_price": lag("log_price").over(window),
            "predecessors": count("*").over(window.rowsBetween(-2, -1)),
        }

    scaled = ticks.withColumns(
        {
            "log_price": ln("price"),
            "seconds": epoch_micros("created_at") / MICROS_PER_SECOND,
        }
    )
    series = Series.by_sample(scaled, ["ticker"], order_by)
    return series.sliding(2, build_lag_features).withColumn("size", ln("volume"))


def _move_from_archive() -> Column:
    """Compute the drift-adjusted move from archived prices for ticks with missing predecessors."""
    distance = """least(
        IF(predecessors < 2, abs(log_price - last_prices.last), NULL),
        IF(predecessors < 1, abs(log_price - last_prices.second_last), NULL))"""
    return expr(f"{distance} - least(drift, {distance})")


def _score(feature: str) -> Column:
    """Score a feature, or return 0 if it or all history is missing. Only ``size`` is two-sided."""
    symbol_weight = f"nvl(known_ticks / (known_ticks + {_MIN_TICKS}), 0)"
    median, p95 = (
        f"(market.{feature}_range[{i}] + {symbol_weight}"
        f" * nvl({feature}_range[{i}] - market.{feature}_range[{i}], 0))"
        for i in (0, 1)
    )
    deviation = (
        f"abs({feature} - {median})" if feature == "size" else f"({feature} - {median})"
    )
    scale = f"greatest({p95} - {median}, {_MIN_SCALES[feature]}D)"
    return expr(f"greatest({deviation} / {scale}, 0)")
