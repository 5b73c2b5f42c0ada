"""Price aggregations by period: bars, closes, summaries and rankings.

The functions take *trades* (see ``clean_trades``) and use partial aggregation to reduce them before
the shuffle. Window functions run over one row per ticker and period rather than the raw trades.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lead, ln, row_number

from tapeline.functions.times import micros_between, period_start
from tapeline.functions.values import is_valid_price
from tapeline.operators.joins import join_lookup
from tapeline.operators.series import Series
from tapeline.schemas import TICK_FIELDS

TIME_ORDER = ("created_at", "id")

_OPEN = "min_by(price, struct(created_at, id)) AS open_price"
_CLOSE = "max_by(price, struct(created_at, id)) AS close_price"
_VWAP = "sum(price * volume) / sum(volume) AS vwap"
_DATE = "date(created_at) AS tick_date"


def clean_trades(archive: DataFrame) -> DataFrame:
    """Keep archive rows with no null tick fields and a finite, positive price and volume."""
    return archive.select("id", *TICK_FIELDS).filter(
        is_valid_price()
        & expr("volume > 0 AND ticker IS NOT NULL AND created_at IS NOT NULL")
    )


def filter_listed(df: DataFrame, routes: DataFrame) -> DataFrame:
    return join_lookup(df, routes.select("ticker"), ["ticker"], "left_semi")


def build_price_bars(
    trades: DataFrame, interval: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Build OHLCV bars with VWAP per ticker and clock-aligned interval."""
    return (
        trades.withColumn("bar_start", period_start("created_at", interval))
        .groupBy("ticker", "bar_start")
        .agg(
            expr(_OPEN),
            expr("max(price) AS high_price"),
            expr("min(price) AS low_price"),
            expr(_CLOSE),
            expr("sum(volume) AS total_volume"),
            expr("count(*) AS tick_count"),
            expr(_VWAP),
        )
    )


def log_returns(
    trades: DataFrame,
    interval: timedelta,
    within: Sequence[str] = (),
    with_first: bool = False,
) -> DataFrame:
    """Compute close-to-close log returns per ticker and period, regardless of gaps between bars.

    ``within`` lists SQL expressions on ``bar_start`` to partition by; no return spans partitions.
    ``with_first`` keeps periods that have no previous close, with a null return.
    """
    window = Window.partitionBy("ticker", *map(expr, within)).orderBy("bar_start")
    return (
        build_price_bars(trades, interval)
        .select(
            "ticker",
            "bar_start",
            lag("bar_start").over(window).alias("previous_start"),
            ln(col("close_price") / lag("close_price").over(window)).alias(
                "log_return"
            ),
        )
        .filter(col("previous_start").isNotNull() | with_first)
    )


def realized_volatility(
    trades: DataFrame, interval: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Compute the square root of the sum of squared intraday returns per ticker and day."""
    return (
        log_returns(trades, interval, within=["date(bar_start)"])
        .groupBy("ticker", expr("date(bar_start) AS tick_date"))
        .agg(
            expr("count(*) AS return_count"),
            expr("sqrt(sum(log_return * log_return)) AS volatility"),
        )
    )


def daily_summary(trades: DataFrame) -> DataFrame:
    """Compute the close, its ratio to the previous close, VWAP and TWAP per ticker and day.

    TWAP weights each price by the time until the next trade, or until midnight for the close.
    """
    series = Series.by_sample(
        trades.selectExpr("*", _DATE), ["ticker", "tick_date"], TIME_ORDER
    )
    valid_until = "nvl(next_at, CAST(tick_date + 1 AS TIMESTAMP_NTZ))"
    window = Window.partitionBy("ticker").orderBy("tick_date")
    return (
        series.reversed()
        .previous(next_at="created_at")
        .withColumn("held", micros_between("created_at", valid_until))
        .groupBy("ticker", "tick_date")
        .agg(expr(_CLOSE), expr(_VWAP), expr("sum(price * held) / sum(held) AS twap"))
        .withColumn("previous_close", lag("close_price").over(window))
        .withColumn("close_ratio", expr("close_price / previous_close"))
        .selectExpr("* EXCEPT (vwap, twap)", "vwap", "twap")
    )


def hourly_price_grid(trades: DataFrame, max_fill_hours: int = 24) -> DataFrame:
    """Resample each ticker's last price hourly, forward-filling for up to ``max_fill_hours``."""
    just_before = "created_at - INTERVAL 1 MICROSECOND"
    hourly_closes = (
        trades.withColumn("hour_start", period_start(just_before, timedelta(hours=1)))
        .groupBy("ticker", expr("hour_start + INTERVAL 1 HOUR AS first_hour"))
        .agg(expr(_CLOSE), expr("max(created_at) AS tick_at"))
    )
    window = Window.partitionBy("ticker").orderBy("first_hour")
    stale_at = f"least(replaced_at, first_hour + INTERVAL {max_fill_hours} HOURS)"
    return (
        hourly_closes.withColumn("replaced_at", lead("first_hour").over(window))
        .selectExpr(
            "ticker",
            f"explode(sequence(first_hour, {stale_at} - INTERVAL 1 HOUR, INTERVAL 1 HOUR))"
            " AS grid_at",
            "close_price AS price",
            "tick_at",
        )
        .withColumn("carried", expr("tick_at <= grid_at - INTERVAL 1 HOUR"))
    )


def top_movers(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top gainers and losers from open to close, breaking ties by ticker."""
    rank_window = Window.partitionBy("tick_date", "side").orderBy(
        expr("IF(side = 'gainer', -price_ratio, price_ratio)"), "ticker"
    )
    return (
        trades.groupBy("ticker", expr(_DATE))
        .agg(expr(_OPEN), expr(_CLOSE))
        .withColumn("price_ratio", expr("close_price / open_price"))
        .filter("price_ratio != 1")
        .withColumn("side", expr("IF(price_ratio > 1, 'gainer', 'loser')"))
        .withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .select(
            "tick_date",
            "side",
            "place",
            "ticker",
            "open_price",
            "close_price",
            "price_ratio",
        )
    )


def volume_rollup(trades: DataFrame) -> DataFrame:
    """Compute trading totals per ticker and day, per ticker, per day and overall.

    Trades are pre-aggregated by ticker and day so the cube does not expand each trade fourfold.
    """
    daily_totals = trades.groupBy("ticker", expr(_DATE)).agg(
        expr("count(*) AS ticks"),
        expr("sum(volume) AS volume"),
        expr("sum(price * volume) AS amount"),
    )
    return (
        daily_totals.withColumn("member", col("ticker"))
        .cube("ticker", "tick_date")
        .agg(
            expr(
                "array('ticker_day', 'ticker', 'day', 'all')[int(grouping_id())] AS grain"
            ),
            expr("sum(ticks) AS tick_count"),
            expr("count(DISTINCT member) AS ticker_count"),
            expr("sum(volume) AS total_volume"),
            expr("sum(amount) AS turnover"),
        )
        .selectExpr("grain", "* EXCEPT (grain)")
    )
