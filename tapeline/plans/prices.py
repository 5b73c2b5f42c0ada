"""Historical analysis of the archive: bars, indicators and as-of price lookups."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.operators import bars, indicators
from tapeline.plans.shared_sql import TRADES_CTE
from tapeline.sources.dataset import read, read_trades


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute OHLCV (open, high, low, close, volume) bars."""
    return bars.build_price_bars(read_trades(spark, data_dir))


MINUTE_BARS_SQL = f"""
WITH {TRADES_CTE}
SELECT ticker, date_trunc('minute', created_at) AS bar_start,
    first(price ORDER BY created_at, id) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY created_at, id) AS close_price,
    CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS tick_count,
    sum(price * volume) / sum(volume) AS vwap
FROM trades GROUP BY ticker, bar_start
"""


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily close, ratio to the previous close, VWAP and TWAP."""
    return bars.daily_summary(read_trades(spark, data_dir))


DAILY_SUMMARY_SQL = f"""
WITH {TRADES_CTE},
held AS (
    SELECT *, epoch_us(lead(created_at, 1, tick_date + INTERVAL 1 DAY) OVER (
        PARTITION BY ticker, tick_date ORDER BY created_at, id
    )) - epoch_us(created_at) AS micros
    FROM trades
),
days AS (
    SELECT ticker, tick_date, last(price ORDER BY created_at, id) AS close_price,
        sum(price * volume) / sum(volume) AS vwap, sum(price * micros) / sum(micros) AS twap
    FROM held GROUP BY ticker, tick_date
)
SELECT ticker, tick_date, close_price,
    lag(close_price) OVER (PARTITION BY ticker ORDER BY tick_date) AS previous_close,
    close_price / previous_close AS close_ratio, vwap, twap
FROM days
"""


def hourly_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample prices hourly, forward-filling the last price while it is under 24 hours old."""
    return bars.hourly_price_grid(read_trades(spark, data_dir))


HOURLY_PRICE_GRID_SQL = f"""
WITH {TRADES_CTE},
reach AS (
    SELECT *, date_trunc('hour', created_at) + to_hours(unnest(range(25))) AS grid_at FROM trades
)
SELECT ticker, grid_at, last(price ORDER BY created_at, id) AS price, max(created_at) AS tick_at,
    tick_at <= grid_at - INTERVAL 1 HOUR AS carried
FROM reach WHERE created_at <= grid_at AND created_at > grid_at - INTERVAL 24 HOURS
GROUP BY ticker, grid_at
"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from five-minute returns."""
    return bars.realized_volatility(read_trades(spark, data_dir))


REALIZED_VOLATILITY_SQL = f"""
WITH {TRADES_CTE},
closes AS (
    SELECT ticker, tick_date, time_bucket(INTERVAL 5 MINUTES, created_at) AS period,
        last(price ORDER BY created_at, id) AS close
    FROM trades GROUP BY ALL
),
returns AS (
    SELECT *, ln(close / lag(close) OVER (PARTITION BY ticker, tick_date ORDER BY period)) AS r
    FROM closes
)
SELECT ticker, tick_date, count(*) AS return_count, sqrt(sum(r * r)) AS volatility
FROM returns WHERE r IS NOT NULL GROUP BY ticker, tick_date
"""


def top_movers(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` gainers and losers among the listed symbols."""
    listed_trades = bars.filter_listed(
        read_trades(spark, data_dir), read(spark, data_dir, "symbol_routes")
    )
    return bars.top_movers(listed_trades, top_n)


TOP_MOVERS_SQL = f"""
WITH {TRADES_CTE},
days AS (
    SELECT ticker, tick_date, first(price ORDER BY created_at, id) AS open_price,
        last(price ORDER BY created_at, id) AS close_price, close_price / open_price AS price_ratio,
        if(price_ratio > 1, 'gainer', 'loser') AS side
    FROM trades SEMI JOIN symbol_routes USING (ticker) GROUP BY ticker, tick_date
)
SELECT tick_date, side,
    CAST(row_number() OVER (
        PARTITION BY tick_date, side ORDER BY if(side = 'gainer', -1, 1) * price_ratio, ticker
    ) AS INTEGER) AS place,
    ticker, open_price, close_price, price_ratio
FROM days WHERE price_ratio != 1 QUALIFY place <= 10
"""


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trading activity by symbol and day, by symbol, by day and overall."""
    return bars.volume_rollup(read_trades(spark, data_dir))


VOLUME_ROLLUP_SQL = f"""
WITH {TRADES_CTE}
SELECT ['ticker_day', 'ticker', 'day', 'all'][grouping(ticker, tick_date) + 1] AS grain,
    ticker, tick_date, count(*) AS tick_count, count(DISTINCT ticker) AS ticker_count,
    CAST(sum(volume) AS BIGINT) AS total_volume, sum(price * volume) AS turnover
FROM trades GROUP BY CUBE (ticker, tick_date) HAVING count(*) > 0
"""


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative intraday volume and VWAP at each tick."""
    return indicators.running_vwap(read_trades(spark, data_dir))


RUNNING_VWAP_SQL = f"""
WITH {TRADES_CTE}
SELECT id, ticker, CAST(sum(volume) OVER so_far AS BIGINT) AS running_volume,
    sum(price * volume) OVER so_far / running_volume AS running_vwap
FROM trades WINDOW so_far AS (PARTITION BY ticker, tick_date ORDER BY created_at, id)
"""


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands (20-tick moving average, two standard deviations) at each tick."""
    return indicators.moving_average_bands(read_trades(spark, data_dir))


MOVING_AVERAGE_BANDS_SQL = f"""
WITH {TRADES_CTE}
SELECT id, ticker, if(count(*) OVER recent = 20, avg(price) OVER recent, NULL) AS mean_price,
    mean_price + 2 * stddev_pop(price) OVER recent AS upper_band,
    mean_price - 2 * stddev_pop(price) OVER recent AS lower_band
FROM trades WINDOW recent AS (PARTITION BY ticker ORDER BY created_at, id ROWS 19 PRECEDING)
"""


def price_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-symbol 12- and 26-tick exponential moving averages of price at each tick."""
    return indicators.price_ema(read_trades(spark, data_dir))


PRICE_EMA_SQL = f"""
WITH RECURSIVE {TRADES_CTE},
numbered AS (
    SELECT id, ticker, price, row_number() OVER (PARTITION BY ticker ORDER BY created_at, id) AS pos
    FROM trades
),
walk AS (
    SELECT id, ticker, pos, price AS ema_fast, price AS ema_slow FROM numbered WHERE pos = 1
    UNION ALL
    SELECT numbered.id, walk.ticker, numbered.pos, (2 * price + 11 * ema_fast) / 13,
        (2 * price + 25 * ema_slow) / 27
    FROM walk JOIN numbered ON numbered.ticker = walk.ticker AND numbered.pos = walk.pos + 1
)
SELECT id, ticker, ema_fast, ema_slow FROM walk
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum peak-to-trough drawdown over its full history."""
    return indicators.max_drawdown(read_trades(spark, data_dir))


MAX_DRAWDOWN_SQL = f"""
WITH {TRADES_CTE},
peaked AS (
    SELECT *, max(price) OVER (PARTITION BY ticker ORDER BY created_at, id) AS peak FROM trades
),
troughs AS (
    FROM peaked
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY price / peak, created_at, id) = 1
)
SELECT ticker,
    (SELECT min(created_at) FROM trades WHERE ticker = troughs.ticker AND price = peak) AS peak_at,
    peak AS peak_price, created_at AS trough_at, price AS trough_price, 1 - price / peak AS drawdown
FROM troughs
"""


def bad_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers against each symbol's daily median, such as misplaced decimal points."""
    return indicators.bad_prints(read_trades(spark, data_dir))


BAD_PRINTS_SQL = f"""
WITH {TRADES_CTE},
medians AS (
    SELECT ticker, tick_date, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM trades GROUP BY ticker, tick_date
)
SELECT id, ticker, created_at, price, median_price
FROM trades JOIN medians USING (ticker, tick_date)
WHERE price > 2 * median_price OR price < median_price / 2
"""


def price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol's price as of the requested time for each lookup."""
    lookups = read(spark, data_dir, "archive_lookups")
    return indicators.price_as_of(read_trades(spark, data_dir), lookups)


PRICE_AS_OF_SQL = f"""
WITH {TRADES_CTE},
instants AS (FROM trades QUALIFY id = max(id) OVER (PARTITION BY ticker, created_at))
SELECT lookup_id, id AS tick_id, price, created_at AS tick_at
FROM archive_lookups AS asked ASOF LEFT JOIN instants
    ON asked.ticker = instants.ticker AND coalesce(as_of, TIMESTAMP '99999-01-01') >= created_at
WHERE asked.ticker IS NOT NULL
"""
