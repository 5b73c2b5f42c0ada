"""Return correlations, market beta and comovement groups for listed symbols."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tapeline.operators import comovement
from tapeline.plans.shared_sql import TRADES_CTE
from tapeline.sources.dataset import read, read_trades


def _build_returns_sql(period: str) -> str:
    return f"""{TRADES_CTE},
closes AS (
    SELECT ticker, date_trunc('{period}', created_at) AS period,
        last(price ORDER BY created_at, id) AS close
    FROM trades SEMI JOIN symbol_routes USING (ticker) GROUP BY ALL
),
returns AS (
    SELECT ticker, period, ln(close / lag(close) OVER (PARTITION BY ticker ORDER BY period)) AS r
    FROM closes QUALIFY abs(r) <= 0.2
),
pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS common,
        if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
    FROM returns AS a JOIN returns AS b ON a.period = b.period AND a.ticker < b.ticker
    GROUP BY ALL HAVING count(*) >= 10
)"""


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of listed symbols' hourly returns, one row per pair."""
    routes = read(spark, data_dir, "symbol_routes")
    returns = comovement.listed_returns(
        read_trades(spark, data_dir), routes, timedelta(hours=1)
    )
    correlations = comovement.compute_return_correlations(returns, routes.count())
    return correlations.withColumnRenamed("common_periods", "common_hours")


RETURN_CORRELATION_SQL = f"""
WITH {_build_returns_sql("hour")}
SELECT ticker_a, ticker_b, common AS common_hours, correlation FROM pairs
"""


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed symbol's beta against the equal-weighted market from hourly returns."""
    routes = read(spark, data_dir, "symbol_routes")
    returns = comovement.listed_returns(
        read_trades(spark, data_dir), routes, timedelta(hours=1)
    )
    return comovement.market_beta(returns).withColumnRenamed(
        "period_count", "hour_count"
    )


MARKET_BETA_SQL = f"""
WITH {_build_returns_sql("hour")},
compared AS (SELECT *, avg(r) OVER (PARTITION BY period) AS market FROM returns)
SELECT ticker, count(*) AS hour_count,
    if(min(r) < max(r) AND min(market) < max(market), regr_slope(r, market), NULL) AS beta,
    if(beta IS NULL, NULL, corr(r, market) ** 2) AS r_squared
FROM compared GROUP BY ticker HAVING count(*) >= 10
"""


def comovement_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find connected components of listed symbols linked by strongly correlated daily returns."""
    routes = read(spark, data_dir, "symbol_routes")
    returns = comovement.listed_returns(
        read_trades(spark, data_dir), routes, timedelta(days=1)
    )
    correlations = comovement.compute_return_correlations(
        returns, routes.count(), at_least=threshold
    )
    return comovement.find_comovement_groups(correlations, routes, threshold)


COMOVEMENT_GROUPS_SQL = f"""
WITH RECURSIVE {_build_returns_sql("day")},
links AS (
    SELECT unnest([ticker_a, ticker_b]) AS here, unnest([ticker_b, ticker_a]) AS there
    FROM pairs WHERE correlation >= 0.8
),
reached AS (
    SELECT ticker, ticker AS other FROM symbol_routes
    UNION
    SELECT ticker, there FROM reached JOIN links ON here = other
)
SELECT ticker, min(other) AS group_ticker, count(*) AS group_size FROM reached GROUP BY ticker
"""
