"""Co-movement of listed symbols: correlations, betas and groups."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from tapeline.functions.times import epoch_micros
from tapeline.functions.values import hash_bucket
from tapeline.operators.bars import filter_listed, log_returns
from tapeline.operators.components import connected_components
from tapeline.session import materialize

# Absolute log returns above this threshold are treated as bad prints.
MAX_RETURN = 0.2
MIN_PERIODS = 10

_CORRELATION_SCHEMA = (
    "ticker_a STRING, ticker_b STRING, common_periods BIGINT, correlation DOUBLE"
)
# Below this fraction of the sum of squares, a variance suffers from catastrophic cancellation.
_MIN_VARIANCE_RATIO = 1e-4


def listed_returns(
    trades: DataFrame, routes: DataFrame, interval: timedelta
) -> DataFrame:
    """Compute log returns per listed symbol and period, excluding outliers."""
    returns = log_returns(filter_listed(trades, routes), interval)
    return returns.where(f"abs(log_return) <= {MAX_RETURN}D")


def market_beta(returns: DataFrame, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Compute each symbol's OLS beta and R-squared against the equal-weighted market return."""
    market = returns.groupBy("bar_start").agg(expr("avg(log_return) AS market"))
    has_variance = "min(log_return) < max(log_return) AND min(market) < max(market)"
    return (
        returns.join(market, "bar_start")
        .groupBy("ticker")
        .agg(
            expr("count(*) AS period_count"),
            expr(
                f"IF({has_variance}, covar_pop(log_return, market), NULL) AS covariance"
            ),
            expr("var_pop(log_return) AS own_variance"),
            expr("var_pop(market) AS market_variance"),
        )
        .where(f"period_count >= {min_periods}")
        .withColumn("beta", expr("try_divide(covariance, market_variance)"))
        .withColumn("r_squared", expr("beta * try_divide(covariance, own_variance)"))
        .select("ticker", "period_count", "beta", "r_squared")
    )


def compute_return_correlations(
    returns: DataFrame,
    symbol_count: int,
    min_periods: int = MIN_PERIODS,
    block_size: int = 128,
    at_least: float | None = None,
) -> DataFrame:
    """Compute pairwise Pearson correlations over the periods in which both symbols have a return.

    A self-join on period would produce a row per pair *and* period. Instead, symbols are hashed
    into blocks, and each task computes a block-by-block tile of the correlation matrix using
    matrix multiplication. Tile size depends on the number of periods, not on tick volume.
    If ``at_least`` is set, pairs with a lower correlation are filtered out within each tile.
    """
    num_blocks = max(1, math.ceil(symbol_count / block_size))

    def correlate(tile: tuple[int, int], pdf: pd.DataFrame) -> pd.DataFrame:
        pairs = _correlate_tile(tile, pdf, min_periods)
        return pairs if at_least is None else pairs[pairs.correlation >= at_least]

    return (
        returns.select(
            "ticker", epoch_micros("bar_start").alias("period"), "log_return"
        )
        .withColumn("block", hash_bucket(num_blocks, "ticker"))
        .withColumn("partner", expr(f"explode(sequence(0, {num_blocks - 1}))"))
        .groupBy(least("block", "partner"), greatest("block", "partner"))
        .applyInPandas(correlate, _CORRELATION_SCHEMA)
        .withColumns(
            {
                "ticker_a": least("ticker_a", "ticker_b"),
                "ticker_b": greatest("ticker_a", "ticker_b"),
            }
        )
    )


def _correlate_tile(
    tile: tuple[int, int], pdf: pd.DataFrame, min_periods: int
) -> pd.DataFrame:
    left, right = (
        pdf[pdf.block == block].pivot(
            index="period", columns="ticker", values="log_return"
        )
        for block in tile
    )
    left, right = left.align(right, join="inner", axis="index")
    x, y = left.to_numpy(float), right.to_numpy(float)
    has_x = np.isfinite(x).astype(float)
    has_y = np.isfinite(y).astype(float)

    common_periods = has_x.T @ has_y
    pair_mask = common_periods >= min_periods
    a, b = np.nonzero(np.triu(pair_mask, k=1) if tile[0] == tile[1] else pair_mask)

    def sum_products(u: np.ndarray, v: np.ndarray) -> np.ndarray:
        return (np.nan_to_num(u).T @ np.nan_to_num(v))[a, b]

    n = common_periods[a, b]
    sum_x = sum_products(x, has_y)
    sum_y = sum_products(has_x, y)
    sum_sq_x = sum_products(x * x, has_y)
    sum_sq_y = sum_products(has_x, y * y)
    sq_dev_x = sum_sq_x - sum_x**2 / n
    sq_dev_y = sum_sq_y - sum_y**2 / n
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (sum_products(x, y) - sum_x * sum_y / n) / np.sqrt(
            sq_dev_x * sq_dev_y
        )

    unstable = (sq_dev_x <= sum_sq_x * _MIN_VARIANCE_RATIO) | (
        sq_dev_y <= sum_sq_y * _MIN_VARIANCE_RATIO
    )
    for pair in np.flatnonzero(unstable):
        correlation[pair] = _centred_correlation(x[:, a[pair]], y[:, b[pair]])
    return pd.DataFrame(
        {
            "ticker_a": left.columns[a],
            "ticker_b": right.columns[b],
            "common_periods": n.astype("int64"),
            "correlation": np.clip(correlation, -1, 1),
        }
    )


def _centred_correlation(x: np.ndarray, y: np.ndarray) -> float:
    both_finite = np.isfinite(x) & np.isfinite(y)
    x, y = x[both_finite], y[both_finite]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) > 0 and np.ptp(y) > 0 else math.nan


def find_comovement_groups(
    correlations: DataFrame, routes: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Group listed symbols into connected components linked by correlations >= ``threshold``."""
    edges = correlations.where(f"correlation >= {threshold}D").select(
        "ticker_a", "ticker_b"
    )
    components = connected_components(edges).toDF("ticker", "group_ticker")
    members = materialize(
        routes.join(components, "ticker", "left").selectExpr(
            "ticker", "nvl(group_ticker, ticker) AS group_ticker"
        )
    )
    sizes = members.groupBy("group_ticker").agg(expr("count(*) AS group_size"))
    return members.join(sizes, "group_ticker").select(
        "ticker", "group_ticker", "group_size"
    )
