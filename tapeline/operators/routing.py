"""Tick validation, partition routing and offset ordering for publishing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, expr, when

from tapeline import schemas
from tapeline.defaults import PRICE_SCALE
from tapeline.functions.values import is_finite
from tapeline.operators.joins import join_lookup
from tapeline.operators.series import Series


def build_routes(spark: SparkSession, symbols: Sequence[str]) -> DataFrame:
    """Build a routing table that uses each symbol's list index as its partition id."""
    if len(set(symbols)) != len(symbols):
        raise ValueError("A symbol may be listed only once")
    return spark.createDataFrame(
        [(s, index) for index, s in enumerate(symbols)], schemas.ROUTE
    )


def route_partitions(ticks: DataFrame, routes: DataFrame) -> DataFrame:
    """Add each tick's ``partition_id``, and a ``reject_reason`` if it cannot be published.

    ``unknown_ticker`` means that no route matches the ticker exactly. ``not_finite`` means that a
    value is NaN or infinite, which JSON cannot represent.
    """
    reason = when(expr("partition_id IS NULL"), "unknown_ticker")
    for name, spark_type in ticks.dtypes:
        if name in schemas.TICK_FIELDS and spark_type == "double":
            reason = reason.when(~is_finite(name), "not_finite")
    routed_ticks = join_lookup(
        ticks, routes.select("ticker", "partition_id"), ["ticker"], "left"
    )
    return routed_ticks.withColumn("reject_reason", reason)


def round_prices(ticks: DataFrame, scale: int = PRICE_SCALE) -> DataFrame:
    """Round prices to the feed's precision using half-even rounding."""
    return ticks.withColumn("price", bround("price", scale))


def order_for_publishing(routed_ticks: DataFrame, tiebreaker_col: str) -> Series:
    """Order each partition's ticks by time, price and volume, with nulls last.

    Ticks have no id and may have any number of duplicates. ``tiebreaker_col`` names a column that
    distinguishes duplicates so that they can also be split across spans.
    """
    fields = ("created_at", "price", "volume")
    flagged = routed_ticks.selectExpr(
        "*", *(f"{name} IS NULL AS _no_{name}" for name in fields)
    )
    sort_columns = [column for name in fields for column in (f"_no_{name}", name)]
    return Series.by_sample(
        flagged, ["partition_id"], [*sort_columns, "ticker", tiebreaker_col]
    )
