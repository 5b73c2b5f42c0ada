"""Subscriber load metrics for the serving layer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tapeline.operators.series import Series
from tapeline.session import materialize


def subscription_deliveries(subscriptions: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each connection's historical and live entry counts and the last entry's seq.

    Each connection's open and close events are unioned with its symbol's appends, and a running
    count is evaluated at both events. This avoids a range join between connections and entries.
    """
    appends = entries.groupBy("ticker", col("processed_at").alias("at")).agg(
        expr("count(*) AS appended"), expr("max(seq) AS seq")
    )
    connection_events = subscriptions.selectExpr(
        "symbol AS ticker",
        "subscription_id",
        "posexplode(array(connected_at, IF(closed_at < connected_at, connected_at, closed_at)))"
        " AS (edge, at)",
    )
    timeline = materialize(
        appends.unionByName(connection_events, allowMissingColumns=True).selectExpr(
            "*", "at IS NULL AS never"
        )
    )
    # Appends have a null subscription id, so they sort before connection events at the same time.
    series = Series.by_sample(
        timeline, ["ticker"], ["never", "at", "subscription_id", "edge"]
    )
    return (
        series.running(sums={"stored": "appended"}, maxima={"newest": "seq"})
        .filter("subscription_id IS NOT NULL")
        .groupBy("subscription_id")
        .agg(
            expr("min(stored) AS history_count"),
            expr("max(stored) - min(stored) AS live_count"),
            expr("max(newest) AS last_seq"),
        )
    )


def peak_subscribers(subscriptions: DataFrame) -> DataFrame:
    """Return each symbol's peak concurrent connection count and when it was first reached."""
    connection_deltas = materialize(
        subscriptions.filter("closed_at IS NULL OR closed_at > connected_at")
        .selectExpr(
            "symbol", "stack(2, connected_at, 1, closed_at, -1) AS (at, change)"
        )
        .filter("at IS NOT NULL")
        .groupBy("symbol", "at")
        .agg(
            expr("sum(change) AS net_change"),
            expr("count_if(change = 1) AS connections"),
        )
    )
    return (
        Series.by_sample(connection_deltas, ["symbol"], ["at"])
        .running(sums={"open_now": "net_change"})
        .groupBy("symbol")
        .agg(
            expr("sum(connections) AS subscription_count"),
            expr("max(open_now) AS peak_open"),
            expr("min_by(at, struct(-open_now, at)) AS peak_at"),
        )
    )
