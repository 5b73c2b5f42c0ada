"""Approximate aggregates, sampling and ML models, validated by accuracy instead of against SQL."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tapeline.models import activity, anomalies, load_forecast, next_move, regimes
from tapeline.operators import sketches
from tapeline.plans import RECORDING_END
from tapeline.site import Site
from tapeline.sources.dataset import read, read_trades
from tapeline.sources.tables import Layout

# The last week of the dataset is held out from training.
TRAINING_END = RECORDING_END - timedelta(weeks=1)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per symbol over the whole archive."""
    return sketches.estimate_price_quantiles(read_trades(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of the latency from tick creation to hot store ingestion."""
    return sketches.estimate_delay_quantiles(read(spark, data_dir, "hot_entries"))


def approx_distinct_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate distinct tick counts per day and week."""
    sketch_table = Site.scratch(spark, "sketches").table(
        "daily", Layout(sketches.DAILY_SKETCH_SCHEMA)
    )
    sketch_table.append(sketches.build_daily_sketches(read(spark, data_dir, "stocks")))
    return sketches.distinct_ticks(sketch_table.read())


def sample_ticks(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified sample of ``size`` ticks per symbol."""
    return sketches.sample_ticks(read(spark, data_dir, "stocks"), size, seed)


def tick_load_forecast(
    spark: SparkSession, data_dir: str, start: datetime = TRAINING_END
) -> DataFrame:
    """Return forecast and actual hourly tick counts per listed symbol for a week from ``start``."""
    routes = read(spark, data_dir, "symbol_routes")
    return load_forecast.forecast_load(read(spark, data_dir, "stocks"), routes, start)


def next_move_classifier(
    spark: SparkSession, data_dir: str, split_at: datetime = TRAINING_END
) -> DataFrame:
    """Train on ticks before ``split_at`` and predict the probability of an uptick for the rest."""
    return next_move.predict_next_moves(read_trades(spark, data_dir), split_at)


def activity_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 3
) -> DataFrame:
    """Cluster symbols by their hour-of-day trading activity."""
    profiles = activity.build_activity_profiles(read(spark, data_dir, "stocks"))
    return activity.cluster_profiles(profiles, num_clusters)


def tick_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic's ticks against per-symbol baselines for price change, volume and rate."""
    normal_ranges = anomalies.fit_normal_ranges(read_trades(spark, data_dir))
    return anomalies.score_records(
        read(spark, data_dir, "topic_records"), normal_ranges
    )


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit volatility regimes on the archive and label each symbol's hours as calm or turbulent."""
    return regimes.label_regimes(
        regimes.hourly_volatility(read_trades(spark, data_dir))
    )
