"""Cluster tickers by their hourly trading activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from tapeline.session import materialize

_MAX_ITERATIONS = 1_000
_MAX_INIT_ATTEMPTS = 20
_PROFILES_PER_PARTITION = 20_000


def build_activity_profiles(archive: DataFrame, min_ticks: int = 20) -> DataFrame:
    """Return each ticker's tick distribution by hour of day and its peak hour.

    Tickers with fewer than ``min_ticks`` timestamped rows are excluded.
    """
    return (
        archive.filter("ticker IS NOT NULL AND created_at IS NOT NULL")
        .groupBy("ticker", expr("hour(created_at) AS hour"))
        .agg(expr("count(*) AS ticks"))
        .groupBy("ticker")
        .agg(
            expr("sum(ticks) AS tick_count"),
            expr("min_by(hour, struct(-ticks, hour)) AS peak_hour"),
            expr("map_from_entries(collect_list(struct(hour, ticks))) AS by_hour"),
        )
        .filter(f"tick_count >= {min_ticks}")
        .selectExpr(
            "* EXCEPT (by_hour)",
            "transform(sequence(0, 23), hour -> nvl(by_hour[hour], 0) / tick_count) AS profile",
        )
    )


def cluster_profiles(profiles: DataFrame, n_clusters: int = 3) -> DataFrame:
    """Assign tickers to non-empty clusters by running k-means to convergence.

    Clusters are numbered in order of their alphabetically first ticker. ``distance`` is the
    Euclidean distance to the cluster centroid.
    """
    profiles = _repartition_deterministically(materialize(profiles))
    n_clusters = profiles.select("profile").distinct().limit(n_clusters).count()
    assignments = _run_k_means(profiles, n_clusters)

    # One row per cluster.
    centroids = assignments.groupBy("label").agg(
        expr("min(ticker) AS first_ticker"),
        expr(
            f"array({', '.join(f'avg(profile[{hour}])' for hour in range(24))}) AS mean"
        ),
    )
    first_tickers = centroids.selectExpr(
        "sort_array(collect_list(first_ticker))"
    ).scalar()
    centroids = centroids.withColumn("firsts", first_tickers)
    squared_diffs = "zip_with(profile, mean, (share, usual) -> pow(share - usual, 2))"
    return assignments.join(broadcast(centroids), "label").selectExpr(
        "ticker",
        "tick_count",
        "peak_hour",
        "CAST(array_position(firsts, first_ticker) - 1 AS INT) AS cluster_no",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance",
    )


def _repartition_deterministically(profiles: DataFrame) -> DataFrame:
    """Repartition and sort by ticker to make k-means reproducible.

    Initial centroids are sampled per partition, so a fixed seed alone is not enough.
    """
    n_partitions = profiles.count() // _PROFILES_PER_PARTITION + 2
    return materialize(
        profiles.repartition(n_partitions, "ticker").sortWithinPartitions("ticker")
    )


def _run_k_means(profiles: DataFrame, n_clusters: int) -> DataFrame:
    if n_clusters < 2:
        return profiles.withColumn("label", lit(0))
    features = profiles.withColumn("features", array_to_vector("profile"))
    for seed in range(_MAX_INIT_ATTEMPTS):
        k_means = KMeans(
            k=n_clusters,
            seed=seed,
            tol=0.0,
            maxIter=_MAX_ITERATIONS,
            predictionCol="label",
        )
        model = k_means.fit(features)
        if all(model.summary.clusterSizes):
            return model.transform(features).drop("features")
    raise RuntimeError(
        f"K-means left a cluster empty in all of {_MAX_INIT_ATTEMPTS} starts"
    )
