"""Validate approximations against exact results, and models against holdout data."""

import json
import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tapeline import schemas
from tapeline.functions.times import moment
from tapeline.models import activity, anomalies, load_forecast, next_move, regimes
from tapeline.operators import sketches
from tapeline.plans import estimates
from tapeline.plans.estimates import TRAINING_END
from tapeline.plans.shared_sql import TIMED_ENTRIES_CTE, TRADES_CTE
from tapeline.sources.dataset import read, read_trades
from tests.comparison import open_dataset
from tests.rows import NOON, create_df, records, values


@pytest.fixture(params=["recorded", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "recorded" else awkward_dir


def assert_quantiles(estimated, exact, quantiles, tolerance):
    assert {row[0] for row in estimated} == exact.keys()
    for key, count, *approx_values in estimated:
        sorted_values = exact[key]
        assert count == len(sorted_values)
        for quantile, estimate in zip(quantiles, approx_values, strict=True):
            min_rank = max(math.floor((quantile - tolerance) * count), 1)
            assert (
                estimate
                in sorted_values[
                    min_rank - 1 : math.ceil((quantile + tolerance) * count)
                ]
            )


def test_price_quantiles(spark, data_dir):
    exact = open_dataset(data_dir).sql(
        f"WITH {TRADES_CTE} SELECT ticker, list(price ORDER BY price) FROM trades GROUP BY ticker"
    )
    estimated = estimates.approx_price_quantiles(spark, data_dir).collect()
    assert_quantiles(estimated, dict(exact.fetchall()), (0.05, 0.5, 0.95), 0.01)


def test_delay_quantiles(spark, data_dir):
    exact = open_dataset(data_dir).sql(f"""WITH {TIMED_ENTRIES_CTE}
        SELECT date_trunc('hour', processed_at),
            list_sort(list((epoch_us(processed_at) - epoch_us(event_at)) / 1e6))
        FROM timed_entries WHERE event_at IS NOT NULL GROUP BY 1""")
    estimated = estimates.approx_delay_quantiles(spark, data_dir).collect()
    assert_quantiles(estimated, dict(exact.fetchall()), (0.5, 0.95, 0.99), 0.002)


def test_distinct_ticks(spark, data_dir):
    exact = open_dataset(data_dir).sql(
        """SELECT grain, date_trunc(grain, created_at)::DATE, count(*),
            count(DISTINCT (ticker, price, volume, created_at))
        FROM (SELECT *, unnest(['day', 'week']) AS grain FROM stocks WHERE COLUMNS(*) IS NOT NULL)
        GROUP BY ALL ORDER BY ALL"""
    )
    assert values(estimates.approx_distinct_ticks(spark, data_dir)) == [
        (*period, pytest.approx(distinct, rel=0.03, abs=2))
        for *period, distinct in exact.fetchall()
    ]


def test_stratified_sample_is_uniform_and_deterministic(spark, data_dir):
    archive = read(spark, data_dir, "stocks")
    sample = (
        estimates.sample_ticks(spark, data_dir)
        .select("id", "ticker", "weight")
        .toPandas()
    )
    ids = archive.select("id", "ticker").toPandas().groupby("ticker").id
    assert sample.groupby("ticker").size().equals(ids.size().clip(upper=100))
    assert np.allclose(sample.groupby("ticker").weight.sum(), ids.size())

    downsampled = sample[sample.weight > 1]
    in_lower_half = downsampled.id < downsampled.ticker.map(ids.median())
    assert abs(in_lower_half.mean() - 0.5) <= 0.01 + 2.5 / math.sqrt(len(downsampled))
    assert values(sketches.sample_ticks(archive.repartition(5)), "id") == sorted(
        set(sample.id)
    )
    assert values(sketches.sample_ticks(archive, seed=1), "id") != sorted(sample.id)


@pytest.mark.parametrize(("scale", "share"), [("sf0.01", 1.0), ("sf0.1", 0.6)])
def test_forecast_beats_constant_rate_baseline(spark, data_root, scale, share):
    forecast = estimates.tick_load_forecast(spark, str(data_root / scale)).toPandas()
    baseline_rates = open_dataset(data_root / scale).sql(
        f"""SELECT ticker, count(*) / 504 FROM stocks
        WHERE created_at >= '2025-03-01' AND created_at < '{TRAINING_END}' GROUP BY ticker"""
    )
    baseline = forecast.ticker.map(dict(baseline_rates.fetchall())).fillna(0)
    squared_error = ((forecast.actual_ticks - forecast.forecast_ticks) ** 2).sum()
    assert squared_error < share * ((forecast.actual_ticks - baseline) ** 2).sum()


def test_forecast_covers_every_symbol_without_lookahead(spark, awkward_dir):
    archive, routes = (
        read(spark, awkward_dir, table) for table in ("stocks", "symbol_routes")
    )
    train_df = archive.where(col("created_at") < moment(TRAINING_END))
    full_forecast, train_only_forecast = (
        values(load_forecast.forecast_load(df, routes, TRAINING_END))
        for df in (archive, train_df)
    )
    assert len(full_forecast) == routes.count() * 168
    assert [row[3] for row in full_forecast] == [row[3] for row in train_only_forecast]
    assert all(0 <= row[3] < math.inf for row in full_forecast)

    actual = open_dataset(awkward_dir).sql(
        f"""SELECT ticker, date_trunc('hour', created_at), count(*)
        FROM stocks SEMI JOIN symbol_routes USING (ticker)
        WHERE created_at >= '{TRAINING_END}' AND created_at < '2025-03-29' GROUP BY ALL"""
    )
    assert {row[:3] for row in full_forecast if row[2]} == set(actual.fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_next_move_beats_random_baseline(spark, data_root, scale):
    scored = estimates.next_move_classifier(spark, str(data_root / scale))
    log_loss = "-avg(ln(IF(went_up, up_probability, 1 - up_probability)))"
    assert scored.selectExpr(log_loss).first()[0] < 0.69


def test_next_move_labels_and_scores_have_no_data_leakage(
    spark, awkward_dir, as_if_huge
):
    trades = read_trades(spark, awkward_dir)
    scored = values(next_move.predict_next_moves(trades, TRAINING_END))
    labels = open_dataset(awkward_dir).sql(
        f"""WITH {TRADES_CTE} SELECT id, ticker, lead(price) OVER in_order > price FROM trades
        WINDOW in_order AS (PARTITION BY ticker ORDER BY created_at, id)
        QUALIFY lead(price) OVER in_order != price AND created_at >= '{TRAINING_END}' ORDER BY id"""
    )
    assert [row[:3] for row in scored] == labels.fetchall()

    earlier_trades = trades.where(
        col("created_at") < moment(TRAINING_END + timedelta(days=3))
    )
    assert set(
        values(next_move.predict_next_moves(earlier_trades, TRAINING_END))
    ) < set(scored)
    untrained = next_move.predict_next_moves(trades, TRAINING_END.replace(year=1900))
    assert set(values(untrained, "up_probability")) == {0.5}


def test_every_ticker_is_assigned_to_nearest_centroid(spark, data_dir):
    clusters = (
        estimates.activity_clusters(spark, data_dir).toPandas().set_index("ticker")
    )
    hours = (
        open_dataset(data_dir)
        .sql("SELECT ticker, hour(created_at) AS hour FROM stocks")
        .df()
    )
    counts = pd.crosstab(hours.ticker, hours.hour)
    counts = counts[counts.sum(axis=1) >= 20]
    clusters = clusters.sort_index()
    assert list(clusters.index) == list(counts.index)
    assert list(clusters.peak_hour) == list(counts.idxmax(axis=1))
    assert list(clusters.cluster_no.unique()) == [0, 1, 2]

    profiles = counts.div(clusters.tick_count, axis=0)
    centroids = profiles.groupby(clusters.cluster_no).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.allclose(
        distances[np.arange(len(clusters)), clusters.cluster_no], clusters.distance
    )
    assert np.allclose(distances.min(axis=1), clusters.distance)

    shuffled = activity.build_activity_profiles(
        read(spark, data_dir, "stocks").repartition(3)
    )
    reclustered = values(activity.cluster_profiles(shuffled), "ticker", "cluster_no")
    assert reclustered == list(clusters.cluster_no.items())


@pytest.mark.parametrize(
    ("hours", "numbers"), [((3, 3), [0, 0]), ((5, 3, 5), [0, 1, 0])]
)
def test_no_more_clusters_than_distinct_profiles(spark, hours, numbers):
    rows = [
        (n, f"T{n}", 1.0, 1, NOON.replace(hour=hour)) for n, hour in enumerate(hours)
    ]
    profiles = activity.build_activity_profiles(
        create_df(spark, schemas.ARCHIVE_ROW, rows), min_ticks=1
    )
    clusters = values(
        activity.cluster_profiles(profiles), "ticker", "cluster_no", "distance"
    )
    assert [row[1:] for row in clusters] == [(cluster_no, 0) for cluster_no in numbers]


def random_walk(seed, sigmas):
    """Generate random (price, volume) pairs with per-step log-return volatility ``sigmas``."""
    rng = np.random.default_rng(seed)
    prices = 100 * np.exp(rng.normal(0, sigmas).cumsum())
    return list(zip(prices.tolist(), rng.integers(100, 1_000, len(sigmas)).tolist()))


def create_minute_trades_df(spark, walks):
    rows = [
        (n, ticker, price, volume, NOON + timedelta(minutes=n))
        for ticker, walk in walks.items()
        for n, (price, volume) in enumerate(walk)
    ]
    return create_df(spark, schemas.ARCHIVE_ROW, rows)


@pytest.mark.parametrize("ticker", ["known", "new"])
def test_flags_only_injected_anomalies(spark, ticker):
    history = create_minute_trades_df(spark, {"known": random_walk(1, [0.001] * 2_000)})
    ticks = [
        {
            "ticker": ticker,
            "price": price,
            "volume": volume,
            "created_at": 1.7e9 + 60 * n,
        }
        for n, (price, volume) in enumerate(random_walk(2, [0.001] * 300))
    ]
    ticks[50]["price"] *= 10
    ticks[100]["volume"] = 2**31 - 1
    ticks[150]["price"] = -1
    ticks[200]["created_at"] = ticks[299]["created_at"] = 0
    input_df = records(
        spark, [(0, n, json.dumps(tick).encode()) for n, tick in enumerate(ticks)]
    )

    scored = anomalies.score_records(input_df, anomalies.fit_normal_ranges(history))
    results = values(scored, "msg_offset", "suspected_fault", "anomaly_score")
    assert len(results) == len(ticks)
    assert all((score >= 1) == bool(fault) for _, fault, score in results)
    flagged = {offset: fault for offset, fault, _ in results if fault}
    assert flagged == {
        50: "move",
        100: "size",
        150: "impossible",
        200: "pace",
        299: "pace",
    }


def test_flags_anomalous_first_tick_but_not_next_tick(spark):
    history = create_minute_trades_df(spark, {"known": random_walk(1, [0.001] * 2_000)})
    ticks = [
        {"ticker": "known", "price": price, "volume": 500, "created_at": 1.7e9 + 60 * n}
        for n, price in enumerate([10_000, 100, 100.1])
    ]
    input_df = records(
        spark, [(0, n, json.dumps(tick).encode()) for n, tick in enumerate(ticks)]
    )
    scored = anomalies.score_records(input_df, anomalies.fit_normal_ranges(history))
    assert values(scored, "msg_offset", "suspected_fault") == [
        (0, "move"),
        (1, None),
        (2, None),
    ]


def test_detects_turbulent_regime_after_flat_weekend_and_labels_every_hour(spark):
    sigmas_by_day = [1e-3, 4e-3, 1e-3, 0, 0, 4e-3, 1e-3]
    walks = {"A": random_walk(3, np.repeat(sigmas_by_day, 24 * 60)), "once": [(5.0, 1)]}
    walks["A"][64] = (10 * walks["A"][64][0], 1)
    labelled = regimes.label_regimes(
        regimes.hourly_volatility(create_minute_trades_df(spark, walks))
    )
    hours = labelled.toPandas()
    assert len(hours) == 7 * 24 + 1 and hours.outlier_count.sum() == 2
    turbulent = set(
        (hours.hour_start[hours.regime == "turbulent"] - NOON) // timedelta(hours=1)
    )
    # Smoothing spans three non-flat hours on each side, so a turbulent label may extend that far.
    assert (
        {*range(24, 48), *range(120, 144)}
        <= turbulent
        <= {*range(21, 51), *range(120, 147)}
    )


def test_detects_injected_regimes_in_low_and_high_volatility_symbols(spark):
    is_turbulent = np.repeat([False, False, True, False, False, True], 24 * 60)
    walks = {
        ticker: random_walk(seed, np.where(is_turbulent, 4 * base_sigma, base_sigma))
        for seed, (ticker, base_sigma) in enumerate(
            {"quiet": 1e-4, "lively": 2e-3}.items()
        )
    }
    labelled = regimes.label_regimes(
        regimes.hourly_volatility(create_minute_trades_df(spark, walks))
    )
    is_correct = [
        (regime == "turbulent") == is_turbulent[(hour - NOON) // timedelta(minutes=1)]
        for hour, regime in values(labelled, "hour_start", "regime")
    ]
    assert np.mean(is_correct) > 0.9


def test_turbulent_label_predicts_higher_volatility_at_multiple_horizons(
    spark, data_root
):
    hours = estimates.volatility_regimes(spark, str(data_root / "sf0.1")).toPandas()
    hours["later"] = hours.volatility / hours.groupby("ticker").volatility.transform(
        "mean"
    )
    for horizon in (8, 12, 24):
        shifted = hours.assign(hour_start=hours.hour_start - timedelta(hours=horizon))
        joined = hours.merge(
            shifted, on=["ticker", "hour_start"], suffixes=("_now", "")
        )
        means = joined.groupby("regime_now").later.mean()
        assert means["turbulent"] > 1.1 * means["calm"]


def test_flags_decimal_point_errors_in_recorded_data(spark, data_root):
    scored = estimates.tick_anomaly_scores(spark, str(data_root / "sf0.01"))
    ticks = scored.select("ticker", "price", "volume", "suspected_fault").toPandas()
    ticks = ticks[ticks.groupby("ticker").price.transform("size") >= 20]
    plausible = (
        ticks.price / ticks.groupby("ticker").price.transform("median")
    ).between(0.2, 5)
    assert ticks.suspected_fault[~plausible].notna().mean() > 0.9
    assert (
        ticks.suspected_fault[plausible & ticks.volume.between(1, 1e7)].notna().mean()
        < 0.01
    )


def test_constant_price_is_labelled_calm(spark):
    hours = regimes.hourly_volatility(
        create_minute_trades_df(spark, {"flat": [(5.0, 1)] * 200})
    )
    assert set(values(regimes.label_regimes(hours), "regime")) == {"calm"}


def test_scores_stay_finite_on_edge_case_rows(spark, awkward_dir):
    scores = values(estimates.tick_anomaly_scores(spark, awkward_dir), "anomaly_score")
    probs = values(
        estimates.volatility_regimes(spark, awkward_dir), "turbulent_probability"
    )
    assert scores and all(0 <= score < math.inf for score in scores)
    assert probs and all(0 <= prob <= 1 for prob in probs)
