"""Test the statistical models against NumPy on the full dataset, or evaluate them on held-out rows."""

from datetime import timedelta
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.builders import utc_timestamp, staged, make_tick, values
from tests.compare import assert_same_rows
from tickloom.learning import anomalies, clusters, correlations, factors, forecast
from tickloom.operators.bars import hourly_bars
from tickloom.operators.components import find_component_roots
from tickloom.plans import research
from tickloom.plans.dataset import Dataset


@pytest.fixture(scope="module")
def returns():
    """Build hourly returns from three factors plus noise, with NaNs, a constant and a sparse symbol."""
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(400, 3)) * [3, 2, 1] @ rng.normal(size=(3, 30))
    matrix += rng.normal(size=matrix.shape)
    matrix[rng.random(matrix.shape) < 0.3] = np.nan
    hours = pd.date_range("1969-12-25", periods=400, freq="h", tz="UTC", name="hour")
    returns_pdf = pd.DataFrame(
        matrix, hours, pd.Index([f"S{n:02}" for n in range(30)], name="symbol")
    )
    return returns_pdf.assign(FLAT=0.1, RARE=returns_pdf.S00[:19])


def to_long_format(spark, returns):
    return spark.createDataFrame(returns.stack().rename("log_return").reset_index())


@pytest.mark.parametrize("symbols_per_block", [5, 128])
def test_blockwise_correlations_match_pairwise_correlations(
    spark, returns, symbols_per_block
):
    pairs = correlations.return_correlations(
        to_long_format(spark, returns), 20, symbols_per_block
    )
    rows = values(pairs, "symbol_a", "symbol_b", "correlation")
    expected_matrix = returns.corr()
    assert len(rows) == len({row[:2] for row in rows}) == 31 * 30 // 2
    for symbol_a, symbol_b, correlation in rows:
        assert symbol_a < symbol_b
        expected = (
            None
            if symbol_a == "FLAT"
            else pytest.approx(expected_matrix[symbol_a][symbol_b], abs=1e-12)
        )
        assert correlation == expected


def test_connected_components_resolve_long_chains(spark):
    nodes = list(range(300))
    Random(0).shuffle(nodes)
    chains = [nodes[:200], nodes[200:298], nodes[298:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        (nodes[0], nodes[99])
    ]
    roots = find_component_roots(spark.createDataFrame(pd.DataFrame(edges)))
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert values(roots, "node", "root") == sorted(expected)


@pytest.mark.parametrize("block_width", [3, 8, 32])
def test_factors_are_the_leading_eigenvectors(spark, returns, block_width):
    factors_pdf = factors.market_factors(
        to_long_format(spark, returns), block_width=block_width
    ).toPandas()
    corr_matrix = returns.drop(columns=["FLAT", "RARE"]).fillna(0).corr().to_numpy()
    eigenvalues = np.linalg.eigvalsh(corr_matrix)[::-1][:3]
    loadings = factors_pdf.pivot(
        index="symbol", columns="factor", values="loading"
    ).to_numpy()
    np.testing.assert_allclose(
        factors_pdf.groupby("factor").explained_share.first(), eigenvalues / 30
    )
    np.testing.assert_allclose(
        corr_matrix @ loadings, loadings * eigenvalues, atol=1e-6
    )
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(3), atol=1e-9)


def test_factors_are_numerically_stable_for_nearly_constant_returns(spark, returns):
    noise = np.random.default_rng(1).integers(0, 4, len(returns))
    returns_pdf = returns[["S00", "S01"]].assign(STEADY=0.01 + noise * np.spacing(0.01))
    factors_pdf = factors.market_factors(to_long_format(spark, returns_pdf)).toPandas()
    eigenvalues = np.linalg.eigvalsh(returns_pdf.assign(STEADY=noise).fillna(0).corr())[
        ::-1
    ]
    np.testing.assert_allclose(
        factors_pdf.groupby("factor").explained_share.first(), eigenvalues / 3
    )


def test_factors_are_orthonormal_for_collinear_returns(spark, returns):
    collinear_pdf = returns[["S00"]].assign(
        TWIN=returns.S00, OTHER=returns.S00, DOUBLE=2 * returns.S00
    )
    factors_pdf = factors.market_factors(
        to_long_format(spark, collinear_pdf)
    ).toPandas()
    loadings = factors_pdf.pivot(
        index="symbol", columns="factor", values="loading"
    ).to_numpy()
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(3), atol=1e-9)
    np.testing.assert_allclose(
        np.ones((4, 4)) @ loadings, loadings * [4, 0, 0], atol=1e-9
    )


def test_factor_count_is_capped_at_symbol_count(spark, returns):
    factors_df = factors.market_factors(to_long_format(spark, returns[["S00", "S01"]]))
    assert values(factors_df, "factor") == [1, 1, 2, 2]


def test_clusters_are_compact_converged_and_deterministic(spark, sample_data):
    runs = [
        research.symbol_day_clusters(spark, sample_data / "sf0.01") for _ in range(2)
    ]
    assert_same_rows(*runs)
    symbol_days = runs[0].toPandas()
    features = symbol_days[list(clusters.FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(symbol_days.cluster).mean()
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    np.testing.assert_allclose(
        symbol_days.distance,
        distances[symbol_days.index, symbol_days.cluster],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == symbol_days.cluster).mean() >= 0.98
    assert (symbol_days.distance**2).sum() <= (scaled_features**2).to_numpy().sum() / 2


def test_forecast_beats_median_baseline_on_held_out_hours(spark, sample_data):
    bars = hourly_bars(Dataset(spark, sample_data / "sf0.1").staged())
    predictions, accuracy = forecast.backtest_range_forecast(bars, research.TRAIN_UNTIL)
    predictions_pdf = predictions.toPandas()
    assert accuracy.examples == len(predictions_pdf) > 1000
    errors = (predictions_pdf.actual_range - predictions_pdf.predicted_range).abs()
    assert accuracy.model_error == pytest.approx(errors.mean())
    assert accuracy.model_error < accuracy.baseline_error
    assert (
        np.isfinite(predictions_pdf.predicted_range).all()
        and (predictions_pdf.predicted_range >= 0).all()
    )


@pytest.mark.parametrize("busiest", [100, 3_000, 30_000])
def test_forecast_beats_median_baseline_across_outlier_rates(spark, busiest):
    rng = np.random.default_rng(busiest)
    hours = pd.date_range(utc_timestamp("00:00"), periods=200, freq="h")
    bars = pd.DataFrame(product(range(1, 61), hours), columns=["symbol", "hour"])
    bars["update_count"] = rng.poisson(busiest / bars.symbol) + 1
    typical_ranges = (1 + bars.symbol % 4) / 2 * rng.lognormal(0, 0.3, len(bars))
    has_outlier = rng.binomial(bars.update_count, 0.001) > 0
    bars["hour_high"], bars["hour_low"] = 100.0, 100 - np.where(
        has_outlier, 90, typical_ranges
    )
    _, accuracy = forecast.backtest_range_forecast(
        spark.createDataFrame(bars), hours[150]
    )
    assert accuracy.model_error < accuracy.baseline_error


def bars_with_ranges(spark, ranges_by_hour):
    ticks = [
        make_tick(
            2 * hour + n, "A", utc_timestamp("00:00") + timedelta(hours=hour), price
        )
        for hour, price_range in ranges_by_hour.items()
        for n, price in enumerate([100, 100 - price_range])
    ]
    return hourly_bars(staged(spark, ticks))


def test_forecast_has_no_lookahead_bias(spark):
    past = {hour: 1 + hour % 3 for hour in range(10)}
    cutoff = utc_timestamp("08:00")
    forecasts = [
        forecast.backtest_range_forecast(
            bars_with_ranges(spark, past | future), cutoff
        )[0]
        for future in ({10: 1, 12: 1}, {10: 50, 12: 50})
    ]
    assert_same_rows(*(df.drop("actual_range") for df in forecasts))
    last_row = values(forecasts[1], "hour", "previous_range", "actual_range")[-1]
    assert last_row == (utc_timestamp("10:00"), 1, 50)


def test_level_features_use_all_preceding_bars(spark):
    bars = bars_with_ranges(
        spark, {hour: 1 if hour < 300 else 3 for hour in range(500)}
    )
    assert values(forecast.build_range_examples(bars), "hour", "levels")[-1][1] == [
        1,
        1,
        1,
    ]


def test_forecast_is_zero_without_training_data(spark):
    bars = bars_with_ranges(spark, {0: 1, 1: 2})
    predictions, _ = forecast.backtest_range_forecast(bars, utc_timestamp("00:00"))
    assert values(predictions, "predicted_range") == [0]


def test_historical_profiles_detect_injected_anomalies(spark):
    rng, ticks = Random(1), []
    for symbol, volatility in (("CALM", 0.0002), ("WILD", 0.01)):
        timestamp, price = utc_timestamp("00:00"), 100.0
        for i in range(2000):
            timestamp += timedelta(seconds=7200 if i == 1900 else rng.uniform(5, 15))
            price *= 1.01 if i == 1500 else 1 + rng.gauss(0, volatility)
            volume = 10**6 if i == 1700 else rng.randint(500, 1500)
            ticks.append(make_tick(len(ticks), symbol, timestamp, price, volume=volume))
    ticks += [
        make_tick(5998, "NEW", "10:00", 5),
        make_tick(5999, "NEW", "10:01", 0.00001),
    ]

    signals = anomalies.tick_signals(staged(spark, ticks))
    profiles = anomalies.symbol_profiles(signals.where("id % 2000 < 1000"))
    scores = anomalies.score_ticks(signals.where("id % 2000 >= 1000"), profiles)
    assert values(scores.where("is_anomaly"), "id", "reason") == [
        (1500, "move"),
        (1700, "volume"),
        (1900, "gap"),
        (3700, "volume"),
        (3900, "gap"),
        (5999, "move"),
    ]
    assert values(scores.where("id = 5998"), "anomaly_score") == [0]


def test_daily_opens_and_outlier_reversions_are_not_anomalies(spark):
    rng, ticks = Random(2), []
    for day, minute in product([4, 5, 8, 9, 10], range(390)):
        timestamp = utc_timestamp(f"01-{day:02} 14:30") + timedelta(
            minutes=minute, seconds=rng.uniform(0, 30)
        )
        price = 500 if (day, minute) == (8, 100) else 100 + rng.gauss(0, 0.05)
        if not (day == 9 and 60 <= minute < 180):
            ticks.append(make_tick(1000 * day + minute, "DAY", timestamp, price))
    scores = anomalies.tick_anomaly_scores(staged(spark, ticks))
    assert values(scores.where("is_anomaly"), "id", "reason") == [
        (8100, "move"),
        (9180, "gap"),
    ]


def test_sparse_symbol_gets_move_volume_and_gap_scores(spark):
    ticks = [
        make_tick(n, "THIN", f"10:0{n}", 100 + n % 2, volume=100 + n) for n in range(9)
    ]
    ticks.append(make_tick(9, "THIN", "12:00", 300, volume=10**6))
    scores = anomalies.tick_anomaly_scores(staged(spark, ticks)).where("id = 9")
    assert min(values(scores, "move_score", "volume_score", "gap_score")[0]) > 1


def test_all_ticks_are_scored_and_first_ticks_have_zero_move_score(spark, sample_data):
    scores = research.tick_anomaly_scores(spark, sample_data / "sf0.01").toPandas()
    assert len(scores) == Dataset(spark, sample_data / "sf0.01").staged().count()
    assert np.isfinite(scores.anomaly_score).all()
    assert 0 < scores.is_anomaly.mean() < 0.03
    first_ticks = scores.sort_values(["recorded_at", "id"]).groupby("symbol").head(1)
    assert (first_ticks.move_score == 0).all()
