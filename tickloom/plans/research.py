"""Models fitted to the full tick history."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickloom.learning import (
    anomalies,
    clusters,
    correlations,
    factors,
    forecast,
    regressions,
)
from tickloom.operators.bars import hourly_bars
from tickloom.operators.quality import data_quality
from tickloom.plans.dataset import AS_OF, Dataset

log = logging.getLogger(__name__)

TRAIN_UNTIL = datetime(2024, 1, 29, tzinfo=timezone.utc)


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly return correlations for symbol pairs with enough overlapping hours."""
    return correlations.return_correlations(Dataset(spark, data_dir).returns())


def correlated_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols that are linked by correlated returns, directly or transitively."""
    dataset = Dataset(spark, data_dir)
    return correlations.correlated_groups(dataset.returns(), dataset.staged())


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three common factors in hourly returns and each symbol's loadings."""
    return factors.market_factors(Dataset(spark, data_dir).returns())


def mean_reversion_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean reversion speed of each symbol's price."""
    return regressions.mean_reversion_fit(Dataset(spark, data_dir).returns())


def volume_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each symbol's volume on the magnitude of its price change."""
    return regressions.volume_response_fit(Dataset(spark, data_dir).staged())


def next_hour_range_forecast(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Forecast hourly price ranges after ``train_until`` with a model trained on earlier data."""
    bars = hourly_bars(Dataset(spark, data_dir).staged())
    predictions, metrics = forecast.backtest_range_forecast(bars, train_until)
    log.info(
        "range forecast: %d examples, mean absolute error %s, baseline %s", *metrics
    )
    return predictions


def symbol_day_clusters(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Cluster symbol-days by activity, price range and duplication."""
    report = data_quality(Dataset(spark, data_dir).dated_staged(), as_of)
    return clusters.symbol_day_clusters(report)


def tick_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tick by how anomalous its price change, volume and time gap are for its symbol."""
    return anomalies.tick_anomaly_scores(Dataset(spark, data_dir).staged())
