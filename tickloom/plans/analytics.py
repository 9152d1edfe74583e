"""Bars, returns, trends and tick-by-tick statistics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import bars, intraday, move_events, sketches, trends
from tickloom.plans.dataset import AS_OF, Dataset


def multi_resolution_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute, five-minute, hourly and daily bars over the full history."""
    return bars.multi_resolution_bars(Dataset(spark, data_dir).staged())


def restated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly bars that received late ticks after publication, with their price changes."""
    return bars.restated_bars(Dataset(spark, data_dir).staged())


def hour_over_hour(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each hourly close in the last week with the close one hour earlier."""
    return trends.hour_over_hour(Dataset(spark, data_dir).bars(as_of))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overnight and daily returns from each symbol's observed previous close."""
    return trends.daily_returns(Dataset(spark, data_dir).staged())


def filled_hourly_prices(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forward-fill gaps in hourly prices, for charting and for aligning symbols."""
    return trends.filled_hourly_prices(Dataset(spark, data_dir).bars(as_of), as_of)


def moving_average_bands(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute 20-period Bollinger Bands of hourly closes at two standard deviations."""
    return trends.moving_average_bands(Dataset(spark, data_dir).bars(as_of))


def top_movers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top five gainers and losers of each hour."""
    return trends.top_movers(Dataset(spark, data_dir).bars(as_of))


def market_breadth(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count advancing and declining symbols per hour and compute the median change."""
    return trends.market_breadth(Dataset(spark, data_dir).bars(as_of))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized volatility from five-minute returns, plus range-based volatility."""
    return trends.realized_volatility(Dataset(spark, data_dir).staged())


def hourly_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages and the RSI of hourly closes."""
    return trends.hourly_momentum(bars.hourly_closes(Dataset(spark, data_dir).staged()))


def weighted_hourly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume- and time-weighted average prices (VWAP and TWAP) per symbol and hour."""
    return intraday.weighted_hourly_prices(Dataset(spark, data_dir).staged())


def running_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick with its day's open and running high, low and volume."""
    return intraday.running_day_stats(Dataset(spark, data_dir).staged())


def trailing_tick_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick with its symbol's statistics over a trailing five-minute window."""
    return intraday.trailing_tick_stats(Dataset(spark, data_dir).staged())


def smoothed_tick_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick with an exponential moving average using a five-minute half-life."""
    return intraday.smoothed_tick_prices(Dataset(spark, data_dir).staged())


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's largest peak-to-trough decline."""
    return intraday.max_drawdown(Dataset(spark, data_dir).staged())


def price_move_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the tick history to price moves of at least 1%."""
    return move_events.price_move_events(Dataset(spark, data_dir).staged())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p5, p50 and p95 price per symbol and day."""
    return sketches.price_quantiles(Dataset(spark, data_dir).staged())
