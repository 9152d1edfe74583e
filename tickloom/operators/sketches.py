"""Approximate aggregations using mergeable, bounded-size sketches built on the map side."""

from pyspark.sql import DataFrame

from tickloom.functions.clock import HOUR, bucket_start, seconds_between, utc_date
from tickloom.functions.columns import aliased_columns

# 2**16 registers give a standard error of about 0.4% in at most 64 kB.
_HLL_BITS = 16


def _quantile_aggregates(
    value: str, accuracy: int, **quantiles: float
) -> dict[str, str]:
    """Build quantile expressions sharing one sketch with a rank error of about ``1 / accuracy``."""
    quantile_literals = ", ".join(f"{quantile}D" for quantile in quantiles.values())
    sketch = f"percentile_approx({value}, array({quantile_literals}), {accuracy})"
    return {name: f"{sketch}[{index}]" for index, name in enumerate(quantiles)}


def delay_percentiles(staged: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Estimate the p50, p95 and p99 ingestion latency for each ingestion hour."""
    delay = seconds_between("recorded_at", "ingested_at")
    estimates = _quantile_aggregates(
        delay, accuracy, p50_seconds=0.5, p95_seconds=0.95, p99_seconds=0.99
    )
    hour = aliased_columns(hour=bucket_start("ingested_at", HOUR))
    by_hour = staged.filter("ingested_at IS NOT NULL").groupBy(*hour)
    return by_hour.agg(*aliased_columns(tick_count="count(*)", **estimates))


def price_quantiles(staged: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the p5, p50 and p95 price per symbol and day."""
    estimates = _quantile_aggregates(
        "double(price)", accuracy, p05_price=0.05, p50_price=0.5, p95_price=0.95
    )
    by_day = staged.groupBy(
        "symbol", *aliased_columns(trade_date=utc_date("recorded_at"))
    )
    return by_day.agg(*aliased_columns(tick_count="count(*)", **estimates))


def daily_tick_sketches(staged: DataFrame) -> DataFrame:
    """Count ticks and build a HyperLogLog sketch of (symbol, time) pairs per ingestion date."""
    sketch = f"hll_sketch_agg(xxhash64(symbol, recorded_at), {_HLL_BITS})"
    day = aliased_columns(load_date=utc_date("ingested_at"))
    by_day = staged.filter("ingested_at IS NOT NULL").groupBy(*day)
    return by_day.agg(*aliased_columns(tick_count="count(*)", sketch=sketch))


def unique_tick_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct tick counts using only the daily sketches."""
    cumulative_sketch = (
        "hll_union_agg(sketch) OVER (ORDER BY load_date ROWS UNBOUNDED PRECEDING)"
    )
    return sketches.selectExpr(
        "load_date",
        "tick_count",
        "hll_sketch_estimate(sketch) AS unique_ticks",
        f"hll_sketch_estimate({cumulative_sketch}) AS unique_ticks_to_date",
    )
